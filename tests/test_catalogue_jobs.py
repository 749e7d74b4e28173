"""Map tiles, coded values and draft previews.  All sites and terms in them are made up for the tests."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from sitecat.operators import coded_values, layers, review, tiles
from sitecat.session import scratch_path
from sitecat.sources import schemas
from sitecat.sources.catalog import load_catalog
from test_workflow import _empty


def row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


# ---------------------------------------------------------------- map tiles


def plain_tile(x: float, y: float, zoom: int) -> tuple[int, int]:
    n, f = 2**zoom, math.radians(max(-85.0511287798, min(85.0511287798, y)))
    place = (n * (x + 180) / 360, n * (1 - math.log(math.tan(math.pi / 4 + f / 2)) / math.pi) / 2)
    return tuple(min(n - 1, max(0, math.floor(p))) for p in place)


def test_tiles_match_a_plain_count(spark, sf001):
    cat = load_catalog(spark, sf001)
    square = lambda x, y: [[[[x - 1, y - 1], [x + 1, y - 1], [x + 1, y + 1], [x - 1, y + 1], [x - 1, y - 1]]]]
    far = [(179.9, 0.5), (-180.5, 3.0), (181.5, -3.0), (10.0, 88.0), (10.0, -89.0)]
    more = spark.createDataFrame([row(schemas.ASSETS, id=-k, geom=square(*place)) for k, place in enumerate(far, 1)], schemas.ASSETS)
    cat = cat.with_tables(assets=cat.assets.unionByName(more))
    places = [(r["centroid_x"], r["centroid_y"]) for r in layers.footprint_centroids(cat).collect() if r["centroid_x"] is not None]
    expected = defaultdict(list)
    for place in places:
        for zoom in range(17):
            expected[zoom, *plain_tile(*place, zoom)].append(place)
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in tiles.asset_tiles(cat, scratch_path(spark, "test-tiles")).collect()}
    assert rows.keys() == expected.keys()
    for tile, found in expected.items():
        assert rows[tile] == (len(found), *(pytest.approx(sum(axis) / len(found), abs=1e-9) for axis in zip(*found)))


def test_no_sites_no_tiles(spark):
    assert tiles.asset_tiles(_empty(spark), scratch_path(spark, "test-tiles")).count() == 0


# ---------------------------------------------------------------- coded values


def test_coded_values_become_terms(spark):
    terms = [("existence", "Ruin", 2), ("existence", "ruin", 1), ("existence", "RUIN", 1), ("existence", "Été", 3)]
    values = ["Ruin", " ruIN", " RUIN \x00", "ruin", "　 ", "", None, "ÉTÉ\n", "gone", "gone", "ru in"]
    assets = [row(schemas.ASSETS, id=k, name=" kept ", existence=v, main_era="no vocabulary") for k, v in enumerate(values)]
    cat = _empty(spark).with_tables(assets=spark.createDataFrame(assets, schemas.ASSETS), vocabularies=spark.createDataFrame(terms, schemas.VOCABULARIES))
    path = scratch_path(spark, "test-repaired")
    report = {(r["column_name"], r["value"]): (r["replacement"], r["repaired"], r["rows"]) for r in coded_values.repair_coded_values(cat, path).collect()}
    assert report == {
        ("existence", " ruIN"): ("RUIN", True, 1), ("existence", " RUIN \x00"): ("RUIN", True, 1), ("existence", "　 "): (None, True, 1),
        ("existence", ""): (None, True, 1), ("existence", "ÉTÉ\n"): ("Été", True, 1), ("existence", "gone"): (None, False, 2),
        ("existence", "ru in"): (None, False, 1), ("main_era", "no vocabulary"): (None, False, 11),
    }
    stored = spark.read.schema(schemas.ASSETS).parquet(f"{path}/assets").orderBy("id").collect()
    assert [r["existence"] for r in stored] == ["Ruin", "RUIN", "RUIN", "ruin", None, None, None, "Été", "gone", "gone", "ru in"]
    assert {r["name"] for r in stored} == {" kept "}


def test_a_second_repair_finds_nothing_to_repair(spark, data_dir):
    cat = load_catalog(spark, f"{data_dir}/odd")
    unknown = spark.createDataFrame([row(schemas.LINKS, id=-1, function="unheard of")], schemas.LINKS)
    cat = cat.with_tables(links=cat.links.unionByName(unknown))
    path = scratch_path(spark, "test-repaired")
    first = coded_values.repair_coded_values(cat, path).collect()
    repaired = cat.with_tables(**{n: spark.read.schema(schemas.CATALOG_TABLES[n]).parquet(f"{path}/{n}") for n in coded_values.CODED})
    for name in coded_values.CODED:
        coded = list(coded_values.CODED[name])
        rows = lambda catalog: Counter(map(repr, catalog.tables()[name].drop(*coded).collect()))
        assert rows(repaired) == rows(cat)
    second = coded_values.repair_coded_values(repaired, scratch_path(spark, "test-repaired")).collect()
    assert {r["repaired"] for r in first} == {True, False}
    assert sorted(r for r in second) == sorted(r for r in first if not r["repaired"])


# ---------------------------------------------------------------- draft previews


def test_only_real_differences_are_shown(spark):
    square = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    asset = {"id": 1, "name": "Torre", "notes": None, "toponym": "Café", "geom": square}
    edited = {**asset, "name": "torre", "notes": "", "toponym": "Café", "geom": [[square[0][0][::-1]]], "owner_id": 7}
    link = {"id": 5, "asset_id": 1, "name": "x"}
    tables = {
        "assets": [asset], "asset_drafts": [edited, {**asset, "owner_id": 8}, {**asset, "id": 2, "owner_id": 7}],
        "links": [link], "link_drafts": [{**link, "asset_id": None, "owner_id": 7}, {**link, "owner_id": 8}],
        "link_roles": [{"link_id": 5, "pos": 0, "role": "a"}, {"link_id": 5, "pos": 0, "role": "a"}],
        "link_draft_roles": [{"link_id": 5, "pos": 0, "role": "a", "owner_id": 7}, {"link_id": 5, "pos": 0, "role": "a", "ref_role": "b", "owner_id": 8}],
    }
    cat = _empty(spark).with_tables(
        **{n: spark.createDataFrame([row(schemas.CATALOG_TABLES[n], **r) for r in rows], schemas.CATALOG_TABLES[n]) for n, rows in tables.items()}
    )
    assert sorted(tuple(r) for r in review.draft_changes(cat).fillna("null").collect()) == [
        ("asset", 1, 7, "geom", "null", "null"), ("asset", 1, 7, "name", "Torre", "torre"), ("asset", 1, 7, "notes", "null", ""),
        ("asset", 1, 7, "toponym", "Café", "Café"), ("link", 5, 7, "asset_id", "1", "null"), ("link", 5, 8, "ref_roles", "[null]", '["b"]'),
    ]
