"""The timeline, misplaced sites and repaired footprints.  All sites, provinces and dates are made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sitecat.operators import footprint_repair, timeline
from sitecat.session import scratch_path
from sitecat.sources import schemas
from sitecat.sources.catalog import load_catalog
from test_workflow import _empty

NUMERALS = "I II III IV V VI VII VIII IX X XI XII XIII XIV XV XVI XVII XVIII XIX XX XXI".split()


def table(spark, name, rows):
    schema = schemas.CATALOG_TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def square(x, y, half=1.0):
    return [[[[x - half, y - half], [x + half, y - half], [x + half, y + half], [x - half, y + half], [x - half, y - half]]]]


# ---------------------------------------------------------------- timeline


@pytest.mark.parametrize(
    ("date", "expected"),
    [
        ("965-06-14", {10}), ("1199/1202", {12, 13}), ("sec. XI", {11}), ("1100", {11}), ("1101", {12}), ("SEC. xiv-XV", {14, 15}), ("XI", set()),
        ("sec. XXII", set()), ("120 a.C.", set()), ("12345 or 12", set()), ("000 and 0001", {1}), ("sec. mixi", set()), (None, set()), ("", set()), ("sec. XII, 1350", {12, 14}),
    ],
)
def test_centuries_of_a_date(spark, date, expected):
    row = spark.createDataFrame([(date,)], "date string").select(timeline.centuries(F.col("date")).alias("c")).first()
    assert set(row["c"]) == expected


def plain_centuries(date):
    if date is None or "a.c." in date.lower():
        return set()
    found = {-(-int(y) // 100) for y in re.findall("(?<![0-9])[0-9]{3,4}(?![0-9])", date) if int(y)}
    words = re.findall(r"[^\W\d_]+", date) if "sec." in date.lower() else []
    return found | {NUMERALS.index(w.upper()) + 1 for w in words if w.upper() in NUMERALS}


def test_timeline_matches_a_plain_count(spark, data_dir):
    cat = load_catalog(spark, f"{data_dir}/odd")
    terms = [r["name"] for r in cat.vocabularies.filter("vocabulary = 'function'").orderBy("row_order", "name").collect()]
    by_form = {}
    for term in terms:
        by_form.setdefault(term.strip().lower(), term)
    expected = defaultdict(lambda: [0, set()])
    for link in cat.links.collect():
        value = link["function"]
        if value is not None and value not in terms:
            value = by_form.get(value.strip("\0 \t\n ").lower(), value) if value.strip("\0 \t\n ") else None
        named = plain_centuries(link["date_ante"]) | plain_centuries(link["date_post"])
        for century in range(min(named), max(named) + 1) if named else [None]:
            expected[century, value][0] += 1
            expected[century, value][1] |= {link["asset_id"]} - {None}
    rows = {(r["century"], r["function"]): (r["links"], r["assets"]) for r in timeline.function_timeline(cat).collect()}
    assert rows == {key: (links, len(sites)) for key, (links, sites) in expected.items()}


# ---------------------------------------------------------------- provinces


@pytest.fixture(scope="module")
def provinces(spark):
    return table(spark, "provinces", [dict(gid=g, geom=square(10 + 2 * k, 44.0)) for k, g in enumerate((7, 3, 5))])


def test_footprints_are_repaired_in_order(spark, provinces):
    good = square(10.0, 44.0, 0.1)
    ring = good[0][0]
    shapes = {
        1: good, 2: None, 3: [[ring[:4]]], 4: [[[ring[0], ring[0], *ring[1:], ring[4]]]], 5: [[[v[::-1] for v in ring]]], 6: square(60.0, 60.0),
        7: [], 8: [[]], 9: [[ring, None]], 10: [[[ring[0], ring[1], ring[0]]]], 11: [[[*ring[:3], [1.0, None]]]], 12: [[[*ring[:3], [1.0, float("nan")]]]],
        13: [[[v[::-1] for v in [ring[0], *ring[:4]]]]],
    }
    drafts = [dict(id=1, owner_id=o, status=0, geom=g) for o, g in ((8, good), (9, shapes[3]))]
    cat = _empty(spark).with_tables(
        assets=table(spark, "assets", [dict(id=i, name="kept", geom=g) for i, g in shapes.items()]), asset_drafts=table(spark, "asset_drafts", drafts), provinces=provinces
    )
    path = scratch_path(spark, "test-footprints")
    report = {(r["table_name"], r["id"], r["owner_id"]): r for r in footprint_repair.repair_footprints(cat, path).collect()}
    flags = {key: tuple(r[name] for name in ("broken", "repeated", "open", "swapped")) for key, r in report.items()}
    assert flags == {
        ("assets", 3, None): (False, False, True, False), ("assets", 4, None): (False, True, False, False), ("assets", 5, None): (False, False, False, True),
        ("assets", 13, None): (False, True, True, True), ("asset_drafts", 1, 9): (False, False, True, False),
        **{("assets", i, None): (True, False, False, False) for i in range(7, 13)},
    }
    assert all(report[key]["geom"] == good for key, (broken, *_) in flags.items() if not broken)
    back = {n: spark.read.schema(schemas.CATALOG_TABLES[n]).parquet(f"{path}/{n}") for n in footprint_repair.REPAIRED}
    assert back["assets"].filter("name = 'kept'").count() == len(shapes)
    again = footprint_repair.repair_footprints(cat.with_tables(**back), scratch_path(spark, "test-footprints")).collect()
    assert sorted(r["id"] for r in again) == list(range(7, 13)) and all(r["broken"] for r in again)
