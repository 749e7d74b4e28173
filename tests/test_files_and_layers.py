"""Stored catalogues and GeoJSON layers.  All sites and provinces are made up for the tests."""

from __future__ import annotations

import json

import pytest

from sitecat.operators import layers
from sitecat.session import scratch_path
from sitecat.sources import export, schemas
from sitecat.sources.catalog import SchemaMismatch, load_catalog, read_table, save_catalog
from test_places_and_dates import square, table
from test_workflow import _empty


def test_a_saved_catalogue_reads_back_the_same(spark, sf0001):
    cat, path = load_catalog(spark, sf0001), scratch_path(spark, "test-saved")
    counts = {r["table_name"]: r["rows"] for r in save_catalog(cat, path).collect()}
    assert counts == {name: df.count() for name, df in cat.tables().items()}
    for name in ("assets", "link_roles"):
        back = spark.read.schema(schemas.CATALOG_TABLES[name]).parquet(f"{path}/{name}")
        assert back.exceptAll(cat.tables()[name]).isEmpty() and cat.tables()[name].exceptAll(back).isEmpty()


def test_missing_and_changed_columns_are_refused(spark):
    path = scratch_path(spark, "test-drift")
    roles = table(spark, "link_roles", [dict(link_id=1, pos=0)])
    roles.drop("role").write.parquet(f"{path}/short.parquet")
    roles.withColumn("pos", roles["pos"].cast("string")).write.parquet(f"{path}/retyped.parquet")
    for name, message in (("short", "missing column role"), ("retyped", "pos: stored string, declared int")):
        with pytest.raises(SchemaMismatch, match=message):
            read_table(spark, path, name, schemas.LINK_ROLES)


@pytest.fixture(scope="module")
def catalog(spark):
    assets = [dict(id=1, name='A "quoted"\nname', geom=square(10.0, 44.0)), dict(id=2)]
    provinces = [dict(gid=g, cod_reg=r, den_prov=f"p{g}", geom=square(10.0, 44.0), centroid=[10.0, 44.0]) for g, r in ((3, 1), (1, 1), (2, 2))]
    return _empty(spark).with_tables(assets=table(spark, "assets", assets), provinces=table(spark, "provinces", provinces))


def test_sites_are_exported_one_feature_per_line(spark, catalog):
    path = scratch_path(spark, "test-layer")
    export.export_asset_layer(catalog, path).collect()
    features = {f["id"]: f for f in map(json.loads, (r["value"] for r in spark.read.text(path).collect()))}
    assert features[1]["geometry"] == {"type": "MultiPolygon", "coordinates": square(10.0, 44.0)}
    assert features[1]["properties"]["name"] == 'A "quoted"\nname' and features[2]["geometry"] is None


def test_footprints_as_geojson(catalog):
    rows = {r["id"]: r for r in layers.footprints_to_geojson(catalog).collect()}
    assert json.loads(rows[1]["geojson"]) == {"type": "MultiPolygon", "coordinates": square(10.0, 44.0)}
    assert json.loads(rows[1]["centroid_geojson"])["coordinates"] == pytest.approx([10.0, 44.0])
    assert rows[2]["geojson"] is None and rows[2]["centroid_geojson"] is None


def test_provinces_are_gathered_by_region(catalog):
    rows = {r["cod_reg"]: r for r in layers.feature_collections(layers.province_features(catalog), "cod_reg").collect()}
    collection = json.loads(rows[1]["collection"])
    assert [f["id"] for f in collection["features"]] == [1, 3] and rows[1]["feature_count"] == 2
    first = collection["features"][0]
    assert json.loads(first["properties"]["centr"])["coordinates"] == [44.0, 10.0] and first["properties"]["den_prov"] == "p1"
