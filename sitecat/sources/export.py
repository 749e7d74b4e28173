"""Sinks: GeoJSON and delimited-text layers for GIS tools, and catalogue saves.

Every sink writes into a folder that must not exist yet (``errorifexists``),
so an input is never overwritten, and returns what it reads back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sitecat.operators import layers
from sitecat.sources.catalog import Catalog

LINK_LAYER_SCHEMA = StructType(
    [StructField("asset_id", LongType()), StructField("ref_asset_id", LongType())]
    + [StructField(c, StringType()) for c in ["name", "ref_name", "date_ante", "date_post", "date_kind", "function", "bibliography", "notes", "roles", "ref_roles"]]
)
# CSV options shared by writer and reader, so text with quotes, commas and
# newlines round-trips and null stays distinct from ''.
_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "emptyValue": '""',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_asset_layer(cat: Catalog, out_dir: str) -> DataFrame:
    """Write one GeoJSON Feature per approved asset per line; return (id, feature)."""
    layers.asset_features(cat).select("feature").write.mode("errorifexists").text(out_dir)
    back = cat.assets.sparkSession.read.text(out_dir)
    return back.select(F.get_json_object("value", "$.id").cast("bigint").alias("id"), F.col("value").alias("feature"))


def export_link_layer(cat: Catalog, out_dir: str) -> DataFrame:
    """Write the approved links' attribute layer as CSV; return it read back."""
    layers.link_layer(cat).write.mode("errorifexists").options(**_CSV).csv(out_dir)
    return cat.links.sparkSession.read.schema(LINK_LAYER_SCHEMA).options(**_CSV | {"emptyValue": ""}).csv(out_dir)


def export_province_map(cat: Catalog, out_dir: str) -> DataFrame:
    """Write the province FeatureCollection as one text file; return (feature_count, collection).

    The province layer is a fixed map (it does not grow with the catalogue),
    so one output file is bounded.
    """
    m = layers.province_map(cat)
    m.select("collection").coalesce(1).write.mode("errorifexists").text(os.path.join(out_dir, "collection"))
    m.select("feature_count").coalesce(1).write.mode("errorifexists").json(os.path.join(out_dir, "count"))
    spark = cat.provinces.sparkSession
    coll = spark.read.text(os.path.join(out_dir, "collection")).select(F.col("value").alias("collection"))
    count = spark.read.schema("feature_count bigint").json(os.path.join(out_dir, "count"))
    return count.crossJoin(coll)
