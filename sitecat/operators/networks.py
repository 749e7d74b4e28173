"""Networks of sites that dated relations tie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.operators.components import connected_components
from sitecat.sources.catalog import Catalog


def asset_networks(cat: Catalog) -> DataFrame:
    """Every approved site with a partner: id, network_id, network_size and partners.

    Partners are two different approved sites that some approved link joins, in either
    order; a network holds all sites that partners connect, at any depth, and is named
    by its smallest id.  Repeated and reversed links count once.
    """
    known = cat.assets.select("id")
    pairs = cat.links.filter(F.col("asset_id").isNotNull() & F.col("ref_asset_id").isNotNull()).select("asset_id", "ref_asset_id")
    pairs = pairs.select(F.least(*pairs.columns).alias("a"), F.greatest(*pairs.columns).alias("b")).filter("a != b").distinct()
    pairs = pairs.join(known.withColumnRenamed("id", "a"), "a", "left_semi").join(known.withColumnRenamed("id", "b"), "b", "left_semi")
    partners = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("partners"))
    members = connected_components(pairs).select(F.col("node").alias("id"), F.col("component").alias("network_id"))
    sizes = members.groupBy("network_id").agg(F.count(F.lit(1)).alias("network_size"))
    return members.join(sizes, "network_id").join(partners, "id").select("id", "network_id", "network_size", "partners")
