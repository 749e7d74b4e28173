"""Repairs stored footprints: repeated vertices, open rings, and coordinates in the wrong order."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.functions import geometry as geo
from sitecat.operators.spatial import in_provinces
from sitecat.session import stored
from sitecat.sources.catalog import Catalog

REPAIRED = {"assets": ["id"], "asset_drafts": ["id", "owner_id"]}


def _broken_ring(ring: Column) -> Column:
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vertex = lambda v: F.coalesce((F.size(v) == 2) & F.forall(v, number), F.lit(False))
    return ring.isNull() | ~F.forall(ring, vertex) | (F.size(F.array_distinct(ring)) < 3)


def is_broken(geom: Column) -> Column:
    """Whether a footprint has a part without an outline: no polygon, an empty ring, a bad vertex, or too few vertices."""
    polygon = lambda p: p.isNull() | (F.size(p) == 0) | F.exists(p, _broken_ring)
    return (F.size(geom) == 0) | F.exists(geom, polygon)


def _each_ring(geom: Column, change: callable) -> Column:
    return F.transform(geom, lambda polygon: F.transform(polygon, change))


def without_repeats(geom: Column) -> Column:
    """Drop every vertex that equals the one before it in its ring."""
    fresh = lambda ring: F.filter(F.arrays_zip(ring.alias("v"), F.concat(F.array(F.lit(None)), ring).alias("before")), lambda pair: pair["v"].isNotNull() & ~pair["v"].eqNullSafe(pair["before"]))
    return _each_ring(geom, lambda ring: F.transform(fresh(ring), lambda pair: pair["v"]))


def closed(geom: Column) -> Column:
    """Append the first vertex to every ring that ends at another one."""
    return _each_ring(geom, lambda ring: F.when(ring[0] == F.element_at(ring, -1), ring).otherwise(F.array_append(ring, ring[0])))


def _repair(table: DataFrame, keys: list[str], provinces: DataFrame) -> DataFrame:
    """The table's columns with the repaired ``geom`` and a flag for each repair."""
    rows = table.withColumn("broken", F.coalesce(is_broken(F.col("geom")), F.lit(False)))
    for name, change in (("repeated", without_repeats), ("open", closed)):
        rows = rows.withColumn("_next", F.when(F.col("broken"), F.col("geom")).otherwise(change(F.col("geom"))))
        rows = rows.withColumn(name, ~F.col("_next").eqNullSafe(F.col("geom"))).withColumn("geom", F.col("_next")).drop("_next")
    rows = stored(rows, "footprints")

    sites = stored(rows.filter("not broken and geom is not null").select(*keys, geo.centroid("geom").alias("c")), "centroids")
    ways = F.explode(F.array(*(F.struct(F.lit(turned).alias("turned"), F.col("c")[turned].alias("x"), F.col("c")[1 - turned].alias("y")) for turned in (0, 1))))
    hits = in_provinces(sites.select(*keys, ways.alias("way")).select(*keys, "way.*"), provinces)
    swapped = hits.groupBy(*keys).agg((F.min("turned") == 1).alias("swapped")).filter("swapped")
    rows = rows.join(stored(swapped, "swapped"), keys, "left").withColumn("swapped", F.coalesce("swapped", F.lit(False)))
    turned = _each_ring(F.col("geom"), lambda ring: F.transform(ring, F.reverse))
    return rows.withColumn("geom", F.when(F.col("swapped"), turned).otherwise(F.col("geom"))).select(*table.columns, "broken", "repeated", "open", "swapped")


def repair_footprints(cat: Catalog, out_root: str) -> DataFrame:
    """Write assets and asset drafts with repaired footprints under the new folder ``out_root``; list what changed.

    Repeated vertices go, open rings are closed, and x and y are exchanged where the
    centroid lies in no province as stored, but in one the other way round.  Broken
    footprints stay as they are.  Columns: table_name, id, owner_id, broken, repeated,
    open, swapped and geom, for every broken or changed footprint.
    """
    reports = []
    for name, keys in REPAIRED.items():
        table = cat.tables()[name]
        repaired = _repair(table, keys, cat.provinces)
        repaired.select(*table.columns).write.mode("errorifexists").parquet(os.path.join(out_root, name))
        owner = F.col("owner_id") if "owner_id" in keys else F.lit(None).cast("bigint")
        changed = repaired.filter("broken or repeated or open or swapped")
        reports.append(changed.select(F.lit(name).alias("table_name"), "id", owner.alias("owner_id"), "broken", "repeated", "open", "swapped", "geom"))
    return reports[0].unionByName(reports[1])
