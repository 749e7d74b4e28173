"""The catalogue as a zoomable map layer: counts and markers per web-map tile."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.functions import geometry as geo
from sitecat.sources.catalog import Catalog

DEEPEST = 16
NORTHERNMOST = 85.0511287798  # latitude at which the square web map ends


def _tile(share: Column, zoom: int) -> Column:
    """The tile that holds a place at ``share`` of the map's width or height."""
    tiles = 2**zoom
    return F.greatest(F.lit(0), F.least(F.lit(tiles - 1), F.floor(share * tiles))).cast("bigint")


def asset_tiles(cat: Catalog, out_root: str, deepest: int = DEEPEST) -> DataFrame:
    """Write the map layer to the new folder ``out_root``, one subfolder per zoom, and return it as stored.

    Each approved site counts for the tile of its centroid; sites without one are left
    out.  Columns: zoom, tile_x, tile_y, assets (sites in the tile), marker_x and marker_y
    (the mean of their longitudes and latitudes).  Each zoom is summed from the stored
    one below, so sites are read and located once.
    """
    spark = cat.assets.sparkSession
    places = cat.assets.select(geo.centroid("geom").alias("c")).filter("c is not null").select(F.col("c")[0].alias("x"), F.col("c")[1].alias("y"))
    latitude = F.radians(F.greatest(F.lit(-NORTHERNMOST), F.least(F.lit(NORTHERNMOST), F.col("y"))))
    down = (1 - F.ln(F.tan(math.pi / 4 + latitude / 2)) / math.pi) / 2
    tile = {"tile_x": _tile((F.col("x") + 180) / 360, deepest), "tile_y": _tile(down, deepest)}
    below = places.withColumns(tile).select("tile_x", "tile_y", F.lit(1).cast("bigint").alias("assets"), F.col("x").alias("marker_x"), F.col("y").alias("marker_y"))
    for zoom in range(deepest, -1, -1):
        mean = lambda marker: (F.sum(F.col(marker) * F.col("assets")) / F.sum("assets")).alias(marker)
        level = below.groupBy("tile_x", "tile_y").agg(F.sum("assets").alias("assets"), mean("marker_x"), mean("marker_y"))
        path = os.path.join(out_root, f"zoom={zoom}")
        level.write.mode("errorifexists").parquet(path)
        below = spark.read.schema(level.schema).parquet(path)
        below = below.withColumns({axis: F.shiftright(axis, 1) for axis in tile})
    columns = ["zoom int", *(f"{f.name} {f.dataType.simpleString()}" for f in level.schema)]
    return spark.read.schema(", ".join(columns)).parquet(out_root).select("zoom", *level.columns)
