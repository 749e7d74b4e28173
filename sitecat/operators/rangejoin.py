"""Range join of points to [lo, hi] intervals without a nested loop.

Spark plans a join whose only condition is ``lo <= x <= hi`` as a
broadcast nested loop or a cartesian product.  Here both sides are keyed on
buckets of the value, and an equi-join on the bucket (plus the residual
``between``) finds every pair.  There are several bucket widths, each 1,024
times the one before: an interval takes the first width at which it covers few
buckets, however long it is, and a point has one bucket of each width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 10
WIDTHS = 6  # 2 ** 10 to 2 ** 60: at most 1,025 buckets for any interval of 64-bit integers


def _bucket(value: Column, width: int) -> Column:
    return F.shiftright(value.cast("bigint"), BITS * width)


def range_join(points: DataFrame, point_col: str, ranges: DataFrame, lo_col: str, hi_col: str) -> DataFrame:
    """All (point, range) pairs with ``lo <= point <= hi``; empty ranges give none."""
    lo, hi, x = F.col(lo_col), F.col(hi_col), F.col(point_col)
    covered = None
    for width in range(1, WIDTHS + 1):
        first, last = _bucket(lo, width), _bucket(hi, width)
        found = F.struct(F.lit(width).alias("width"), F.sequence(first, last).alias("buckets"))
        fits = last - first <= 1 << BITS
        covered = F.when(fits, found) if covered is None else covered.when(fits, found)
    r = ranges.filter(lo <= hi).withColumn("_covered", covered)
    r = r.select("*", F.col("_covered.width").alias("_width"), F.explode("_covered.buckets").alias("_bucket")).drop("_covered")
    keys = F.array(*[F.struct(F.lit(width).alias("width"), _bucket(x, width).alias("bucket")) for width in range(1, WIDTHS + 1)])
    p = points.withColumn("_key", F.explode(keys)).select("*", F.col("_key.width").alias("_width"), F.col("_key.bucket").alias("_bucket")).drop("_key")
    return p.join(r, ["_width", "_bucket"]).filter(x.between(lo, hi)).drop("_width", "_bucket")
