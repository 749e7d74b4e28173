"""Positions in a sorted order, computed without funnelling rows into one task.

An unpartitioned window (``row_number() over (order by ...)``) moves every row
into a single partition, and a window partitioned by a key moves a hot key's
rows into a single task.  Here the rows are range-partitioned on the sort
order instead, so any group, however large, is spread over many partitions:

1. range-partition and sort on (group keys, order keys);
2. tag each row with its partition and its place within the partition, and
   checkpoint, which freezes that layout;
3. turn per-partition row counts (one row per partition) into offsets;
4. the global position is offset + place; a group's positions count from the
   global position of its first row (one row per group, joined back).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.session import checkpoint_root

_PLACE_BITS = 33  # monotonically_increasing_id(): partition id << 33 | row number


def ordered_positions(
    df: DataFrame,
    order: list[Column],
    group_cols: list[str] | None = None,
    name: str = "position",
    as_type: str = "int",
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in ``order``, within ``group_cols``.

    Ranks that may pass two billion need ``as_type`` bigint.

    ``order`` must make the order total (end with a unique key); the sort
    columns are Column sort expressions such as ``F.col("id").asc()``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    groups = [F.col(g).asc_nulls_first() for g in (group_cols or [])]
    keys = groups + list(order)
    laid = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_pid",
        (F.sum("_rows").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    place = F.col("_place") - F.shiftleft(F.col("_pid").cast("bigint"), _PLACE_BITS)
    ranked = laid.join(F.broadcast(offsets), "_pid").withColumn("_global", F.col("_offset") + place + 1)
    if group_cols:
        starts = ranked.groupBy(*group_cols).agg(F.min("_global").alias("_start"))
        ranked = ranked.join(starts, [ranked[g].eqNullSafe(starts[g]) for g in group_cols]).drop(
            *[starts[g] for g in group_cols]
        )
        pos = F.col("_global") - F.col("_start") + 1
    else:
        pos = F.col("_global")
    return ranked.withColumn(name, pos.cast(as_type)).drop("_pid", "_place", "_offset", "_global", "_start", "_rows")


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: Column | int, salt_key: str, salts: int = 32, name: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group, for k far smaller than the groups.

    Each group is first cut to its k best rows within each of ``salts``
    hash slices of the group, then ranked over those survivors only.  A group
    holding a large share of the table is thus sorted by many tasks, and
    the final ranking sees at most ``salts * k`` rows per group.
    ``order`` must make the order total (end with a unique key).
    """
    limit = F.lit(k) if isinstance(k, int) else k
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts)))
    local = salted.withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
    local = local.filter(F.col("_local") <= limit)
    ranked = local.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(name) <= limit).drop("_salt", "_local")
