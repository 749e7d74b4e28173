"""The request log applied as a stream of change batches.

Each micro-batch of new, distinct requests is applied to the current catalogue with
:func:`sitecat.operators.batch.apply_change_batch`, which stores only what changed.
A small commit marker, written last, names the batch's folder.  A batch replayed
after a restart finds its marker and is skipped, so no request is applied twice; an
attempt that died before its marker is simply superseded by a new attempt folder.
Every so many batches the changes are merged into a new copy of the tables, from
which later batches start.  Nothing is deleted.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitecat.operators.batch import apply_change_batch
from sitecat.sources.catalog import Catalog, load_catalog
from sitecat.sources.changes import StoredChanges, compact, open_compacted, with_stored_changes
from sitecat.streaming.ingest import REQUEST_FILES, request_stream

MARKERS = "_committed"
COMPACT_EVERY = 20
_MARKER = "batch_id bigint, path string, compacted boolean"
_OUTCOMES = "batch_id bigint, request_id bigint, endpoint string, accepted boolean, reason string"


def committed_batches(spark: SparkSession, versions_dir: str) -> DataFrame:
    """(batch_id, path, compacted) of every committed batch; a folder without a row was left by a crash."""
    try:
        found = spark.read.schema(_MARKER).option("recursiveFileLookup", "true").json(os.path.join(versions_dir, MARKERS))
        found.isEmpty()
        return found
    except AnalysisException:  # the folder doesn't exist before the first commit
        return spark.createDataFrame([], _MARKER)


def current_catalog(spark: SparkSession, base: Catalog, versions_dir: str) -> Catalog:
    """``base`` with all committed batches: the latest merged copy and the changes since."""
    batches = committed_batches(spark, versions_dir)
    last = batches.filter("compacted").agg(F.max("batch_id")).first()[0]
    # At most COMPACT_EVERY rows: what was committed since the latest copy, and that copy.
    recent = batches.filter(F.col("batch_id") >= (last if last is not None else -1)).orderBy("batch_id").collect()
    if last is not None:
        base = open_compacted(base, os.path.join(recent[0]["path"], "catalog"))
    return with_stored_changes(base, [StoredChanges.open(spark, os.path.join(r["path"], "changes")) for r in recent if r["batch_id"] != last])


def start_change_stream(
    spark: SparkSession,
    source_dir: str,
    catalog_root: str,
    versions_dir: str,
    checkpoint_dir: str,
    file_glob: str = REQUEST_FILES,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Apply every new request file as a change batch to the catalogue stored under ``catalog_root``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not committed_batches(spark, versions_dir).filter(F.col("batch_id") == batch_id).isEmpty():
            return
        attempt = os.path.join(versions_dir, f"v{batch_id:012d}-{uuid.uuid4().hex}")
        current = current_catalog(spark, load_catalog(spark, catalog_root), versions_dir)
        result = apply_change_batch(current, batch, os.path.join(attempt, "changes"), batch_id)
        result.outcomes.withColumn("batch_id", F.lit(batch_id)).write.mode("errorifexists").parquet(os.path.join(attempt, "outcomes"))
        result.log.write.mode("errorifexists").parquet(os.path.join(attempt, "log"))
        compacted = (batch_id + 1) % compact_every == 0
        if compacted:
            compact(current, [result.changes], os.path.join(attempt, "catalog"))
        marker = os.path.join(versions_dir, MARKERS, os.path.basename(attempt))
        spark.createDataFrame([(batch_id, attempt, compacted)], _MARKER).coalesce(1).write.mode("errorifexists").json(marker)

    requests = request_stream(spark, source_dir, file_glob).dropDuplicates(["request_id"])
    return (
        requests.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def stream_outcomes(spark: SparkSession, versions_dir: str) -> DataFrame:
    """Outcomes of every committed batch, with its batch_id."""
    paths = [os.path.join(r["path"], "outcomes") for r in committed_batches(spark, versions_dir).select("path").collect()]
    return spark.read.schema(_OUTCOMES).parquet(*paths) if paths else spark.createDataFrame([], _OUTCOMES)
