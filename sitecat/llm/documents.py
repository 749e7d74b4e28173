"""Shared handling of the ``documents`` table: reading, order and identity of rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.llm.shipping import ship


def load(spark: SparkSession, root: str, table: str = "documents") -> DataFrame:
    """A table of the corpus; ``root`` may be in any store that Spark reads."""
    ship(spark)
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The vocabulary file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_of(text_col: str = "text") -> Column:
    """The whole text; null counts as empty."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def in_id_order(documents: DataFrame) -> DataFrame:
    """(doc_id, text), range-partitioned and sorted by ascending doc_id.

    Rows that share a doc_id follow each other in the order of a hash of their
    texts, which also spreads a much repeated doc_id over partitions.
    """
    rows = documents.select("doc_id", text_of().alias("text")).withColumn("_tie", F.xxhash64("text"))
    return rows.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").drop("_tie")


def fold(key: Column, folds: int) -> Column:
    """crc32 of the key as text, modulo ``folds``: a stable split; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(doc_id, text, label as 0 or 1) of at most ``most`` labelled documents.

    The sample is the same in every run: the documents with the lowest hash of
    their doc_id.  Null labels don't count; where labels of one document
    disagree, the majority holds, and 1 in a tie.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    judged = known.groupBy("doc_id").agg((F.avg(label) >= 0.5).cast("int").alias("_label"))
    chosen = judged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = documents.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id")
    return rows.select("doc_id", "text", F.col("_label").alias(label))
