"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes (spark, documents, root) and
returns a DataFrame, which is written as Parquet and read again as the next
stage's documents.  All stages but the last return the columns of ``documents``, with
their values, whatever names they have: the operators see doc_id and text alone.
``root`` is the folder of the corpus tables; its ``labels`` train the filters.

Null texts count as empty.  Each stage says what it does with them and with
repeated rows; without documents, all return none.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.llm import attention_quality, decision_list, jaccard, line_dedup, packing
from sitecat.llm.documents import load, text_of, tokenizer_path
from sitecat.llm.jobs import BYTE_LEVEL
from sitecat.session import scratch_path, stored

END_ID = 50256
COPY_WORDS, COPY_ALIKE = 5, Fraction(4, 5)  # near copies share this much of their runs of so many words


def _carried(documents: DataFrame) -> DataFrame:
    """doc_id, text and ``_row``, which holds all columns out of the operators' reach."""
    return documents.select("doc_id", "text", F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("_row"))


def quality_rules(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass the base limits and the learned rules; texts of under ten words, empty ones included, go."""
    rules = decision_list.learn_from_labels(documents, load(spark, root, "labels"))
    return decision_list.judge_documents(_carried(documents), rules).filter("kept").select("_row.*")


def quality_classifier(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the passage classifier finds good enough; equal texts stay or go together."""
    model = attention_quality.fit_quality(load(spark, root), load(spark, root, "labels"))
    scored = attention_quality.score_quality(_carried(documents), model)
    return scored.filter(F.col("score") >= attention_quality.KEEP_FROM).select("_row.*")


def repeated_lines(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Take repeated lines out; a document that had text and has none left goes, those without text stay."""
    cleaned = line_dedup.remove_repeated_lines(_carried(documents))
    has_text = (F.col("n_removed") == 0) | (F.trim(F.col("text")) != "")
    shortened = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("_row.n_chars"))
    changed = {"text": F.col("text"), "n_chars": shortened.cast(documents.schema["n_chars"].dataType)}
    return cleaned.filter(has_text).select(*(changed.get(name, F.col("_row")[name]).alias(name) for name in documents.columns))


def near_copies(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id, and all without words."""
    linked = jaccard.link_documents(documents, COPY_WORDS, COPY_ALIKE)
    counted = linked.groupBy(F.struct("doc_id", "text_hash").alias("own"), "group").agg(F.count("*").alias("n"))
    first = counted.filter("group is not null").groupBy("group").agg(F.min("own").alias("first"))
    is_later = F.coalesce(F.col("own") != F.col("first"), F.lit(False))
    marked = counted.join(first, "group", "left").select(F.col("own.doc_id").alias("_doc_id"), F.col("own.text_hash").alias("_text_hash"), is_later.alias("_later"), "n")
    # Stored, so that texts stay where they are if few rows are marked; only repeated rows have to meet.
    marked = stored(marked.filter("_later or n > 1").drop("n"), "marked")
    hashed = _carried(documents).withColumn("_hash", F.xxhash64(text_of()))
    joined = hashed.join(marked, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_hash") == F.col("_text_hash")), "left")
    blank = F.trim(text_of()) == ""
    once = joined.filter(F.col("_later").isNull() | (~F.col("_later") & blank)).select("_row")
    repeated = joined.filter(~F.col("_later") & ~blank).select("_row", "doc_id", "_hash").dropDuplicates(["doc_id", "_hash"]).select("_row")
    return once.unionByName(repeated).select("_row.*")


def packed(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(documents, tokenizer_path(BYTE_LEVEL), END_ID)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", repeated_lines),
    ("near copies", near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; results between stages go to the shared scratch folder."""
    documents = load(spark, root)
    path = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, root).write.parquet(f"{path}/{number}")
        documents = spark.read.parquet(f"{path}/{number}")
    return documents
