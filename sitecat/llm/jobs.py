"""One function of (spark, root) per named query over the corpus tables under ``root``.

Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.llm import attention_quality, decision_list, hadamard_clusters, jaccard, lattice, line_dedup, packing, pieces, url_filter, wavelet
from sitecat.llm.documents import fold, load, tokenizer_path
from sitecat.llm.personal_data import with_personal_data
from sitecat.session import scratch_path

BYTE_LEVEL = "byte_bpe_50k.json"
SCORED_PIECES = "piece_bpe_32k.model"
BASE_KINDS = ("email", "ip", "card", "phone")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Store the corpus as wavelet shards, read it back, and report each document's place, size and checksum."""
    path = scratch_path(spark, "tokens")
    wavelet.write_tokens(load(spark, root), path, tokenizer_path(BYTE_LEVEL), end_id=2)
    return wavelet.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the scored-piece vocabulary, and report digests of both."""
    model = tokenizer_path(SCORED_PIECES)
    encoded = pieces.encode_pieces(load(spark, root).select("doc_id", "text"), model)
    decoded = encoded.select("doc_id", "ids", pieces.decode_pieces(F.col("ids"), model).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the corpus into training sequences and report the place and checksum of every piece."""
    packed = packing.pack_documents(load(spark, root), tokenizer_path(BYTE_LEVEL), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = load(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "url_score")


def learned_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Count words, symbols and repeats of every document and judge it by the base limits and the learned rules."""
    documents = load(spark, root)
    rules = decision_list.learn_from_labels(documents, load(spark, root, "labels"))
    judged = decision_list.judge_documents(documents.select("doc_id", "text"), rules)
    counts = [F.col("counts")[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, "base_failed", "kept", "rule")


def passage_attention_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of every document; a fifth of the labelled documents is held out to measure the model."""
    documents = load(spark, root).select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = attention_quality.fit_quality(documents, load(spark, root, "labels").filter(~held_out))
    scored = attention_quality.score_quality(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= attention_quality.KEEP_FROM).cast("int").alias("predicted"))


def subword_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the documents is held out from training."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scored = lattice.score_documents(load(spark, root), tokenizer_path(SCORED_PIECES), ~held_out)
    return scored.withColumn("held_out", held_out)


def linked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard.link_documents(load(spark, root)).select("doc_id", "n_shingles", "component_id")


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return line_dedup.remove_repeated_lines(load(spark, root).select("doc_id", "text"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector, how far it lies from the centroid, and how compact the clusters are."""
    assigned, centroids = hadamard_clusters.cluster_vectors(load(spark, root, "embeddings"))
    found = hadamard_clusters.with_spread(assigned, centroids)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count and place the personal data of every document: by format alone, and with what nearby words reveal."""
    found = with_personal_data(load(spark, root).select("doc_id", "text"))
    certain = F.filter("personal_data", lambda s: s["by_format"] & s["kind"].isin(*BASE_KINDS))
    rows = found.select("doc_id", "personal_data", certain.alias("certain"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return rows.select("doc_id", *map(number, BASE_KINDS), F.sha2(listed("certain"), 256).alias("base_sha256"), listed("personal_data").alias("spans"))
