"""The catalogue's activity log: a stored table with one titled row per logged request.

Creates, edits, approvals and deletions of sites ("bene") and links ("funzione")
are logged, accepted or refused.  The log only grows: appending a batch again adds
nothing, so a batch that failed halfway can simply be repeated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitecat.operators import workflow
from sitecat.operators.ranking import ordered_positions
from sitecat.sources.catalog import Catalog
from sitecat.sources.requests import parse_change_requests

# First words of a title, by the last part of the endpoint.
ACTIONS = {"create": "Crea", "edit": "Modifica", "approve": "Valida", "delete": "Cancella", "delete_draft": "Cancella"}
SUBJECTS = {"assets": "bene", "links": "funzione"}
LOGGED = [f"{subject}/{action}" for subject in SUBJECTS for action in ACTIONS]
MASCULINE = ["assets/create", "assets/approve", "assets/delete"]  # refused ones are "fallito", all others "fallita"

JUDGES = [
    workflow.create_assets, workflow.edit_approved_assets, workflow.edit_asset_drafts, workflow.approve_assets,
    workflow.delete_asset_drafts, workflow.delete_approved_assets,
    workflow.create_links, workflow.edit_approved_links, workflow.edit_link_drafts, workflow.approve_links,
    workflow.delete_link_drafts, workflow.delete_approved_links,
]

_STORED = "request_id bigint, ts timestamp, title string, text string, month date"


def judge_logged_requests(cat: Catalog, requests: DataFrame) -> DataFrame:
    """(request_id, accepted, reason, new_id) of every logged request, each judged against ``cat`` alone."""
    parsed = workflow.parse_once(requests.filter(F.col("endpoint").isin(LOGGED)))
    outcomes = (judge(cat, parsed).outcomes for judge in JUDGES)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), outcomes).select("request_id", "accepted", "reason", "new_id")


def event_rows(outcomes: DataFrame, requests: DataFrame, users: DataFrame) -> DataFrame:
    """(request_id, ts, title, text) for every outcome of a logged request.

    ``outcomes`` has request_id, accepted, reason and new_id, the id that a new link
    got.  The text names the actor and the site or link, and why a request was refused.
    """
    asked = parse_change_requests(requests.filter(F.col("endpoint").isin(LOGGED))).select("request_id", "received_at", "actor_id", "endpoint", "id")
    names = users.select(F.col("uid").alias("actor_id"), "username")
    rows = outcomes.join(asked, "request_id").join(names, "actor_id", "left")
    subject, action = (F.split_part("endpoint", F.lit("/"), F.lit(part)) for part in (1, 2))
    word = lambda words, key: F.create_map(*(F.lit(x) for pair in words.items() for x in pair))[key]
    refused = ~F.col("accepted")
    title = F.concat_ws(
        " ",
        word(ACTIONS, action),
        word(SUBJECTS, subject),
        F.when(action == "delete_draft", "temp"),
        F.when(refused, F.when(F.col("endpoint").isin(MASCULINE), "fallito").otherwise("fallita")),
    )
    actor = F.coalesce("username", F.concat(F.lit("user "), F.col("actor_id")), F.lit("nobody"))
    target = F.concat_ws(" ", word(SUBJECTS, subject), F.coalesce("new_id", "id"))
    text = F.concat(actor, F.lit(": "), target, F.when(refused, F.concat(F.lit(", "), F.col("reason"))).otherwise(""))
    return rows.select("request_id", F.col("received_at").alias("ts"), title.alias("title"), text.alias("text"))


def append_events(events: DataFrame, log_root: str) -> None:
    """Add the events that the log under ``log_root`` doesn't hold yet; the first call makes the log.

    The log is stored by month, and only the months of the new events are read.
    """
    spark = events.sparkSession
    spark.createDataFrame([], _STORED).write.mode("ignore").parquet(log_root)
    new = events.dropDuplicates(["request_id"]).withColumn("month", F.trunc("ts", "month"))
    span = new.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if span["first"] is None:
        return
    known = spark.read.schema(_STORED).parquet(log_root).filter(F.col("month").between(span["first"], span["last"]))
    fresh = new.join(known.select("month", "request_id"), ["month", "request_id"], "left_anti")
    fresh.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(log_root)


def read_events(spark: SparkSession, log_root: str) -> DataFrame:
    """The whole stored log with each event's position, from 1 for the newest."""
    stored = spark.read.schema(_STORED).parquet(log_root).drop("month")
    order = [F.col("ts").desc(), F.col("request_id").desc()]
    return ordered_positions(stored, order, as_type="bigint").select("position", "request_id", "ts", "title", "text")


def newest_events(spark: SparkSession, log_root: str, limit: int = 100) -> DataFrame:
    """The ``limit`` newest events of the stored log, newest first."""
    stored = spark.read.schema(_STORED).parquet(log_root).drop("month")
    return stored.orderBy(F.col("ts").desc(), F.col("request_id").desc()).limit(limit)
