"""One change batch of every kind, applied in a fixed order.

Within a kind, requests are judged against the catalogue as it stands before
that kind (see :mod:`sitecat.operators.workflow`).  Kinds run in the order a
record moves through review: creates, edits, submits, returns, approvals,
deletions, then user administration, each against the catalogue the
previous kind produced.  Each step stores the rows it adds and the keys it removes,
and the next one reads the catalogue merged with them: plans stay small, a
lost executor recomputes one step, and rows that stay are never written.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.operators import activity, users, workflow
from sitecat.session import scratch_path
from sitecat.sources.catalog import Catalog
from sitecat.sources.changes import StoredChanges, with_stored_changes

STEPS = [
    ("assets/create", workflow.create_assets),
    ("assets/edit", workflow.edit_approved_assets),
    ("assets/edit", workflow.edit_asset_drafts),
    ("links/create", workflow.create_links),
    ("links/edit", workflow.edit_approved_links),
    ("links/edit", workflow.edit_link_drafts),
    ("assets/submit", workflow.submit_asset_drafts),
    ("links/submit", workflow.submit_link_drafts),
    ("assets/return", workflow.return_asset_drafts),
    ("links/return", workflow.return_link_drafts),
    ("assets/approve", workflow.approve_assets),
    ("links/approve", workflow.approve_links),
    ("links/delete_draft", workflow.delete_link_drafts),
    ("links/delete", workflow.delete_approved_links),
    ("assets/delete_draft", workflow.delete_asset_drafts),
    ("assets/delete", workflow.delete_approved_assets),
    ("users/upsert", users.upsert_users),
]


@dataclass(frozen=True)
class BatchResult:
    """What a batch changed in the catalogue ``before``, its outcomes and its rows for the activity log."""

    before: Catalog
    changes: StoredChanges
    outcomes: DataFrame
    log: DataFrame

    @property
    def catalog(self) -> Catalog:
        return with_stored_changes(self.before, [self.changes])


def apply_change_batch(cat: Catalog, requests: DataFrame, out_root: str | None = None, batch: int = 0) -> BatchResult:
    """Apply every change request of the log, step by step.

    The changes are stored under the new folder ``out_root``, by default one in the
    scratch folder; later batches of one catalogue need higher ``batch`` numbers.
    Outcomes have request_id, endpoint, accepted and reason.
    """
    spark = cat.assets.sparkSession
    root = out_root or scratch_path(spark, "batch")
    requests.dropDuplicates(["request_id"]).write.mode("errorifexists").parquet(os.path.join(root, "requests"))
    reqs = spark.read.schema(requests.schema).parquet(os.path.join(root, "requests"))
    parsed = workflow.parse_once(reqs)
    stored, outcomes = StoredChanges(root), []
    for step, (endpoint, operate) in enumerate(STEPS):
        result = operate(with_stored_changes(cat, [stored]), reqs if endpoint == users.ENDPOINT else parsed)
        stored = stored.add(result.changes, batch * len(STEPS) + step)
        outcomes.append(result.outcomes.withColumn("endpoint", F.lit(endpoint)))
    all_outcomes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), outcomes)
    log = activity.event_rows(all_outcomes.filter(F.col("endpoint").isin(activity.LOGGED)).drop("endpoint"), parsed, cat.users)
    return BatchResult(cat, stored.seal(spark), all_outcomes.select("request_id", "endpoint", "accepted", "reason"), log)
