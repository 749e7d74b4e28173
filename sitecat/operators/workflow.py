"""Batch change operators: create, edit, submit, return, approve and delete.

Each operator applies every logged request of one kind in a single job.  All
requests are judged against the input catalogue; a rejected request changes
nothing.  A request's ``reason`` is the first failing check, in the order of
:data:`REASONS`; if accepted requests would write the same key, the lowest
``request_id`` wins and the others get ``conflict``.  Every operator returns
the rows it adds to each table and the keys it removes, and one outcome per
request; the new catalogue is the old one merged with these changes.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.functions import geometry as geo
from sitecat.operators import integrity
from sitecat.operators.ranking import ordered_positions
from sitecat.session import checkpoint_root, stored
from sitecat.sources import requests as rq
from sitecat.sources.catalog import Catalog
from sitecat.sources.changes import StoredChanges, TableChange, merge_catalog, replaced
from sitecat.sources.schemas import ASSET_TEXT_COLUMNS, LINK_TEXT_COLUMNS

REASONS = ["unknown_actor", "forbidden", "invalid", "not_found", "exists", "locked", "referenced", "conflict"]
REVIEWER = "revisore"
READY, IN_REVIEW, NEEDS_CORRECTION = 2, 0, 1


@dataclass(frozen=True)
class ChangeResult:
    """What one operator changes in the catalogue ``before``, and the outcome of every request."""

    before: Catalog
    changes: dict[str, TableChange]
    outcomes: DataFrame
    details: DataFrame | None = None

    @property
    def catalog(self) -> Catalog:
        """The catalogue after the changes; tables without changes are the same objects as before."""
        return merge_catalog(self.before, self.changes)


def checkpoint_changes(before: Catalog, after: Catalog) -> Catalog:
    """Checkpoint the tables a change operator replaced.

    It cuts each changed table's lineage at a file in the shared checkpoint folder
    and so writes these tables whole; ``save_changes`` writes only what changed.
    """
    checkpoint_root(after.assets.sparkSession)
    old = before.tables()
    changed = {n: df.checkpoint() for n, df in after.tables().items() if df is not old[n]}
    return after.with_tables(**changed)


def save_changes(result: ChangeResult, out_root: str) -> DataFrame:
    """Write what an operator changed under the new folder ``out_root``; return the outcomes as stored.

    ``out_root`` gets ``outcomes``, ``details`` where the operator reports any, and the
    added rows and removed keys of each changed table (see ``sources.changes``).  Rows
    that stay as they are aren't written.
    """
    spark = result.before.assets.sparkSession
    for name, df in (("outcomes", result.outcomes), ("details", result.details)):
        if df is not None:
            df.write.mode("errorifexists").parquet(os.path.join(out_root, name))
    StoredChanges(out_root).add(result.changes).seal(spark)
    return spark.read.schema(result.outcomes.schema).parquet(os.path.join(out_root, "outcomes"))


# ---------------------------------------------------------------- shared steps


def parse_once(requests: DataFrame) -> DataFrame:
    """The asset and link changes among ``requests``, parsed and stored for several operators to read."""
    return settle(rq.parse_change_requests(requests))


def change_requests(requests: DataFrame, cat: Catalog, endpoint: str) -> DataFrame:
    """Distinct parsed requests of one endpoint, with the actor attached."""
    parsed = rq.parse_change_requests(requests.filter(F.col("endpoint") == endpoint))
    out = integrity.attach_actor(parsed, cat.users)
    return out.withColumn("now", F.col("received_at")).withColumn("is_reviewer", F.coalesce(F.col("actor_role") == REVIEWER, F.lit(False)))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, cond in checks:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(reason)) if out is None else out.when(c, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")


def _bad_body() -> Column:
    return ~F.coalesce(F.col("body_ok"), F.lit(False)) | F.coalesce(F.col("bad_number"), F.lit(False))


def judge(df: DataFrame, checks: list[tuple[str, Column]], key: list[Column] | None) -> DataFrame:
    """Add ``reason`` (first failing check, then key conflicts) and ``accepted``.

    Conflicts are resolved with one aggregation per written key (the smallest
    request_id among otherwise valid requests), so a hot key is combined
    map-side instead of being sorted in one task.
    """
    checks = [("unknown_actor", ~F.col("actor_known"))] + checks
    out = df.withColumn("reason", _first_reason(checks))
    if key is not None:
        out = out.withColumn("_key", F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)]))
        winners = out.filter(F.col("reason").isNull()).groupBy("_key").agg(F.min("request_id").alias("_win"))
        out = out.join(winners, "_key", "left")
        lost = F.col("reason").isNull() & (F.col("request_id") != F.col("_win"))
        out = out.withColumn("reason", F.when(lost, F.lit("conflict")).otherwise(F.col("reason"))).drop("_key", "_win")
    return out.withColumn("accepted", F.col("reason").isNull())


def settle(judged: DataFrame) -> DataFrame:
    """Store judged requests once: the outcomes and every change derive from them, and should not re-run the checks."""
    return stored(judged, "judged")


def outcomes_of(judged: DataFrame, *extra: str) -> DataFrame:
    return judged.select("request_id", "accepted", "reason", *extra)


def _exists(df: DataFrame, target: DataFrame, left: list[str], right: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: a row of ``target`` matches on left == right."""
    t = target.select(*[F.col(r).alias(f"_{flag}_{i}") for i, r in enumerate(right)]).distinct().withColumn(flag, F.lit(True))
    cond = reduce(lambda a, b: a & b, [df[l_] == t[f"_{flag}_{i}"] for i, l_ in enumerate(left)])
    out = df.join(t, cond, "left")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False))).drop(*[f"_{flag}_{i}" for i in range(len(right))])


def _footprint(df: DataFrame) -> DataFrame:
    g, _w, bad = geo.build_footprint(F.col("vertices"))
    return df.withColumn("new_geom", g).withColumn("bad_footprint", bad)


def _asset_row(df: DataFrame) -> DataFrame:
    return df.select("id", *ASSET_TEXT_COLUMNS, F.col("new_geom").alias("geom"))


def _audit_rows(df: DataFrame, user: str, key: str, target: str) -> DataFrame:
    return df.select(F.col(user).alias("user_id"), F.col(key).alias(target), F.col("now").alias("ts"))


# ---------------------------------------------------------------- assets


def create_assets(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Reviewers add approved assets; cataloguers add drafts, inside their range."""
    r = _footprint(change_requests(requests, cat, "assets/create"))
    r = _exists(r, cat.assets, ["id"], ["id"], "_approved")
    r = _exists(r, cat.asset_drafts, ["id", "actor_id"], ["id", "owner_id"], "_drafted")
    checks = [
        ("forbidden", ~F.col("id_allowed")),
        ("invalid", _bad_body() | F.col("bad_footprint")),
        ("exists", F.when(F.col("is_reviewer"), F.col("_approved")).otherwise(F.col("_drafted"))),
    ]
    key = [F.col("is_reviewer"), F.col("id"), F.when(~F.col("is_reviewer"), F.col("actor_id"))]
    j = settle(judge(r, checks, key))
    ok = j.filter("accepted")
    approved = ok.filter("is_reviewer")
    drafted = ok.filter(~F.col("is_reviewer"))
    drafts = drafted.select(
        "id",
        *ASSET_TEXT_COLUMNS,
        F.col("new_geom").alias("geom"),
        F.col("actor_id").alias("owner_id"),
        F.col("now").alias("updated_at"),
        "review_message",
        F.coalesce(F.col("status"), F.lit(READY)).alias("status"),
    )
    changes = {
        "assets": TableChange(_asset_row(approved)),
        "asset_audit": TableChange(_audit_rows(approved, "actor_id", "id", "asset_id")),
        "asset_drafts": TableChange(drafts),
    }
    return ChangeResult(cat, changes, outcomes_of(j))


def edit_approved_assets(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Reviewers replace approved assets' whole payload and are audited."""
    r = _footprint(change_requests(requests, cat, "assets/edit").filter(F.col("is_reviewer")))
    r = _exists(r, cat.assets, ["id"], ["id"], "_approved")
    checks = [
        ("invalid", _bad_body() | F.col("bad_footprint")),
        ("not_found", F.col("id").isNull() | ~F.col("_approved")),
    ]
    j = settle(judge(r, checks, [F.col("id")]))
    ok = j.filter("accepted")
    changes = {"assets": replaced(_asset_row(ok), ["id"]), "asset_audit": TableChange(_audit_rows(ok, "actor_id", "id", "asset_id"))}
    return ChangeResult(cat, changes, outcomes_of(j))


def edit_asset_drafts(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Cataloguers edit their own draft, or start one from an approved asset."""
    r = _footprint(change_requests(requests, cat, "assets/edit").filter(~F.col("is_reviewer")))
    r = _exists(r, cat.assets, ["id"], ["id"], "_approved")
    mine = cat.asset_drafts.select(F.col("id").alias("_did"), F.col("owner_id").alias("_down"), F.col("status").alias("_dstatus"), F.col("review_message").alias("_dmsg"))
    r = r.join(mine, (r["id"] == mine["_did"]) & (r["actor_id"] == mine["_down"]), "left")
    checks = [
        ("invalid", _bad_body() | F.col("bad_footprint")),
        ("not_found", F.col("_did").isNull() & ~F.col("_approved")),
        ("locked", F.col("_dstatus") == IN_REVIEW),
    ]
    j = settle(judge(r, checks, [F.col("id"), F.col("actor_id")]))
    ok = j.filter("accepted")
    status = F.when(F.col("status").isNull() | (F.col("status") == NEEDS_CORRECTION), F.lit(READY)).otherwise(F.col("status"))
    rows = ok.select(
        "id",
        *ASSET_TEXT_COLUMNS,
        F.col("new_geom").alias("geom"),
        F.col("actor_id").alias("owner_id"),
        F.col("now").alias("updated_at"),
        F.col("_dmsg").alias("review_message"),
        status.cast("int").alias("status"),
    )
    return ChangeResult(cat, {"asset_drafts": replaced(rows, ["id", "owner_id"])}, outcomes_of(j))


def submit_asset_drafts(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Move each actor's ready asset drafts (status 2) into review (status 0)."""
    r = change_requests(requests, cat, "assets/submit")
    ready = cat.asset_drafts.filter(F.col("status") == READY).groupBy(F.col("owner_id").alias("actor_id")).agg(F.count(F.lit(1)).alias("_ready"))
    r = r.join(ready, "actor_id", "left").withColumn("_ready", F.coalesce(F.col("_ready"), F.lit(0)))
    checks = [("invalid", _bad_body())]
    # Submits that would move drafts write the actor's ready drafts; one that moves none writes nothing.
    j = settle(judge(r, checks, [F.col("actor_id"), F.when(F.col("_ready") == 0, F.col("request_id"))]))
    j = j.withColumn("moved", F.when(F.col("accepted"), F.col("_ready")).otherwise(F.lit(0)).cast("bigint"))
    movers = j.filter(F.col("accepted") & (F.col("moved") > 0)).select(F.col("actor_id").alias("owner_id"))
    sent = cat.asset_drafts.filter(F.col("status") == READY).join(movers, "owner_id", "left_semi").withColumn("status", F.lit(IN_REVIEW))
    return ChangeResult(cat, {"asset_drafts": replaced(sent, ["id", "owner_id"])}, outcomes_of(j, "moved"))


def _return_drafts(cat: Catalog, requests: DataFrame, endpoint: str, table: str) -> ChangeResult:
    r = change_requests(requests, cat, endpoint)
    drafts = getattr(cat, table)
    t = drafts.select(F.col("id").alias("_tid"), F.col("owner_id").alias("_town"), F.col("status").alias("_tstatus"))
    r = r.join(t, (r["id"] == t["_tid"]) & (r["owner_id"] == t["_town"]), "left")
    checks = [
        ("forbidden", ~F.col("is_reviewer")),
        ("invalid", _bad_body() | F.col("review_message").isNull()),
        ("not_found", F.col("_tid").isNull() | ~F.col("_tstatus").isin(IN_REVIEW, NEEDS_CORRECTION)),
    ]
    j = settle(judge(r, checks, [F.col("id"), F.col("owner_id")]))
    ok = j.filter("accepted").select(F.col("id").alias("_rid"), F.col("owner_id").alias("_rown"), F.col("review_message").alias("_rmsg"))
    back = drafts.join(ok, (drafts["id"] == ok["_rid"]) & (drafts["owner_id"] == ok["_rown"]))
    back = back.withColumns({"status": F.lit(NEEDS_CORRECTION), "review_message": F.col("_rmsg")}).select(*drafts.columns)
    return ChangeResult(cat, {table: replaced(back, ["id", "owner_id"])}, outcomes_of(j))


def return_asset_drafts(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Reviewers send an asset draft in review back for correction, with a message."""
    return _return_drafts(cat, requests, "assets/return", "asset_drafts")


def approve_assets(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Reviewers promote an asset draft (any status) to the approved catalogue.

    The body's fields form the approved row when it carries any asset field,
    else the stored draft does.  The owner is audited, the draft removed and
    the owner's link drafts pointing at it lose their draft endpoint owner.
    """
    r = _footprint(change_requests(requests, cat, "assets/approve"))
    stored = cat.asset_drafts.select(
        F.col("id").alias("_sid"), F.col("owner_id").alias("_sown"), *[F.col(c).alias(f"_s_{c}") for c in ASSET_TEXT_COLUMNS], F.col("geom").alias("_s_geom")
    )
    r = r.join(stored, (r["id"] == stored["_sid"]) & (r["owner_id"] == stored["_sown"]), "left")
    checks = [
        ("forbidden", ~F.col("is_reviewer")),
        ("invalid", _bad_body() | F.col("bad_footprint")),
        ("not_found", F.col("_sid").isNull()),
    ]
    j = settle(judge(r, checks, [F.col("id")]))
    ok = j.filter("accepted").withColumn("_payload", rq.has_asset_payload(j))
    row = ok.select(
        "id",
        *[F.when(F.col("_payload"), F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c) for c in ASSET_TEXT_COLUMNS],
        F.when(F.col("_payload"), F.col("new_geom")).otherwise(F.col("_s_geom")).alias("geom"),
    )
    promoted = ok.select("owner_id", F.col("id").alias("_promoted"))
    freed = cat.link_drafts
    for col, owner_col in (("asset_id", "asset_owner_id"), ("ref_asset_id", "ref_asset_owner_id")):
        end = promoted.select("owner_id", F.col("_promoted").alias(col), F.lit(True).alias(f"_{col}_free"))
        freed = freed.join(end, ["owner_id", col], "left")
        freed = freed.withColumn(owner_col, F.when(F.col(f"_{col}_free").isNull(), F.col(owner_col)))
    freed = freed.filter("_asset_id_free or _ref_asset_id_free").select(*cat.link_drafts.columns)
    changes = {
        "assets": replaced(row, ["id"]),
        "asset_audit": TableChange(_audit_rows(ok, "owner_id", "id", "asset_id")),
        "asset_drafts": TableChange(removed=ok.select("id", "owner_id")),
        "link_drafts": replaced(freed, ["id", "owner_id"]),
    }
    return ChangeResult(cat, changes, outcomes_of(j))


def delete_approved_assets(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Reviewers delete approved assets nothing refers to, with their audit rows."""
    r = change_requests(requests, cat, "assets/delete")
    r = _exists(r, cat.assets, ["id"], ["id"], "_approved")
    r = _exists(r, integrity.referenced_assets(cat), ["id"], ["id"], "_referenced")
    checks = [
        ("forbidden", ~F.col("is_reviewer")),
        ("invalid", _bad_body() | F.col("id").isNull()),
        ("not_found", ~F.col("_approved")),
        ("referenced", F.col("_referenced")),
    ]
    j = settle(judge(r, checks, [F.col("id")]))
    gone = j.filter("accepted").select("id")
    changes = {"assets": TableChange(removed=gone), "asset_audit": TableChange(removed=gone.withColumnRenamed("id", "asset_id"))}
    return ChangeResult(cat, changes, outcomes_of(j))


def delete_asset_drafts(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Owners or reviewers delete asset drafts that the owner's link drafts do not need."""
    r = change_requests(requests, cat, "assets/delete_draft")
    r = _exists(r, cat.asset_drafts, ["id", "owner_id"], ["id", "owner_id"], "_draft")
    r = _exists(r, cat.assets, ["id"], ["id"], "_approved")
    ends = cat.link_drafts.select("owner_id", F.col("asset_id").alias("_e")).unionByName(
        cat.link_drafts.select("owner_id", F.col("ref_asset_id").alias("_e"))
    ).filter(F.col("_e").isNotNull())
    r = _exists(r, ends, ["id", "owner_id"], ["_e", "owner_id"], "_used")
    checks = [
        ("forbidden", ~(F.col("is_reviewer") | F.coalesce(F.col("actor_id") == F.col("owner_id"), F.lit(False)))),
        ("invalid", _bad_body()),
        ("not_found", ~F.col("_draft")),
        ("referenced", F.col("_used") & ~F.col("_approved")),
    ]
    j = settle(judge(r, checks, [F.col("id"), F.col("owner_id")]))
    return ChangeResult(cat, {"asset_drafts": TableChange(removed=j.filter("accepted").select("id", "owner_id"))}, outcomes_of(j))


# ---------------------------------------------------------------- links


def _link_row(df: DataFrame, id_col: str = "id") -> DataFrame:
    return df.select(F.col(id_col).alias("id"), "asset_id", "ref_asset_id", *LINK_TEXT_COLUMNS)


def _roles_of(df: DataFrame, id_col: str, owner_col: str | None) -> DataFrame:
    keys = [F.col(id_col).alias("link_id")] + ([F.col(owner_col).alias("owner_id")] if owner_col else [])
    src = df.select(*keys, "roles", "ref_roles")
    return integrity.explode_roles(src, ["link_id"] + (["owner_id"] if owner_col else []))


def _link_sequence_start(cat: Catalog) -> DataFrame:
    """One row: the largest id used by approved links and link drafts."""
    m = cat.links.select("id").unionByName(cat.link_drafts.select("id")).agg(F.max("id").alias("_base"))
    return m.select(F.coalesce(F.col("_base"), F.lit(0)).alias("_base"))


def assign_link_ids(cat: Catalog, new_links: DataFrame) -> DataFrame:
    """(request_id, new_id) for new links, increasing with request_id past every used id."""
    ranked = ordered_positions(new_links.select("request_id").distinct(), [F.col("request_id").asc()], name="_n", as_type="bigint")
    return ranked.crossJoin(F.broadcast(_link_sequence_start(cat))).select("request_id", (F.col("_base") + F.col("_n")).alias("new_id"))


def create_links(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Reviewers add approved links, cataloguers link drafts, each under a new id."""
    r = change_requests(requests, cat, "links/create")
    r = integrity.resolve_link_endpoints(r, cat, approved_only=F.col("is_reviewer"))
    r = _exists(r, cat.links, ["id"], ["id"], "_approved_link")
    checks = [
        ("invalid", _bad_body()),
        ("not_found", ~F.col("valid")),
        ("exists", F.col("is_reviewer") & F.col("_approved_link")),
    ]
    ids = assign_link_ids(cat, r.filter(F.col("body_ok")))
    j = settle(judge(r, checks, None).join(ids, "request_id", "left"))
    j = j.withColumn("new_id", F.when(F.col("accepted"), F.col("new_id")))
    ok = j.filter("accepted")
    approved = ok.filter("is_reviewer")
    drafted = ok.filter(~F.col("is_reviewer"))
    status = F.coalesce(F.col("status"), F.lit(READY)).cast("int")
    drafts = drafted.select(
        F.col("new_id").alias("id"),
        "asset_id",
        "ref_asset_id",
        *LINK_TEXT_COLUMNS,
        F.col("actor_id").alias("owner_id"),
        F.col("now").alias("updated_at"),
        "review_message",
        status.alias("status"),
        F.col("resolved_asset_owner_id").alias("asset_owner_id"),
        F.col("resolved_ref_asset_owner_id").alias("ref_asset_owner_id"),
    )
    changes = {
        "links": TableChange(_link_row(approved, "new_id")),
        "link_roles": TableChange(_roles_of(approved, "new_id", None)),
        "link_audit": TableChange(_audit_rows(approved, "actor_id", "new_id", "link_id")),
        "link_drafts": TableChange(drafts),
        "link_draft_roles": TableChange(_roles_of(drafted.withColumn("owner_id", F.col("actor_id")), "new_id", "owner_id")),
    }
    return ChangeResult(cat, changes, outcomes_of(j, "new_id"))


def edit_approved_links(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Reviewers replace approved links' payload and all their role rows."""
    r = change_requests(requests, cat, "links/edit").filter(F.col("is_reviewer"))
    r = integrity.resolve_link_endpoints(r, cat, approved_only=True)
    r = _exists(r, cat.links, ["id"], ["id"], "_approved_link")
    checks = [("invalid", _bad_body()), ("not_found", ~F.col("_approved_link") | ~F.col("valid"))]
    j = settle(judge(r, checks, [F.col("id")]))
    ok = j.filter("accepted")
    changes = {
        "links": replaced(_link_row(ok), ["id"]),
        "link_roles": TableChange(_roles_of(ok, "id", None), ok.select(F.col("id").alias("link_id"))),
        "link_audit": TableChange(_audit_rows(ok, "actor_id", "id", "link_id")),
    }
    return ChangeResult(cat, changes, outcomes_of(j))


def edit_link_drafts(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Cataloguers edit their own link draft, or start one from an approved link."""
    r = change_requests(requests, cat, "links/edit").filter(~F.col("is_reviewer"))
    r = integrity.resolve_link_endpoints(r, cat, approved_only=False)
    r = _exists(r, cat.links, ["id"], ["id"], "_approved_link")
    mine = cat.link_drafts.select(
        F.col("id").alias("_did"), F.col("owner_id").alias("_down"), F.col("status").alias("_dstatus"),
        F.col("review_message").alias("_dmsg"), F.col("updated_at").alias("_dts"),
    )
    r = r.join(mine, (r["id"] == mine["_did"]) & (r["actor_id"] == mine["_down"]), "left")
    checks = [
        ("invalid", _bad_body()),
        ("not_found", (F.col("_did").isNull() & ~F.col("_approved_link")) | ~F.col("valid")),
        ("locked", F.col("_dstatus") == IN_REVIEW),
    ]
    j = settle(judge(r, checks, [F.col("id"), F.col("actor_id")]))
    ok = j.filter("accepted")
    status = F.when(F.col("status").isNull() | (F.col("status") == NEEDS_CORRECTION), F.lit(READY)).otherwise(F.col("status"))
    rows = ok.select(
        "id", "asset_id", "ref_asset_id", *LINK_TEXT_COLUMNS,
        F.col("actor_id").alias("owner_id"),
        F.when(F.col("_did").isNotNull(), F.col("_dts")).otherwise(F.col("now")).alias("updated_at"),
        F.col("_dmsg").alias("review_message"),
        status.cast("int").alias("status"),
        F.col("resolved_asset_owner_id").alias("asset_owner_id"),
        F.col("resolved_ref_asset_owner_id").alias("ref_asset_owner_id"),
    )
    keys = ok.select(F.col("id").alias("link_id"), F.col("actor_id").alias("owner_id"))
    changes = {
        "link_drafts": replaced(rows, ["id", "owner_id"]),
        "link_draft_roles": TableChange(_roles_of(ok.withColumn("owner_id", F.col("actor_id")), "id", "owner_id"), keys),
    }
    return ChangeResult(cat, changes, outcomes_of(j))


def submit_link_drafts(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Move each actor's ready link drafts into review, except blocked ones.

    ``details`` lists, per accepted request, the blocked drafts with each
    endpoint and its missing flag.
    """
    r = change_requests(requests, cat, "links/submit")
    blocked = integrity.blocked_link_drafts(cat)
    ready = cat.link_drafts.filter(F.col("status") == READY).select("id", "owner_id")
    movable = ready.join(blocked.select("id", "owner_id"), ["id", "owner_id"], "left_anti")
    n_move = movable.groupBy(F.col("owner_id").alias("actor_id")).agg(F.count(F.lit(1)).alias("_move"))
    n_block = blocked.groupBy(F.col("owner_id").alias("actor_id")).agg(F.count(F.lit(1)).alias("_block"))
    r = r.join(n_move, "actor_id", "left").join(n_block, "actor_id", "left").fillna(0, subset=["_move", "_block"])
    checks = [("invalid", _bad_body())]
    j = settle(judge(r, checks, [F.col("actor_id"), F.when(F.col("_move") == 0, F.col("request_id"))]))
    j = j.withColumn("moved", F.when(F.col("accepted"), F.col("_move")).otherwise(F.lit(0)).cast("bigint"))
    j = j.withColumn("blocked", F.when(F.col("accepted"), F.col("_block")).otherwise(F.lit(0)).cast("bigint"))
    movers = j.filter(F.col("accepted") & (F.col("moved") > 0)).select(F.col("actor_id").alias("owner_id"))
    moved_keys = movable.join(movers, "owner_id", "left_semi")
    sent = cat.link_drafts.join(moved_keys, ["id", "owner_id"], "left_semi").withColumn("status", F.lit(IN_REVIEW))
    details = j.filter("accepted").select("request_id", F.col("actor_id").alias("owner_id")).join(blocked, "owner_id")
    return ChangeResult(cat, {"link_drafts": replaced(sent, ["id", "owner_id"])}, outcomes_of(j, "moved", "blocked"), details)


def return_link_drafts(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Reviewers send a link draft in review back for correction, with a message."""
    return _return_drafts(cat, requests, "links/return", "link_drafts")


def _has_link_payload() -> Column:
    cond = F.size(F.coalesce(F.col("roles"), F.array())) > 0
    cond = cond | (F.size(F.coalesce(F.col("ref_roles"), F.array())) > 0)
    for c in ["asset_id", "ref_asset_id", *LINK_TEXT_COLUMNS]:
        cond = cond | F.col(c).isNotNull()
    return cond


def approve_links(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Reviewers publish a link draft under its id, with roles; the owner is audited."""
    r = change_requests(requests, cat, "links/approve")
    stored = cat.link_drafts.select(
        F.col("id").alias("_sid"), F.col("owner_id").alias("_sown"),
        F.col("asset_id").alias("_s_asset_id"), F.col("ref_asset_id").alias("_s_ref_asset_id"),
        *[F.col(c).alias(f"_s_{c}") for c in LINK_TEXT_COLUMNS],
    )
    r = r.join(stored, (r["id"] == stored["_sid"]) & (r["owner_id"] == stored["_sown"]), "left")
    r = r.withColumn("_payload", F.coalesce(_has_link_payload(), F.lit(False)))
    for c in ["asset_id", "ref_asset_id", *LINK_TEXT_COLUMNS]:
        r = r.withColumn(c, F.when(F.col("_payload"), F.col(c)).otherwise(F.col(f"_s_{c}")))
    # Endpoint checks look at the row being published.
    r = r.withColumn("_body_ok", F.col("body_ok")).withColumn("_bad_number", F.col("bad_number"))
    r = integrity.resolve_link_endpoints(r.withColumn("body_ok", F.lit(True)).withColumn("bad_number", F.lit(False)), cat, approved_only=True)
    r = r.withColumn("body_ok", F.col("_body_ok")).withColumn("bad_number", F.col("_bad_number"))
    checks = [
        ("forbidden", ~F.col("is_reviewer")),
        ("invalid", _bad_body()),
        ("not_found", F.col("_sid").isNull() | ~F.col("valid")),
    ]
    j = settle(judge(r, checks, [F.col("id")]))
    ok = j.filter("accepted")
    body_roles = _roles_of(ok.filter("_payload"), "id", None)
    draft_roles = (
        cat.link_draft_roles.join(ok.filter(~F.col("_payload")).select(F.col("id").alias("link_id"), "owner_id"), ["link_id", "owner_id"], "left_semi")
        .select("link_id", "pos", "role", "ref_role")
    )
    drafts = ok.select("id", "owner_id")
    changes = {
        "links": replaced(_link_row(ok), ["id"]),
        "link_roles": TableChange(body_roles.unionByName(draft_roles), ok.select(F.col("id").alias("link_id"))),
        "link_audit": TableChange(_audit_rows(ok, "owner_id", "id", "link_id")),
        "link_drafts": TableChange(removed=drafts),
        "link_draft_roles": TableChange(removed=drafts.withColumnRenamed("id", "link_id")),
    }
    return ChangeResult(cat, changes, outcomes_of(j))


def delete_approved_links(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Reviewers delete approved links nobody holds a draft of, with roles and audit."""
    r = change_requests(requests, cat, "links/delete")
    r = _exists(r, cat.links, ["id"], ["id"], "_approved_link")
    r = _exists(r, cat.link_drafts, ["id"], ["id"], "_drafted")
    checks = [
        ("forbidden", ~F.col("is_reviewer")),
        ("invalid", _bad_body() | F.col("id").isNull()),
        ("not_found", ~F.col("_approved_link")),
        ("referenced", F.col("_drafted")),
    ]
    j = settle(judge(r, checks, [F.col("id")]))
    gone = j.filter("accepted").select("id")
    as_link = gone.withColumnRenamed("id", "link_id")
    changes = {"links": TableChange(removed=gone), "link_roles": TableChange(removed=as_link), "link_audit": TableChange(removed=as_link)}
    return ChangeResult(cat, changes, outcomes_of(j))


def delete_link_drafts(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Owners or reviewers delete link drafts with their role rows."""
    r = change_requests(requests, cat, "links/delete_draft")
    r = _exists(r, cat.link_drafts, ["id", "owner_id"], ["id", "owner_id"], "_draft")
    checks = [
        ("forbidden", ~(F.col("is_reviewer") | F.coalesce(F.col("actor_id") == F.col("owner_id"), F.lit(False)))),
        ("invalid", _bad_body()),
        ("not_found", ~F.col("_draft")),
    ]
    j = settle(judge(r, checks, [F.col("id"), F.col("owner_id")]))
    keys = j.filter("accepted").select("id", "owner_id")
    changes = {"link_drafts": TableChange(removed=keys), "link_draft_roles": TableChange(removed=keys.withColumnRenamed("id", "link_id"))}
    return ChangeResult(cat, changes, outcomes_of(j))
