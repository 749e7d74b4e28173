"""User administration: proposed ID ranges, conflicts and batch upserts.

A user-admin request lists users to insert (``ins``) and to modify (``mod``).
Each proposed asset-ID range is checked against the IDs that other users
have already touched (audited approved assets) or drafted; one collision
rejects the whole request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.operators.rangejoin import range_join
from sitecat.operators.ranking import ordered_positions
from sitecat.operators.workflow import ChangeResult, assign_link_ids, judge, settle
from sitecat.session import checkpoint_root
from sitecat.sources import requests as rq
from sitecat.sources.catalog import Catalog
from sitecat.sources.changes import TableChange
from sitecat.sources.schemas import USERS

ENDPOINT = "users/upsert"


def _entries(requests: DataFrame, list_name: str) -> DataFrame:
    reqs = rq.distinct_requests(requests, [ENDPOINT]).withColumn("_v", rq.parse_json_object(F.col("body")))
    items = F.try_variant_get(F.col("_v"), f"$.{list_name}", "array<variant>")
    e = reqs.filter(F.col("_v").isNotNull()).select("request_id", F.posexplode(items).alias("n", "_e"))
    x = F.col("_e")
    uid, uid_bad = rq.int_field(x, "$.uid")
    lo, lo_bad = rq.int_field(x, "$.id_min")
    hi, hi_bad = rq.int_field(x, "$.id_max")
    return e.select(
        "request_id",
        F.concat(F.lit(f"{list_name}:"), F.col("n").cast("string")).alias("entry"),
        F.col("n").cast("int").alias("n"),
        F.lit(list_name).alias("list"),
        (F.lit(-1).cast("bigint") if list_name == "ins" else uid).alias("uid"),
        (F.lit(False) if list_name == "ins" else uid_bad | uid.isNull()).alias("_uid_bad"),
        rq.text_field(x, "$.username").alias("username"),
        rq.text_field(x, "$.password").alias("_password"),
        rq.text_field(x, "$.role").alias("role"),
        rq.text_field(x, "$.iniziali").alias("initials"),
        rq.text_field(x, "$.nome").alias("first_name"),
        rq.text_field(x, "$.cognome").alias("last_name"),
        lo.alias("id_min"),
        hi.alias("id_max"),
        (lo_bad | hi_bad | lo.isNull() | hi.isNull()).alias("_range_bad"),
        rq.text_field(x, "$.email").alias("email"),
    )


def _has_identity() -> Column:
    return F.col("username").isNotNull() | F.col("_password").isNotNull()


def range_entries(requests: DataFrame) -> DataFrame:
    """Entries of user-admin requests whose proposed range can be checked."""
    both = _entries(requests, "ins").unionByName(_entries(requests, "mod"))
    return both.filter(_has_identity() & ~F.col("_uid_bad") & ~F.col("_range_bad"))


def id_range_conflicts(cat: Catalog, requests: DataFrame) -> DataFrame:
    """(request_id, entry, id): IDs in a proposed range already used by someone else."""
    touched = cat.asset_audit.select(F.col("asset_id").alias("id"), F.col("user_id").alias("holder")).join(
        cat.assets.select("id"), "id", "left_semi"
    )
    drafted = cat.asset_drafts.select("id", F.col("owner_id").alias("holder"))
    used = touched.unionByName(drafted).distinct()
    entries = range_entries(requests).select("request_id", "entry", "uid", "id_min", "id_max")
    hits = range_join(used, "id", entries, "id_min", "id_max")
    return hits.filter(F.col("holder") != F.col("uid")).select("request_id", "entry", "id").distinct()


def new_user_entries(requests: DataFrame) -> DataFrame:
    return _entries(requests, "ins").filter(_has_identity())


def assign_user_ids(cat: Catalog, requests: DataFrame) -> DataFrame:
    """(request_id, n, new_id) for inserted users, increasing past every uid."""
    base = cat.users.agg(F.coalesce(F.max("uid"), F.lit(0)).alias("_base"))
    ranked = ordered_positions(new_user_entries(requests).select("request_id", "n"), [F.col("request_id").asc(), F.col("n").asc()], name="_k")
    return ranked.crossJoin(F.broadcast(base)).select("request_id", "n", (F.col("_base") + F.col("_k")).alias("new_id"))


def _outrun(writes: DataFrame) -> DataFrame:
    """(request_id) of the requests in (request_id, uid) that an accepted one with a smaller id keeps from a user.

    A request that is refused keeps nobody from anything, so requests are
    settled in rounds: those that are first for all their users are accepted,
    and those that share a user with them are refused.
    """
    checkpoint_root(writes.sparkSession)
    open_writes = writes.distinct().checkpoint()
    lost = open_writes.select("request_id").limit(0)
    while not open_writes.isEmpty():
        first = open_writes.groupBy("uid").agg(F.min("request_id").alias("_first"))
        waiting = open_writes.join(first, "uid").filter(F.col("request_id") != F.col("_first")).select("request_id")
        accepted = open_writes.join(waiting, "request_id", "left_anti")
        rest = open_writes.join(accepted.select("request_id"), "request_id", "left_anti")
        refused = rest.join(accepted.select("uid"), "uid", "left_semi").select("request_id").distinct().checkpoint()
        lost = lost.unionByName(refused)
        open_writes = rest.join(refused, "request_id", "left_anti").checkpoint()
    return lost


def upsert_users(cat: Catalog, requests: DataFrame) -> ChangeResult:
    """Insert and update users; any range collision rejects the whole request."""
    reqs = rq.distinct_requests(requests, [ENDPOINT]).withColumn("_v", rq.parse_json_object(F.col("body")))
    u = cat.users.select(F.col("uid").alias("_uid"), F.col("role").alias("actor_role"))
    r = reqs.join(u, reqs["actor_id"] == u["_uid"], "left").withColumn("actor_known", F.col("_uid").isNotNull())
    entries = range_entries(requests)
    conflicted = id_range_conflicts(cat, requests).select("request_id").distinct().withColumn("_collides", F.lit(True))
    r = r.join(conflicted, "request_id", "left")
    mods = entries.filter(F.col("list") == "mod").join(cat.users.select("uid"), "uid", "left_semi")
    checks = [
        ("forbidden", ~F.coalesce(F.col("actor_role") == "revisore", F.lit(False))),
        ("invalid", F.col("_v").isNull()),
        ("conflict", F.coalesce(F.col("_collides"), F.lit(False))),
    ]
    j = judge(r, checks, None)
    j = j.checkpoint()
    losers = _outrun(mods.join(j.filter("accepted").select("request_id"), "request_id", "left_semi").select("request_id", "uid"))
    j = j.join(losers.withColumn("_lost", F.lit(True)), "request_id", "left")
    j = j.withColumn("reason", F.when(F.col("accepted") & F.col("_lost").isNotNull(), F.lit("conflict")).otherwise(F.col("reason")))
    j = settle(j.select("request_id", "reason", F.col("reason").isNull().alias("accepted")))
    ok = j.filter("accepted").select("request_id")
    ins = entries.filter(F.col("list") == "ins").join(ok, "request_id", "left_semi").join(assign_user_ids(cat, requests), ["request_id", "n"])
    upd = mods.join(ok, "request_id", "left_semi")
    # Entries apply in order, so the last one for a user holds.
    last = upd.groupBy("request_id", "uid").agg(F.max("n").alias("n"))
    written = upd.join(last, ["request_id", "uid", "n"], "left_semi")
    cols = [f.name for f in USERS.fields]
    new_rows = ins.withColumn("uid", F.col("new_id")).select(*cols)
    change = TableChange(written.select(*cols).unionByName(new_rows), written.select("uid"))
    n_ins = ins.groupBy("request_id").agg(F.count(F.lit(1)).alias("inserted"))
    n_upd = upd.groupBy("request_id").agg(F.count(F.lit(1)).alias("updated"))
    out = j.join(n_ins, "request_id", "left").join(n_upd, "request_id", "left")
    out = out.select(
        "request_id",
        "accepted",
        "reason",
        F.when(F.col("accepted"), F.coalesce(F.col("inserted"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("inserted"),
        F.when(F.col("accepted"), F.coalesce(F.col("updated"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("updated"),
    )
    return ChangeResult(cat, {"users": change}, out)


def assign_ids(cat: Catalog, requests: DataFrame) -> DataFrame:
    """(kind, request_id, entry, new_id) for new links and new users."""
    links = rq.distinct_requests(requests, ["links/create"]).filter(rq.parse_json_object(F.col("body")).isNotNull())
    lk = assign_link_ids(cat, links).select(F.lit("link").alias("kind"), "request_id", F.lit(0).alias("entry"), "new_id")
    us = assign_user_ids(cat, requests).select(F.lit("user").alias("kind"), "request_id", F.col("n").alias("entry"), "new_id")
    return lk.unionByName(us)
