"""Per-user statistics and ID allocation, for all users at once.

Each user owns an inclusive asset-ID range [id_min, id_max] (-1, -1 for none)
from which they allocate IDs for new assets.  Counts are aggregated per owner
*before* being joined to ``users``, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.operators.rangejoin import range_join
from sitecat.operators.ranking import ordered_positions
from sitecat.sources.catalog import Catalog

STATUSES = (0, 1, 2, 3)


def _ranged_users(cat: Catalog) -> DataFrame:
    """Users that own a usable range."""
    u = cat.users.select("uid", "id_min", "id_max")
    return u.filter(~((F.col("id_min") == -1) & (F.col("id_max") == -1)) & (F.col("id_min") <= F.col("id_max")))


def used_ids(cat: Catalog) -> DataFrame:
    """(uid, id): asset IDs inside a user's own range that they drafted or are audited for."""
    drafted = cat.asset_drafts.select(F.col("owner_id").alias("uid"), "id")
    audited = cat.asset_audit.select(F.col("user_id").alias("uid"), F.col("asset_id").alias("id"))
    mine = drafted.unionByName(audited).distinct()
    inside = mine.join(_ranged_users(cat), "uid").filter(F.col("id").between(F.col("id_min"), F.col("id_max")))
    return inside.select("uid", "id")


def last_used_id(cat: Catalog) -> DataFrame:
    """Per user, the largest used ID in their range, or id_min when none."""
    top = used_ids(cat).groupBy("uid").agg(F.max("id").alias("_max"))
    u = cat.users.select("uid", "id_min").join(top, "uid", "left")
    return u.select("uid", F.greatest(F.col("_max"), F.col("id_min")).alias("last_used_id"))


def next_free_id(cat: Catalog) -> DataFrame:
    """Per user, the next ID their editor proposes, by the catalogue's gap search.

    With U the user's used IDs: the smallest u+1 where u is in U, u+1 is not,
    and u itself is not approved; failing that max(U)+1; id_min when U is
    empty.  The test is on u, not u+1, so the result can be an ID that is
    already approved.  Outside the range the answer is -1.
    """
    u = used_ids(cat)
    following = u.select("uid", (F.col("id") - 1).alias("id"))
    gaps = u.join(following, ["uid", "id"], "left_anti")
    approved = cat.assets.select("id").distinct()
    open_gaps = gaps.join(approved, "id", "left_anti")
    best_gap = open_gaps.groupBy("uid").agg((F.min("id") + 1).alias("_gap"))
    top = u.groupBy("uid").agg((F.max("id") + 1).alias("_next"))
    users = cat.users.select("uid", "id_min", "id_max")
    out = users.join(best_gap, "uid", "left").join(top, "uid", "left")
    cand = F.coalesce(F.col("_gap"), F.col("_next"), F.col("id_min"))
    ok = cand.between(F.col("id_min"), F.col("id_max"))
    return out.select("uid", F.when(ok, cand).otherwise(F.lit(-1)).cast("bigint").alias("next_id"))


def next_free_id_strict(cat: Catalog) -> DataFrame:
    """Per user, the smallest ID in range that is neither approved nor used by them."""
    ranged = _ranged_users(cat)
    approved_in = range_join(cat.assets.select("id").distinct(), "id", ranged, "id_min", "id_max").select("uid", "id")
    taken = used_ids(cat).unionByName(approved_in).distinct()
    following = taken.select("uid", (F.col("id") - 1).alias("id"))
    after_gap = taken.join(following, ["uid", "id"], "left_anti").select("uid", (F.col("id") + 1).alias("cand"))
    first_taken = taken.join(ranged, "uid").filter(F.col("id") == F.col("id_min")).select("uid", F.lit(True).alias("_min_taken"))
    best = after_gap.groupBy("uid").agg(F.min("cand").alias("_gap"))
    out = cat.users.select("uid", "id_min", "id_max").join(ranged.select("uid", F.lit(True).alias("_ranged")), "uid", "left")
    out = out.join(first_taken, "uid", "left").join(best, "uid", "left")
    cand = F.when(F.col("_min_taken").isNull(), F.col("id_min")).otherwise(F.col("_gap"))
    ok = F.col("_ranged").isNotNull() & cand.between(F.col("id_min"), F.col("id_max"))
    return out.select("uid", F.when(ok, cand).otherwise(F.lit(-1)).cast("bigint").alias("next_id"))


def user_draft_counts(cat: Catalog) -> DataFrame:
    """Every user with their numbers of distinct asset and link draft IDs."""
    a = cat.asset_drafts.groupBy(F.col("owner_id").alias("uid")).agg(F.count_distinct("id").alias("asset_drafts"))
    lk = cat.link_drafts.groupBy(F.col("owner_id").alias("uid")).agg(F.count_distinct("id").alias("link_drafts"))
    u = cat.users.select("uid", "username", "id_min").join(a, "uid", "left").join(lk, "uid", "left")
    u = u.fillna(0, subset=["asset_drafts", "link_drafts"])
    ranked = ordered_positions(u, [F.col("id_min").asc(), F.col("uid").asc()])
    return ranked.select("uid", "username", "asset_drafts", "link_drafts", "position")


def _status_counts(drafts: DataFrame, prefix: str) -> DataFrame:
    return drafts.groupBy(F.col("owner_id").alias("uid")).agg(
        *[F.count_if(F.col("status") == s).alias(f"{prefix}_status_{s}") for s in STATUSES]
    )


def draft_status_counts(cat: Catalog) -> DataFrame:
    """Per user, asset and link drafts counted by status (0..3)."""
    a = _status_counts(cat.asset_drafts, "asset")
    lk = _status_counts(cat.link_drafts, "link")
    cols = [f"asset_status_{s}" for s in STATUSES] + [f"link_status_{s}" for s in STATUSES]
    out = cat.users.select("uid").join(a, "uid", "left").join(lk, "uid", "left").fillna(0, subset=cols)
    return out.select("uid", *cols)


def review_backlog(cat: Catalog) -> DataFrame:
    """One row: asset and link drafts waiting in review (status 0)."""
    a = cat.asset_drafts.agg(F.count_if(F.col("status") == 0).alias("assets_in_review"))
    lk = cat.link_drafts.agg(F.count_if(F.col("status") == 0).alias("links_in_review"))
    return a.crossJoin(lk)


def user_dashboard(cat: Catalog) -> DataFrame:
    """Role, range, last used ID, draft counts and the global backlog per user."""
    base = cat.users.select("uid", "role", "initials", "id_min", "id_max")
    out = base.join(last_used_id(cat), "uid", "left").join(draft_status_counts(cat), "uid", "left")
    # review_backlog is a single row by construction.
    return out.crossJoin(F.broadcast(review_backlog(cat)))
