"""Joined views of the catalogue: contributors, owners and aligned role lists.

Every many-side table (audit rows, role rows) is reduced to one row per key
*before* it is joined to its parent, so joins never multiply rows and the
grouped values (initials, role lists) stay bounded by one entity's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.operators.ranking import ordered_positions
from sitecat.sources.catalog import Catalog

CONTRIBUTOR_SEPARATOR = ", "


def contributors_of(audit: DataFrame, key: str, users: DataFrame) -> DataFrame:
    """``key`` and ``contributors``: the distinct initials of its audited users, sorted, joined by ', '."""
    pairs = audit.select(key, "user_id").distinct()
    named = pairs.join(users.select(F.col("uid").alias("user_id"), "initials"), "user_id")
    return named.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_set("initials")), CONTRIBUTOR_SEPARATOR).alias("contributors")
    )


def assets_with_contributors(cat: Catalog) -> DataFrame:
    """Every approved asset with ``contributors``: the initials of its auditors.

    Assets without audit rows are kept with null contributors.
    """
    per_asset = contributors_of(cat.asset_audit, "asset_id", cat.users).withColumnRenamed("asset_id", "id")
    return cat.assets.join(per_asset, "id", "left")


def asset_drafts_with_owner(cat: Catalog) -> DataFrame:
    """Every asset draft with ``owner_initials`` (null for an unknown owner)."""
    owners = cat.users.select(F.col("uid").alias("owner_id"), F.col("initials").alias("owner_initials"))
    return cat.asset_drafts.join(owners, "owner_id", "left")


def _role_lists(roles: DataFrame, keys: list[str]) -> DataFrame:
    """keys -> (roles, ref_roles), two aligned lists in position order.

    Exact repeated role rows count once; equal positions are ordered by role,
    then ref_role, nulls first.  Null padding stays inside the lists.
    """
    rows = roles.select(*keys, "pos", "role", "ref_role").distinct()
    grouped = rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("pos", "role", "ref_role"))).alias("_r")
    )
    return grouped.select(
        *keys,
        F.transform("_r", lambda r: r["role"]).alias("roles"),
        F.transform("_r", lambda r: r["ref_role"]).alias("ref_roles"),
    )


def _empty_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c)


def links_with_roles(cat: Catalog) -> DataFrame:
    """Every approved link with ``roles``, ``ref_roles`` and ``contributors``."""
    lists = _role_lists(cat.link_roles, ["link_id"]).withColumnRenamed("link_id", "id")
    people = contributors_of(cat.link_audit, "link_id", cat.users).withColumnRenamed("link_id", "id")
    out = cat.links.join(lists, "id", "left").join(people, "id", "left")
    return out.select(*[c for c in cat.links.columns], _empty_if_null("roles"), _empty_if_null("ref_roles"), "contributors")


def link_drafts_with_roles(cat: Catalog) -> DataFrame:
    """Every link draft with its role lists and ``owner_initials``."""
    lists = _role_lists(cat.link_draft_roles, ["link_id", "owner_id"]).withColumnRenamed("link_id", "id")
    owners = cat.users.select(F.col("uid").alias("owner_id"), F.col("initials").alias("owner_initials"))
    out = cat.link_drafts.join(lists, ["id", "owner_id"], "left").join(owners, "owner_id", "left")
    return out.select(*cat.link_drafts.columns, _empty_if_null("roles"), _empty_if_null("ref_roles"), "owner_initials")


def with_role_lists(links: DataFrame, roles: DataFrame, *owner: str) -> DataFrame:
    """Links or link drafts with ``roles`` and ``ref_roles``; drafts are told apart by their ``owner`` column too."""
    lists = _role_lists(roles, ["link_id", *owner]).withColumnRenamed("link_id", "id")
    return links.join(lists, ["id", *owner], "left").select(*links.columns, _empty_if_null("roles"), _empty_if_null("ref_roles"))


def roles_json(c: Column) -> Column:
    """A role list as compact JSON text, e.g. ``["sede",null]``; null list -> ``[]``."""
    return F.to_json(F.coalesce(c, F.array().cast("array<string>")))


def asset_change_history(cat: Catalog) -> DataFrame:
    """Each approved asset's audited changes in time order, with who made them.

    One row per distinct (asset, user, time) audit entry of an approved asset:
    id, change_no (1 for the oldest; equal times ordered by user id), ts,
    user_id and initials (null for a user no longer in ``users``).
    """
    audit = cat.asset_audit.select(F.col("asset_id").alias("id"), "user_id", "ts").distinct()
    audit = audit.join(cat.assets.select("id"), "id", "left_semi")
    named = audit.join(cat.users.select(F.col("uid").alias("user_id"), "initials"), "user_id", "left")
    ranked = ordered_positions(named, [F.col("ts").asc(), F.col("user_id").asc()], ["id"], name="change_no")
    return ranked.select("id", "change_no", "ts", "user_id", "initials")
