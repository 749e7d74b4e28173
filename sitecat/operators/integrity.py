"""Integrity checks and the guards that change requests need.

The catalogue's declared keys, references, vocabularies and length limits
are checked as set operations over whole tables: duplicate keys by
``groupBy().count()``, broken references by ``left_anti`` joins, and all
vocabulary and length rules of a table in one pass over its rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.operators.coded_values import CODED, vocabulary_terms
from sitecat.sources.catalog import Catalog

CODED_MAX = 254  # coded columns, toponym and municipality
# Length limits of user columns.
USER_MAX = {"username": 50, "first_name": 40, "last_name": 40, "role": 20, "initials": 20}

KEYS = {
    "assets": ["id"],
    "asset_drafts": ["id", "owner_id"],
    "asset_audit": ["user_id", "asset_id"],
    "links": ["id"],
    "link_drafts": ["id", "owner_id"],
    "link_roles": ["link_id", "pos"],
    "link_draft_roles": ["link_id", "pos", "owner_id"],
    "link_audit": ["user_id", "link_id"],
    "users": ["uid"],
}
PRIMARY_KEYS = ["assets", "links", "users", "asset_drafts", "link_drafts"]


def _key_text(table: str) -> Column:
    return F.concat_ws("/", *[F.col(k).cast("string") for k in KEYS[table]])


def _violations(df: DataFrame, table: str, rule: Column | str) -> DataFrame:
    r = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(F.lit(table).alias("table_name"), _key_text(table).alias("key"), r.alias("rule"))


def _pk(cat: Catalog, table: str) -> DataFrame:
    df = getattr(cat, table)
    keys = KEYS[table]
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1)
    return _violations(dup, table, "pk")


def _fk(df: DataFrame, table: str, cols: list[str], target: DataFrame, target_cols: list[str]) -> DataFrame:
    present = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
    t = target.select(*[F.col(tc).alias(c) for tc, c in zip(target_cols, cols)]).distinct()
    missing = present.join(t, cols, "left_anti")
    return _violations(missing, table, f"fk:{cols[0]}")


def _value_rules(cat: Catalog, table: str, limits: dict[str, int], terms: dict[str, dict[str, list[str]]]) -> DataFrame:
    """Broken vocabulary and length rules of a table, all checked in one pass over its rows."""
    coded = {c: chain(*terms.get(vocabulary, {}).values()) for c, vocabulary in CODED.get(table, {}).items()}
    rules = [F.when(F.col(c).isNotNull() & ~F.col(c).isin(*known), F.lit(f"vocab:{c}")) for c, known in coded.items()]
    rules += [F.when(F.length(c) > limit, F.lit(f"len:{c}")) for c, limit in limits.items()]
    return _violations(getattr(cat, table).withColumn("_rule", F.explode(F.array_compact(F.array(*rules)))), table, F.col("_rule"))


def catalogue_integrity_report(cat: Catalog) -> DataFrame:
    """One row (table_name, key, rule) per broken key, reference, vocabulary or length rule."""
    parts = [_pk(cat, t) for t in PRIMARY_KEYS]
    a, u, lk = cat.assets, cat.users, cat.links
    parts += [
        _fk(cat.asset_audit, "asset_audit", ["asset_id"], a, ["id"]),
        _fk(cat.asset_audit, "asset_audit", ["user_id"], u, ["uid"]),
        _fk(cat.link_audit, "link_audit", ["link_id"], lk, ["id"]),
        _fk(cat.link_audit, "link_audit", ["user_id"], u, ["uid"]),
        _fk(cat.link_roles, "link_roles", ["link_id"], lk, ["id"]),
        _fk(cat.link_draft_roles, "link_draft_roles", ["link_id", "owner_id"], cat.link_drafts, ["id", "owner_id"]),
        _fk(cat.link_draft_roles, "link_draft_roles", ["owner_id"], u, ["uid"]),
        _fk(lk, "links", ["asset_id"], a, ["id"]),
        _fk(lk, "links", ["ref_asset_id"], a, ["id"]),
        _fk(cat.asset_drafts, "asset_drafts", ["owner_id"], u, ["uid"]),
        _fk(cat.link_drafts, "link_drafts", ["owner_id"], u, ["uid"]),
        _fk(cat.link_drafts, "link_drafts", ["asset_owner_id"], u, ["uid"]),
        _fk(cat.link_drafts, "link_drafts", ["ref_asset_owner_id"], u, ["uid"]),
    ]
    terms = vocabulary_terms(cat.vocabularies)
    places = {"assets": ["toponym", "municipality"], "asset_drafts": ["toponym", "municipality"]}
    parts += [_value_rules(cat, t, dict.fromkeys([*coded, *places.get(t, [])], CODED_MAX), terms) for t, coded in CODED.items()]
    parts.append(_value_rules(cat, "users", USER_MAX, terms))
    return reduce(DataFrame.unionByName, parts).distinct()


def referenced_assets(cat: Catalog) -> DataFrame:
    """Asset IDs that links, link drafts or asset drafts refer to."""
    ids = [
        cat.links.select(F.col("asset_id").alias("id")),
        cat.links.select(F.col("ref_asset_id").alias("id")),
        cat.link_drafts.select(F.col("asset_id").alias("id")),
        cat.link_drafts.select(F.col("ref_asset_id").alias("id")),
        cat.asset_drafts.select("id"),
    ]
    return reduce(DataFrame.unionByName, ids).filter(F.col("id").isNotNull()).distinct()


def _endpoint_missing(drafts: DataFrame, cat: Catalog, col: str) -> DataFrame:
    """Flag ``col`` of each link draft: set, not approved, and not one of the
    same owner's asset drafts in review."""
    approved = cat.assets.select(F.col("id").alias(f"_{col}_a")).distinct()
    in_review = (
        cat.asset_drafts.filter(F.col("status") == 0)
        .select(F.col("id").alias(f"_{col}_r"), F.col("owner_id").alias(f"_{col}_o"))
        .distinct()
    )
    d = drafts.join(approved, drafts[col] == approved[f"_{col}_a"], "left")
    d = d.join(in_review, (d[col] == in_review[f"_{col}_r"]) & (d["owner_id"] == in_review[f"_{col}_o"]), "left")
    missing = F.col(col).isNotNull() & F.col(f"_{col}_a").isNull() & F.col(f"_{col}_r").isNull()
    return d.withColumn(f"{col}_missing", missing).drop(f"_{col}_a", f"_{col}_r", f"_{col}_o")


def blocked_link_drafts(cat: Catalog) -> DataFrame:
    """Ready link drafts (status 2) with an endpoint that is neither approved
    nor one of the owner's asset drafts in review."""
    ready = cat.link_drafts.filter(F.col("status") == 2).select("id", "owner_id", "asset_id", "ref_asset_id")
    flagged = _endpoint_missing(_endpoint_missing(ready, cat, "asset_id"), cat, "ref_asset_id")
    flagged = flagged.withColumnRenamed("asset_id_missing", "asset_missing").withColumnRenamed("ref_asset_id_missing", "ref_asset_missing")
    return flagged.filter(F.col("asset_missing") | F.col("ref_asset_missing")).select(
        "id", "owner_id", "asset_id", "asset_missing", "ref_asset_id", "ref_asset_missing"
    )


def attach_actor(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``actor_role`` and ``id_allowed`` (the body's id lies in the actor's range)."""
    u = users.select(F.col("uid").alias("_uid"), F.col("role").alias("actor_role"), F.col("id_min").alias("_lo"), F.col("id_max").alias("_hi"))
    out = parsed.join(u, parsed["actor_id"] == u["_uid"], "left")
    allowed = (
        F.col("id").isNotNull()
        & F.col("_uid").isNotNull()
        & (F.col("id") > 0)
        & (F.col("id") >= F.col("_lo"))
        & (F.col("id") <= F.col("_hi"))
    )
    return out.withColumn("id_allowed", F.coalesce(allowed, F.lit(False))).withColumn("actor_known", F.col("_uid").isNotNull()).drop(
        "_uid", "_lo", "_hi"
    )


def resolve_link_endpoints(parsed: DataFrame, cat: Catalog, approved_only: Column | bool = False) -> DataFrame:
    """Add ``valid``, ``asset_owner_id`` and ``ref_asset_owner_id`` to link requests.

    An endpoint is acceptable when it is an approved asset or, unless
    ``approved_only``, one of the actor's asset drafts (any status).  A set
    endpoint that is only a draft is owned by the actor.
    """
    only = approved_only if isinstance(approved_only, Column) else F.lit(approved_only)
    approved = cat.assets.select("id").distinct()
    drafts = cat.asset_drafts.select("id", "owner_id").distinct()
    out = parsed
    for col in ("asset_id", "ref_asset_id"):
        a = approved.select(F.col("id").alias(f"_{col}_a"))
        d = drafts.select(F.col("id").alias(f"_{col}_d"), F.col("owner_id").alias(f"_{col}_o"))
        out = out.join(a, out[col] == a[f"_{col}_a"], "left")
        out = out.join(d, (out[col] == d[f"_{col}_d"]) & (out["actor_id"] == d[f"_{col}_o"]), "left")
    def acceptable(col: str) -> Column:
        return F.col(f"_{col}_a").isNotNull() | (~only & F.col(f"_{col}_d").isNotNull())

    def owner(col: str) -> Column:
        return F.when(F.col(col).isNotNull() & F.col(f"_{col}_a").isNull() & F.col(f"_{col}_d").isNotNull() & ~only, F.col("actor_id"))

    valid = (
        F.coalesce(F.col("body_ok"), F.lit(False))
        & ~F.coalesce(F.col("bad_number"), F.lit(False))
        & (F.col("asset_id").isNotNull() | F.col("ref_asset_id").isNotNull())
        & (F.col("asset_id").isNull() | acceptable("asset_id"))
        & (F.col("ref_asset_id").isNull() | acceptable("ref_asset_id"))
    )
    out = out.withColumn("valid", F.coalesce(valid, F.lit(False)))
    out = out.withColumn("resolved_asset_owner_id", owner("asset_id").cast("bigint"))
    out = out.withColumn("resolved_ref_asset_owner_id", owner("ref_asset_id").cast("bigint"))
    drop = [f"_{c}_{s}" for c in ("asset_id", "ref_asset_id") for s in ("a", "d", "o")]
    return out.drop(*drop)


def explode_roles(parsed: DataFrame, key_cols: list[str]) -> DataFrame:
    """Zip the two role lists into (pos, role, ref_role) rows, padding with null."""
    zipped = F.arrays_zip(F.coalesce(F.col("roles"), F.array().cast("array<string>")).alias("role"),
                          F.coalesce(F.col("ref_roles"), F.array().cast("array<string>")).alias("ref_role"))
    rows = parsed.filter(F.col("roles").isNotNull()).select(*key_cols, F.posexplode(zipped).alias("pos", "_z"))
    return rows.select(*key_cols, F.col("pos").cast("int").alias("pos"), F.col("_z.role").alias("role"), F.col("_z.ref_role").alias("ref_role"))
