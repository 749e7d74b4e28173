"""Declared Spark schemas of the catalogue tables and the request log.

Tables are always read with these schemas, never inferred, so that a file
whose columns drift fails loudly instead of yielding silently wrong rows.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# polygon -> ring -> vertex -> [x, y], as GeoJSON MultiPolygon coordinates
GEOM = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))
VERTICES = ArrayType(ArrayType(DoubleType()))


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


ASSET_TEXT_COLUMNS = [
    "name",
    "description",
    "origin_era",
    "main_era",
    "toponym",
    "existence",
    "municipality",
    "bibliography",
    "notes",
]

LINK_TEXT_COLUMNS = [
    "name",
    "ref_name",
    "date_ante",
    "date_post",
    "date_kind",
    "function",
    "bibliography",
    "notes",
]

ASSETS = _s(("id", LongType()), *[(c, StringType()) for c in ASSET_TEXT_COLUMNS], ("geom", GEOM))

DRAFT_COLUMNS = [
    ("owner_id", LongType()),
    ("updated_at", TimestampType()),
    ("review_message", StringType()),
    ("status", IntegerType()),
]

ASSET_DRAFTS = _s(*[(f.name, f.dataType) for f in ASSETS.fields], *DRAFT_COLUMNS)

ASSET_AUDIT = _s(("user_id", LongType()), ("asset_id", LongType()), ("ts", TimestampType()))

LINKS = _s(
    ("id", LongType()),
    ("asset_id", LongType()),
    ("ref_asset_id", LongType()),
    *[(c, StringType()) for c in LINK_TEXT_COLUMNS],
)

LINK_DRAFTS = _s(
    *[(f.name, f.dataType) for f in LINKS.fields],
    *DRAFT_COLUMNS,
    ("asset_owner_id", LongType()),
    ("ref_asset_owner_id", LongType()),
)

LINK_ROLES = _s(("link_id", LongType()), ("pos", IntegerType()), ("role", StringType()), ("ref_role", StringType()))

LINK_DRAFT_ROLES = _s(*[(f.name, f.dataType) for f in LINK_ROLES.fields], ("owner_id", LongType()))

LINK_AUDIT = _s(("user_id", LongType()), ("link_id", LongType()), ("ts", TimestampType()))

USERS = _s(
    ("uid", LongType()),
    ("username", StringType()),
    ("role", StringType()),
    ("initials", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("id_min", LongType()),
    ("id_max", LongType()),
    ("email", StringType()),
)

PROVINCES = _s(
    ("gid", LongType()),
    ("cod_rip", LongType()),
    ("cod_reg", LongType()),
    ("cod_prov", LongType()),
    ("cod_cm", LongType()),
    ("cod_uts", LongType()),
    ("den_prov", StringType()),
    ("den_cm", StringType()),
    ("den_uts", StringType()),
    ("sigla", StringType()),
    ("tipo_uts", StringType()),
    ("shape_leng", DecimalType(38, 11)),
    ("shape_area", DecimalType(38, 11)),
    ("geom", GEOM),
    ("centroid", ArrayType(DoubleType())),
)

VOCABULARIES = _s(("vocabulary", StringType()), ("name", StringType()), ("row_order", IntegerType()))

REQUESTS = _s(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("sent_at", TimestampType()),
    ("actor_id", LongType()),
    ("endpoint", StringType()),
    ("body", StringType()),
)

# Asset and link changes served earlier, already parsed.
REQUEST_ARCHIVE = _s(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("actor_id", LongType()),
    ("endpoint", StringType()),
    ("asset_id", LongType()),
    ("link_id", LongType()),
    ("owner_id", LongType()),
    ("accepted", BooleanType()),
)

# The eleven catalogue tables, in their canonical order.
CATALOG_TABLES: dict[str, StructType] = {
    "assets": ASSETS,
    "asset_drafts": ASSET_DRAFTS,
    "asset_audit": ASSET_AUDIT,
    "links": LINKS,
    "link_drafts": LINK_DRAFTS,
    "link_roles": LINK_ROLES,
    "link_draft_roles": LINK_DRAFT_ROLES,
    "link_audit": LINK_AUDIT,
    "users": USERS,
    "provinces": PROVINCES,
    "vocabularies": VOCABULARIES,
}

# Columns by which stored changes remove rows of a table.
CHANGE_KEYS: dict[str, list[str]] = {
    "assets": ["id"],
    "asset_drafts": ["id", "owner_id"],
    "asset_audit": ["asset_id"],
    "links": ["id"],
    "link_drafts": ["id", "owner_id"],
    "link_roles": ["link_id"],
    "link_draft_roles": ["link_id", "owner_id"],
    "link_audit": ["link_id"],
    "users": ["uid"],
}

# Typed, normalised form of one asset or link change request.
PARSED_REQUEST = _s(
    ("request_id", LongType()),
    ("received_at", TimestampType()),
    ("actor_id", LongType()),
    ("endpoint", StringType()),
    ("body_ok", BooleanType()),
    ("bad_number", BooleanType()),
    ("id", LongType()),
    ("owner_id", LongType()),
    ("status", IntegerType()),
    ("review_message", StringType()),
    *[(c, StringType()) for c in ASSET_TEXT_COLUMNS],
    ("vertices", VERTICES),
    ("asset_id", LongType()),
    ("ref_asset_id", LongType()),
    ("ref_name", StringType()),
    ("date_ante", StringType()),
    ("date_post", StringType()),
    ("date_kind", StringType()),
    ("function", StringType()),
    ("roles", ArrayType(StringType())),
    ("ref_roles", ArrayType(StringType())),
)
