"""Parsing the raw request log into typed rows.

Bodies arrive as JSON text written by a web client: numbers come as numbers
or strings, fields may be missing or unexpected, and some bodies are null or
truncated.  Each body is parsed once into a VARIANT, which keeps the JSON
type of every value, so "an integer or an integer string" can be told apart
from a decimal, a boolean or free text without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.functions.text import clean_text, int_from_text

CHANGE_PREFIXES = ("assets/", "links/")

_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUM_PATTERN = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Client field -> column, for text fields of asset and link bodies.
TEXT_FIELDS = {
    "descrizione": "description",
    "macroEpocaOrig": "origin_era",
    "macroEpocaCar": "main_era",
    "toponimo": "toponym",
    "esistenza": "existence",
    "comune": "municipality",
    "bibliografia": "bibliography",
    "note": "notes",
    "msg_validatore": "review_message",
    "denominazioner": "ref_name",
    "data_ante": "date_ante",
    "data_post": "date_post",
    "tipodata": "date_kind",
    "funzione": "function",
}
# Client field -> (column, type), for integer fields.
INT_FIELDS = {
    "id": ("id", "bigint"),
    "id_utente": ("owner_id", "bigint"),
    "status": ("status", "int"),
    "id_bene": ("asset_id", "bigint"),
    "id_bener": ("ref_asset_id", "bigint"),
}


def distinct_requests(requests: DataFrame, endpoints: list[str] | None = None, prefixes: tuple[str, ...] = ()) -> DataFrame:
    """Requests of the given endpoints, one row per request_id.

    A repeated request_id always repeats the whole row, so any copy will do.
    """
    cond = F.lit(False) if (endpoints or prefixes) else F.lit(True)
    if endpoints:
        cond = cond | F.col("endpoint").isin(*endpoints)
    for p in prefixes:
        cond = cond | F.col("endpoint").startswith(p)
    return requests.filter(cond).dropDuplicates(["request_id"])


def body_variant(body: Column) -> Column:
    return F.try_parse_json(body)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def text_field(v: Column, path: str) -> Column:
    """A trimmed text value; numbers become their text, blanks become null."""
    return clean_text(F.try_variant_get(v, path, "string"))


def int_field(v: Column, path: str, type_name: str = "bigint") -> tuple[Column, Column]:
    """(value, bad) for an integer field.

    JSON integers and integer strings give a value.  null, a missing field
    and a blank string give null.  Anything else gives null and bad = true.
    """
    x = field(v, path)
    t = F.schema_of_variant(x)
    s = clean_text(F.try_variant_get(x, "$", "string"))
    as_int = F.try_variant_get(x, "$", type_name)
    from_text = int_from_text(s).try_cast(type_name)
    value = F.when(t.isin(*_INT_TYPES), as_int).when(t == "STRING", from_text)
    missing = x.isNull() | (t == "VOID") | ((t == "STRING") & s.isNull())
    bad = ~missing & value.isNull()
    return value, F.coalesce(bad, F.lit(False))


def _number_or_null(e: Column) -> Column:
    return F.when(F.schema_of_variant(e).rlike(_NUM_PATTERN), F.try_variant_get(e, "$", "double"))


def vertices_field(v: Column) -> Column:
    """``polygon.latlngArr`` as array<array<double>>; non-numbers become null."""
    outer = F.try_variant_get(v, "$.polygon.latlngArr", "array<variant>")
    return F.transform(
        outer,
        lambda p: F.transform(F.try_variant_get(p, "$", "array<variant>"), _number_or_null),
    )


def text_list_field(v: Column, path: str) -> Column:
    """A list of trimmed texts, blanks null in place; missing -> []."""
    arr = F.try_variant_get(v, path, "array<variant>")
    cleaned = F.transform(arr, lambda e: clean_text(F.try_variant_get(e, "$", "string")))
    return F.coalesce(cleaned, F.array().cast("array<string>"))


def parse_change_requests(requests: DataFrame) -> DataFrame:
    """Typed, normalised asset and link change requests, one row per request_id.

    ``body_ok`` is false (and every payload column null) for a null body,
    invalid JSON or JSON that is not an object.  ``bad_number`` marks an
    integer field holding something that is not an integer.  The raw body is
    kept in ``body`` so that unreadable rows can be quarantined.  Requests that are
    parsed already stay as they are, so one parse can serve many operators.
    """
    if "body_ok" in requests.columns:
        return requests
    reqs = distinct_requests(requests, prefixes=CHANGE_PREFIXES)
    v = body_variant(F.col("body"))
    parsed = reqs.withColumn("_v", F.when(is_object(v), v))
    v = F.col("_v")
    ints = {col: int_field(v, f"$.{src}", t) for src, (col, t) in INT_FIELDS.items()}
    bad = F.lit(False)
    for _, b in ints.values():
        bad = bad | b
    name = F.coalesce(text_field(v, "$.identificazione"), text_field(v, "$.denominazione"))
    ok = v.isNotNull()
    cols = [
        "request_id",
        "received_at",
        "actor_id",
        "endpoint",
        ok.alias("body_ok"),
        (ok & bad).alias("bad_number"),
        ints["id"][0].alias("id"),
        ints["owner_id"][0].alias("owner_id"),
        ints["status"][0].alias("status"),
        text_field(v, "$.msg_validatore").alias("review_message"),
        name.alias("name"),
    ]
    for src, col in TEXT_FIELDS.items():
        if col in ("review_message", "ref_name", "date_ante", "date_post", "date_kind", "function"):
            continue
        cols.append(text_field(v, f"$.{src}").alias(col))
    cols += [
        vertices_field(v).alias("vertices"),
        ints["asset_id"][0].alias("asset_id"),
        ints["ref_asset_id"][0].alias("ref_asset_id"),
        text_field(v, "$.denominazioner").alias("ref_name"),
        text_field(v, "$.data_ante").alias("date_ante"),
        text_field(v, "$.data_post").alias("date_post"),
        text_field(v, "$.tipodata").alias("date_kind"),
        text_field(v, "$.funzione").alias("function"),
        F.when(ok, text_list_field(v, "$.ruolo")).alias("roles"),
        F.when(ok, text_list_field(v, "$.ruolor")).alias("ref_roles"),
        "body",
    ]
    return parsed.select(*cols)


def ingest_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantine): every distinct change request typed, and the
    unreadable ones with their raw body for inspection."""
    parsed = parse_change_requests(requests)
    quarantine = parsed.filter(~F.col("body_ok")).select("request_id", "received_at", "actor_id", "endpoint", "body")
    return parsed.drop("body"), quarantine


def has_asset_payload(df: DataFrame) -> Column:
    """True when a parsed body carries any asset field besides keys and status."""
    cols = ["name", "description", "origin_era", "main_era", "toponym", "existence", "municipality", "bibliography", "notes"]
    cond = F.col("vertices").isNotNull()
    for c in cols:
        cond = cond | F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- other endpoints


def parse_json_object(body: Column) -> Column:
    """The body as a VARIANT when it is a JSON object, else null."""
    v = body_variant(body)
    return F.when(is_object(v), v)
