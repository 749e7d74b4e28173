"""Autocomplete for every logged suggestion request in one job.

Requests are reduced to distinct (kind, prefix) pairs.  A prefix with a
literal start is joined to a prefix-key index (the lower-case first one to
three characters of each value); an empty prefix takes the overall first
values once; a prefix starting with a wildcard is checked against every
value of its kind.  The first 100 per prefix come from a salted top-k.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecat.functions import text
from sitecat.operators.ranking import top_k_per_group
from sitecat.operators.search import SUGGESTION_LIMIT
from sitecat.sources import requests as rq
from sitecat.sources.catalog import Catalog

KEY_MAX = 3
# endpoint -> (kind, body field, asset column)
ENDPOINTS = {
    "suggest/municipality": ("municipality", "comune", "municipality"),
    "suggest/toponym": ("toponym", "toponimo", "toponym"),
    "suggest/name": ("name", "identificazione", "name"),
}


def _requests(requests: DataFrame) -> DataFrame:
    parts = []
    for endpoint, (kind, field, _col) in ENDPOINTS.items():
        r = rq.distinct_requests(requests, [endpoint]).withColumn("_v", rq.parse_json_object(F.col("body")))
        r = r.filter(F.col("_v").isNotNull())
        x = F.try_variant_get(F.col("_v"), f"$.{field}", "variant")
        is_str = F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False))
        raw = F.try_variant_get(x, "$", "string")
        if kind == "name":
            prefix = F.when(is_str, text.trim_text(raw))
            keep = prefix.isNotNull() & (prefix != "")
        else:
            prefix = F.when(is_str, raw).otherwise(F.lit(""))
            keep = F.lit(True)
        parts.append(r.select("request_id", F.lit(kind).alias("kind"), prefix.alias("prefix")).filter(keep))
    return reduce(DataFrame.unionByName, parts)


def _values(cat: Catalog) -> DataFrame:
    """Candidate values per kind: distinct for places, one row per asset for names."""
    muni = cat.assets.select(F.lit("municipality").alias("kind"), F.col("municipality").alias("value")).distinct()
    topo = cat.assets.select(F.lit("toponym").alias("kind"), F.col("toponym").alias("value")).distinct()
    muni = muni.withColumn("row_key", F.col("value").cast("string"))
    topo = topo.withColumn("row_key", F.col("value").cast("string"))
    names = cat.assets.select(F.lit("name").alias("kind"), F.col("name").alias("value"), F.col("id").cast("string").alias("row_key"))
    return muni.unionByName(topo).unionByName(names).filter(F.col("value").isNotNull())


def batch_suggestions(cat: Catalog, requests: DataFrame) -> DataFrame:
    """(request_id, position, value) for every logged autocomplete request."""
    reqs = _requests(requests)
    specs = reqs.select("kind", "prefix").distinct()
    lit_start = F.regexp_extract(F.lower(F.col("prefix")), r"^([^%_\\]*)", 1)
    only_any = F.col("prefix").rlike(r"^%*$")
    specs = specs.withColumn("_klen", F.least(F.length(lit_start), F.lit(KEY_MAX))).withColumn(
        "_key", F.substring(lit_start, 1, KEY_MAX)
    )
    specs = specs.withColumn("_route", F.when(only_any, "all").when(F.col("_klen") > 0, "key").otherwise("scan"))
    values = _values(cat)
    keyed = values.select(
        "*", F.explode(F.sequence(F.lit(1), F.least(F.length("value"), F.lit(KEY_MAX)))).alias("_klen")
    ).withColumn("_key", F.substring(F.lower(F.col("value")), 1, F.col("_klen")))
    by_key = specs.filter(F.col("_route") == "key").withColumn("_key", F.substring(F.col("_key"), 1, F.col("_klen")))
    cand_key = by_key.join(keyed, ["kind", "_klen", "_key"]).select("kind", "prefix", "value", "row_key")
    cand_scan = specs.filter(F.col("_route") != "key").select("kind", "prefix").join(values, "kind")
    cand = cand_key.unionByName(cand_scan.select("kind", "prefix", "value", "row_key"))
    matched = cand.filter(text.ilike(F.col("value"), text.like_pattern(F.col("prefix"), prefix_only=True)))
    order = [F.col("value").asc(), F.col("row_key").asc()]
    top = top_k_per_group(matched, ["kind", "prefix"], order, SUGGESTION_LIMIT, salt_key="row_key", name="position")
    out = reqs.join(top, ["kind", "prefix"])
    return out.select("request_id", F.col("position").cast("int").alias("position"), "value")
