"""Many searches in one job: every logged search answered together.

A naive plan joins every request with every row, filters, and sorts what is left.
Instead:

1. Requests are reduced to distinct *filters* (what matches) and, per
   filter, the sort orders and page ends asked for.
2. Rows meet filters through an equi-join on the filter's most selective
   condition: an exact id, an endpoint id, a lower-case trigram of its longest
   literal term (in just the columns that filters need), or an exact existence
   value.  Filters with none of these (no filter at all, only an id range, only
   very short terms) meet the rows of their id range.  The full predicate, the
   same Column logic as the single search, is tested right there.
3. Matches are never stored: a filter may match a large share of the table, once
   for each sort order.  ``total`` is a count of them; for the pages, only rows that
   can still be on one are sent on.  The last row of the pages asked for, taken from
   a quarter of the table, is never before the last one of the whole table, so it
   bounds what has to be ranked.  Bounds come from ever larger parts of the table,
   the last ranks from the whole table.
4. Each request takes its slice of ranks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.functions import text
from sitecat.operators.rangejoin import range_join
from sitecat.session import checkpoint_root, stored
from sitecat.sources import requests as rq

GRAM = 3
PART = 4  # each part of the table that gives bounds is so many times the one before
FIRST_PART_ROWS = 10_000
_WILDCARDS = r"[%_\\]"


@dataclass(frozen=True)
class SearchShape:
    """How a search kind maps client query keys onto row columns."""

    term_columns: dict[str, str]  # client key -> text column matched with ILIKE
    equal_columns: dict[str, str]  # client key -> bigint column matched when the term is an integer
    exact_columns: dict[str, str]  # client key -> text column matched exactly
    sort_columns: dict[str, str]  # client key -> sort column


def parse_search_requests(requests: DataFrame, endpoint: str, shape: SearchShape) -> DataFrame:
    """One row per well-formed search request: paging, sort and filter terms.

    Requests with a missing or non-integer limit or page, a value below 1, a
    query that is not a JSON object, or an ID filter with a fraction give no
    row.
    """
    reqs = rq.distinct_requests(requests, [endpoint]).withColumn("_v", rq.parse_json_object(F.col("body")))
    v = F.col("_v")
    limit, _ = rq.int_field(v, "$.limit")
    page, _ = rq.int_field(v, "$.page")
    asc, _ = rq.int_field(v, "$.ascending")
    query = rq.field(v, "$.query")
    q = rq.parse_json_object(F.when(F.schema_of_variant(query) == "STRING", F.try_variant_get(query, "$", "string")))
    order_key = F.try_variant_get(v, "$.orderBy", "string")
    mapping = F.create_map(*[x for k, c in shape.sort_columns.items() for x in (F.lit(k), F.lit(c))])
    cols = [
        "request_id",
        limit.alias("limit"),
        page.alias("page"),
        (F.coalesce(asc, F.lit(0)) == 1).alias("ascending"),
        F.coalesce(mapping[F.coalesce(order_key, F.lit(""))], F.lit("id")).alias("order_by"),
        q.alias("_q"),
    ]
    # Some thirty fields are read from the parsed query: stored once, not parsed anew for each.
    checkpoint_root(requests.sparkSession)
    out = reqs.select(*cols).checkpoint()
    terms = {k: text.clean_text(F.try_variant_get(F.col("_q"), f"$.{k}", "string")) for k in ["id", *shape.term_columns, *shape.equal_columns, *shape.exact_columns]}
    eq, lo, hi, ok = text.id_spec_filter_parts(terms["id"])
    out = out.select(
        "*",
        eq.alias("f_id_eq"),
        lo.alias("f_id_lo"),
        hi.alias("f_id_hi"),
        ok.alias("_id_ok"),
        *[terms[k].alias(f"t_{c}") for k, c in shape.term_columns.items()],
        *[F.when(text.is_int_text(terms[k]), text.int_from_text(terms[k])).alias(f"e_{c}") for k, c in shape.equal_columns.items()],
        *[terms[k].alias(f"x_{c}") for k, c in shape.exact_columns.items()],
    )
    good = F.col("_q").isNotNull() & (F.col("limit") >= 1) & (F.col("page") >= 1) & F.col("_id_ok")
    return out.filter(F.coalesce(good, F.lit(False))).drop("_q", "_id_ok")


def _filter_columns(shape: SearchShape) -> list[str]:
    return (
        ["f_id_eq", "f_id_lo", "f_id_hi"]
        + [f"t_{c}" for c in shape.term_columns.values()]
        + [f"e_{c}" for c in shape.equal_columns.values()]
        + [f"x_{c}" for c in shape.exact_columns.values()]
    )


def _longest_run(term: Column) -> Column:
    """Longest lower-case stretch of a term free of wildcards and escapes."""
    runs = F.split(F.lower(term), _WILDCARDS)
    return F.get(F.array_sort(runs, lambda a, b: F.length(b) - F.length(a)), 0)


def _contains(value: Column, column: str) -> Column:
    """Whether a row's text fits the filter's term; a term without wildcards needs no pattern."""
    plain = F.col(f"w_{column}")
    return F.when(plain.isNotNull(), F.coalesce(F.contains(F.lower(value), plain), F.lit(False))).otherwise(text.ilike(value, F.col(f"p_{column}")))


def _predicate(shape: SearchShape) -> Column:
    cond = text.id_bounds_condition(F.col("id"), F.col("f_id_eq"), F.col("f_id_lo"), F.col("f_id_hi"))
    for c in shape.equal_columns.values():
        e = F.col(f"e_{c}")
        cond = cond & (e.isNull() | F.coalesce(F.col(c) == e, F.lit(False)))
    for c in shape.exact_columns.values():
        x = F.col(f"x_{c}")
        cond = cond & (x.isNull() | F.coalesce(F.col(c) == x, F.lit(False)))
    for c in shape.term_columns.values():
        cond = cond & (F.col(f"p_{c}").isNull() | _contains(F.col(c), c))
    return cond


def _routed(filters: DataFrame, rows: DataFrame, shape: SearchShape) -> DataFrame:
    """Filters with the condition through which they meet rows: ``_route``, its column ``_on``, and what it looks for."""
    term_cols = list(shape.term_columns.values())
    runs = F.array(*[F.struct(F.lit(c).alias("col"), _longest_run(F.col(f"t_{c}")).alias("run")) for c in term_cols])
    best = F.get(F.array_sort(F.filter(runs, lambda r: F.length(r["run"]) >= GRAM), lambda a, b: F.length(b["run"]) - F.length(a["run"])), 0)
    routes = [F.when(F.col("f_id_eq").isNotNull(), F.struct(F.lit("equal").alias("route"), F.lit("id").alias("on")))]
    routes += [F.when(F.col(f"e_{c}").isNotNull(), F.struct(F.lit("equal").alias("route"), F.lit(c).alias("on"))) for c in shape.equal_columns.values()]
    routes += [F.when(F.col("_best").isNotNull(), F.struct(F.lit("gram").alias("route"), F.col("_best.col").alias("on")))]
    routes += [F.when(F.col(f"x_{c}").isNotNull(), F.struct(F.lit("equal").alias("route"), F.lit(c).alias("on"))) for c in shape.exact_columns.values()]
    routes += [F.struct(F.lit("range").alias("route"), F.lit("id").alias("on"))]
    bounds = rows.agg(F.min("id").alias("_min"), F.max("id").alias("_max"))
    f = filters.withColumn("_best", best).withColumn("_by", F.coalesce(*routes)).crossJoin(F.broadcast(bounds))
    # LIKE patterns are built once per filter, not once per row.
    terms = [F.col(f"t_{c}") for c in term_cols]
    return f.select(
        *[c for c in filters.columns if not c.startswith("t_")],
        *[text.like_pattern(t).alias(f"p_{c}") for c, t in zip(term_cols, terms)],
        *[F.when(~t.rlike(_WILDCARDS), F.lower(t)).alias(f"w_{c}") for c, t in zip(term_cols, terms)],
        F.col("_by.route").alias("_route"),
        F.col("_by.on").alias("_on"),
        F.substring(F.col("_best.run"), 1, GRAM).alias("_gram"),
        F.greatest("f_id_lo", "_min").alias("_lo"),
        F.least("f_id_hi", "_max").alias("_hi"),
    )


def _matches(rows: DataFrame, filters: DataFrame, routes: list[tuple[str, str]], shape: SearchShape) -> DataFrame:
    """Every row beside every filter it fulfils, once: a filter has one route, and a row one place on it."""
    met = [rows.crossJoin(filters.limit(0))]
    keys = {"id": "f_id_eq"} | {c: f"e_{c}" for c in shape.equal_columns.values()} | {c: f"x_{c}" for c in shape.exact_columns.values()}
    for route, on in routes:
        own = filters.filter((F.col("_route") == route) & (F.col("_on") == on))
        if route == "equal":
            met.append(rows.join(own, F.col(on) == F.col(keys[on])))
        elif route == "gram":
            s = F.lower(F.col(on))
            grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(s) - GRAM + 1, F.lit(1))), lambda i: F.substring(s, i, GRAM))
            spelt = rows.filter(F.length(F.col(on)) >= GRAM).withColumn("_has", F.explode(F.array_distinct(grams)))
            met.append(spelt.join(own, F.col("_has") == F.col("_gram")))
        else:
            met.append(range_join(rows, "id", own, "_lo", "_hi"))
    columns = rows.columns + filters.columns
    return reduce(DataFrame.unionByName, [m.select(*columns) for m in met]).filter(_predicate(shape))


def _sort_key(shape: SearchShape, numeric: set[str]) -> Column:
    """What ``order_by`` sorts by, to be read upwards if ``ascending``, else downwards.

    Numeric columns sort by number, text columns by text.  Nulls come last upwards and
    first downwards; ties go by id upwards either way.
    """
    number, words, missing = F.lit(None).cast("bigint"), F.lit(None).cast("string"), F.lit(False)
    for col in sorted(set(shape.sort_columns.values())):
        chosen = F.col("order_by") == F.lit(col)
        missing = F.when(chosen, F.col(col).isNull()).otherwise(missing)
        if col in numeric:
            number = F.when(chosen, F.col(col).cast("bigint")).otherwise(number)
        else:
            words = F.when(chosen, F.col(col).cast("string")).otherwise(words)
    tie = F.when(F.col("ascending"), F.col("id")).otherwise(F.bitwise_not(F.col("id")))
    return F.struct(missing.alias("missing"), number.alias("number"), words.alias("words"), tie.alias("tie"))


def _first_ranks(matches: DataFrame, sorts: DataFrame, key: Column) -> DataFrame:
    """The first ``top_n`` matches of every sort order, with ``rank``; those behind its ``bound`` are not looked at."""
    m = matches.join(sorts, "filter_no").withColumn("_key", key)
    within = F.when(F.col("ascending"), F.col("_key") <= F.col("bound")).otherwise(F.col("_key") >= F.col("bound"))
    m = m.filter(F.col("bound").isNull() | within).select("sort_no", "ascending", "top_n", "id", "_key")
    # One of the two is null throughout a sort order.
    order = [F.when(F.col("ascending"), F.col("_key")).asc(), F.when(~F.col("ascending"), F.col("_key")).desc()]
    return m.withColumn("rank", F.row_number().over(Window.partitionBy("sort_no").orderBy(*order))).filter(F.col("rank") <= F.col("top_n"))


def batch_search(requests: DataFrame, rows: DataFrame, shape: SearchShape, endpoint: str) -> DataFrame:
    """(request_id, position, id, total) for every well-formed logged search."""
    checkpoint_root(requests.sparkSession)
    numeric = {f.name for f in rows.schema.fields if f.dataType.typeName() in ("long", "integer")}
    used = {"id", *shape.term_columns.values(), *shape.equal_columns.values(), *shape.exact_columns.values(), *shape.sort_columns.values()}
    rows = stored(rows.filter(F.col("id").isNotNull()).select(*sorted(used)), "rows")
    fcols = _filter_columns(shape)
    # A page so far out that its last rank overflows has no rows.
    reqs = parse_search_requests(requests, endpoint, shape).withColumn("_end", F.try_multiply(F.col("limit"), F.col("page")))
    reqs = stored(reqs.filter(F.col("_end").isNotNull()).withColumn("filter_id", F.sha2(F.to_json(F.struct(*fcols)), 256)), "searches")
    filters = reqs.select("filter_id", *fcols).dropDuplicates(["filter_id"]).withColumn("filter_no", F.monotonically_increasing_id())
    filters = stored(_routed(filters, rows, shape), "filters")
    order = ["filter_id", "order_by", "ascending"]
    sorts = reqs.groupBy(*order).agg(F.max("_end").alias("top_n")).join(filters.select("filter_id", "filter_no"), "filter_id")
    sorts = stored(sorts.withColumn("sort_no", F.monotonically_increasing_id()), "sorts")
    filters = filters.drop("filter_id")
    # At most one route for each column.
    routes = sorted((r["_route"], r["_on"]) for r in filters.select("_route", "_on").distinct().collect())

    key = _sort_key(shape, numeric)
    # Stored tables are of known size: small ones go to the rows, not the rows to them.
    asked = sorts.drop("filter_id")
    bounded = asked.withColumn("bound", F.lit(None).cast("struct<missing:boolean,number:bigint,words:string,tie:bigint>"))
    parts, size = 1, rows.count()
    while size > FIRST_PART_ROWS * parts:
        parts *= PART
    while parts > 1:
        some = rows.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0)
        last = _first_ranks(_matches(some, filters, routes, shape), bounded, key).filter(F.col("rank") == F.col("top_n"))
        bounded = stored(asked.join(last.select("sort_no", F.col("_key").alias("bound")), "sort_no", "left"), "bounds")
        parts //= PART
    ranked = _first_ranks(_matches(rows, filters, routes, shape), bounded, key).select("sort_no", "id", "rank")

    totals = stored(_matches(rows, filters, routes, shape).groupBy("filter_no").agg(F.count(F.lit(1)).alias("total")), "totals")
    pages = reqs.select("request_id", *order, "limit", (F.col("_end") - F.col("limit")).alias("_before")).join(sorts, order).join(totals, "filter_no")
    position = F.col("rank") - F.col("_before")
    paged = pages.select("request_id", "sort_no", "limit", "_before", "total").join(ranked, "sort_no").filter(position.between(1, F.col("limit")))
    return paged.select("request_id", position.cast("int").alias("position"), "id", F.col("total").cast("bigint").alias("total"))
