"""Catalogue search: filters, sorted pages, totals, autocomplete and lists.

Filters are plain Column predicates, so Catalyst pushes ID bounds into the
Parquet scan and prunes unread columns.  A page is a top-k
(``orderBy().offset().limit()``, planned as TakeOrderedAndProject), so no
global sort of the whole table is materialised for a page.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sitecat.functions import text
from sitecat.operators import batch_search, views
from sitecat.operators.ranking import ordered_positions
from sitecat.session import stored
from sitecat.sources.catalog import Catalog
from sitecat.sources.schemas import ASSET_TEXT_COLUMNS

# Sortable asset columns; any other key sorts on id.
ASSET_SORT_KEYS = ["id", "name", "description", "municipality", "existence", "main_era", "origin_era", "toponym", "bibliography", "notes"]
# Sortable link columns; role lists sort by their JSON text.
LINK_SORT_KEYS = [
    "id", "asset_id", "ref_asset_id", "name", "ref_name", "date_ante", "date_post", "date_kind", "function", "roles", "ref_roles", "bibliography", "notes",
]
LINK_TERM_COLUMNS = ["name", "ref_name", "date_ante", "date_post", "date_kind", "function", "bibliography", "notes", "contributors"]
ASSET_TERM_COLUMNS = ASSET_TEXT_COLUMNS + ["contributors"]
SUGGESTION_LIMIT = 100
DEFAULT_LOG_LIMIT = 100


# ---------------------------------------------------------------- filters


def filter_id_range(df: DataFrame, spec: str | None, id_col: str = "id") -> DataFrame:
    """Rows whose id satisfies an ID filter text (see :func:`text.parse_id_spec`)."""
    return df.filter(text.id_spec_condition(spec, F.col(id_col)))


def contains_condition(terms: dict[str, str | None]) -> Column:
    """AND of case-insensitive 'contains' matches; blank terms are skipped."""
    cond = F.lit(True)
    for col, term in terms.items():
        t = text.py_trim(term)
        if t:
            cond = cond & text.ilike(F.col(col), text.py_like_pattern(t))
    return cond


def filter_contains(df: DataFrame, terms: dict[str, str | None]) -> DataFrame:
    return df.filter(contains_condition(terms))


def existence_condition(existence: str | None) -> Column:
    t = text.py_trim(existence)
    return F.col("existence") == F.lit(t) if t else F.lit(True)


def endpoint_condition(col: str, term: str | None) -> Column:
    """Equality on a link endpoint, dropped when the term is not an integer."""
    t = text.py_trim(term) or ""
    if re.fullmatch(r"[+-]?[0-9]+", t):
        return F.col(col) == F.lit(int(t))
    return F.lit(True)


def filter_equals(cat: Catalog, existence: str | None, asset_id: str | None, ref_asset_id: str | None) -> DataFrame:
    """Assets by exact existence and links by endpoint IDs, as (kind, id)."""
    assets = cat.assets.filter(existence_condition(existence)).select(F.lit("asset").alias("kind"), "id")
    links = cat.links.filter(endpoint_condition("asset_id", asset_id) & endpoint_condition("ref_asset_id", ref_asset_id))
    return assets.unionByName(links.select(F.lit("link").alias("kind"), "id"))


def roles_condition(role: str | None, ref_role: str | None) -> Column:
    """Match terms against the JSON text of the role lists (null padding included)."""
    cond = F.lit(True)
    for col, term in (("roles", role), ("ref_roles", ref_role)):
        t = text.py_trim(term)
        if t:
            cond = cond & text.ilike(views.roles_json(F.col(col)), text.py_like_pattern(t))
    return cond


def filter_roles(cat: Catalog, role: str | None, ref_role: str | None) -> DataFrame:
    return views.links_with_roles(cat).filter(roles_condition(role, ref_role)).select("id")


# ---------------------------------------------------------------- sorting and paging


def sort_columns(order_by: str, ascending: int | None, allowed: list[str], json_cols: tuple[str, ...] = ()) -> list[Column]:
    """Sort on one whitelisted key (else id): nulls last ascending, first
    descending, ties by id ascending."""
    key = order_by if order_by in allowed else "id"
    c = views.roles_json(F.col(key)) if key in json_cols else F.col(key)
    first = c.asc_nulls_last() if ascending == 1 else c.desc_nulls_first()
    return [first] if key == "id" else [first, F.col("id").asc()]


def page(df: DataFrame, order: list[Column], limit: int, page_no: int) -> DataFrame:
    """Ranks limit·(page−1)+1 .. limit·page of ``order``, with ``position`` from 1."""
    if limit < 1 or page_no < 1:
        raise ValueError("limit and page start at 1")
    top = df.orderBy(*order).offset(limit * (page_no - 1)).limit(limit)
    # The page holds at most `limit` rows, so this window is over the page only.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def sort_page(cat: Catalog, order_by: str | None, ascending: int | None, limit: int, page_no: int) -> DataFrame:
    order = sort_columns(order_by or "id", ascending, ASSET_SORT_KEYS)
    return page(cat.assets, order, limit, page_no).select("position", "id")


def with_total(page_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Attach ``total``, the number of matches before paging, to every page row."""
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    return page_df.crossJoin(F.broadcast(total))


def with_total_count(cat: Catalog, term: str, limit: int, page_no: int) -> DataFrame:
    """A name search page (id descending) with the match total on each row.

    An empty page yields one row (id null, total 0), since a listing reports
    its count only through its rows.
    """
    matches = filter_contains(cat.assets, {"name": term})
    rows = page(matches, [F.col("id").desc()], limit, page_no).select("id")
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    joined = F.broadcast(total).join(rows, how="left")
    return joined.select("id", F.when(F.col("id").isNull(), F.lit(0)).otherwise(F.col("total")).cast("bigint").alias("total"))


def _blank_to_empty(cols: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols]


def _add_contributors(page_rows: DataFrame, audit: DataFrame, key: str, users: DataFrame) -> DataFrame:
    """The rows of a page with their contributors; only the page's audit rows are aggregated."""
    own = audit.join(page_rows.select(F.col("id").alias(key)), key, "left_semi")
    return page_rows.join(views.contributors_of(own, key, users).withColumnRenamed(key, "id"), "id", "left")


def search_assets(
    cat: Catalog,
    id_spec: str | None = None,
    existence: str | None = None,
    terms: dict[str, str | None] | None = None,
    order_by: str = "id",
    ascending: int = 0,
    limit: int = 10,
    page_no: int = 1,
) -> DataFrame:
    """One page of approved assets with contributors and the match total.

    Contributors are looked up for the page alone, unless a term asks for them.
    """
    unknown = set(terms or {}) - set(ASSET_TERM_COLUMNS)
    if unknown:
        raise ValueError(f"no such search columns: {sorted(unknown)}")
    cond = text.id_spec_condition(id_spec, F.col("id")) & existence_condition(existence) & contains_condition(terms or {})
    by_people = bool(text.py_trim((terms or {}).get("contributors")))
    matches = (views.assets_with_contributors(cat) if by_people else cat.assets).drop("geom").filter(cond)
    order = sort_columns(order_by, ascending, ASSET_SORT_KEYS)
    rows = stored(with_total(page(matches, order, limit, page_no), matches), "page")
    if not by_people:
        rows = _add_contributors(rows, cat.asset_audit, "asset_id", cat.users)
    return rows.select("position", "total", "id", *_blank_to_empty(ASSET_TEXT_COLUMNS + ["contributors"]))


def search_links(
    cat: Catalog,
    id_spec: str | None = None,
    asset_id: str | None = None,
    ref_asset_id: str | None = None,
    roles: str | None = None,
    ref_roles: str | None = None,
    terms: dict[str, str | None] | None = None,
    order_by: str = "id",
    ascending: int = 0,
    limit: int = 10,
    page_no: int = 1,
) -> DataFrame:
    """One page of approved links with role lists, contributors and the total.

    Role lists and contributors are looked up for the page alone, unless a term or
    the order asks for them.
    """
    unknown = set(terms or {}) - set(LINK_TERM_COLUMNS)
    if unknown:
        raise ValueError(f"no such search columns: {sorted(unknown)}")
    cond = (
        text.id_spec_condition(id_spec, F.col("id"))
        & endpoint_condition("asset_id", asset_id)
        & endpoint_condition("ref_asset_id", ref_asset_id)
        & roles_condition(roles, ref_roles)
        & contains_condition(terms or {})
    )
    by_people = bool(text.py_trim((terms or {}).get("contributors")))
    by_roles = bool(text.py_trim(roles) or text.py_trim(ref_roles)) or order_by in ("roles", "ref_roles")
    base = views.links_with_roles(cat) if by_people else views.with_role_lists(cat.links, cat.link_roles) if by_roles else cat.links
    matches = base.filter(cond)
    order = sort_columns(order_by, ascending, LINK_SORT_KEYS, json_cols=("roles", "ref_roles"))
    rows = stored(with_total(page(matches, order, limit, page_no), matches), "page")
    if not (by_people or by_roles):
        own = cat.link_roles.join(rows.select(F.col("id").alias("link_id")), "link_id", "left_semi")
        rows = views.with_role_lists(rows, own)
    if not by_people:
        rows = _add_contributors(rows, cat.link_audit, "link_id", cat.users)
    text_cols = ["name", "ref_name", "date_ante", "date_post", "date_kind", "function"]
    return rows.select(
        "position",
        "total",
        "id",
        "asset_id",
        "ref_asset_id",
        *_blank_to_empty(text_cols),
        views.roles_json(F.col("roles")).alias("roles"),
        views.roles_json(F.col("ref_roles")).alias("ref_roles"),
        *_blank_to_empty(["bibliography", "notes", "contributors"]),
    )


# ---------------------------------------------------------------- client shapes


def _or_empty(c: str) -> Column:
    """A column as text, with null shown as ''."""
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def present_assets(cat: Catalog) -> DataFrame:
    """Approved assets as the sixteen client fields of a listing."""
    a = views.assets_with_contributors(cat)
    e = _or_empty
    return a.select(
        "id",
        e("name").alias("identificazione"),
        e("description").alias("descrizione"),
        e("origin_era").alias("macroEpocaOrig"),
        e("main_era").alias("macroEpocaCar"),
        e("toponym").alias("toponimo"),
        e("existence").alias("esistenza"),
        e("municipality").alias("comune"),
        e("bibliography").alias("bibliografia"),
        e("notes").alias("note"),
        e("contributors").alias("schedatori_iniziali"),
        F.lit("").alias("id_utente"),
        F.lit("").alias("status"),
        F.lit("").alias("msg_validatore"),
        F.lit(None).cast("string").alias("geojson"),
        F.lit(None).cast("string").alias("centroid"),
    )


def present_links(cat: Catalog) -> DataFrame:
    """Approved links as the nineteen client fields of a listing."""
    lk = views.links_with_roles(cat)
    e = _or_empty
    return lk.select(
        "id",
        F.lit("").alias("id_utente"),
        e("asset_id").alias("id_bene"),
        e("name").alias("denominazione"),
        e("date_ante").alias("data_ante"),
        e("date_post").alias("data_post"),
        e("date_kind").alias("tipodata"),
        F.col("roles").alias("ruolo"),
        e("ref_asset_id").alias("id_bener"),
        F.lit("").alias("id_utente_bene"),
        F.lit("").alias("id_utente_bener"),
        e("ref_name").alias("denominazioner"),
        F.col("ref_roles").alias("ruolor"),
        e("function").alias("funzione"),
        e("bibliography").alias("bibliografia"),
        e("notes").alias("note"),
        F.lit("").alias("status"),
        F.lit("").alias("msg_validatore"),
        e("contributors").alias("schedatori_iniziali"),
    )


# ---------------------------------------------------------------- autocomplete


def _suggest_distinct(cat: Catalog, col: str, prefix: str | None) -> DataFrame:
    pattern = text.py_like_pattern(prefix or "", prefix_only=True)
    values = cat.assets.filter(text.ilike(F.col(col), pattern)).select(col).distinct()
    top = values.orderBy(F.col(col).asc()).limit(SUGGESTION_LIMIT)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.col(col).asc()))).select("position", col)


def suggest_municipalities(cat: Catalog, prefix: str | None) -> DataFrame:
    """First 100 distinct municipalities starting with ``prefix`` (case-insensitive)."""
    return _suggest_distinct(cat, "municipality", prefix)


def suggest_toponyms(cat: Catalog, prefix: str | None) -> DataFrame:
    """First 100 distinct toponyms starting with ``prefix`` (case-insensitive)."""
    return _suggest_distinct(cat, "toponym", prefix)


def suggest_names(cat: Catalog, prefix: str | None) -> DataFrame:
    """First 100 asset names (repeats kept) starting with the trimmed prefix."""
    t = text.py_trim(prefix)
    if not t:
        return cat.assets.sparkSession.createDataFrame([], "position int, name string")
    matches = cat.assets.filter(text.ilike(F.col("name"), text.py_like_pattern(t, prefix_only=True)))
    order = [F.col("name").asc(), F.col("id").asc()]
    top = matches.select("name", "id").orderBy(*order).limit(SUGGESTION_LIMIT)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select("position", "name")


def vocabulary_terms(cat: Catalog, vocabulary: str) -> DataFrame:
    """Permitted terms of one vocabulary in display order, as (id, value) pairs."""
    terms = cat.vocabularies.filter(F.col("vocabulary") == F.lit(vocabulary)).select("name", "row_order").distinct()
    order = [F.col("row_order").asc(), F.col("name").asc()]
    # A vocabulary is a short picker list; ranking it in one window is cheap.
    ranked = terms.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("position", F.col("name").alias("id"), F.col("name").alias("value"))


# ---------------------------------------------------------------- activity log


def request_event_log(requests: DataFrame) -> DataFrame:
    """A log view of the request log: ts, title (endpoint), text (body)."""
    distinct = requests.dropDuplicates(["request_id"])
    return distinct.select("request_id", F.col("received_at").alias("ts"), F.col("endpoint").alias("title"), F.col("body").alias("text"))


def log_limit(limit: str | None) -> int:
    t = text.py_trim(limit) or ""
    if re.fullmatch(r"\+?[0-9]+", t) and int(t) > 0:
        return int(t)
    return DEFAULT_LOG_LIMIT


def latest_events(log: DataFrame, limit: str | None = None) -> DataFrame:
    """The newest log rows, newest first (ties: larger request_id first)."""
    n = log_limit(limit)
    order = [F.col("ts").desc(), F.col("request_id").desc()]
    top = log.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select("position", "ts", "title", "text")


def latest_requests(requests: DataFrame, limit: str | None = None) -> DataFrame:
    """:func:`latest_events` over the request log, one row per request_id.

    Repeated request_ids are exact copies, so the newest ids are found on
    (request_id, received_at) alone, and only those rows' text is fetched:
    the request bodies never go through a shuffle.
    """
    n = log_limit(limit)
    keys = requests.select("request_id", F.col("received_at").alias("ts")).distinct()
    newest = keys.orderBy(F.col("ts").desc(), F.col("request_id").desc()).limit(n)
    rows = requests.join(stored(newest.select("request_id"), "newest"), "request_id", "left_semi")
    return latest_events(request_event_log(rows), limit)


# ---------------------------------------------------------------- work lists


def own_drafts(cat: Catalog) -> DataFrame:
    """Every user's asset and link drafts, ranked by id within (owner, kind)."""
    a = cat.asset_drafts.select("owner_id", F.lit("asset").alias("kind"), "id", "status")
    lk = cat.link_drafts.select("owner_id", F.lit("link").alias("kind"), "id", "status")
    return ordered_positions(a.unionByName(lk), [F.col("id").asc()], ["owner_id", "kind"]).select(
        "owner_id", "kind", "id", "status", "position"
    )


def asset_review_queue(cat: Catalog) -> DataFrame:
    """Asset drafts in review or needing correction, ranked by (id, owner)."""
    q = cat.asset_drafts.filter(F.col("status").isin(0, 1)).select("id", "owner_id", "status", "review_message")
    return ordered_positions(q, [F.col("id").asc(), F.col("owner_id").asc()])


def link_review_queue(cat: Catalog) -> DataFrame:
    """Link drafts in review or needing correction, with endpoint flags."""
    approved = cat.assets.select(F.col("id").alias("_aid")).distinct()
    q = cat.link_drafts.filter(F.col("status").isin(0, 1)).select("id", "owner_id", "status", "asset_id", "ref_asset_id")
    a1 = approved.withColumnRenamed("_aid", "_a1")
    a2 = approved.withColumnRenamed("_aid", "_a2")
    q = q.join(a1, q.asset_id == a1._a1, "left").join(a2, q.ref_asset_id == a2._a2, "left")
    q = q.select(
        "id",
        "owner_id",
        "status",
        (F.col("asset_id").isNull() | F.col("_a1").isNotNull()).alias("asset_ok"),
        (F.col("ref_asset_id").isNull() | F.col("_a2").isNotNull()).alias("ref_asset_ok"),
    )
    return ordered_positions(q, [F.col("id").asc(), F.col("owner_id").asc()])


def _contributed(audit: DataFrame, key: str, targets: DataFrame) -> DataFrame:
    pairs = audit.select("user_id", F.col(key).alias("id")).distinct()
    pairs = pairs.join(targets.select("id").distinct(), "id", "left_semi")
    return ordered_positions(pairs, [F.col("id").asc()], ["user_id"]).select("user_id", "id", "position")


def contributed_assets(cat: Catalog) -> DataFrame:
    """Per user, the approved assets they created or changed, ranked by id."""
    return _contributed(cat.asset_audit, "asset_id", cat.assets)


def contributed_links(cat: Catalog) -> DataFrame:
    """Per user, the approved links they created or changed, ranked by id."""
    return _contributed(cat.link_audit, "link_id", cat.links)


def normalize_blanks(df: DataFrame) -> DataFrame:
    """Trim every string column (space, tab, LF, CR, NUL, VT) and turn '' into null."""
    return df.select(*[text.clean_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema.fields])


# ---------------------------------------------------------------- logged searches

ASSET_SEARCH = batch_search.SearchShape(
    term_columns={
        "identificazione": "name",
        "descrizione": "description",
        "comune": "municipality",
        "macroEpocaCar": "main_era",
        "macroEpocaOrig": "origin_era",
        "bibliografia": "bibliography",
        "note": "notes",
        "toponimo": "toponym",
        "schedatori_iniziali": "contributors",
    },
    equal_columns={},
    exact_columns={"esistenza": "existence"},
    sort_columns={
        "id": "id",
        "identificazione": "name",
        "descrizione": "description",
        "comune": "municipality",
        "esistenza": "existence",
        "macroEpocaCar": "main_era",
        "macroEpocaOrig": "origin_era",
        "toponimo": "toponym",
        "bibliografia": "bibliography",
        "note": "notes",
    },
)

LINK_SEARCH = batch_search.SearchShape(
    term_columns={
        "denominazione": "name",
        "denominazioner": "ref_name",
        "bibliografia": "bibliography",
        "data_ante": "date_ante",
        "data_post": "date_post",
        "tipodata": "date_kind",
        "funzione": "function",
        "note": "notes",
        "ruolo": "roles",
        "ruolor": "ref_roles",
        "schedatori_iniziali": "contributors",
    },
    equal_columns={"id_bene": "asset_id", "id_bener": "ref_asset_id"},
    exact_columns={},
    sort_columns={
        "id": "id",
        "id_bene": "asset_id",
        "id_bener": "ref_asset_id",
        "denominazione": "name",
        "denominazioner": "ref_name",
        "data_ante": "date_ante",
        "data_post": "date_post",
        "tipodata": "date_kind",
        "funzione": "function",
        "bibliografia": "bibliography",
        "note": "notes",
        "ruolo": "roles",
        "ruolor": "ref_roles",
    },
)


def batch_asset_search(cat: Catalog, requests: DataFrame) -> DataFrame:
    """The page of approved assets asked for by every logged asset search."""
    rows = views.assets_with_contributors(cat).drop("geom")
    return batch_search.batch_search(requests, rows, ASSET_SEARCH, "search/assets")


def batch_link_search(cat: Catalog, requests: DataFrame) -> DataFrame:
    """The page of approved links asked for by every logged link search."""
    lk = views.links_with_roles(cat)
    rows = lk.withColumn("roles", views.roles_json(F.col("roles"))).withColumn("ref_roles", views.roles_json(F.col("ref_roles")))
    return batch_search.batch_search(requests, rows, LINK_SEARCH, "search/links")
