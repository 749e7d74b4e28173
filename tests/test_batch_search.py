"""Logged searches answered in one job equal the same searches run one by one."""

from __future__ import annotations

import json
import os
import re

import pytest

from sitecat.functions.text import IdSpecError
from sitecat.operators import search
from sitecat.sources.catalog import load_catalog, load_requests

ASSET_KEYS = {
    "identificazione": "name", "descrizione": "description", "comune": "municipality", "macroEpocaCar": "main_era",
    "macroEpocaOrig": "origin_era", "bibliografia": "bibliography", "note": "notes", "toponimo": "toponym",
    "schedatori_iniziali": "contributors",
}
ASSET_SORT = {"id": "id", "identificazione": "name", "descrizione": "description", "comune": "municipality", "esistenza": "existence",
              "macroEpocaCar": "main_era", "macroEpocaOrig": "origin_era", "toponimo": "toponym", "bibliografia": "bibliography", "note": "notes"}
LINK_KEYS = {
    "denominazione": "name", "denominazioner": "ref_name", "bibliografia": "bibliography", "data_ante": "date_ante",
    "data_post": "date_post", "tipodata": "date_kind", "funzione": "function", "note": "notes", "schedatori_iniziali": "contributors",
}
LINK_SORT = {"id": "id", "id_bene": "asset_id", "id_bener": "ref_asset_id", "denominazione": "name", "denominazioner": "ref_name",
             "data_ante": "date_ante", "data_post": "date_post", "tipodata": "date_kind", "funzione": "function",
             "bibliografia": "bibliography", "note": "notes", "ruolo": "roles", "ruolor": "ref_roles"}


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip(" \t\n\r\x00\x0b")):
        return int(v.strip(" \t\n\r\x00\x0b"))
    return None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _parse(body):
    try:
        b = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(b, dict):
        return None
    limit, page = _int(b.get("limit")), _int(b.get("page"))
    q = b.get("query")
    try:
        q = json.loads(q) if isinstance(q, str) else None
    except ValueError:
        return None
    if not isinstance(q, dict) or limit is None or page is None or limit < 1 or page < 1:
        return None
    return b, q, limit, page


def _expected(cat, kind, body):
    parsed = _parse(body)
    if parsed is None:
        return []
    b, q, limit, page = parsed
    asc = 1 if _int(b.get("ascending")) == 1 else 0
    order = b.get("orderBy")
    order = order if isinstance(order, str) else ""
    try:
        if kind == "assets":
            terms = {c: _text(q.get(k)) for k, c in ASSET_KEYS.items()}
            df = search.search_assets(cat, _text(q.get("id")), _text(q.get("esistenza")), terms, ASSET_SORT.get(order, "id"), asc, limit, page)
        else:
            terms = {c: _text(q.get(k)) for k, c in LINK_KEYS.items()}
            df = search.search_links(cat, _text(q.get("id")), _text(q.get("id_bene")), _text(q.get("id_bener")), _text(q.get("ruolo")),
                                     _text(q.get("ruolor")), terms, LINK_SORT.get(order, "id"), asc, limit, page)
    except IdSpecError:
        return []
    return sorted((r.position, r.id, r.total) for r in df.collect())


@pytest.mark.parametrize("folder,sample", [("sf0.001", None), ("odd", 20)])
@pytest.mark.parametrize("kind", ["assets", "links"])
def test_batch_equals_single_searches(spark, data_dir, folder, sample, kind):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    cat = load_catalog(spark, root)
    reqs = load_requests(spark, root)
    endpoint = f"search/{kind}"
    logged = {r.request_id: r.body for r in reqs.filter(reqs.endpoint == endpoint).select("request_id", "body").distinct().collect()}
    ids = sorted(logged)[:sample] if sample else sorted(logged)
    op = search.batch_asset_search if kind == "assets" else search.batch_link_search
    got_all = op(cat, reqs).collect()
    for rid in ids:
        got = sorted((r.position, r.id, r.total) for r in got_all if r.request_id == rid)
        assert got == _expected(cat, kind, logged[rid]), (rid, logged[rid])


SUGGEST = {"suggest/municipality": ("comune", search.suggest_municipalities), "suggest/toponym": ("toponimo", search.suggest_toponyms),
           "suggest/name": ("identificazione", search.suggest_names)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_suggestions_equal_single_ones(spark, data_dir, folder):
    from sitecat.operators.suggest import batch_suggestions

    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    cat = load_catalog(spark, root)
    reqs = load_requests(spark, root)
    got_all = batch_suggestions(cat, reqs).collect()
    logged = reqs.filter(reqs.endpoint.isin(*SUGGEST)).select("request_id", "endpoint", "body").distinct().collect()
    for r in sorted(logged)[:25]:
        field, op = SUGGEST[r.endpoint]
        try:
            body = json.loads(r.body)
        except (TypeError, ValueError):
            body = None
        got = sorted((x.position, x.value) for x in got_all if x.request_id == r.request_id)
        if not isinstance(body, dict):
            assert got == [], r
            continue
        prefix = body.get(field)
        if not isinstance(prefix, str):
            prefix = None if r.endpoint == "suggest/name" else ""
        want = [] if prefix is None else sorted(tuple(x) for x in op(cat, prefix).collect())
        assert got == want, (r.request_id, r.body)


def _folder_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(folder) for f in files)


def test_many_searches_that_match_everything_store_no_matches(spark):
    """Right pages from a table large enough to be searched in parts, and no row stored once for each search."""
    from urllib.parse import urlparse

    from sitecat.sources.schemas import REQUESTS

    def name(i):
        return None if i % 7 == 0 else f"torre {i * 7919 % 5000:04d}"

    shape = search.batch_search.SearchShape({"identificazione": "name"}, {}, {}, {"id": "id", "identificazione": "name"})
    rows = spark.createDataFrame([(i, name(i)) for i in range(1, 24_001)], "id long, name string")
    asked = [(lo, order, up) for lo in range(1, 41) for order in ("id", "identificazione") for up in (0, 1)]
    bodies = [json.dumps({"limit": 10, "page": 3, "orderBy": o, "ascending": up, "query": json.dumps({"id": f"{lo}-"})}) for lo, o, up in asked]
    requests = spark.createDataFrame([(n, None, None, None, "search/assets", b) for n, b in enumerate(bodies)], REQUESTS)
    folder = urlparse(spark.sparkContext.getCheckpointDir()).path
    before = _folder_bytes(folder)
    got = search.batch_search.batch_search(requests, rows, shape, "search/assets").collect()
    assert _folder_bytes(folder) - before < 3_000_000  # the 24,000 rows once, not 40 times

    ids = range(1, 24_001)
    up_by_name = sorted(ids, key=lambda i: (name(i) is None, name(i) or "", i))
    down_by_name = sorted(sorted(ids), key=lambda i: (name(i) is None, name(i) or ""), reverse=True)
    orders = {("id", 1): list(ids), ("id", 0): list(ids)[::-1], ("identificazione", 1): up_by_name, ("identificazione", 0): down_by_name}
    pages = {}
    for r in got:
        pages.setdefault(r.request_id, []).append((r.position, r.id, r.total))
    for n, (lo, order, up) in enumerate(asked):
        page = [i for i in orders[order, up] if i >= lo][20:30]
        assert sorted(pages[n]) == [(p, i, 24_001 - lo) for p, i in enumerate(page, 1)], asked[n]


def test_every_way_to_meet_a_search_gives_right_pages_from_a_table_searched_in_parts(spark):
    """By term, by term with a wildcard, by endpoint and by exact text, sorted by numbers and texts with gaps and ties."""
    from sitecat.sources.schemas import REQUESTS

    table = [(i, f"Torre {i % 3}{'x' * (i % 2)}", None if i % 11 == 0 else i % 50, "rudere" if i % 4 else "esistente") for i in range(1, 12_001)]
    shape = search.batch_search.SearchShape({"nome": "name"}, {"bene": "asset_id"}, {"esistenza": "existence"}, {"nome": "name", "bene": "asset_id"})
    queries = [
        ({"nome": "TORRE 1"}, lambda r: r[1].startswith("Torre 1")),
        ({"nome": "torre%X"}, lambda r: r[1].endswith("x")),
        ({"bene": "7", "nome": "2"}, lambda r: r[2] == 7 and "2" in r[1]),
        ({"esistenza": "esistente"}, lambda r: r[3] == "esistente"),
        ({"nome": "x"}, lambda r: r[1].endswith("x")),
    ]
    asked = [(q, keep, order, up) for q, keep in queries for order in ("nome", "bene") for up in (0, 1)]
    bodies = [json.dumps({"limit": 7, "page": 2, "orderBy": o, "ascending": up, "query": json.dumps(q)}) for q, _, o, up in asked]
    requests = spark.createDataFrame([(n, None, None, None, "search/links", b) for n, b in enumerate(bodies)], REQUESTS)
    rows = spark.createDataFrame(table, "id long, name string, asset_id long, existence string")
    pages = {}
    for r in search.batch_search.batch_search(requests, rows, shape, "search/links").collect():
        pages.setdefault(r.request_id, []).append((r.position, r.id, r.total))
    for n, (_, keep, order, up) in enumerate(asked):
        c = 1 if order == "nome" else 2
        found = sorted(filter(keep, table), key=lambda r: (1,) if r[c] is None else (0, r[c]), reverse=not up)
        assert sorted(pages[n]) == [(p, r[0], len(found)) for p, r in enumerate(found[7:14], 1)], asked[n]
