"""Each job against its reference SQL in DuckDB, on regular and dirty tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from sitecat.operators import reference_sql as ref
from sitecat.plans import jobs

TABLES = [
    "assets", "asset_drafts", "asset_audit", "links", "link_drafts", "link_roles",
    "link_draft_roles", "link_audit", "users", "provinces", "vocabularies", "requests",
]

CASES = {
    "assets_with_contributors": (jobs.assets_with_contributors, ref.ASSETS_WITH_CONTRIBUTORS_SQL),
    "asset_drafts_with_owner": (jobs.asset_drafts_with_owner, ref.ASSET_DRAFTS_WITH_OWNER_SQL),
    "review_backlog": (jobs.review_backlog, ref.REVIEW_BACKLOG_SQL),
    "draft_status_counts": (jobs.draft_status_counts, ref.DRAFT_STATUS_COUNTS_SQL),
    "user_draft_counts": (jobs.user_draft_counts, ref.USER_DRAFT_COUNTS_SQL),
    "used_ids": (jobs.used_ids, ref.USED_IDS_SQL),
    "last_used_id": (jobs.last_used_id, ref.LAST_USED_ID_SQL),
    "next_free_id": (jobs.next_free_id, ref.NEXT_FREE_ID_SQL),
    "referenced_assets": (jobs.referenced_assets, ref.REFERENCED_ASSETS_SQL),
    "blocked_link_drafts": (jobs.blocked_link_drafts, ref.BLOCKED_LINK_DRAFTS_SQL),
    "link_review_queue": (jobs.link_review_queue, ref.LINK_REVIEW_QUEUE_SQL),
    "asset_review_queue": (jobs.asset_review_queue, ref.ASSET_REVIEW_QUEUE_SQL),
    "own_drafts": (jobs.own_drafts, ref.OWN_DRAFTS_SQL),
    "contributed_assets": (jobs.contributed_assets, ref.CONTRIBUTED_ASSETS_SQL),
    "contributed_links": (jobs.contributed_links, ref.CONTRIBUTED_LINKS_SQL),
    "filter_id_range": (jobs.filter_id_range_from_3000, ref.FILTER_ID_RANGE_FROM_3000_SQL),
    "filter_equals": (jobs.filter_equals_rudere, ref.FILTER_EQUALS_RUDERE_SQL),
    "filter_contains": (jobs.filter_contains_crollo_valdi, ref.FILTER_CONTAINS_CROLLO_VALDI_SQL),
    "suggest_municipalities": (jobs.suggest_municipalities_san, ref.SUGGEST_MUNICIPALITIES_SAN_SQL),
    "suggest_toponyms": (jobs.suggest_toponyms_loc, ref.SUGGEST_TOPONYMS_LOC_SQL),
    "vocabulary_terms": (jobs.vocabulary_main_era, ref.VOCABULARY_MAIN_ERA_SQL),
    "sort_page": (jobs.sort_page_toponym, ref.SORT_PAGE_TOPONYM_SQL),
    "all_footprints": (jobs.all_footprints, ref.ALL_FOOTPRINTS_SQL),
    "flip_coordinates": (jobs.flip_coordinates, ref.FLIP_COORDINATES_SQL),
    "latest_events": (jobs.latest_events_default, ref.LATEST_EVENTS_SQL),
    "batch_next_ids": (jobs.batch_next_ids, ref.BATCH_NEXT_IDS_SQL),
    "with_total_count": (jobs.with_total_count_mulino, ref.WITH_TOTAL_COUNT_MULINO_SQL),
    "search_assets": (jobs.search_assets_torre, ref.SEARCH_ASSETS_TORRE_SQL),
    "links_with_roles": (jobs.links_with_roles, ref.LINKS_WITH_ROLES_SQL),
    "link_drafts_with_roles": (jobs.link_drafts_with_roles, ref.LINK_DRAFTS_WITH_ROLES_SQL),
    "present_assets": (jobs.present_assets, ref.PRESENT_ASSETS_SQL),
    "normalize_blanks": (jobs.normalize_blanks, ref.NORMALIZE_BLANKS_SQL),
    "user_dashboard": (jobs.user_dashboard, ref.USER_DASHBOARD_SQL),
    "asset_change_history": (jobs.asset_change_history, ref.ASSET_CHANGE_HISTORY_SQL),
    "draft_changes": (jobs.draft_changes, ref.DRAFT_CHANGES_SQL),
    "asset_networks": (jobs.asset_networks, ref.ASSET_NETWORKS_SQL),
    "catalogue_integrity_report": (jobs.catalogue_integrity_report, ref.CATALOGUE_INTEGRITY_REPORT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, root, name):
    job, sql = CASES[name]
    got = _rows(job(spark, root).collect())
    want = _rows(_duck(root, sql))
    assert got == want, f"{name}: only spark {list((got - want).items())[:3]} only sql {list((want - got).items())[:3]}"
