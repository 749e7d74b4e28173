"""Stored results of changes, user administration, wide ranges and text export.

All users, sites and requests are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from sitecat.operators import users, workflow
from sitecat.operators.batch import apply_change_batch
from sitecat.operators.components import connected_components
from sitecat.operators.rangejoin import range_join
from sitecat.session import scratch_path
from sitecat.sources import export, schemas
from sitecat.sources.catalog import Catalog
from sitecat.sources.changes import StoredChanges, TableChange, compact, open_compacted, replaced, with_stored_changes
from test_workflow import R, Log, _asset_body, _empty, _outcomes


def _user(uid: int, name: str, lo: int = -1, hi: int = -1) -> dict:
    return {"uid": uid, "username": name, "role": "schedatore", "id_min": lo, "id_max": hi}


@pytest.fixture
def catalog(spark) -> Catalog:
    people = [(k, f"u{k}", "revisore" if k == R else "schedatore", "XX", "A", "B", -1, -1, None) for k in range(1, 7)]
    return _empty(spark).with_tables(users=spark.createDataFrame(people, schemas.USERS))


def test_changed_tables_are_stored(spark, catalog):
    requests = Log(spark).batch((R, "assets/create", _asset_body(150)), (R, "assets/create", {"id": "x"}))
    with_range = catalog.with_tables(users=_empty(spark).users)
    path = scratch_path(spark, "test-changes")
    outcomes = workflow.save_changes(workflow.create_assets(with_range, requests), path)
    assert {r.request_id: r.accepted for r in outcomes.collect()} == {1: True, 2: False}
    assert [r.id for r in spark.read.parquet(f"{path}/assets").collect()] == [150]
    assert [r.user_id for r in spark.read.parquet(f"{path}/asset_audit").collect()] == [R]


def test_a_refused_request_blocks_nobody(spark, catalog):
    log = Log(spark)
    edits = [{"mod": [_user(3, "first")]}, {"mod": [_user(3, "second"), _user(4, "second")]}, {"mod": [_user(4, "third")]}]
    result = users.upsert_users(catalog, log.batch(*((R, "users/upsert", e) for e in edits)))
    assert {k: r.reason for k, r in _outcomes(result).items()} == {1: None, 2: "conflict", 3: None}
    names = {r.uid: r.username for r in result.catalog.users.collect()}
    assert names[3] == "first" and names[4] == "third"


def test_the_last_entry_for_a_user_holds(spark, catalog):
    result = users.upsert_users(catalog, Log(spark).batch((R, "users/upsert", {"mod": [_user(5, "old"), _user(5, "new")]})))
    assert [r.username for r in result.catalog.users.filter("uid = 5").collect()] == ["new"]


def test_a_range_of_any_length_is_checked(spark, catalog):
    draft = workflow.create_assets(_empty(spark), Log(spark).batch((1, "assets/create", _asset_body(10)))).catalog.asset_drafts
    requests = Log(spark).batch((R, "users/upsert", {"mod": [_user(3, "a", 1, 9_000_000_000_000)]}))
    assert [r.id for r in users.id_range_conflicts(catalog.with_tables(asset_drafts=draft), requests).collect()] == [10]


def test_range_join_finds_all_pairs(spark):
    rng = random.Random(1)
    top = 2**63 - 1
    points = sorted({rng.randint(-top, top) >> rng.randint(0, 62) for _ in range(80)} | {-top - 1, top})
    ranges = [tuple(sorted((rng.choice(points) + rng.choice([0, 0, 1]) * (k % 2 == 0), rng.choice(points)))) for k in range(60)]
    ranges = [(max(-top - 1, lo), min(top, hi)) for lo, hi in ranges] + [(-top - 1, top), (5, 4)]
    p = spark.createDataFrame([(x,) for x in points], "x long")
    r = spark.createDataFrame([(k, lo, hi) for k, (lo, hi) in enumerate(ranges)], "k int, lo long, hi long")
    found = sorted((row.k, row.x) for row in range_join(p, "x", r, "lo", "hi").collect())
    assert found == sorted((k, x) for k, (lo, hi) in enumerate(ranges) for x in points if lo <= x <= hi)


def test_link_export_keeps_every_text(spark):
    texts = ["", None, '"', '""', "a\nb", "c,d", " e ", "\\"]
    columns = [f.name for f in schemas.LINKS.fields]
    rows = [tuple(k if c == "id" else None if c in ("asset_id", "ref_asset_id") else text for c in columns) for k, text in enumerate(texts)]
    catalog = _empty(spark).with_tables(links=spark.createDataFrame(rows, schemas.LINKS))
    back = export.export_link_layer(catalog, scratch_path(spark, "test-export")).collect()
    assert sorted(map(repr, (r["notes"] for r in back))) == sorted(map(repr, texts))


def test_components_of_long_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(200, 200), (301, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in range(7, 40)}, 300: 300, 301: 300}


def _approved(spark, names: dict[int, str]) -> TableChange:
    columns = [f.name for f in schemas.ASSETS.fields]
    rows = [tuple({"id": k, "name": name}.get(c) for c in columns) for k, name in names.items()]
    return replaced(spark.createDataFrame(rows, schemas.ASSETS), ["id"])


def _names(catalog: Catalog) -> list[tuple[int, str]]:
    return sorted((r["id"], r["name"]) for r in catalog.assets.collect())


def test_later_changes_win_whatever_folder_they_are_read_from(spark, catalog):
    base = catalog.with_tables(assets=_approved(spark, {1: "a", 2: "b", 3: "c"}).added)
    gone = TableChange(removed=spark.createDataFrame([(2,), (4,)], "id long"))
    first = StoredChanges(scratch_path(spark, "test-first")).add({"assets": _approved(spark, {1: "A", 4: "D"})}, 0)
    first = first.add({"assets": gone}, 1).seal(spark)
    second = StoredChanges(scratch_path(spark, "test-second")).add({"assets": _approved(spark, {4: "again", 5: "E"})}, 2).seal(spark)
    assert _names(with_stored_changes(base, [first])) == [(1, "A"), (3, "c")]
    read_back = [StoredChanges.open(spark, s.root) for s in (second, first)]
    merged = with_stored_changes(base, read_back)
    assert _names(merged) == [(1, "A"), (3, "c"), (4, "again"), (5, "E")]
    assert merged.links is base.links
    path = scratch_path(spark, "test-compacted")
    compact(base, read_back, path)
    assert _names(open_compacted(base, path)) == _names(merged)


def test_unchanged_rows_are_not_written(spark, catalog):
    reviewers = catalog.with_tables(users=_empty(spark).users, assets=_approved(spark, {150: "old", 151: "other"}).added)
    path = scratch_path(spark, "test-changes")
    workflow.save_changes(workflow.edit_approved_assets(reviewers, Log(spark).batch((R, "assets/edit", _asset_body(150)))), path)
    stored = StoredChanges.open(spark, path)
    assert stored.folders == {"assets", "assets-removed", "asset_audit"}
    assert [r["id"] for r in spark.read.parquet(f"{path}/assets").collect()] == [150]
    assert _names(with_stored_changes(reviewers, [stored])) == [(150, "Torre 150"), (151, "other")]


def test_a_batch_gives_the_catalogue_of_its_steps(spark):
    """A new site that is created, submitted and approved in one batch ends up approved."""
    start, log = _empty(spark), Log(spark)
    requests = log.batch(
        (1, "assets/create", _asset_body(10)), (1, "assets/create", _asset_body(11)), (1, "assets/submit", {}),
        (R, "assets/approve", {"id": 10, "id_utente": 1}), (R, "assets/return", {"id": 11, "id_utente": 1, "msg_validatore": "Why?"}),
    )
    result = apply_change_batch(start, requests)
    assert all(r["accepted"] for r in result.outcomes.collect())
    assert _names(result.catalog) == [(10, "Torre 10")]
    assert [(r["id"], r["status"], r["review_message"]) for r in result.catalog.asset_drafts.collect()] == [(11, 1, "Why?")]
    assert [r["user_id"] for r in result.catalog.asset_audit.collect()] == [1]
    assert sorted(r["title"] for r in result.log.collect()) == ["Crea bene", "Crea bene", "Valida bene"]
