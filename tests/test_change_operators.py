"""Edits, returns and deletions, and the detail lookups, one clause at a time.

Cataloguers C and D and reviewer R, their sites and links are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sitecat.operators import layers, search, workflow
from sitecat.sources import schemas
from test_workflow import C, R, SQUARE, Log, _asset_body, _empty, _outcomes

D = 3
THEN = dt.datetime(2025, 1, 1)
GEOM = [[[*SQUARE, SQUARE[0]]]]
TABLES = {
    "users": [
        dict(uid=C, username="c", role="schedatore", initials="CC", id_min=10, id_max=19),
        dict(uid=R, username="r", role="revisore", initials="RR", id_min=100, id_max=199),
        dict(uid=D, username="d", role="schedatore", initials="DD", id_min=20, id_max=29),
    ],
    "assets": [dict(id=i, name=f"site {i}", notes="old", geom=GEOM) for i in (1, 2, 3, 4)],
    "asset_audit": [dict(user_id=u, asset_id=i, ts=THEN) for u, i in ((C, 1), (R, 1), (C, 2), (C, 4), (C, 4))],
    "asset_drafts": [
        dict(id=3, owner_id=C, name="mine", status=0, updated_at=THEN), dict(id=12, owner_id=C, status=2, updated_at=THEN, geom=GEOM),
        dict(id=13, owner_id=C, status=1, updated_at=THEN), dict(id=3, owner_id=D, name="rival", status=2, updated_at=THEN),
    ],
    "links": [dict(id=50, asset_id=1, ref_asset_id=2, name="tie", notes="old"), dict(id=51, asset_id=1, name="free"), dict(id=52, asset_id=2, name="held")],
    "link_roles": [dict(link_id=i, pos=0, role="seat") for i in (50, 51, 51, 52)],
    "link_audit": [dict(user_id=C, link_id=i, ts=THEN) for i in (50, 51)],
    "link_drafts": [
        dict(id=52, owner_id=C, asset_id=2, name="held", status=0, updated_at=THEN),
        dict(id=60, owner_id=C, asset_id=12, asset_owner_id=C, status=2, updated_at=THEN), dict(id=60, owner_id=D, asset_id=1, status=2, updated_at=THEN),
    ],
    "link_draft_roles": [dict(link_id=60, owner_id=o, pos=0, role="seat") for o in (C, D)],
}


@pytest.fixture(scope="module")
def catalog(spark):
    rows = lambda name, found: [tuple(r.get(f.name) for f in schemas.CATALOG_TABLES[name].fields) for r in found]
    return _empty(spark).with_tables(**{n: spark.createDataFrame(rows(n, found), schemas.CATALOG_TABLES[n]) for n, found in TABLES.items()})


def apply(spark, catalog, operate, endpoint, *requests):
    """Reasons of the requests in order, and the catalogue after them."""
    result = operate(catalog, Log(spark).batch(*((actor, endpoint, body) for actor, body in requests)))
    return [r.reason for _, r in sorted(_outcomes(result).items())], result.catalog


def ids(table, *columns):
    return sorted(tuple(r) if len(columns) > 1 else r[0] for r in table.select(*columns).collect())


def test_approved_sites_go_with_their_audit_rows(spark, catalog):
    reasons, after = apply(
        spark, catalog, workflow.delete_approved_assets, "assets/delete", (R, {"id": 4}), (R, {"id": 4}), (C, {"id": 4}), (R, {"id": 1}), (R, {"id": 3}), (R, {"id": 9}), (R, {}),
    )
    assert reasons == [None, "conflict", "forbidden", "referenced", "referenced", "not_found", "invalid"]
    assert ids(after.assets, "id") == [1, 2, 3]
    assert ids(after.asset_audit, "asset_id") == [1, 1, 2]


def test_site_drafts_go_unless_a_link_draft_needs_them(spark, catalog):
    draft = lambda i, owner: {"id": i, "id_utente": owner}
    reasons, after = apply(
        spark, catalog, workflow.delete_asset_drafts, "assets/delete_draft", (C, draft(13, C)), (C, draft(12, C)), (D, draft(3, C)), (R, draft(3, D)), (C, draft(14, C)),
    )
    assert reasons == [None, "referenced", "forbidden", None, "not_found"]
    assert ids(after.asset_drafts, "id", "owner_id") == [(3, C), (12, C)]


def test_approved_links_go_with_roles_and_audit_rows(spark, catalog):
    reasons, after = apply(spark, catalog, workflow.delete_approved_links, "links/delete", (R, {"id": 51}), (R, {"id": 52}), (C, {"id": 50}), (R, {"id": 7}))
    assert reasons == [None, "referenced", "forbidden", "not_found"]
    assert ids(after.links, "id") == [50, 52]
    assert ids(after.link_roles, "link_id") == [50, 52] and ids(after.link_audit, "link_id") == [50]


def test_link_drafts_go_with_their_roles_and_rivals_stay(spark, catalog):
    reasons, after = apply(spark, catalog, workflow.delete_link_drafts, "links/delete_draft", (C, {"id": 60, "id_utente": C}), (C, {"id": 60, "id_utente": D}))
    assert reasons == [None, "forbidden"]
    assert ids(after.link_drafts, "id", "owner_id") == [(52, C), (60, D)]
    assert ids(after.link_draft_roles, "link_id", "owner_id") == [(60, D)]


def test_reviewer_edits_replace_a_site_whole(spark, catalog):
    reasons, after = apply(spark, catalog, workflow.edit_approved_assets, "assets/edit", (R, _asset_body(1)), (R, _asset_body(9)), (C, _asset_body(2)))
    assert reasons == [None, "not_found"]
    rows = {r["id"]: r for r in after.assets.collect()}
    assert (rows[1]["name"], rows[1]["notes"], rows[2]["notes"]) == ("Torre 1", None, "old") and len(rows) == 4
    assert ids(after.asset_audit, "asset_id", "user_id").count((1, R)) == 2


def test_reviewer_edits_replace_a_link_and_its_roles(spark, catalog):
    body = {"id": 50, "id_bene": 2, "denominazione": "new", "ruolo": ["a", "b"], "ruolor": [None, "c"]}
    reasons, after = apply(spark, catalog, workflow.edit_approved_links, "links/edit", (R, body), (R, {**body, "id": 51, "id_bene": 99}))
    assert reasons == [None, "not_found"]
    link = after.links.filter("id = 50").first()
    assert (link["asset_id"], link["ref_asset_id"], link["name"], link["notes"]) == (2, None, "new", None)
    assert sorted(tuple(r) for r in after.link_roles.filter("link_id = 50").fillna("-").collect()) == [(50, 0, "a", "-"), (50, 1, "b", "c")]
    assert ids(after.link_audit, "link_id", "user_id") == [(50, C), (50, R), (51, C)]


def test_cataloguers_edit_link_drafts_or_start_one(spark, catalog):
    body = lambda i, **more: {"id": i, "id_bene": 1, "denominazione": "new", "ruolo": ["x"], **more}
    reasons, after = apply(
        spark, catalog, workflow.edit_link_drafts, "links/edit", (C, body(60, status="1")), (C, body(52)), (C, body(50, id_bene=12)), (D, body(77)), (C, body(51, status="3")),
    )
    assert reasons == [None, "locked", None, "not_found", None]
    rows = {(r["id"], r["owner_id"]): r for r in after.link_drafts.collect()}
    assert (rows[60, C]["name"], rows[60, C]["status"], rows[60, C]["updated_at"]) == ("new", 2, THEN)
    assert rows[50, C]["asset_owner_id"] == C and rows[51, C]["status"] == 3 and rows[60, D]["name"] is None
    assert ids(after.link_draft_roles, "link_id", "owner_id", "role") == [(50, C, "x"), (51, C, "x"), (60, C, "x"), (60, D, "seat")]


def test_returned_links_carry_the_message(spark, catalog):
    body = lambda i, owner, text="Why?": {"id": i, "id_utente": owner, "msg_validatore": text}
    reasons, after = apply(
        spark, catalog, workflow.return_link_drafts, "links/return", (R, body(52, C)), (R, body(60, C)), (R, body(52, C, " ")), (C, body(52, C)),
    )
    assert reasons == [None, "not_found", "invalid", "forbidden"]
    assert [(r["status"], r["review_message"]) for r in after.link_drafts.filter("id = 52").collect()] == [(1, "Why?")]
    assert after.link_drafts.count() == 3


def test_drafts_are_shown_to_owners_and_reviewers(spark, catalog):
    keys = spark.createDataFrame([(50, None), (60, C), (60, D), (60, D), (99, None)], "id long, owner_id long")
    seen = {viewer: ids(layers.link_details(catalog, keys, viewer).fillna(0, ["owner_id"]), "id", "owner_id") for viewer in (C, R, 99)}
    assert seen == {C: [(50, 0), (60, C)], R: [(50, 0), (60, C), (60, D)], 99: [(50, 0)]}
    rows = {r["owner_id"]: r for r in layers.asset_details(catalog, spark.createDataFrame([(1, None), (12, C), (12, D)], "id long, owner_id long")).collect()}
    assert (rows[None]["contributors"], rows[C]["contributors"], len(rows)) == ("CC, RR", "CC", 2)
    assert json.loads(rows[None]["geojson"])["coordinates"] == GEOM
    assert rows[None]["centroid_x"] == pytest.approx(10.0005)


def test_pages_look_up_people_and_roles(spark, catalog):
    page = {r["id"]: r for r in search.search_assets(catalog, order_by="id", ascending=1, limit=3).collect()}
    assert {i: (r["position"], r["total"], r["contributors"]) for i, r in page.items()} == {1: (1, 4, "CC, RR"), 2: (2, 4, "CC"), 3: (3, 4, "")}
    assert [r["id"] for r in search.search_assets(catalog, terms={"contributors": "rr"}).collect()] == [1]
    links = {r["id"]: (r["position"], r["roles"], r["ref_roles"], r["contributors"]) for r in search.search_links(catalog, limit=2).collect()}
    assert links == {52: (1, '["seat"]', "[null]", ""), 51: (2, '["seat"]', "[null]", "CC")}
    assert ids(search.search_links(catalog, roles="SEAT", terms={"name": "t"}), "id") == [50]
    assert ids(search.filter_roles(catalog, None, "null"), "id") == [50, 51, 52]
