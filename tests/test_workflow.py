"""A draft's path through review, one change batch per step.

The users, sites and requests below are made up for the test: cataloguer C
(uid 1, ID range 10-19) and reviewer R (uid 2).
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from sitecat.operators import integrity, workflow
from sitecat.sources import schemas
from sitecat.sources.catalog import Catalog

C, R = 1, 2
SQUARE = [[10.0, 44.0], [10.001, 44.0], [10.001, 44.001], [10.0, 44.001]]


def _empty(spark) -> Catalog:
    tables = {n: spark.createDataFrame([], s) for n, s in schemas.CATALOG_TABLES.items()}
    users = spark.createDataFrame(
        [
            (C, "c", "schedatore", "CC", "Carla", "Rossi", 10, 19, None),
            (R, "r", "revisore", "RR", "Rita", "Bianchi", 100, 199, None),
        ],
        schemas.USERS,
    )
    tables["users"] = users
    return Catalog(**tables)


class Log:
    """Builds request batches with increasing ids and times."""

    def __init__(self, spark):
        self.spark = spark
        self.n = 0

    def batch(self, *reqs):
        rows = []
        for actor, endpoint, body in reqs:
            self.n += 1
            ts = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=self.n)
            rows.append((self.n, ts, ts, actor, endpoint, json.dumps(body)))
        return self.spark.createDataFrame(rows, schemas.REQUESTS)


def _outcomes(result):
    return {r.request_id: r for r in result.outcomes.collect()}


def _asset_body(asset_id, **extra):
    body = {"id": asset_id, "identificazione": f"Torre {asset_id}", "esistenza": "esistente", "polygon": {"latlngArr": SQUARE}, "status": "2"}
    body.update(extra)
    return body


def test_review_path(spark):
    log = Log(spark)
    cat = _empty(spark)

    # 1. C creates assets 10 (in range) and 20 (outside it).
    res = workflow.create_assets(cat, log.batch((C, "assets/create", _asset_body(10)), (C, "assets/create", _asset_body(20))))
    out = _outcomes(res)
    assert out[1].accepted and out[2].reason == "forbidden"
    cat = workflow.checkpoint_changes(cat, res.catalog)
    d = cat.asset_drafts.collect()
    assert [(x.id, x.owner_id, x.status) for x in d] == [(10, C, 2)]

    # 2. C creates a link on asset 10.
    res = workflow.create_links(cat, log.batch((C, "links/create", {"id_bene": 10, "denominazione": "Dipendenza", "ruolo": ["sede"], "ruolor": []})))
    out = _outcomes(res)
    assert out[3].accepted and out[3].new_id is not None
    link_id = out[3].new_id
    cat = workflow.checkpoint_changes(cat, res.catalog)
    ld = cat.link_drafts.collect()
    assert [(x.id, x.owner_id, x.asset_owner_id, x.status) for x in ld] == [(link_id, C, C, 2)]
    assert [(x.link_id, x.pos, x.role, x.ref_role) for x in cat.link_draft_roles.collect()] == [(link_id, 0, "sede", None)]

    # 3. Submitting links is blocked: asset 10 is not in review yet.
    res = workflow.submit_link_drafts(cat, log.batch((C, "links/submit", {})))
    o = _outcomes(res)[4]
    assert o.accepted and o.moved == 0 and o.blocked == 1
    assert [(x.id, x.asset_missing) for x in res.details.collect()] == [(link_id, True)]
    cat = workflow.checkpoint_changes(cat, res.catalog)

    # 4. C cannot delete draft 10: the link draft needs it.
    res = workflow.delete_asset_drafts(cat, log.batch((C, "assets/delete_draft", {"id": 10, "id_utente": C})))
    assert _outcomes(res)[5].reason == "referenced"

    # 5. Submit assets, then links: both reach review.
    res = workflow.submit_asset_drafts(cat, log.batch((C, "assets/submit", {})))
    assert _outcomes(res)[6].moved == 1
    cat = workflow.checkpoint_changes(cat, res.catalog)
    res = workflow.submit_link_drafts(cat, log.batch((C, "links/submit", {})))
    assert _outcomes(res)[7].moved == 1
    cat = workflow.checkpoint_changes(cat, res.catalog)
    assert [x.status for x in cat.asset_drafts.collect()] == [0]
    assert [x.status for x in cat.link_drafts.collect()] == [0]

    # 6. A draft in review is locked.
    res = workflow.edit_asset_drafts(cat, log.batch((C, "assets/edit", _asset_body(10))))
    assert _outcomes(res)[8].reason == "locked"

    # 7. The link cannot be approved while its endpoint is a draft.
    res = workflow.approve_links(cat, log.batch((R, "links/approve", {"id": link_id, "id_utente": C})))
    assert _outcomes(res)[9].reason == "not_found"

    # 8. R returns asset 10 with a message; C edits it with status 1, which becomes 2.
    res = workflow.return_asset_drafts(cat, log.batch((R, "assets/return", {"id": 10, "id_utente": C, "msg_validatore": "Fix the name"})))
    assert _outcomes(res)[10].accepted
    cat = workflow.checkpoint_changes(cat, res.catalog)
    assert [(x.status, x.review_message) for x in cat.asset_drafts.collect()] == [(1, "Fix the name")]
    res = workflow.edit_asset_drafts(cat, log.batch((C, "assets/edit", _asset_body(10, status="1", identificazione="Torre nuova"))))
    assert _outcomes(res)[11].accepted
    cat = workflow.checkpoint_changes(cat, res.catalog)
    assert [(x.status, x.review_message, x.name) for x in cat.asset_drafts.collect()] == [(2, "Fix the name", "Torre nuova")]

    # 9. R approves asset 10: approved, audited to C, the link draft's endpoint owner cleared.
    res = workflow.approve_assets(cat, log.batch((R, "assets/approve", {"id": 10, "id_utente": C})))
    assert _outcomes(res)[12].accepted
    cat = workflow.checkpoint_changes(cat, res.catalog)
    assert [(x.id, x.name) for x in cat.assets.collect()] == [(10, "Torre nuova")]
    assert [x.user_id for x in cat.asset_audit.collect()] == [C]
    assert cat.asset_drafts.count() == 0
    assert [x.asset_owner_id for x in cat.link_drafts.collect()] == [None]

    # 10. R approves the link, then cannot delete asset 10, which it references.
    res = workflow.approve_links(cat, log.batch((R, "links/approve", {"id": link_id, "id_utente": C})))
    assert _outcomes(res)[13].accepted
    cat = workflow.checkpoint_changes(cat, res.catalog)
    assert [(x.id, x.asset_id) for x in cat.links.collect()] == [(link_id, 10)]
    assert [(x.link_id, x.role) for x in cat.link_roles.collect()] == [(link_id, "sede")]
    assert cat.link_drafts.count() == 0 and cat.link_draft_roles.count() == 0
    res = workflow.delete_approved_assets(cat, log.batch((R, "assets/delete", {"id": 10})))
    assert _outcomes(res)[14].reason == "referenced"
    assert integrity.catalogue_integrity_report(cat).filter("rule not like 'vocab:%'").count() == 0


def test_conflicting_requests_lowest_id_wins(spark):
    log = Log(spark)
    cat = _empty(spark)
    res = workflow.create_assets(cat, log.batch((C, "assets/create", _asset_body(11)), (C, "assets/create", _asset_body(11, identificazione="Altra"))))
    out = _outcomes(res)
    assert out[1].accepted and out[2].reason == "conflict"
    assert [x.name for x in res.catalog.asset_drafts.collect()] == ["Torre 11"]


def test_unknown_actor_and_bad_bodies(spark):
    log = Log(spark)
    cat = _empty(spark)
    rows = log.batch((99, "assets/create", _asset_body(12)), (C, "assets/create", {"id": "12a"}))
    res = workflow.create_assets(cat, rows)
    out = _outcomes(res)
    assert out[1].reason == "unknown_actor"
    # "12a" is not an integer: the id is null, which is outside the range.
    assert out[2].reason == "forbidden"
    bad = log.batch((C, "assets/create", {"id": 13, "status": "x", "polygon": {"latlngArr": SQUARE}}))
    assert _outcomes(workflow.create_assets(cat, bad))[3].reason == "invalid"


@pytest.mark.parametrize("vertices,reason", [([[10.0, 44.0], [10.001, 44.0]], "invalid"), ([], None)])
def test_footprint_validity(spark, vertices, reason):
    log = Log(spark)
    cat = _empty(spark)
    res = workflow.create_assets(cat, log.batch((C, "assets/create", _asset_body(14, polygon={"latlngArr": vertices}))))
    assert _outcomes(res)[1].reason == reason
