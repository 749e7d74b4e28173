"""The stored activity log.  All users, sites and requests are made up for the tests."""

from __future__ import annotations

from sitecat.operators import activity
from sitecat.session import scratch_path
from sitecat.sources import schemas
from test_workflow import C, R, Log, _asset_body, _empty


def test_every_logged_request_has_a_title(spark):
    requests = Log(spark).batch(
        (C, "assets/create", _asset_body(10)),
        (C, "assets/create", _asset_body(20)),
        (C, "assets/edit", _asset_body(12)),
        (R, "assets/approve", {"id": 10, "id_utente": C}),
        (R, "assets/delete", {"id": 10}),
        (C, "assets/delete_draft", {"id": 10, "id_utente": C}),
        (R, "links/create", {"id_bene": 150}),
        (C, "links/edit", {"id": 1}),
        (99, "links/approve", {"id": 1, "id_utente": C}),
        (None, "links/delete", {"id": 1}),
        (R, "links/delete_draft", "not an object"),
        (C, "assets/submit", {}),
        (C, "search/assets", {}),
    )
    requests = requests.unionByName(requests)
    cat = _empty(spark).with_tables(assets=spark.createDataFrame([(150, *[None] * 10)], schemas.ASSETS))
    rows = {r["request_id"]: r for r in activity.event_rows(activity.judge_logged_requests(cat, requests), requests, cat.users).collect()}
    assert {k: r["title"] for k, r in rows.items()} == {
        1: "Crea bene", 2: "Crea bene fallito", 3: "Modifica bene fallita", 4: "Valida bene fallito", 5: "Cancella bene fallito",
        6: "Cancella bene temp fallita", 7: "Crea funzione", 8: "Modifica funzione fallita", 9: "Valida funzione fallita",
        10: "Cancella funzione fallita", 11: "Cancella funzione temp fallita",
    }
    assert rows[2]["text"] == "c: bene 20, forbidden"
    assert rows[7]["text"] == "r: funzione 1"
    assert rows[9]["text"] == "user 99: funzione 1, unknown_actor"
    assert rows[10]["text"] == "nobody: funzione 1, unknown_actor"


def test_a_repeated_batch_adds_nothing(spark):
    make = lambda rows: spark.createDataFrame(rows, "request_id long, day string, title string, text string").selectExpr(
        "request_id", "timestamp(day) as ts", "title", "text"
    )
    path = scratch_path(spark, "test-log")
    activity.append_events(make([]), path)
    assert activity.read_events(spark, path).count() == 0
    first = make([(1, "2026-01-31", "a", "x"), (2, "2026-02-01", "b", "x"), (3, "2026-02-01", "c", "x"), (3, "2026-02-01", "c", "x")])
    activity.append_events(first, path)
    activity.append_events(first, path)
    activity.append_events(make([(3, "2026-02-01", "c", "x"), (4, "2025-12-24", "d", "x")]), path)
    log = activity.read_events(spark, path)
    assert [(r["position"], r["request_id"]) for r in log.orderBy("position").collect()] == [(1, 3), (2, 2), (3, 1), (4, 4)]
    assert dict(log.dtypes)["position"] == "bigint"
    assert [r["title"] for r in activity.newest_events(spark, path, 2).collect()] == ["c", "b"]
