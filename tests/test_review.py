"""Review trails and waiting times against a plain walk through the served requests."""

from __future__ import annotations

import datetime as dt
import os
import random
from statistics import median

import pytest

from sitecat.operators import review
from sitecat.sources import schemas
from sitecat.sources.catalog import load_archive, load_catalog
from test_workflow import _empty

DRAFTING = ("create", "edit")


def served(rows, kind: str):
    """Distinct accepted requests of one kind as (moment, action, item, owner, actor), as they were served."""
    distinct = {r["request_id"]: r for r in rows if r["accepted"] and r["endpoint"].startswith(kind)}
    item = "asset_id" if kind == "assets/" else "link_id"
    return sorted(
        (((r["received_at"], k), r["endpoint"].split("/")[1], r[item], r["owner_id"], r["actor_id"]) for k, r in distinct.items()), key=lambda r: r[0]
    )


def by_draft(rows):
    drafts: dict[tuple, list] = {}
    for row in rows:
        if row[2] is not None and row[3] is not None:
            drafts.setdefault(row[2:4], []).append(row)
    return drafts


def submit_behind(submits, drafting, owner, decided):
    """The owner's first submit after the latest drafting request before a decision, if it precedes the decision."""
    latest = max((moment for moment in drafting if moment < decided), default=None)
    sent = next((s for s in submits.get(owner, ()) if latest is not None and s[0] > latest), None)
    return sent if sent and sent[0] < decided else None


def submits_by_owner(rows):
    found: dict = {}
    for row in rows:
        if row[1] == "submit" and row[4] is not None:
            found.setdefault(row[4], []).append(row)
    return found


def plain_trails(rows, audited):
    rows = served(rows, "assets/")
    submits, found = submits_by_owner(rows), set()
    for (item, owner), events in by_draft(rows).items():
        trail = []
        for event in events:
            moment, action = event[:2]
            if action in (*DRAFTING, "return", "approve"):
                trail.append(event)
            if action == "approve" and (item, owner, moment[0]) in audited:
                drafting = [e[0] for e in trail if e[1] in DRAFTING]
                steps = {(e[0], "draft" if e[1] in DRAFTING else e[1], e[4]) for e in trail}
                behind = [submit_behind(submits, drafting, owner, e[0]) for e in trail if e[1] not in DRAFTING]
                steps |= {(s[0], "submit", s[4]) for s in behind if s}
                for step, ((at, request), event_name, actor) in enumerate(sorted(steps, key=lambda s: s[0]), 1):
                    found.add((item, owner, moment[0], step, request, event_name, actor, at))
            if action in ("approve", "delete_draft"):
                trail = []
    return found


def plain_throughput(rows):
    months: dict = {}
    for kind in ("assets/", "links/"):
        changes = served(rows, kind)
        submits, drafts = submits_by_owner(changes), by_draft(changes)
        for moment, action, item, owner, actor in changes:
            if actor is None or action not in ("approve", "return", "delete", "delete_draft") or (action == "delete_draft" and owner in (None, actor)):
                continue
            month = months.setdefault((actor, moment[0].date().replace(day=1)), {"approve": 0, "return": 0, "delete": 0, "waits": []})
            month[action.split("_")[0]] += 1
            if action != "delete" and item is not None and owner is not None:
                drafting = [e[0] for e in drafts[item, owner] if e[1] in DRAFTING]
                if sent := submit_behind(submits, drafting, owner, moment):
                    month["waits"].append((moment[0] - sent[0][0]).total_seconds())
    return {k: (m["approve"], m["return"], m["delete"], median(m["waits"]) if m["waits"] else None) for k, m in months.items()}


def random_archive(spark):
    """Requests made up for the test: few users and sites, equal times, repeats and gaps."""
    rng, rows = random.Random(6), []
    for k in range(4000):
        action = rng.choice(["create", "edit", "edit", "submit", "return", "approve", "delete_draft", "delete"])
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 4000))
        subject, owner = rng.choice(["assets", "links"]), rng.choice([1, 1, 1, 2, 3, None])
        actor = owner if action in DRAFTING else rng.choice([1, 1, 2, 3, 9, None])
        item = None if action == "submit" or rng.random() < 0.05 else rng.randint(1, 12)
        owner = None if action in ("submit", "delete") else owner
        rows.append((k, at, actor, f"{subject}/{action}", item if subject == "assets" else None, item if subject == "links" else None, owner, rng.random() < 0.9))
    rows += rows[:200]
    archive = spark.createDataFrame(rows, schemas.REQUEST_ARCHIVE)
    audit = [(r[6], r[4], r[1]) for r in rows if r[3] == "assets/approve" and r[4] and r[6] and r[0] % 4]
    return archive, _empty(spark).with_tables(asset_audit=spark.createDataFrame(audit, schemas.ASSET_AUDIT))


@pytest.fixture(scope="module", params=["made up", "sf0.01", "odd"])
def served_requests(request, spark, data_dir):
    if request.param == "made up":
        return random_archive(spark)
    root = os.path.join(data_dir, request.param)
    return load_archive(spark, root), load_catalog(spark, root)


def test_trails_match_a_plain_walk(served_requests):
    archive, catalog = served_requests
    audited = {(r["asset_id"], r["user_id"], r["ts"]) for r in catalog.asset_audit.collect()}
    expected = plain_trails(archive.collect(), audited)
    rows = [tuple(r) for r in review.asset_review_trail(catalog, archive).collect()]
    assert len(rows) == len(expected) > 100 and set(rows) == expected


def test_waiting_times_match_a_plain_walk(served_requests):
    archive, _ = served_requests
    expected = plain_throughput(archive.collect())
    rows = {(r["reviewer_id"], r["month"]): tuple(r)[2:] for r in review.reviewer_throughput(archive).collect()}
    assert rows.keys() == expected.keys()
    for key, (*counts, wait) in expected.items():
        assert rows[key] == (*counts, wait if wait is None else pytest.approx(wait, abs=1e-5))


def test_empty_archive(spark):
    archive = spark.createDataFrame([], schemas.REQUEST_ARCHIVE)
    assert review.asset_review_trail(_empty(spark), archive).count() == 0
    assert review.reviewer_throughput(archive).count() == 0
