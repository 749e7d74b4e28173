"""Streams resumed after a stop neither lose nor repeat a request."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from sitecat.sources.catalog import load_requests
from sitecat.sources.requests import ingest_requests
from sitecat.streaming import changes


def _split_log(root: str, folder: str, parts: int) -> list[str]:
    """Write the stored request log as `parts` files in stored order, plus a
    file repeating the first rows; returns the file paths in arrival order."""
    table = pq.read_table(os.path.join(root, "requests.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        paths.append((os.path.join(folder, f"requests-{i:03d}.parquet"), table.slice(i * step, step)))
    paths.append((os.path.join(folder, f"requests-{parts:03d}.parquet"), table.slice(0, min(50, table.num_rows))))
    return paths


def _hashable(v):
    if isinstance(v, list):
        return tuple(_hashable(x) for x in v)
    return v


def _rows(df):
    return Counter(tuple(_hashable(v) for v in r) for r in df.collect())


def test_change_stream_applies_each_request_once(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-changes-")
    src, versions, ckpt = (os.path.join(work, d) for d in ("src", "versions", "ckpt"))
    os.makedirs(src)
    # What a crash leaves of a commit marker: a folder without a row.
    os.makedirs(os.path.join(versions, changes.MARKERS, "v000000000000-crashed", "_temporary"))
    files = _split_log(sf0001, src, 2)
    pq.write_table(files[0][1], files[0][0])
    changes.start_change_stream(spark, src, sf0001, versions, ckpt).awaitTermination()
    for path, table in files[1:]:
        pq.write_table(table, path)
    changes.start_change_stream(spark, src, sf0001, versions, ckpt).awaitTermination()
    out = changes.stream_outcomes(spark, versions)
    ids = [r.request_id for r in out.select("request_id").collect()]
    assert len(ids) == len(set(ids))
    reqs = load_requests(spark, sf0001)
    expected = reqs.filter(reqs.endpoint.startswith("assets/") | reqs.endpoint.startswith("links/") | (reqs.endpoint == "users/upsert"))
    expected = expected.filter(reqs.endpoint != "assets/check_distance").select("request_id").distinct()
    assert set(ids) == {r.request_id for r in expected.collect()}
    assert out.select("batch_id").distinct().count() >= 2
