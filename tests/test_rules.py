"""Hand-worked cases of the catalogue's rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitecat.functions import text
from sitecat.operators import integrity, search, stats
from sitecat.sources import schemas
from sitecat.sources.catalog import Catalog

IDS = list(range(1, 11))


@pytest.mark.parametrize(
    "spec,expected",
    [("5", [5]), ("3-5", [3, 4, 5]), ("8-", [8, 9, 10]), ("- 2", [1, 2]), ("-2", []), ("5-3", []), ("abc", IDS), ("", IDS), (" 4 ", [4])],
)
def test_id_filter_text(spark, spec, expected):
    df = spark.createDataFrame([(i,) for i in IDS], "id bigint")
    assert sorted(r.id for r in search.filter_id_range(df, spec).collect()) == expected
    eq, lo, hi, ok = text.id_spec_filter_parts(F.lit(spec))
    cols = df.crossJoin(spark.range(1).select(eq.alias("e"), lo.alias("l"), hi.alias("h"), ok.alias("ok")))
    got = cols.filter(F.col("ok") & text.id_bounds_condition(F.col("id"), F.col("e"), F.col("l"), F.col("h")))
    assert sorted(r.id for r in got.collect()) == expected


def test_id_filter_fraction_fails(spark):
    with pytest.raises(text.IdSpecError):
        text.parse_id_spec("1.5")
    assert text.parse_id_spec("1e1") == (10, None, None)
    ok = spark.range(1).select(text.id_spec_filter_parts(F.lit("2.5-"))[3].alias("ok")).first().ok
    assert ok is False


@pytest.mark.parametrize("term", ["torre", "a_b", "50%", "50\\%", "a\\b", "\\\\x", "end\\", "ÀÈ", "x\\_y"])
def test_like_pattern_forms_agree(spark, term):
    col = spark.range(1).select(text.like_pattern(F.lit(term)).alias("p")).first().p
    assert col == text.py_like_pattern(term)


def test_contains_matches(spark):
    # Made-up names for the test.
    rows = [(1, "Torre di Pisa"), (2, "TORRE"), (3, "50% off"), (4, "a_b"), (5, None), (6, "axb")]
    df = spark.createDataFrame(rows, "id bigint, name string")

    def ids(term):
        return sorted(r.id for r in search.filter_contains(df, {"name": term}).collect())

    assert ids("torre") == [1, 2]
    assert ids("  ") == [1, 2, 3, 4, 5, 6]
    assert ids("a_b") == [4, 6]
    assert ids("a\\_b") == [4]
    assert ids("50\\%") == [3]


def _catalog(spark, drafts, audited, approved, lo=10, hi=19):
    tables = {n: spark.createDataFrame([], s) for n, s in schemas.CATALOG_TABLES.items()}
    tables["users"] = spark.createDataFrame([(1, "u", "schedatore", "U", "A", "B", lo, hi, None), (2, "o", "schedatore", "O", "C", "D", 100, 199, None)], schemas.USERS)
    tables["asset_drafts"] = spark.createDataFrame(
        [(i, None, None, None, None, None, None, None, None, None, None, 1, None, None, 2) for i in drafts], schemas.ASSET_DRAFTS
    )
    tables["asset_audit"] = spark.createDataFrame([(u, i, None) for u, i in audited], schemas.ASSET_AUDIT)
    tables["assets"] = spark.createDataFrame([(i, None, None, None, None, None, None, None, None, None, None) for i in approved], schemas.ASSETS)
    return Catalog(**tables)


@pytest.mark.parametrize(
    "drafts,audited,approved,default,strict",
    [
        ([], [], [], 10, 10),
        ([10, 11, 13], [], [], 12, 12),
        ([], [(1, 10), (1, 11), (1, 13)], [10, 11, 13], 14, 12),
        ([15], [(1, 10)], [10], 16, 11),
        ([10], [], [11], 11, 12),
        ([], [(1, 19)], [19], -1, 10),
    ],
)
def test_next_free_id(spark, drafts, audited, approved, default, strict):
    cat = _catalog(spark, drafts, audited, approved)
    got = {r.uid: r.next_id for r in stats.next_free_id(cat).collect()}
    got_strict = {r.uid: r.next_id for r in stats.next_free_id_strict(cat).collect()}
    assert got[1] == default and got_strict[1] == strict


def test_explode_roles_pads_the_shorter_list(spark):
    df = spark.createDataFrame([(1, ["a", "b"], ["x"]), (2, [], [])], "request_id bigint, roles array<string>, ref_roles array<string>")
    rows = sorted(tuple(r) for r in integrity.explode_roles(df, ["request_id"]).collect())
    assert rows == [(1, 0, "a", "x"), (1, 1, "b", None)]


def test_normalize_blanks(spark):
    df = spark.createDataFrame([(1, " a\t"), (2, "  "), (3, "0"), (4, "\x0b b \x00")], "id bigint, name string")
    got = {r.id: r.name for r in search.normalize_blanks(df).collect()}
    assert got == {1: "a", 2: None, 3: "0", 4: "b"}


def test_empty_page_reports_zero(spark):
    # Made-up names for the test.
    names = [(1, "Mulino alto"), (2, "Torre")]
    tables = {n: spark.createDataFrame([], s) for n, s in schemas.CATALOG_TABLES.items()}
    tables["assets"] = spark.createDataFrame([(i, n, None, None, None, None, None, None, None, None, None) for i, n in names], schemas.ASSETS)
    cat = Catalog(**tables)
    assert [tuple(r) for r in search.with_total_count(cat, "mulino", 20, 2).collect()] == [(None, 0)]
    assert [tuple(r) for r in search.with_total_count(cat, "mulino", 20, 1).collect()] == [(1, 1)]
