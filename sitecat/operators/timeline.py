"""The centuries that free-text dates name, and a timeline of what sites served for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.operators.coded_values import repaired_value, vocabulary_terms
from sitecat.sources.catalog import Catalog

NUMERALS = "i ii iii iv v vi vii viii ix x xi xii xiii xiv xv xvi xvii xviii xix xx xxi".split()


def centuries(date: Column) -> Column:
    """The centuries that a date text names, in any order.

    A year of three or four digits names its century (1100 the 11th, 1101 the 12th).  With
    "sec." in the text, Roman numerals up to XXI do too.  A text with "a.C." names none.
    """
    text = F.lower(date)
    years = F.filter(F.transform(F.regexp_extract_all(text, F.lit("(?<![0-9])[0-9]{3,4}(?![0-9])"), F.lit(0)), lambda y: y.cast("int")), lambda y: y > 0)
    of_years = F.transform(years, lambda year: F.ceil(year / 100).cast("int"))
    numerals = F.array(*map(F.lit, NUMERALS))
    named = F.filter(F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), lambda w: F.array_position(numerals, w).cast("int")), lambda c: c > 0)
    none = F.array().cast("array<int>")
    found = F.concat(of_years, F.when(text.contains("sec."), named).otherwise(none))
    return F.when(date.isNull() | text.contains("a.c."), none).otherwise(found)


def function_timeline(cat: Catalog) -> DataFrame:
    """For every century and function, the approved links that cover it and their distinct sites.

    A link covers all centuries from the first to the last that its two dates name; without
    any, its century is null.  Functions are compared as repaired vocabulary terms.
    """
    named = F.concat(centuries(F.col("date_ante")), centuries(F.col("date_post")))
    function = repaired_value(F.col("function"), vocabulary_terms(cat.vocabularies).get("function", {}))
    spans = cat.links.select("asset_id", function.alias("function"), F.array_min(named).alias("first"), F.array_max(named).alias("last"))
    covered = spans.select("asset_id", "function", F.explode_outer(F.when(F.col("first").isNotNull(), F.sequence("first", "last"))).alias("century"))
    # Links are counted per site first, so a century that most links cover is not one large group.
    per_site = covered.groupBy("century", "function", "asset_id").agg(F.count(F.lit(1)).alias("links"))
    return per_site.groupBy("century", "function").agg(F.sum("links").alias("links"), F.count("asset_id").alias("assets"))
