"""Repairs coded columns: wrong case, stray spaces and blanks give way to the vocabulary's own terms."""

from __future__ import annotations

import os
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.sources.catalog import Catalog

# Coded columns of each table and the vocabulary that lists their terms.
CODED = {
    "assets": {"existence": "existence", "origin_era": "origin_era", "main_era": "main_era"},
    "asset_drafts": {"existence": "existence", "origin_era": "origin_era", "main_era": "main_era"},
    "links": {"function": "function", "date_kind": "date_kind"},
    "link_drafts": {"function": "function", "date_kind": "date_kind"},
    "link_roles": {"role": "role", "ref_role": "role"},
    "link_draft_roles": {"role": "role", "ref_role": "role"},
}
_EDGES = r"(?U)^[\s\x00]+|[\s\x00]+\z"  # white space of any script, no-break space included, and NUL


def plain_form(value: Column) -> Column:
    """A value as it is compared: without white space at its ends and in lower case."""
    return F.lower(F.regexp_replace(value, _EDGES, ""))


def vocabulary_terms(vocabularies: DataFrame) -> dict[str, dict[str, list[str]]]:
    """Terms by vocabulary and plain form, preferred ones first.  The vocabularies are a short, fixed list."""
    terms: dict[str, dict[str, list[str]]] = {}
    for row in vocabularies.select("vocabulary", "name", plain_form(F.col("name")).alias("plain")).orderBy("row_order", "name").collect():
        terms.setdefault(row["vocabulary"], {}).setdefault(row["plain"], []).append(row["name"])
    return terms


def repaired_value(value: Column, terms: dict[str, list[str]]) -> Column:
    """The term that ``value`` stands for, null for a blank, or the value itself if no term fits."""
    exact = value.isin(*chain(*terms.values()))
    plain = plain_form(value)
    known = F.create_map(*(F.lit(x) for plain, names in terms.items() for x in (plain, names[0]))) if terms else None
    fitting = F.coalesce(known[plain], value) if terms else value
    return F.when(value.isNull() | exact, value).when(plain != "", fitting)


def _wrong_values(table: DataFrame, name: str, columns: dict[str, str], terms: dict[str, dict[str, list[str]]]) -> DataFrame:
    def finding(column: str) -> Column:
        value, known = F.col(column), terms.get(columns[column], {})
        new = repaired_value(value, known)
        found = F.struct(F.lit(column).alias("column_name"), value.alias("value"), F.when(new != value, new).alias("replacement"), (~new.eqNullSafe(value)).alias("repaired"))
        return F.when(value.isNotNull() & ~value.isin(*chain(*known.values())), found)

    found = table.select(F.explode(F.array_compact(F.array(*map(finding, columns)))).alias("f")).select(F.lit(name).alias("table_name"), "f.*")
    return found.groupBy(*found.columns).agg(F.count(F.lit(1)).alias("rows"))


def repair_coded_values(cat: Catalog, out_root: str) -> DataFrame:
    """Write the repaired tables under the new folder ``out_root`` and list every wrong value.

    A value is wrong if it equals no term of its vocabulary exactly.  It becomes null if
    blank, else the term that equals it but for case and white space at the ends (of
    several, the first in the vocabulary's order); without one it stays.  Columns:
    table_name, column_name, value, replacement, repaired, and rows, the rows that hold it.
    Row counts and other columns stay as they are.
    """
    terms, tables = vocabulary_terms(cat.vocabularies), cat.tables()
    for name, columns in CODED.items():
        repaired = tables[name].withColumns({c: repaired_value(F.col(c), terms.get(v, {})) for c, v in columns.items()})
        repaired.write.mode("errorifexists").parquet(os.path.join(out_root, name))
    return reduce(DataFrame.unionByName, (_wrong_values(tables[name], name, columns, terms) for name, columns in CODED.items()))
