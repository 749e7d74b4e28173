"""Changes to catalogue tables, kept apart from the tables they change.

A change adds rows to a table and removes the stored rows of some keys; a replaced
row is one of each.  Changes are stored as they are made, so a batch writes only
what it changed however large the tables are.  Readers merge them: of all changes,
a row is gone if a later one removes its key.  ``compact`` writes the merged tables
as a new starting point.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sitecat.sources import schemas
from sitecat.sources.catalog import Catalog

NUMBER = "_change"
_NUMBERED = StructField(NUMBER, LongType())


@dataclass(frozen=True)
class TableChange:
    """``removed`` holds key columns (see ``schemas.CHANGE_KEYS``); its rows go before ``added`` ones come."""

    added: DataFrame | None = None
    removed: DataFrame | None = None

    def numbered(self, number: int) -> TableChange:
        """The same change with its place in the order of changes."""
        tag = lambda df: None if df is None else df.withColumn(NUMBER, F.lit(number).cast("bigint"))
        return TableChange(tag(self.added), tag(self.removed))


def replaced(rows: DataFrame, keys: list[str]) -> TableChange:
    """Put ``rows`` in place of all stored rows with their keys."""
    return TableChange(rows, rows.select(*keys))


def merge(table: DataFrame, changes: Iterable[TableChange], keys: list[str]) -> DataFrame:
    """``table`` after numbered changes, in one pass whatever their number."""
    changes = list(changes)
    removed = [c.removed for c in changes if c.removed is not None]
    added = [c.added for c in changes if c.added is not None]
    rows, new = table, reduce(DataFrame.unionByName, added) if added else None
    if removed:
        gone = reduce(DataFrame.unionByName, removed).groupBy(*keys).agg(F.max(NUMBER).alias("_gone"))
        rows = table.join(gone, keys, "left_anti")
        if new is not None:
            new = new.join(gone, keys, "left").filter(F.col("_gone").isNull() | (F.col("_gone") <= F.col(NUMBER)))
    return rows.select(*table.columns) if new is None else rows.select(*table.columns).unionByName(new.select(*table.columns))


def merge_catalog(base: Catalog, changes: dict[str, TableChange]) -> Catalog:
    """``base`` after one batch of changes; tables without changes stay the same objects."""
    tables = base.tables()
    return base.with_tables(**{name: merge(tables[name], [change.numbered(0)], schemas.CHANGE_KEYS[name]) for name, change in changes.items()})


@dataclass(frozen=True)
class StoredChanges:
    """Changes under the folder ``root``: a table's new rows in ``<table>``, its removed keys in ``<table>-removed``.

    ``folders`` names those that exist.  ``seal`` lists them in the folder
    ``changed``, written last: without it, the changes are incomplete.
    """

    root: str
    folders: frozenset[str] = frozenset()

    def add(self, changes: dict[str, TableChange], number: int = 0) -> StoredChanges:
        """Store more changes; ``number`` is their place in the order of all changes read together."""
        written = set()
        for name, change in changes.items():
            numbered = change.numbered(number)
            for folder, rows in ((name, numbered.added), (f"{name}-removed", numbered.removed)):
                if rows is not None:
                    rows.write.mode("append").parquet(os.path.join(self.root, folder))
                    written.add(folder)
        return replace(self, folders=self.folders | written)

    def seal(self, spark: SparkSession) -> StoredChanges:
        """Mark the changes as complete; fails if they already are."""
        names = spark.createDataFrame([(name,) for name in sorted(self.folders)], "folder string")
        names.coalesce(1).write.mode("errorifexists").parquet(os.path.join(self.root, "changed"))
        return self

    @staticmethod
    def open(spark: SparkSession, root: str) -> StoredChanges:
        """The complete changes stored under ``root``."""
        names = spark.read.schema("folder string").parquet(os.path.join(root, "changed")).collect()
        return StoredChanges(root, frozenset(row["folder"] for row in names))


def with_stored_changes(base: Catalog, stored: list[StoredChanges]) -> Catalog:
    """``base`` merged with all of ``stored``, in the order of their numbers: one scan per table and kind."""
    spark, tables, merged = base.assets.sparkSession, base.tables(), {}
    for name, keys in schemas.CHANGE_KEYS.items():
        rows = schemas.CATALOG_TABLES[name]
        change = {}
        for kind, folder, fields in (("added", name, rows.fields), ("removed", f"{name}-removed", [rows[key] for key in keys])):
            paths = [os.path.join(s.root, folder) for s in stored if folder in s.folders]
            change[kind] = spark.read.schema(StructType([*fields, _NUMBERED])).parquet(*paths) if paths else None
        if any(rows is not None for rows in change.values()):
            merged[name] = merge(tables[name], [TableChange(**change)], keys)
    return base.with_tables(**merged)


def compact(base: Catalog, stored: list[StoredChanges], out_root: str) -> Catalog:
    """Write every table that changes can touch, merged, under the new folder ``out_root``; return the catalogue as stored."""
    tables = with_stored_changes(base, stored).tables()
    for name in schemas.CHANGE_KEYS:
        tables[name].write.mode("errorifexists").parquet(os.path.join(out_root, name))
    return open_compacted(base, out_root)


def open_compacted(base: Catalog, root: str) -> Catalog:
    """The catalogue that ``compact`` wrote, with the unchanging tables of ``base``."""
    spark = base.assets.sparkSession
    return base.with_tables(**{n: spark.read.schema(schemas.CATALOG_TABLES[n]).parquet(os.path.join(root, n)) for n in schemas.CHANGE_KEYS})
