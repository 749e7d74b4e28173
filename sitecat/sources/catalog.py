"""Typed scans and persistence of the catalogue.

A :class:`Catalog` is an immutable bundle of the eleven catalogue tables as
DataFrames.  Change operators return a new Catalog instead of mutating tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitecat.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def _check_schema(name: str, stored: StructType, declared: StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{name}: missing column {f.name}")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(f"{name}.{f.name}: stored {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")


def read_table(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Read ``root/name.parquet`` with a declared schema, failing on drift.

    The stored schema comes from the Parquet footers only, so the check costs
    no data scan.
    """
    path = os.path.join(root, f"{name}.parquet")
    _check_schema(name, spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Catalog:
    assets: DataFrame
    asset_drafts: DataFrame
    asset_audit: DataFrame
    links: DataFrame
    link_drafts: DataFrame
    link_roles: DataFrame
    link_draft_roles: DataFrame
    link_audit: DataFrame
    users: DataFrame
    provinces: DataFrame
    vocabularies: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def with_tables(self, **changed: DataFrame) -> "Catalog":
        return replace(self, **changed)


def load_catalog(spark: SparkSession, root: str) -> Catalog:
    """Typed scan of the eleven catalogue tables stored under ``root``."""
    return Catalog(**{n: read_table(spark, root, n, s) for n, s in schemas.CATALOG_TABLES.items()})


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    """The raw request log, with its declared schema."""
    return read_table(spark, root, "requests", schemas.REQUESTS)


def load_archive(spark: SparkSession, root: str) -> DataFrame:
    """The changes served earlier, with their declared schema."""
    return read_table(spark, root, "request_archive", schemas.REQUEST_ARCHIVE)


def table_row_counts(cat: Catalog) -> DataFrame:
    """One row per table: table_name and its stored row count, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n, df in cat.tables().items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save_catalog(cat: Catalog, out_root: str) -> DataFrame:
    """Write every table under a new folder ``out_root/<table>`` and count it back.

    Writes use ``errorifexists``, so an existing dataset (including one being
    read) is never replaced.  Returns table_name and the row count read back.
    """
    spark = cat.assets.sparkSession
    for name, df in cat.tables().items():
        df.write.mode("errorifexists").parquet(os.path.join(out_root, name))
    back = Catalog(
        **{n: spark.read.schema(s).parquet(os.path.join(out_root, n)) for n, s in schemas.CATALOG_TABLES.items()}
    )
    return table_row_counts(back)
