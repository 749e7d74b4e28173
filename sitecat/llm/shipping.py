"""Sends this package's source to the executors, so that they need no installed copy."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import sitecat

_shipped: set[str] = set()


def ship(spark: SparkSession) -> SparkContext:
    """Add the package to the session's Python files, once per Spark application."""
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        root = os.path.dirname(os.path.abspath(sitecat.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="sitecat-source-"), "sitecat-source.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
            for folder, _, names in os.walk(root):
                for name in sorted(names):
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        out.write(path, os.path.relpath(path, os.path.dirname(root)))
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)
    return sc
