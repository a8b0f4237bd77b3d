"""Versions of a set of tables, of which readers see one as a whole or not at all.

A version's tables are written to a folder of their own and never touched again.  It is
published by creating one empty file that names the folder.  That is a single step on any
storage, also where renaming copies data and can stop half-way.  Readers take the folder with
the highest number that has such a file, so they never see a version that is incomplete::

    <root>/data/000002-<run>/<table>/...
    <root>/published/000002-<run>

Versions are numbered from 1.  One publication runs at a time; should two run at once, both are
complete, and all readers agree on which is current.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from vaultflow.sources.sinks import _hadoop_path, write_new_table


def _published(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder name of each published version, by number."""
    fs, folder = _hadoop_path(spark, f"{root}/published")
    names = sorted(status.getPath().getName() for status in fs.listStatus(folder)) if fs.exists(folder) else []
    return {int(name.partition("-")[0]): name for name in names if name[0].isdigit()}


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all published versions; the last one is current."""
    return sorted(_published(spark, root))


def publish(spark: SparkSession, root: str, tables: Mapping[str, DataFrame],
            partition_by: Mapping[str, list[str]] | None = None) -> int:
    """Write ``tables`` as the next version and make it current; returns its number.

    If this stops before the end, the current version stays what it was.  What was written is
    left in an unpublished folder, and the next publication does not use it.
    """
    number = max(versions(spark, root), default=0) + 1
    name = f"{number:06d}-{uuid.uuid4().hex}"
    for table, rows in tables.items():
        write_new_table(rows, f"{root}/data/{name}/{table}", (partition_by or {}).get(table))
    fs, marker = _hadoop_path(spark, f"{root}/published/{name}")
    fs.create(marker, False).close()
    return number


def open_version(spark: SparkSession, root: str, version: int | None = None) -> Version:
    """The tables of ``version``, by default of the current one.

    Take all tables from one call: they then belong to one version, whatever is published
    meanwhile.  Raises LookupError if there is no such version.
    """
    published = _published(spark, root)
    number = version if version is not None else max(published, default=None)
    if number not in published:
        raise LookupError(f"version {version or 'current'} is not published in {root}")
    return Version(spark, f"{root}/data/{published[number]}", number)


class Version:
    """One published version."""

    def __init__(self, spark: SparkSession, folder: str, number: int):
        self.spark, self.folder, self.number = spark, folder, number

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")
