"""Readers for the raw tables.

A raw table is a Parquet dataset named after the table inside a base folder
(``<base>/<name>.parquet`` or a versioned table published by
:mod:`cuenca.sources.publish`).  Columns are selected by name and cast to the
declared type, so Catalyst prunes every column a job does not use and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.sources import publish
from cuenca.sources.schemas import RAW_TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``base`` with its declared columns."""
    path = table_path(base, name)
    if publish.is_published(spark, path):
        df = publish.read_published(spark, path)
    else:
        df = spark.read.parquet(path)
    columns = RAW_TABLES.get(name)
    if columns is None:
        return df
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns])


def table_folders(spark: SparkSession, base: str, name: str) -> list[str]:
    """The folders or files that hold the rows of raw table ``name``."""
    path = table_path(base, name)
    return publish.version_folders(spark, path) if publish.is_published(spark, path) else [path]


def source_state(spark: SparkSession, base: str, name: str) -> str:
    """A short text that changes whenever the files of raw table ``name`` do."""
    path = table_path(base, name)
    version = publish.current_version(spark, path)
    if version is not None:
        return version
    fs, hpath = publish._hadoop_path(spark, path)
    files, seen = fs.listFiles(hpath, True), []
    while files.hasNext():
        file = files.next()
        seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode("utf-8")).hexdigest()[:16]


def stream_source(spark: SparkSession, base: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream raw table ``name`` from: the
    table's own folder, or the base folder filtered to the table's file.  Of a
    published table it is the current version's folder; jobs that keep their
    progress by this name start anew with each version, which replaces the last."""
    path = table_path(base, name)
    version = publish.current_version(spark, path)
    if version is not None:
        return f"{path}/{version}", None
    fs, hpath = publish._hadoop_path(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return base.rstrip("/"), f"{name}.parquet"


class RawTables:
    """The raw tables under one base folder, read lazily by name."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
