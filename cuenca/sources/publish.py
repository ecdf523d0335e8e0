"""Versioned table publishing.

A published table is a folder holding one sub-folder per version plus a
``_commits`` folder.  A write goes to a fresh version folder; only when the
whole write has succeeded is an empty marker named after the version created
in ``_commits``.  Readers pick the greatest committed version.  So a failed or
stopped load never damages the table readers see, a reader never sees a half
written version, and nothing is renamed or deleted (creating a small file is
atomic on HDFS, object stores and local disks alike).

A version can also take in the folders of the one before it and add rows to them
(:func:`extend`), so that a growing table is not written anew each time.

Row counts come from ``DataFrame.observe`` on the write itself, so reporting
them costs no second pass over the data.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"
# A file in a version's folder that names the other folders whose rows belong to it, one per line.
TAKEN_IN = "_taken_in"
# A version that would consist of more folders than this is written as one.
MOST_FOLDERS = 32


@dataclass(frozen=True)
class Published:
    path: str
    version: str
    rows: int | None
    written: bool


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    fs, commits = _hadoop_path(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(commits):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(commits))


def is_published(spark: SparkSession, root: str) -> bool:
    return bool(committed_versions(spark, root))


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def version_folders(spark: SparkSession, root: str) -> list[str]:
    """All folders that hold rows of the current version, the newest first."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    own = f"{root.rstrip('/')}/{version}"
    fs, listing = _hadoop_path(spark, f"{own}/{TAKEN_IN}")
    if not fs.exists(listing):
        return [own]
    with closing(fs.open(listing)) as text:
        return [own, *spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(text, "UTF-8").split("\n")]


def read_published(spark: SparkSession, root: str) -> DataFrame:
    return _united(spark, version_folders(spark, root))


def _united(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    frames = [spark.read.parquet(folder) for folder in folders]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None,
            once: bool = False) -> Published:
    """Write ``df`` as the new version of the table at ``root``.

    With ``once=True`` the table is written only if no version has been
    committed yet (a one-time backfill: rerunning it after a stop redoes the
    unfinished write, rerunning it after success changes nothing).
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    if once:
        existing = current_version(spark, root)
        if existing is not None:
            return Published(root, existing, None, False)
    version, rows = _write(df, root, partition_by)
    return _commit(spark, root, version, rows)


def extend(df: DataFrame, root: str, start: Sequence[str] = ()) -> Published:
    """Add the rows of ``df`` to the table at ``root``, writing only these.

    A table without a version yet begins with the rows in the folders ``start``,
    which stay where they are.  Without new rows no version is committed.  If
    another run has published a version meanwhile, this one fails, and the table
    stays as that run left it.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    before = current_version(spark, root)
    folders = version_folders(spark, root) if before else list(start)
    version, rows = _write(df, root, None)
    if before and not rows:
        return Published(root, before, 0, False)
    if current_version(spark, root) != before:
        raise RuntimeError(f"{root} has got another version since this run read it")
    if len(folders) >= MOST_FOLDERS:
        version, _ = _write(_united(spark, [f"{root}/{version}", *folders]), root, None)
    elif folders:
        fs, listing = _hadoop_path(spark, f"{root}/{version}/{TAKEN_IN}")
        with closing(fs.create(listing, False)) as out:
            out.write("\n".join(folders).encode("utf-8"))
    return _commit(spark, root, version, rows)


def _write(df: DataFrame, root: str, partition_by: list[str] | None) -> tuple[str, int]:
    """Write a version that readers don't see yet; returns its name and number of rows."""
    version = new_version()
    observation = Observation(f"rows_{version.replace('-', '_')}")
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/{version}")
    return version, observation.get["rows"]


def _commit(spark: SparkSession, root: str, version: str, rows: int) -> Published:
    fs, marker = _hadoop_path(spark, f"{root}/{COMMITS}/{version}")
    fs.create(marker, False).close()
    return Published(root, version, rows, True)
