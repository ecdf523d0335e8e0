"""Session helpers.

Jobs never create their own SparkSession: they receive one.  ``build_session``
is a convenience for scripts and tests that sets the options the jobs are
tuned for (adaptive execution, skew-join splitting, UTC session time zone).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.cuenca.warehouse"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "cuenca", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended options."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir``); jobs that need durable
    scratch space (stream state, lineage cuts) place it under this folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc_dir = spark.sparkContext.getCheckpointDir()
        root = jsc_dir
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def default_warehouse(spark: SparkSession, base: str) -> str:
    """``spark.cuenca.warehouse`` if set, else a folder under the cluster's
    shared checkpoint folder, one per source folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    source = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/cuenca-warehouse/{source}"
