"""Versioned publishing: a failed write leaves the previous table whole,
a one-time write is not repeated, and row counts come from the write."""

import pytest
from pyspark.sql import functions as F

from cuenca.sources import publish


def test_failed_write_keeps_previous_version(spark, scratch):
    root = f"{scratch}/t"
    first = publish.publish(spark.range(5), root)
    assert first.rows == 5
    bad = spark.range(10).select((F.lit(1) / (F.col("id") - 7)).cast("long").alias("id"))
    with pytest.raises(Exception):
        publish.publish(bad, root)
    assert publish.current_version(spark, root) == first.version
    assert sorted(r.id for r in publish.read_published(spark, root).collect()) == [0, 1, 2, 3, 4]
    second = publish.publish(spark.range(3), root)
    assert publish.current_version(spark, root) == second.version != first.version
    assert publish.read_published(spark, root).count() == 3


def test_write_once(spark, scratch):
    root = f"{scratch}/once"
    first = publish.publish(spark.range(4), root, once=True)
    again = publish.publish(spark.range(9), root, once=True)
    assert first.written and not again.written and again.version == first.version
    assert publish.read_published(spark, root).count() == 4
