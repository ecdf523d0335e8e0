"""Tables that the operators read, and the ones they write to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.session import checkpoint_root
from cuenca.sources.tables import read_table


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    What follows no longer depends on the executors that computed it, runs the
    work above it once, and is planned with the table's true size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/cuenca-llm/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """Bytes of text in the whole table."""
    return docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0


def parts_for(spark: SparkSession, amount: int, part_size: int) -> int:
    """Parts of about ``part_size`` each, and enough of them to occupy every shuffle partition."""
    return max(-(-amount // part_size), 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
