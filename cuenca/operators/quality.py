"""Data tests on key columns.

Each check returns the offending keys or a count as a DataFrame, built from
grouped aggregates that combine map-side; tests report failures and never
block or alter the tables they check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str, table: str) -> DataFrame:
    """Non-NULL ids that occur in two or more rows: tabla, clave, n_filas."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("clave")).agg(F.count(F.lit(1)).alias("n_filas"))
            .where(F.col("n_filas") > 1)
            .select(F.lit(table).alias("tabla"), "clave", "n_filas"))


def check_not_null(df: DataFrame, col: str, table: str) -> DataFrame:
    """One row: tabla and n_nulos, the number of rows whose id is NULL."""
    return df.agg(F.count_if(F.col(col).isNull()).alias("n_nulos")).select(
        F.lit(table).alias("tabla"), F.col("n_nulos").cast("bigint"))


def test_results(df: DataFrame, col: str, table: str) -> DataFrame:
    """Both declared tests of one key column as rows of (tabla, columna,
    prueba, fallas, aprobada), from a single pass over the table."""
    per_key = (df.groupBy(F.col(col).alias("_k"))
               .agg(F.count(F.lit(1)).alias("_n")))
    counts = per_key.agg(
        F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).alias("not_null"),
    )
    rows = counts.select(F.explode(F.array(
        F.struct(F.lit("unique").alias("prueba"), F.col("unique").cast("bigint").alias("fallas")),
        F.struct(F.lit("not_null").alias("prueba"), F.col("not_null").cast("bigint").alias("fallas")),
    )).alias("t"))
    return rows.select(
        F.lit(table).alias("tabla"), F.lit(col).alias("columna"),
        F.col("t.prueba").alias("prueba"), F.col("t.fallas").alias("fallas"),
        (F.col("t.fallas") == 0).alias("aprobada"),
    )
