"""Share of a group's total and position within the group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_and_rank(df: DataFrame, value: str, within: Sequence[str],
                   tie_break: Sequence[str] = (), share: str | None = "participacion_pct",
                   rank: str | None = "ranking_periodo") -> DataFrame:
    """Add ``value`` / group total and a 1..n row number, largest first.

    The total ignores NULLs; a NULL value has a NULL share and ranks last; a
    zero total gives a NULL share.  Ties are broken by ``tie_break`` columns
    (ascending, NULLs last) so the numbering is repeatable.  Both windows
    share one partitioning of the group keys, so this costs one shuffle.
    """
    group = Window.partitionBy(*within)
    order = [F.col(value).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_break]
    out = df
    if share:
        out = out.withColumn(share, F.try_divide(F.col(value), F.sum(value).over(group)))
    if rank:
        out = out.withColumn(rank, F.row_number().over(group.orderBy(*order)).cast("bigint"))
    return out


def rank_groups(df: DataFrame, value: str, within: Sequence[str], tie_break: Sequence[str],
                rank: str = "ranking") -> DataFrame:
    """Number rows 1..n within ``within`` by ``value`` (highest first, NULL last)."""
    return share_and_rank(df, value, within, tie_break, share=None, rank=rank)


def share_and_rank_large(df: DataFrame, value: str, period: str, tie_break: Sequence[str], parts: int = 64,
                         share: str = "participacion_pct", rank: str = "ranking_periodo") -> DataFrame:
    """What :func:`share_and_rank` adds, for periods with more rows than one task can sort.

    Quantiles cut each period into ranges of values, which are numbered apart and
    shifted by the number of rows above them.  A value frequent enough to be a
    quantile has a range of its own, split further by how the first ``tie_break``
    column, a text, starts.  ``period`` must be a date or month: a row for each
    is broadcast.
    """
    v, name = F.col(value), F.col(tie_break[0])
    whole = df.groupBy(F.col(period).alias("_period")).agg(
        F.sum(v).alias("_total"), F.percentile_approx(v, [i / parts for i in range(parts + 1)]).alias("_cuts"))
    ranged = df.join(F.broadcast(whole), F.col(period).eqNullSafe(F.col("_period"))).drop("_period")
    frequent = F.coalesce(F.array_contains("_cuts", v), F.lit(True))
    above = F.size(F.filter(F.array_distinct("_cuts"), lambda cut: cut > v))
    start = F.when(frequent, F.struct(name.isNull().alias("unnamed"), F.substring(name, 1, 2).alias("letters")))
    # Fields compare in turn, so parts are in the order of the ranking, with NULL values last.
    ranged = ranged.withColumn("_part", F.struct(F.col(period).alias("period"), v.isNull().alias("unknown"),
                                                 (2 * above + frequent.cast("int")).alias("range"), start.alias("start")))

    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n")).withColumn("_of", F.col("_part.period"))
    before = Window.partitionBy("_of").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    order = Window.partitionBy("_part").orderBy(v.desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_break])
    return (ranged.withColumn(share, F.try_divide(v, F.col("_total"))).withColumn(rank, F.row_number().over(order))
            .join(shifts, "_part").withColumn(rank, F.col(rank) + F.col("_shift"))
            .drop("_part", "_shift", "_total", "_cuts"))
