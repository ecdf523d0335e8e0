"""General time-series and panel operators.

Each takes a DataFrame and column names and returns a DataFrame.  The
optional ``by`` keys make one call process many series (every province,
company or fuel) in parallel; without them the operator treats the input as
one series.  Windows are only ever used over per-period aggregates or keyed
by series, never over raw observations in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuenca.functions.expressions import round_half_away


def second_latest_period(df: DataFrame, period: str) -> Column:
    """Scalar subquery: the second-latest distinct non-NULL ``period``.

    NULL when fewer than two periods exist.  Evaluated once by Spark and
    shared by every task (no collect to the Python driver).
    """
    periods = df.select(F.col(period).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    return periods.orderBy(F.desc("_p")).offset(1).limit(1).scalar()


def flag_reliable_periods(df: DataFrame, period: str = "periodo",
                          last: str = "es_ultimo_periodo_confiable",
                          reliable: str = "es_periodo_confiable") -> DataFrame:
    """Flag periods at or before the second-latest distinct period.

    The latest period of a feed is usually still being filled in, so it is
    distrusted even when complete.  The cut-off is global over the table,
    not per entity.  Both flags are NULL when there is no cut-off.
    """
    cutoff = second_latest_period(df, period)
    return df.withColumns({
        last: F.col(period) == cutoff,
        reliable: F.col(period) <= cutoff,
    })


def flag_latest(df: DataFrame, time: str, out: str, by: Sequence[str] = (), one_per_time: bool = False) -> DataFrame:
    """True on rows holding the latest ``time`` (of their series).

    Without ``by`` the latest is found by a second pass over what ``df`` reads.
    ``one_per_time`` says that ``df`` is an aggregate with one row per time, few
    enough for a window over all of them, which spares that pass.
    """
    if by or one_per_time:
        latest = F.max(time).over(Window.partitionBy(*by))
    else:
        latest = df.agg(F.max(time)).scalar()
    return df.withColumn(out, F.col(time) == latest)


def period_change(df: DataFrame, period: str, value: str, out: str = "variacion_interanual_pct",
                  lag: int = 12, by: Sequence[str] = (), calendar: bool = False) -> DataFrame:
    """Relative change (x - y) / y against an earlier row of the same series.

    By default y is the value ``lag`` rows earlier in period order, so a
    missing period shifts the comparison.  With ``calendar=True`` y is the
    value of the month exactly ``lag`` months earlier, NULL when that month is
    absent.  NULL when y is 0 or either side is NULL.  NULL periods sort first.
    """
    if calendar:
        month_index = F.year(period) * 12 + F.month(period)
        w = (Window.partitionBy(*by).orderBy(month_index)
             .rangeBetween(-lag, -lag))
        prev = F.first(F.col(value)).over(w)
    else:
        w = Window.partitionBy(*by).orderBy(F.col(period).asc_nulls_first())
        prev = F.lag(F.col(value), lag).over(w)
    return df.withColumn(out, F.try_divide(F.col(value) - prev, prev))


def align_series(frames: Sequence[DataFrame], on: str = "periodo", how: str = "full") -> DataFrame:
    """Join several series on one key; with ``how='full'`` every key found in
    any series is kept and the key column is coalesced."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.join(frame, on=on, how=how)
    return out


def rebase(df: DataFrame, period: str, values: dict[str, str], by: Sequence[str] = (),
           base: float = 100.0) -> DataFrame:
    """Index each value on its value in the series' earliest period.

    ``values`` maps output column -> input column; index = x / first * base,
    so the first period shows ``base``.  A NULL first value makes the whole
    index NULL; a zero first value is a division error (ANSI mode).
    """
    w = (Window.partitionBy(*by).orderBy(F.col(period).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({
        out: (F.col(src) / F.first(F.col(src)).over(w)) * F.lit(base)
        for out, src in values.items()
    })


def range_position(df: DataFrame, period: str, value: str, by: Sequence[str],
                   actual: str = "valor_actual", minimum: str = "valor_minimo",
                   maximum: str = "valor_maximo", position: str = "pct_posicion_historica",
                   scale: int = 2) -> DataFrame:
    """Place each series' latest value within its own full historical range.

    One row per series with at least one non-NULL value: the value in its
    latest period, the extremes, and (actual - min) / (max - min) * 100
    rounded to ``scale`` decimals (NULL for a flat series).  A plain grouped
    aggregate, so it combines map-side and never gathers a series in a task.
    """
    kept = df.where(F.col(value).isNotNull() & F.col(period).isNotNull())
    agg = kept.groupBy(*by).agg(
        F.max_by(F.col(value), F.col(period)).alias(actual),
        F.min(value).alias(minimum),
        F.max(value).alias(maximum),
    )
    pct = F.try_divide(F.col(actual) - F.col(minimum), F.col(maximum) - F.col(minimum)) * 100
    return agg.withColumn(position, round_half_away(pct, scale))
