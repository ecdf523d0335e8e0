"""Values in force: for each row, the last value that its series had before.

The search for it is split like the streak scan: series are cut into chunks of
time, each chunk is ordered by a task of its own, and a summary with one row per
chunk carries the last value on to the next ones.  So no series, however busy, is
sorted by a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART, _LEFT, _RIGHT, _TIME = "_asof_part", "_asof_left", "_asof_right", "_asof_time"


def carry_last(df: DataFrame, value: str, time: str, out: str, by: Sequence[str] = (), chunk: Callable[[Column], Column] = F.year,
               ties: Sequence[Column] = (), descending: bool = False, greatest: bool = False) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` among the earlier rows of the same series, or later ones if ``descending``.

    Rows are ordered by ``time``, then by ``ties``.  NULL members of ``by`` are
    equal.  Times must not be NULL; ``chunk`` must not decrease with time.  If
    ``df`` has no other columns than those named, it is shuffled once.  With
    ``greatest`` it must have no others; rows of a series at one time then become
    one, with the greatest value.
    """
    series = F.struct(*[F.col(c) for c in by]) if by else F.lit(0)
    others = [c for c in df.columns if c not in by]
    rows = df.select(F.struct(series.alias("series"), chunk(F.col(time)).alias("chunk")).alias(_PART), *others)
    if greatest:
        rows = rows.repartition(_PART).groupBy(_PART, time).agg(F.max(value).alias(value))
    towards, last_by = (F.desc, F.min_by) if descending else (F.asc, F.max_by)
    local = Window.partitionBy(_PART).orderBy(towards(time), *ties).rowsBetween(Window.unboundedPreceding, -1)
    near = rows.withColumn("_near", F.last(value, ignorenulls=True).over(local))

    ends = rows.groupBy(_PART).agg(last_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(time))).alias("_end"))
    across = Window.partitionBy("_series").orderBy(towards("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
    far = (ends.withColumns({"_series": F.col(_PART)["series"], "_chunk": F.col(_PART)["chunk"]})
           .select(_PART, F.last("_end", ignorenulls=True).over(across).alias("_far")))
    return near.join(far, _PART).select(*[F.col(f"{_PART}.series.{c}").alias(c) for c in by], *others,
                                        F.coalesce("_near", "_far").alias(out))


def as_of_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str, by: Sequence[str] = (),
               chunk: Callable[[Column], Column] = F.year, after: bool = False) -> DataFrame:
    """Add to each row of ``left`` the columns of ``right``, but for ``by``, in force at its time.

    That is the latest row of ``right`` at or before ``left_time`` with equal
    ``by`` columns, NULLs included.  With ``after`` it is the earliest one later
    than ``left_time``.  The added columns are NULL where there is none.  Several
    rows of ``right`` at one time should not differ.  Times must not be NULL, and
    ``chunk`` must not decrease with time.
    """
    added = [c for c in right.columns if c not in by]
    keys = [F.col(c) for c in by]
    asked = left.select(*keys, F.col(left_time).alias(_TIME), F.struct(*left.columns).alias(_LEFT),
                        F.lit(None).cast(right.select(F.struct(*added)).schema[0].dataType).alias(_RIGHT))
    known = right.select(*keys, F.col(right_time).alias(_TIME),
                         F.lit(None).cast(asked.schema[_LEFT].dataType).alias(_LEFT), F.struct(*added).alias(_RIGHT))
    # At equal times, rows of ``right`` come first, so that they count, or last with ``after``.
    first = F.col(_LEFT).isNull() if after else F.col(_LEFT).isNotNull()
    both = carry_last(asked.unionByName(known), _RIGHT, _TIME, "_found", by, chunk, [first], descending=after)
    return both.where(F.col(_LEFT).isNotNull()).select(f"{_LEFT}.*", *[F.col(f"_found.{c}").alias(c) for c in added])
