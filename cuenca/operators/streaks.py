"""Change measured against the last *different* value ("streaks").

A streak is a maximal run of consecutive rows of a series with equal value.
Every row gets its streak number, the value of the preceding streak and the
relative change against it, so flat stretches never show a 0% change.

The computation is a parallel prefix scan in two levels, so a series that
holds a large share of all rows is never sorted in a single task:

1. Rows are cut into chunks (by default one per series and day).  A window
   keyed by (series, chunk) numbers the streaks inside each chunk.
2. A per-chunk summary (first value, last value, number of changes, the
   previous value in effect at its end) has one row per chunk; a window over
   it, keyed by series and ordered by chunk, stitches the chunks together.
3. The summary is joined back on (series, chunk), the same key the first
   window was partitioned by.  Summary and result start from the same shuffled
   rows, which Spark reads and shuffles once if no other columns ride along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_REST = "_streak_rest"
_PART = "_streak_part"


def streak_variation(df: DataFrame, order: Sequence[str], value: str, by: Sequence[str] = (),
                     chunk: Column | None = None, streak: str = "racha_id",
                     previous: str = "precio_anterior", change: str = "variacion") -> DataFrame:
    """Add streak number, previous streak value and change to every row.

    ``order`` sorts rows within a series; ``chunk`` must not decrease along
    that order (the default is the day of the first order column).  ``value``
    is expected to be non-NULL.  ``by`` members and the order may be NULL: rows
    are grouped on a struct, which compares NULL members as equal.
    """
    if chunk is None:
        chunk = F.to_date(F.col(order[0]))
    # Series and chunk share one struct, which is never NULL.  On plain columns the join would
    # add a filter to one branch only, and the two would no longer share an exchange.
    rest = [c for c in df.columns if c not in set(by) | set(order) | {value}]
    key = F.struct(*[F.col(c) for c in by]) if by else F.lit(0)
    carried = [F.struct(*[F.col(c) for c in rest]).alias(_REST)] if rest else []
    columns = dict.fromkeys([*order, value])
    d = df.select(F.struct(key.alias("series"), chunk.alias("chunk")).alias(_PART), *columns, *carried)

    v = F.col(value)
    local = Window.partitionBy(_PART).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({"_rn": F.row_number().over(local), "_prev": F.lag(v).over(local)})
    d = d.withColumn("_chg", (F.col("_rn") > 1) & ~v.eqNullSafe(F.col("_prev")))
    d = d.withColumns({
        "_ls": F.sum(F.col("_chg").cast("long")).over(running),
        "_lp": F.last(F.when(F.col("_chg"), F.col("_prev")), ignorenulls=True).over(running),
    })

    summary = d.groupBy(_PART).agg(
        F.min_by(v, F.col("_rn")).alias("_first"),
        F.max_by(v, F.col("_rn")).alias("_last"),
        F.max("_ls").alias("_n"),
        F.max_by(F.col("_lp"), F.col("_rn")).alias("_last_prev"),
    )
    across = Window.partitionBy("_series").orderBy("_chunk")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    s = summary.withColumns({"_series": F.col(_PART)["series"], "_chunk": F.col(_PART)["chunk"]}).withColumns({
        "_crn": F.row_number().over(across),
        "_prev_last": F.lag("_last").over(across),
    })
    s = s.withColumn("_starts", (F.col("_crn") > 1) & ~F.col("_first").eqNullSafe(F.col("_prev_last")))
    s = s.withColumn("_inc", F.col("_starts").cast("long") + F.col("_n"))
    # Previous value in effect at the end of a chunk, when the chunk decides it.
    s = s.withColumn("_decided", F.when(F.col("_n") > 0, F.col("_last_prev"))
                     .when(F.col("_starts"), F.col("_prev_last")))
    s = s.withColumns({
        "_offset": F.coalesce(F.sum("_inc").over(before), F.lit(0)),
        "_carried": F.last("_decided", ignorenulls=True).over(before),
    })
    s = s.select(_PART, "_offset", "_starts",
                 F.when(F.col("_starts"), F.col("_prev_last")).otherwise(F.col("_carried"))
                 .alias("_first_prev"))

    out = d.join(s, _PART)
    prev = F.when(F.col("_ls") > 0, F.col("_lp")).otherwise(F.col("_first_prev"))
    out = out.withColumns({
        streak: (F.lit(1) + F.col("_offset") + F.col("_starts").cast("long") + F.col("_ls")).cast("bigint"),
        previous: prev,
    })
    out = out.withColumn(change, F.try_divide(v - F.col(previous), F.col(previous)))
    unpacked = ([F.col(f"{_PART}.series.{c}").alias(c) for c in by if c not in columns]
                + [F.col(f"{_REST}.{c}").alias(c) for c in rest])
    return out.select(*unpacked, *columns, streak, previous, change)
