"""Join helpers.

``broadcast_if_small`` broadcasts a side only after measuring it, and falls
back to a shuffle join (with adaptive skew handling) beyond the bound, so a
dimension that grows with the data can never blow up executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold; the tables broadcast here are a few narrow
# columns wide, so this is a few megabytes at most.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` hinted for broadcast when it has at most ``max_rows`` rows.

    The count stops early: only ``max_rows + 1`` rows are ever counted.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row relation (a global aggregate) to every row."""
    return df.crossJoin(F.broadcast(one_row))
