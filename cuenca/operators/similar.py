"""Join texts that are few edits apart, without comparing all pairs.

A text cut into one segment more than the edits allowed keeps one of them
unchanged, moved by no more places than there are edits.  So two texts can only
be close if a segment of the shorter one is found near its place in the longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def close_texts(texts: DataFrame, text: str, edits: int = 2) -> DataFrame:
    """a, b and distancia of all pairs of different texts at most ``edits`` apart, each pair once.

    ``texts`` has distinct non-NULL values in ``text``.  An edit inserts, deletes
    or replaces one character.  ``a`` is the shorter text, or the lesser of two equally long ones.
    """
    # Where segment ``parte`` of a text of ``largo`` characters begins, from 0, and how long it is.
    start = F.floor(F.col("parte") * F.col("largo") / (edits + 1)).cast("int")
    size = F.floor((F.col("parte") + 1) * F.col("largo") / (edits + 1)).cast("int") - start
    segments = F.explode(F.sequence(F.lit(0), F.lit(edits)))
    known = (texts.select(F.col(text).alias("a"), F.length(text).alias("largo")).withColumn("parte", segments)
             .select("a", "largo", "parte", F.substring("a", start + 1, size).alias("trozo")))
    asked = (texts.select(F.col(text).alias("b"), F.explode(F.sequence(
                 F.greatest(F.length(text) - edits, F.lit(1)), F.length(text))).alias("largo"))
             .withColumn("parte", segments)
             .withColumn("desde", F.explode(F.sequence(start - edits, start + edits)))
             .where((F.col("desde") >= 0) & (F.col("desde") + size <= F.length("b")))
             .select("b", "largo", "parte", F.substring("b", F.col("desde") + 1, size).alias("trozo")).distinct())
    in_order = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    distance = F.levenshtein("a", "b", edits)
    return (known.join(asked, ["largo", "parte", "trozo"]).where(in_order).select("a", "b").distinct()
            .withColumn("distancia", distance.cast("long")).where("distancia >= 0"))
