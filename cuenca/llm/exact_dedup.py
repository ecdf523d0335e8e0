"""Find documents whose texts are equal, by progressive refinement.

Texts are grouped by length, then by a hash of their first characters; only
where a group still holds two texts is the whole text hashed.  Which groups do
is known to every task from a fixed-size bit filter, so no text is shuffled.
Once more groups are shared than the filter has bits, it lets more texts pass
than it needs to, and the result stays the same.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm.storage import documents, staged
from cuenca.operators.joins import broadcast_if_small

PREFIX_CHARS = 64
FILTER_BITS = 1 << 22  # sent to every task as 64-bit words: under 2 MB


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def mark_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      carry: Sequence[Column] = ()) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept and the ``carry`` columns.

    Texts are equal if they are identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the row with the largest id stays (null ids come
    last), and exactly one of several rows with that id.  An empty table gives
    an empty one; columns of ``docs`` that are not asked for are ignored.
    """
    prefix = F.xxhash64(F.octet_length(F.coalesce(text_col, F.lit(""))),
                        normalised(F.substring(F.col(text_col), 1, PREFIX_CHARS)))
    shared = docs.groupBy(prefix.alias("prefix")).count().where("count > 1")
    slot = F.pmod("prefix", F.lit(FILTER_BITS))
    filter_words = shared.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(prefix, {FILTER_BITS}) & 63 as int))")).alias("bits"))

    row = F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("n"))
    keyed = docs.select(row.alias("_row"), *carry, prefix.alias("prefix"), F.col(text_col).alias("_text"))
    maybe = F.expr(f"coalesce(getbit(bits, cast(pmod(prefix, {FILTER_BITS}) & 63 as int)), 0) = 1")
    whole = F.when(maybe, F.unhex(F.sha2(normalised(F.col("_text")), 256)))
    rows = staged(keyed.join(F.broadcast(filter_words), F.shiftright(slot, 6) == F.col("word"), "left")
                  .withColumn("_text_key", F.coalesce(whole, F.col("_row.n").cast("string").cast("binary")))
                  .drop("prefix", "_text", "word", "bits"))
    groups = staged(rows.groupBy("_text_key").agg(F.max("_row").alias("_keep"), F.count("*").alias("_n"))
                    .where("_n > 1"))
    keep = F.coalesce("_keep", "_row")
    carried = [c for c in rows.columns if c not in ("_row", "_text_key")]
    return rows.join(broadcast_if_small(groups), "_text_key", "left").select(
        F.col("_row.id").alias(id_col), keep["id"].alias("keep_id"),
        F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
        (keep["n"] == F.col("_row.n")).alias("kept"), *carried)


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_exact_copies` keeps, with all of their columns."""
    whole = F.struct(*docs.columns).alias("_whole")
    return mark_exact_copies(docs, id_col, text_col, [whole]).where("kept").select("_whole.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy that stays, how many there are, and the text's digest."""
    digest = F.sha2(normalised(F.col("text")), 256).alias("text_sha256")
    return mark_exact_copies(documents(spark, folder), carry=[digest])
