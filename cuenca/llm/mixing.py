"""Draw a corpus from several sources so that each fills its share of the words.

Every document of a source is wanted equally often, say 1.3 times.  The whole
part is taken for sure and the fraction decided by pivotal rounding: two
documents exchange words' worth of fraction, in a random direction weighted so
that neither's expectation changes, until one of them is taken or left.  The sum
of words never moves, so a source misses its target by part of one document.
Groups of documents are settled apart and each leaves one undecided document;
those meet in the next level of a reduction tree, down to one per source.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuenca.llm.storage import documents, staged
from cuenca.operators.joins import broadcast_if_small

GROUP_ROWS = 8192
MOST_SENT = 1_000_000  # ids and numbers sent to every task, 16 bytes each; more are joined by a shuffle
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, cycle: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add target: ``share`` of all words, split over the sources by weight.

    ``sources`` has one row per source: source and source_size.  Weights repeat
    ``cycle`` over the sources by code point, null last.  No target exceeds
    ``most`` times its source's size; the excess is shared by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, cycle))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(cycle))) + 1)
    cap = most * F.col("source_size")
    # If the sources before one are full, the rest holds ``level`` per weight; the highest level is the true one.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = ((share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sources.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(whole) * F.col("weight")))
            .drop("weight", "cap", "level"))


def settle(sizes: np.ndarray, parts: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Round fractions to 0 or 1 in pairs, keeping sum(sizes * parts); one may stay open unless ``last``."""
    words, size = (sizes * parts).tolist(), sizes.tolist()
    draws, held = rng.random(len(words)).tolist(), 0
    for i in range(1, len(words)):
        up, down = min(size[held] - words[held], words[i]), min(words[held], size[i] - words[i])
        move = up if draws[i] * (up + down) < down else -down
        words[held] += move
        words[i] -= move
        if not 1e-6 < words[i] < size[i] - 1e-6:
            words[i] = 0 if words[i] <= 1e-6 else size[i]
        else:
            words[held] = 0 if words[held] <= 1e-6 else size[held]
            held = i
    out = np.array(words) / sizes
    return np.round(out) if last else out


def settler(seed: int, level: int, last: bool) -> Callable[[pa.Table], pa.Table]:
    """A function that settles the fractions of one group of documents."""
    def settle_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "descending"), ("id", "ascending")])
        name = (group["source"][0].as_py() or "").encode()
        rng = np.random.default_rng([seed, level, group["bucket"][0].as_py(), zlib.crc32(name)])
        part = settle(group["size"].to_numpy().astype(float), group["part"].to_numpy(), rng, last)
        return group.set_column(group.schema.get_field_index("part"), "part", pa.array(part))

    return settle_group


def copies_for_targets(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """Add taken, the words that the mix takes of each document.

    ``sizes`` has id, source, size, source_size, target and n_docs (documents of
    the source).  Of equal ids the smaller document comes first.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    drawn = (sizes.withColumn("copies", F.floor(ratio)).withColumn("part", ratio - F.floor(ratio))
             .withColumn("bucket", F.pmod(F.xxhash64("id"), F.ceil(F.col("n_docs") / GROUP_ROWS))))
    open_ = (F.col("part") > 0) & (F.col("size") > 0)
    done = drawn.where(~open_)
    todo = drawn.where(open_)
    groups = (sizes.agg(F.ceil(F.max("n_docs") / GROUP_ROWS)).first()[0] or 1)
    level = 0
    while True:
        last = groups == 1
        settled = staged(todo.groupBy("source", "bucket").applyInArrow(settler(seed, level, last), todo.schema))
        still = (F.col("part") > 0) & (F.col("part") < 1)
        done = done.unionByName(settled.where(~still))
        if last:
            break
        todo = settled.where(still).withColumn("bucket", F.floor(F.col("bucket") / GROUP_ROWS))
        groups, level = -(-groups // GROUP_ROWS), level + 1
    return done.select("id", "source", "size", "source_size", "target",
                       ((F.col("copies") + F.col("part")) * F.col("size")).cast("long").alias("taken"))


def mix_sources(docs: DataFrame, cycle: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, source, size, source_size, target and taken.

    Sizes count words, a null text having none.  A null source is one of its own
    and comes last.  taken is size times the number of copies, never more than
    ``most`` times rounded up.  The same table and ``seed`` give the same result.
    An empty table gives an empty one; other columns are ignored.
    """
    sizes = staged(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               word_count(F.col(text_col)).alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = staged(share_targets(sources, cycle, share, most)).withColumnRenamed("source", "_source")
    sized = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return copies_for_targets(sized, seed).withColumnRenamed("id", id_col)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` with all of their columns, each as often as :func:`mix_sources` takes it.

    Documents without words, which weigh nothing in the mix, stay once; rows that
    share an id, or have none, are all taken as often as the one taken most.
    """
    mix = mix_sources(docs, id_col=id_col, **settings)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    copies = staged(mix.groupBy(F.col(id_col).alias("id")).agg(F.max(copies).alias("copies")).where("copies > 0"))
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    return (whole.join(broadcast_if_small(copies, MOST_SENT), F.col("doc")[id_col].eqNullSafe(F.col("id")))
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes of each document."""
    return mix_sources(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
