"""Remove passages that occur more than once, found by difference-cover anchors.

Positions are sampled by their remainder modulo a period.  The remainders form
a difference cover: for any two positions some common shift below the period
takes both onto sampled ones.  So if two runs of ``run`` words are equal, equal
anchors of ``run - period + 1`` words start at sampled positions inside both,
though only a quarter of all positions are ever hashed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm.repeats import Repeats, without_repeats
from cuenca.llm.sequences import Sequences, words
from cuenca.llm.storage import documents

# Perfect difference sets: every remainder is the difference of exactly one pair.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14)}


def remove_repeated_passages(docs: DataFrame, run: int = 35, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Cut every word covered by ``run`` consecutive words that also start elsewhere.

    Words are separated by ASCII white space and compared as written.  Returns
    one row per row of ``docs``: id, n_words, n_removed and kept_text (the words
    left, joined by one space).  A null or empty text has no words; shorter texts
    than ``run`` stay whole; a repeated row repeats its passages; an empty
    table gives an empty one.  Other columns are ignored.
    """
    periods = [p for p in COVERS if run - p + 1 >= 5]
    if not periods:
        raise ValueError("run must be at least 11 words")
    period = max(periods)
    sampled = np.isin(np.arange(period), COVERS[period])

    def anchors(seqs: Sequences) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = seqs.runs(run - period + 1)
        inside = at - np.repeat(seqs.starts[:-1], seqs.counts)[at] if len(at) else at
        chosen = sampled[inside % period]
        return at[chosen], hashes[chosen]

    def runs(seqs: Sequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, hashes = seqs.runs(run)
        return at, at + run, hashes

    rule = Repeats(words, " ", runs, anchors, reach=period - 1, keep_first=False)
    return without_repeats(docs, rule, id_col, text_col).withColumnRenamed("n_units", "n_words")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words and removed words of every document, and a digest of what is left."""
    cut = remove_repeated_passages(documents(spark, folder))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
