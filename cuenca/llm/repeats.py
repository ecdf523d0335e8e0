"""Runs of words or lines that occur more than once in a corpus.

Documents are dealt into blocks by id.  Each block asks, with a sorted list of
its distinct hashes, which of them other blocks hold too; the answers come back
by block.  A hash leaves a block once however often it occurs there, so a
passage found in a third of all documents weighs no more than any other.

The first question is about *anchors*, a small choice of positions made such
that two equal runs always share one.  Only runs around a repeated anchor are
then hashed whole for the second question, which extends the match in both
directions.  The chance that a run is taken for a repeat in error is the number
of such runs divided by 2**64.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuenca.llm.sequences import Sequences, joined
from cuenca.llm.storage import parts_for, text_bytes

ASK = "part int, block int, hashes binary, firsts binary"
ANSWER = "block int, hashes binary"
# A block sends one row to each part that its hashes fall in.  More parts would mean a row per hash;
# with these, a part of 100 TB of text holds some 130 MB of anchors.
MOST_PARTS = 1 << 18


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat, and what happens to it.

    ``units`` splits texts; ``runs`` returns start, end and hash of every run
    whose repeats count, those of one length in order; ``anchors`` returns the position and hash of the anchors of a block, and
    ``reach`` how many units before an anchor a run may start.  With
    ``keep_first`` the occurrence with the smallest document id stays.
    """

    units: Callable[[pa.ChunkedArray], Sequences]
    separator: str
    runs: Callable[[Sequences], tuple[np.ndarray, np.ndarray, np.ndarray]]
    anchors: Callable[[Sequences], tuple[np.ndarray, np.ndarray]]
    reach: int
    keep_first: bool


def without_repeats(docs: DataFrame, rule: Repeats, id_col: str, text_col: str,
                    block_bytes: int = 16 << 20) -> DataFrame:
    """One row per document: id, n_units, n_removed and kept_text.

    ``block_bytes`` is the text that one task holds at a time.
    """
    spark = docs.sparkSession
    blocks = parts_for(spark, text_bytes(docs, text_col), block_bytes)
    parts = min(blocks, MOST_PARTS)
    dealt = docs.select(F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block"),
                        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    by_block = dealt.groupBy("block")

    def first_question(docs_in: pa.Table) -> pa.Table:
        block = _Block(docs_in, rule)
        return block.ask(*rule.anchors(block.seqs), parts)

    def second_question(docs_in: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(docs_in, rule)
        if not len(block.seqs.hashes):
            return pa.table([[], [], [], []], schema=_ASK)
        return block.ask(*block.runs_near(*rule.anchors(block.seqs), _union(answers)), parts)

    def cut(docs_in: pa.Table, answers: pa.Table) -> pa.Table:
        return _Block(docs_in, rule).cut(_union(answers))

    def answer(questions: pa.Table) -> pa.Table:
        return _answers(questions, rule.keep_first)

    def any_answer(questions: pa.Table) -> pa.Table:
        return _answers(questions, False)

    anchors = by_block.applyInArrow(first_question, ASK).groupBy("part").applyInArrow(any_answer, ANSWER)
    runs = (by_block.cogroup(anchors.groupBy("block")).applyInArrow(second_question, ASK)
            .groupBy("part").applyInArrow(answer, ANSWER))
    out = by_block.cogroup(runs.groupBy("block")).applyInArrow(
        cut, "id long, n_units long, n_removed long, kept_text string")
    return out.withColumnRenamed("id", id_col)


_ASK = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary()), ("firsts", pa.binary())])


class _Block:
    """The documents of one block, in order of their ids."""

    def __init__(self, docs_in: pa.Table, rule: Repeats):
        docs_in = docs_in.sort_by([("id", "ascending"), ("text", "ascending")])
        self.rule, self.ids = rule, docs_in["id"]
        self.number = docs_in["block"][0].as_py() if len(docs_in) else 0
        self.seqs = rule.units(docs_in["text"])

    def owners(self) -> np.ndarray:
        """The document id of every unit; a null id comes before all others."""
        ids = self.ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return np.repeat(ids, self.seqs.counts)

    def ask(self, at: np.ndarray, hashes: np.ndarray, parts: int) -> pa.Table:
        """The distinct hashes, dealt into parts by their leading bits."""
        distinct, first = np.unique(hashes, return_index=True)
        part = ((distinct >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        firsts = self.owners()[at[first]] if self.rule.keep_first and len(at) else None
        edges = np.searchsorted(part, np.arange(parts + 1))
        rows = [(p, self.number, distinct[a:b].tobytes(), firsts[a:b].tobytes() if firsts is not None else None)
                for p, a, b in zip(range(parts), edges, edges[1:]) if b > a]
        return pa.table([list(c) for c in zip(*rows)] or [[], [], [], []], schema=_ASK)

    def runs_near(self, at: np.ndarray, hashes: np.ndarray,
                  elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The full runs that hold an anchor found here twice or in another block."""
        near = at[_repeated(hashes) | np.isin(hashes, elsewhere)]
        n = len(self.seqs.hashes)
        marks = np.zeros(n + 1, np.int64)
        np.add.at(marks, np.maximum(near - self.rule.reach, 0), 1)
        np.add.at(marks, near + 1, -1)
        starts, _, whole = self.rule.runs(self.seqs)
        chosen = np.cumsum(marks)[starts] > 0
        return starts[chosen], whole[chosen]

    def cut(self, elsewhere: np.ndarray) -> pa.Table:
        at, ends, hashes = self.rule.runs(self.seqs)
        repeat = np.isin(hashes, elsewhere)
        if self.rule.keep_first:
            later = np.ones(len(hashes), bool)
            later[np.unique(hashes, return_index=True)[1]] = False
            repeat |= later
        else:
            repeat |= _repeated(hashes)
        marks = np.zeros(len(self.seqs.hashes) + 1, np.int64)
        np.add.at(marks, at[repeat], 1)
        np.add.at(marks, ends[repeat], -1)
        keep = np.cumsum(marks)[:-1] == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[self.seqs.starts]
        counts = self.seqs.counts
        return pa.table({"id": self.ids, "n_units": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(counts - np.diff(kept), pa.int64()),
                         "kept_text": joined(self.seqs, keep, self.rule.separator)})


def _repeated(hashes: np.ndarray) -> np.ndarray:
    _, group, n = np.unique(hashes, return_inverse=True, return_counts=True)
    return n[group] > 1


def _union(answers: pa.Table) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in answers["hashes"].to_pylist())])


def _answers(questions: pa.Table, keep_first: bool) -> pa.Table:
    """For each block, its hashes that other blocks hold too; with
    ``keep_first``, only those that a block holding a smaller id has."""
    block = questions["block"].to_numpy()
    lists = [np.frombuffer(x, np.uint64) for x in questions["hashes"].to_pylist()]
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    hashes = np.concatenate(lists)
    if keep_first:
        firsts = np.concatenate([np.frombuffer(x, np.int64) for x in questions["firsts"].to_pylist()])
        order = np.lexsort((firsts, hashes))
    else:
        order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    as_before = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    told = as_before if keep_first else as_before | np.concatenate([as_before[1:], [False]])
    hashes, owner = hashes[told], owner[told]
    order = np.argsort(owner, kind="stable")
    hashes, owner = hashes[order], owner[order]
    edges = np.searchsorted(owner, np.arange(len(lists) + 1))
    rows = [(int(block[i]), hashes[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    return pa.table({"block": pa.array([r[0] for r in rows], pa.int32()),
                     "hashes": pa.array([r[1] for r in rows], pa.binary())})
