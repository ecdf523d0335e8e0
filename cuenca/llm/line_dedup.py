"""Remove runs of lines seen before, found by winnowing.

Every window of ``run`` consecutive lines contributes its smallest line hash as
a fingerprint.  Equal runs have equal windows and so share a fingerprint, which
guarantees that no repeat of that length is missed, while neighbouring windows
mostly choose the same line and few fingerprints are sent.  Fewer lines count as
a run too if they hold enough words; their fingerprint is the wordiest line.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cuenca.llm.repeats import Repeats, without_repeats
from cuenca.llm.sequences import Sequences, lines
from cuenca.llm.storage import documents

# Two letters or more, so that the symbols of formulas and code don't count.  Scripts that put no
# spaces between words count by character.
WORD = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]|[\p{L}\p{M}]{2,}"


def fingerprints(seqs: Sequences, run: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of the smallest line of every window, the last one of
    equals, and of the wordiest line of every shorter run, the first one of equals."""
    at, _ = seqs.runs(run)
    chosen = [at]
    if len(at):
        windows = seqs.hashes[at[:, None] + np.arange(run - 1, -1, -1)]
        chosen = [at + run - 1 - np.argmin(windows, axis=1)]
    counts = word_counts(seqs)
    for length in range(1, run):
        at, _ = wordy_runs(seqs, counts, length, words)
        if len(at):
            chosen.append(at + np.argmax(counts[at[:, None] + np.arange(length)], axis=1))
    positions = np.unique(np.concatenate(chosen))
    return positions, seqs.hashes[positions]


def word_counts(seqs: Sequences) -> np.ndarray:
    return pc.count_substring_regex(seqs.values, WORD).to_numpy(zero_copy_only=False).astype(np.int64)


def wordy_runs(seqs: Sequences, counts: np.ndarray, length: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``length`` lines that holds ``words`` words."""
    at, hashes = seqs.runs(length)
    before = np.concatenate([[0], np.cumsum(counts)])
    enough = before[at + length] - before[at] >= words
    return at[enough], hashes[enough]


def counted_runs(seqs: Sequences, run: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every run of ``run`` lines, or of fewer that hold ``words`` words."""
    counts = word_counts(seqs)
    found = [wordy_runs(seqs, counts, length, words if length < run else 0) for length in range(1, run + 1)]
    ends = [at + length for length, (at, _) in enumerate(found, 1)]
    return np.concatenate([at for at, _ in found]), np.concatenate(ends), np.concatenate([h for _, h in found])


def remove_repeated_lines(docs: DataFrame, run: int = 3, id_col: str = "doc_id",
                          text_col: str = "text", words: int = 5) -> DataFrame:
    """Delete every line covered by ``run`` consecutive lines that occur earlier,
    or by fewer that hold at least ``words`` words.

    Earlier means in a document with a smaller id, or further up in the same
    one.  Matches extend in both directions as far as the lines agree, since
    each of their windows is compared.  Returns one row per row of ``docs``: id,
    n_lines, n_removed and kept_text.  A null text counts as one empty line, as
    an empty text does; of rows with equal ids the first text by code point
    comes first; an empty table gives an empty one.
    """
    rule = Repeats(lines, "\n", lambda seqs: counted_runs(seqs, run, words),
                   lambda seqs: fingerprints(seqs, run, words), reach=run - 1, keep_first=True)
    return without_repeats(docs, rule, id_col, text_col).withColumnRenamed("n_units", "n_lines")


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every document without the runs of lines that came before."""
    return remove_repeated_lines(documents(spark, folder))
