"""Texts as sequences of hashed words or lines, for whole Arrow columns at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier has an inverse modulo 2**64, so the hash of any run follows from prefix sums.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


@dataclass
class Sequences:
    """Units (words or lines) of several texts, end to end."""

    values: pa.Array       # the units
    hashes: np.ndarray     # uint64, one per unit
    starts: np.ndarray     # texts + 1 offsets into the units

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``length`` units inside one text."""
        room = np.repeat(self.starts[1:], self.counts) - np.arange(len(self.hashes))
        at = np.flatnonzero(room >= length)
        return at, self.spans(at, at + length)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the units from each start to before its end."""
        n = len(self.hashes)
        powers = np.cumprod(np.full(n, BASE, np.uint64))
        back = np.cumprod(np.full(n + 1, INVERSE, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)])
        return mixed((sums[ends] - sums[starts]) * back[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each hash over all of its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _hashed(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.empty(0, np.uint64)
    coded = values.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return hashes[coded.indices.to_numpy()]


def _flat(column: pa.ChunkedArray | pa.Array) -> pa.Array:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.fill_null(column, "")


def words(column: pa.ChunkedArray | pa.Array) -> Sequences:
    """Words are separated by ASCII white space and kept as written; null has none."""
    lists = pc.ascii_split_whitespace(_flat(column))
    return _sequences(lists, drop_empty=True)


def lines(column: pa.ChunkedArray | pa.Array) -> Sequences:
    """Lines are separated by newlines; empty ones count, so that joining them restores the text."""
    return _sequences(pc.split_pattern(_flat(column), "\n"), drop_empty=False)


def _sequences(lists: pa.Array, drop_empty: bool) -> Sequences:
    values = lists.flatten()
    starts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    if drop_empty and len(values):
        full = pc.greater(pc.binary_length(values), 0)
        kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
        values, starts = values.filter(full), kept[starts]
    return Sequences(values, _hashed(values), starts.astype(np.int64))


def joined(seqs: Sequences, keep: np.ndarray, separator: str) -> pa.Array:
    """Each text rebuilt from the units that ``keep`` marks."""
    kept = np.concatenate([[0], np.cumsum(keep)])[seqs.starts]
    lists = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), seqs.values.filter(pa.array(keep)))
    return pc.binary_join(lists, separator)
