"""Words of whole Arrow columns, with the pieces of text that they stand in."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Words:
    """The words of several texts, end to end, with A-Z in lower case."""

    values: pa.Array
    text: np.ndarray       # which text each word is from
    piece: np.ndarray      # a number for the piece of text that it stands in

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @cached_property
    def codes(self) -> np.ndarray:
        """The position of each word among the distinct ones."""
        return self.coded.indices.to_numpy().astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hashed(self.coded.dictionary)[self.codes]


def hashed(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string, the same in all processes."""
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def split_words(texts: pa.Array, gaps: bytes, breaks: bytes = b"") -> Words:
    """Split at the ASCII characters ``gaps`` and ``breaks``; the latter also end a piece of text.

    A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]

    kinds = np.zeros(256, np.uint8)
    kinds[list(gaps)], kinds[list(breaks)] = 1, 2
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    kind = kinds[data]
    first = np.zeros(len(data), bool)
    first[edges[:-1][np.diff(edges) > 0]] = True

    inside = kind == 0
    after_gap = np.concatenate([[True], ~inside[:-1]])[:len(data)]
    starts = np.flatnonzero(inside & (first | after_gap))
    letters = np.cumsum(inside, dtype=np.int32)
    offsets = np.append(letters[starts] - 1, letters[-1] if len(letters) else 0).astype(np.int32)
    values = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(lower[data[inside]]))
    return Words(values, np.searchsorted(edges, starts, "right") - 1, np.cumsum((kind == 2) | first, dtype=np.int32)[starts])
