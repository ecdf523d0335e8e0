"""Byte-level BPE: texts to token ids and back, over Arrow batches.

The vocabulary is a file of ranked byte strings.  Bytes stand for themselves as
printable characters inside the ``tokenizers`` library, so its merges work on
any text; decoding looks the ids up as bytes again, which restores characters
that were split over several tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from cuenca.llm.batches import small_batches
from cuenca.llm.storage import documents

# The split pattern that belongs to the vocabulary; matches are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
BATCH_BYTES = 1 << 20
Arrows = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """The byte string of every token, by id."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    return [base64.b64decode(token) for token, _ in sorted(pairs, key=lambda p: int(p[1]))]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The last pair that merging by rank joins into ``token``."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        i = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts[0], parts[1]


def build_tokenizer(tokens: list[bytes]) -> Tokenizer:
    """A tokenizer that merges by rank, for one match of the pattern at a time."""
    shown = byte_characters()
    text = lambda token: "".join(shown[b] for b in token)
    ranks = {token: i for i, token in enumerate(tokens)}
    merges = [tuple(map(text, merge_of(token, ranks))) for token in tokens if len(token) > 1]
    tokenizer = Tokenizer(models.BPE(vocab={text(t): i for t, i in ranks.items()}, merges=merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


def encode_batch(texts: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of each text, then all ids and the character positions in their texts where they end.

    Matches of the pattern don't influence each other, so each distinct one is encoded once.
    """
    found = [SPLIT.findall(text) for text in texts.to_pylist()]
    matches = pa.array([m for text in found for m in text], pa.string()).dictionary_encode()
    distinct = tokenizer.encode_batch(matches.dictionary.to_pylist(), add_special_tokens=False)
    n_tokens = np.array([len(e) for e in distinct], np.int64)
    ids = np.array([i for e in distinct for i in e.ids], "<u4")
    ends = np.array([end for e in distinct for _, end in e.offsets], np.int64)

    code = matches.indices.to_numpy()
    counts = n_tokens[code]
    first = np.concatenate([[0], np.cumsum(counts)])
    source = np.arange(first[-1]) + np.repeat((np.cumsum(n_tokens) - n_tokens)[code] - first[:-1], counts)
    bounds = np.concatenate([[0], np.cumsum([len(m) for m in found])]).astype(int)
    starts = np.concatenate([[0], np.cumsum(pc.utf8_length(matches.dictionary).to_numpy(zero_copy_only=False)[code])])
    within = starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))
    return np.diff(first[bounds]), ids[source], ends[source] + np.repeat(within, counts)


def _encoder(tokens: list[bytes], packed: list[str]) -> Arrows:
    """Turns batches of id and text into id, n_tokens and the ``packed`` columns."""
    tokenizer = build_tokenizer(tokens).to_str()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        own = Tokenizer.from_str(tokenizer)
        for batch in small_batches(batches, "text", BATCH_BYTES):
            counts, *values = encode_batch(pc.fill_null(batch.column("text"), ""), own)
            edges = np.concatenate([[0], np.cumsum(counts)])
            columns = {name: pa.array([column[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
                       for name, column in zip(packed, (v.astype("<u4") for v in values))}
            yield pa.record_batch({"id": batch.column("id"), "n_tokens": pa.array(counts, pa.int64()), **columns})

    return encode


def _decoder(tokens: list[bytes], ids_col: str, into: str) -> Arrows:
    """Adds to each batch the bytes that its ids stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(tokens, pa.binary())
        for batch in batches:
            decoded = []
            for ids in batch.column(ids_col):
                found = table.take(pa.array(np.frombuffer(ids.as_buffer(), "<u4"))) if ids.is_valid else None
                decoded.append(None if found is None else found.buffers()[2].to_pybytes() if len(found) else b"")
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, into])

    return decode


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def encode_texts(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", offsets: bool = False) -> DataFrame:
    """One row per row of ``docs``: id, n_tokens and token_ids.

    token_ids holds the ids as little-endian unsigned 32-bit integers.  With
    ``offsets``, token_ends holds the position in the text, in characters and
    encoded alike, where each token ends; tokens that share a split character
    end behind it.  Strings of special tokens are ordinary text.  A null text
    counts as empty and has no tokens; other columns are ignored.
    """
    packed = ["token_ids", "token_ends"] if offsets else ["token_ids"]
    encode = _encoder(read_ranks(ranks_path or default_ranks()), packed)
    schema = "id long, n_tokens long" + "".join(f", {name} binary" for name in packed)
    return _texts(docs, id_col, text_col).mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks_path: str | None = None, ids_col: str = "token_ids",
                  into: str = "decoded") -> DataFrame:
    """Add ``into``: the bytes that ``ids_col`` stands for, whole characters or not.

    ``ids_col`` is as :func:`encode_texts` writes it; null gives null.
    """
    decode = _decoder(read_ranks(ranks_path or default_ranks()), ids_col, into)
    return encoded.mapInArrow(decode, encoded.withColumn(into, F.lit(b"")).schema)


def encode_and_decode(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """What :func:`encode_texts` and then :func:`decode_tokens` return, from one Python process per task."""
    tokens = read_ranks(ranks_path or default_ranks())
    encode, decode = _encoder(tokens, ["token_ids"]), _decoder(tokens, "token_ids", "decoded")
    both = _texts(docs, id_col, text_col).mapInArrow(
        lambda batches: decode(encode(batches)), "id long, n_tokens long, token_ids binary, decoded binary")
    return both.withColumnRenamed("id", id_col)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, with digests of its ids and of the text they decode to."""
    return encode_and_decode(documents(spark, folder)).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
