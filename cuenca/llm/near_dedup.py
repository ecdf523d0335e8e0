"""Join documents whose sets of word n-grams are similar, with banded MinHash signatures.

Every text gets a signature of one band, here called a prefix, for each tree.  Two
texts are compared if they agree on a band in any tree.  All bands have the same
length: the longest with which two texts at the similarity limit meet with the
target probability, since shorter ones would only add comparisons.

Texts with the same words count as one throughout, so a group of copies never
meets itself.  Texts that share a prefix are compared exactly, in tiles of
bounded size, and a task returns for each text the number of its links and the
smallest id it reaches, never the pairs.  Trees that put together exactly the
same texts are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm.batches import small_batches
from cuenca.llm.components import connected_components, local_labels
from cuenca.llm.sequences import Sequences, mixed, words
from cuenca.llm.storage import documents, parts_for, staged

TREES = 16
LONGEST_PREFIX = 8
TILE_TEXTS = 1024
PART_BYTES = 16 << 20
BATCH_BYTES = 4 << 20
COLUMNS_AT_ONCE = 4096


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix on which similar texts agree in some tree with probability ``recall``."""
    for length in range(LONGEST_PREFIX, 0, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees can't reach a recall of {recall}")


def ngrams(texts: pa.ChunkedArray | pa.Array, n: int) -> tuple[Sequences, np.ndarray, np.ndarray]:
    """Words, hashed n-grams and their offsets by text; a text of fewer words is one n-gram."""
    seqs = words(pc.ascii_lower(texts))
    counts = np.where(seqs.counts >= n, seqs.counts - n + 1, np.minimum(seqs.counts, 1))
    starts = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(starts[-1]) - np.repeat(starts[:-1], counts) + np.repeat(seqs.starts[:-1], counts)
    return seqs, seqs.spans(at, np.minimum(at + n, np.repeat(seqs.starts[1:], counts))), starts


def link_similar(docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_links, component_id and kept.

    Two documents are linked if the Jaccard similarity of their sets of ``n``
    consecutive words is at least ``similarity``; words are separated by ASCII
    white space and compared with A-Z in lower case.  n_links counts the other
    documents linked directly, component_id is the smallest id reachable by
    links and kept marks the document that has it.  Null and empty texts link
    with nothing.  Repeated rows count as copies of one document, and kept marks
    each of them alike; different texts need different ids, which are whole
    numbers.  kept is null where the id is.  An empty table gives an empty one; other columns
    are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = staged(source.mapInArrow(_signer(n, prefix_length(similarity, recall)),
                                      "id long, words binary, n_bytes long, keys array<long>"))
    texts = staged(signed.groupBy("words").agg(
        F.min("id").alias("id"), F.when(F.size(F.first("keys")) > 0, F.count("*")).otherwise(1).alias("copies"),
        F.first("n_bytes").alias("n_bytes"), F.first("keys").alias("keys")))
    groups = staged(_shared_prefixes(texts))
    member_bytes = groups.select("id", "tiles").join(texts, "id").agg(F.sum(F.col("n_bytes") * F.col("tiles"))).first()[0]
    parts = parts_for(spark, member_bytes or 0, PART_BYTES)

    todo = groups.groupBy("id").agg(F.collect_list(F.struct("tree", "key", "tiles")).alias("groups")).join(texts, "id")
    sets = (todo.select("id", "copies", "keys", "groups").join(source, "id")
            .mapInArrow(_set_maker(n), "id long, copies long, keys array<long>, grams binary, "
                                       "groups array<struct<tree:int,key:long,tiles:long>>"))
    chunk = F.pmod(F.xxhash64("id"), F.col("group.tiles"))
    tiled = (sets.withColumn("group", F.explode("groups")).withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("group.tiles") - 1)))
             .select("id", "copies", "keys", "grams", "chunk", F.col("group.tree").alias("tree"),
                     F.xxhash64("group.tree", "group.key", F.least("chunk", "other"),
                                F.greatest("chunk", "other")).alias("tile"),
                     (F.col("group.tiles") > 1).alias("split"), (F.col("chunk") == F.col("other")).alias("own"))
             .withColumn("part", F.pmod("tile", F.lit(parts))))
    found = staged(tiled.groupBy("part").applyInArrow(_comparer(similarity), "id long, links long, root long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    by_text = staged(texts.select("words", "id", "copies").join(links, "id", "left")
                     .join(roots.withColumnRenamed("node", "id"), "id", "left")
                     .select("words", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "id").alias("component_id")))
    return signed.select("id", "words").join(by_text, "words").select(
        F.col("id").alias(id_col), "n_links", "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"))


def _shared_prefixes(texts: DataFrame) -> DataFrame:
    """tree, key, id and tiles of every text that shares a prefix with another."""
    entries = texts.select("id", F.posexplode("keys").alias("tree", "key"))
    groups = (entries.groupBy("tree", "key")
              .agg(F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
              .where("size > 1").groupBy("size", "members").agg(F.min(F.struct("tree", "key")).alias("first")))
    tiles = F.ceil(F.col("size") / TILE_TEXTS).alias("tiles")
    return entries.join(groups.select("first.tree", "first.key", tiles), ["tree", "key"])


def _signer(n: int, prefix: int):
    """Signature prefixes by tree, and a digest of all words."""
    factors = np.random.default_rng(7).integers(1, 2**63, (TREES, prefix), np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            seqs, grams, starts = ngrams(batch.column("text"), n)
            full = np.flatnonzero(seqs.counts)
            keys = np.zeros((len(batch), TREES), np.uint64)
            for tree, row in enumerate(factors):
                for factor in row:
                    least = np.minimum.reduceat(mixed(grams * factor), starts[full]) if len(full) else 0
                    keys[full, tree] = mixed(keys[full, tree] * np.uint64(31) + least)
            whole = seqs.spans(seqs.starts[:-1], seqs.starts[1:])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(seqs.hashes)])
            digest = np.stack([whole, np.diff(sums[seqs.starts]), seqs.counts.astype(np.uint64)], axis=1)
            ids = batch.column("id").to_pylist()
            yield pa.record_batch({
                "id": batch.column("id"),
                "words": pa.array([d.tobytes() if c else f"no words {i}".encode()
                                   for d, c, i in zip(digest, seqs.counts, ids)], pa.binary()),
                "n_bytes": pa.array(np.diff(starts) * 8, pa.int64()),
                "keys": pa.array([k if c else [] for k, c in zip(keys.view(np.int64), seqs.counts)], pa.list_(pa.int64()))})

    return sign


def _set_maker(n: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            _, grams, starts = ngrams(batch.column("text"), n)
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(starts, starts[1:])]
            yield pa.record_batch({"id": batch.column("id"), "copies": batch.column("copies"), "keys": batch.column("keys"),
                                   "grams": pa.array(sets, pa.binary()), "groups": batch.column("groups")})

    return make


def _comparer(similarity: float):
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("tile")
        tile = rows["tile"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1], [True]]))
        found = [_linked(rows.slice(a, b - a), similarity) for a, b in zip(edges, edges[1:])]
        ids, links, roots = (np.concatenate(column) for column in zip(*found))
        return pa.table({"id": ids, "links": links, "root": roots})

    return compare


def _linked(rows: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links and smallest reachable id of each text in one tile that has any."""
    # A row that the table repeats brings its text along more than once; its copies are counted already.
    once = {key: i for i, key in enumerate(zip(rows["id"].to_pylist(), rows["grams"].to_pylist()))}
    rows = rows.take(list(once.values())) if len(once) < len(rows) else rows
    ids, copies, chunk = (rows[c].to_numpy() for c in ("id", "copies", "chunk"))
    sets = [np.frombuffer(g, np.uint64) for g in rows["grams"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    common = common_counts(sets)
    similar = np.triu(common >= similarity * (sizes[:, None] + sizes - common) - 1e-9, 1)
    if rows["split"][0].as_py() and not rows["own"][0].as_py():
        similar &= chunk[:, None] != chunk
    a, b = np.nonzero(similar)
    keys = np.array(rows["keys"].to_pylist())[:, :rows["tree"][0].as_py()]
    new = np.ones(len(a), bool)  # a pair counts in the first tree that brings it together
    for column in keys.T:
        new &= column[a] != column[b]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a[new], copies[b[new]])
    np.add.at(links, b[new], copies[a[new]])
    roots = local_labels(ids, a, b)
    touched = np.unique(np.concatenate([a, b]))
    return ids[touched], links[touched], roots[touched]


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(uses > 1) - 1
    chosen = uses[member] > 1
    owner, member = owner[chosen], shared[member[chosen]]
    order = np.argsort(member, kind="stable")
    owner, member = owner[order], member[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(member[-1]) + 1 if len(member) else 0, COLUMNS_AT_ONCE):
        a, b = np.searchsorted(member, [first, first + COLUMNS_AT_ONCE])
        table = np.zeros((len(sets), min(COLUMNS_AT_ONCE, int(member[-1]) + 1 - first)), np.float32)
        table[owner[a:b], member[a:b] - first] = 1
        common += table @ table.T
    return common


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that a similar document with a smaller id stands for.

    Rows that share an id stay or go together.
    """
    gone = staged(link_similar(docs, id_col=id_col, text_col=text_col).where("not kept").select(id_col))
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every document under five-word similarity of 0.8."""
    return link_similar(documents(spark, folder))
