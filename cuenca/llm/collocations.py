"""Find phrases whose words occur together more often than apart.

Counting every phrase of a corpus would mean to keep all those that occur once.
So a first pass deals hashes of phrases into parts and summarises each part by
Misra and Gries: counters are kept up to a capacity, and when more are needed, the
same amount is taken from all of them.  A phrase can lose no more than these
amounts, which stay below the frequency asked for, so none that reaches it is
lost.  A bit filter tells the second pass which phrases those may be, and that
pass counts them exactly, by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuenca.llm.batches import small_batches
from cuenca.llm.sequences import BASE, mixed
from cuenca.llm.storage import documents, staged, text_bytes
from cuenca.llm.tokens import Words, hashed, split_words

GAPS, BREAKS = b" \t", b".,;:!?\n\v\f\r"
UNKNOWN = "und"                      # the language of texts that state none
BATCH_BYTES = 1 << 20
HASHES_AT_ONCE = 2 << 20             # held by a task before it sends them on
KEY_BITS = 32                        # of a hash within its part
# Bits of the filter: one for every 32 bytes of text, at least and at most so many.  Once the largest
# filter, of 256 MB, is full, it lets rare phrases pass to the exact count, which drops them.
FEWEST_BITS, MOST_BITS = 20, 31
MOST_PART_BITS = 16
SHARES = 64                          # of a language's phrases, ranked by different tasks


def phrases(words: Words, languages: np.ndarray, longest: int,
            bits: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, positions and hashes of all phrases up to ``longest`` words, as far as ``bits`` lets them pass.

    ``languages`` has a hash for each text.  Phrases stay inside a piece of text.
    A phrase is tried only if its first words have passed.
    """
    at = np.arange(len(words.codes))
    value = words.hashes ^ languages[words.text]
    for length in range(1, longest + 1):
        if length > 1:
            fits = at + length <= len(words.codes)
            at, value = at[fits], value[fits]
            whole = words.piece[at] == words.piece[at + length - 1]
            at, value = at[whole], value[whole]
            value = value * np.uint64(BASE) + words.hashes[at + length - 1]
        hashes = mixed(value)
        if bits is not None:
            slot = _slot(hashes, len(bits) * 8)
            passed = bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0
            at, value, hashes = at[passed], value[passed], hashes[passed]
        yield length, at, hashes


def _slot(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """The bit of the filter that stands for a hash: its leading bits, so that a part's bits lie together."""
    return (hashes >> np.uint64(64 - n_bits.bit_length() + 1)).astype(np.int64)


def summarise(summary: np.ndarray, counts: np.ndarray, keys: np.ndarray, more: np.ndarray, lost: int,
              capacity: int, least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge counters into a summary; returns its keys and counts, and what a phrase can have lost so far.

    Beyond ``capacity`` counters, each loses the amount that leaves no more than
    those.  All losses together stay below ``least``, if need be by keeping more.
    """
    keys, counts = np.concatenate([summary, keys]), np.concatenate([counts, more])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(counts) > capacity:
        cut = min(int(np.partition(counts, -capacity - 1)[-capacity - 1]), least - 1 - lost)
        keys, counts, lost = keys[counts > cut], counts[counts > cut] - cut, lost + cut
    return keys, counts, lost


def frequent_bits(texts: DataFrame, longest: int, least: int, size: int) -> np.ndarray:
    """A filter that every phrase passes which occurs ``least`` times; ``size`` is the bytes of text."""
    part_bits = min(max((size >> 24).bit_length(), 4), MOST_PART_BITS)
    slot_bits = min(max((size >> 5).bit_length(), FEWEST_BITS), MOST_BITS)
    # A byte of text starts half a word at most, and each word up to ``longest`` phrases.
    capacity = max(1 << 16, (size * longest // 2 >> part_bits) // least + 1)
    shift = np.uint64(64 - part_bits - KEY_BITS)

    def send(hashes: list[np.ndarray]) -> pa.RecordBatch:
        # In place, because these are the largest arrays that a task holds.
        keys = np.concatenate(hashes)
        hashes.clear()
        keys >>= shift
        keys.sort()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        distinct, counts = keys[first], np.diff(first, append=len(keys))
        part = (distinct >> np.uint64(KEY_BITS)).astype(np.int64)
        edges = np.searchsorted(part, np.arange((1 << part_bits) + 1))
        rows = [(p, distinct[a:b].astype(np.uint32).tobytes(), counts[a:b].astype(np.uint32).tobytes())
                for p, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.record_batch({"part": pa.array(columns[0], pa.int32()), "keys": pa.array(columns[1], pa.binary()),
                                "counts": pa.array(columns[2], pa.binary())})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in small_batches(batches, "text", BATCH_BYTES):
            words = split_words(batch.column("text"), GAPS, BREAKS)
            for _, _, hashes in phrases(words, hashed(batch.column("lang")), longest):
                held.append(hashes)
                n += len(hashes)
            if n >= HASHES_AT_ONCE:
                yield send(held)
                held, n = [], 0
        if n:
            yield send(held)

    def summary(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, lost = np.empty(0, np.uint32), np.empty(0, np.int64), 0
        held, n = [], 0
        for batch in [*batches, None]:
            for k, c in zip(batch.column("keys"), batch.column("counts")) if batch else ():
                held.append((np.frombuffer(k.as_buffer(), np.uint32), np.frombuffer(c.as_buffer(), np.uint32)))
                n += len(held[-1][0])
            if held and (batch is None or n > capacity):
                more = [np.concatenate(column) for column in zip(*held)]
                keys, counts, lost = summarise(keys, counts, more[0], more[1].astype(np.int64), lost, capacity, least)
                held, n = [], 0
        bits = np.zeros(1 << slot_bits - part_bits, bool)
        bits[keys[counts + lost >= least] >> np.uint32(KEY_BITS - slot_bits + part_bits)] = True
        yield pa.record_batch({"part": pa.array([key[0].as_py()], pa.int32()),
                               "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    parts = texts.mapInArrow(deal, "part int, keys binary, counts binary").groupBy("part").applyInArrow(summary, "part int, bits binary")
    whole = np.zeros((1 << part_bits, 1 << slot_bits - part_bits - 3), np.uint8)
    # An iterator runs its partitions one after the other, so the summaries are made before it.
    for row in staged(parts).toLocalIterator():
        whole[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return whole.ravel()


def count_phrases(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase, n_words and n of every phrase that occurs ``least`` times.

    A row with no phrase and 0 words has the number of all words of a language.
    ``texts`` has lang, never null, and text.
    """
    bits = texts.sparkSession.sparkContext.broadcast(
        frequent_bits(texts, longest, least, text_bytes(texts, "text")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 2 * BATCH_BYTES):
            words = split_words(batch.column("text"), GAPS, BREAKS)
            languages = batch.column("lang").dictionary_encode()
            language = languages.indices.to_numpy()[words.text]
            n_codes = len(words.coded.dictionary)
            yield _counted(languages.dictionary, np.arange(len(languages.dictionary)), None, 0,
                           np.bincount(language, minlength=len(languages.dictionary)))
            # Equal numbers stand for equal phrases: that of the words before the last, and the last word.
            number = language.astype(np.int64)
            for length, at, _ in phrases(words, hashed(batch.column("lang")), longest, bits.value):
                pairs = number[at] * n_codes + words.codes[at + length - 1]
                _, first, same, n = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                number = np.zeros(len(words.codes), np.int64)
                number[at] = same
                parts = [words.values.take(pa.array(at[first] + i)) for i in range(length)]
                yield _counted(languages.dictionary, language[at[first]], pc.binary_join_element_wise(*parts, " "), length, n)

    found = texts.mapInArrow(count, "lang string, phrase string, n_words int, n long")
    return found.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())


def _counted(names: pa.Array, language: np.ndarray, phrase: pa.Array | None, length: int, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"lang": names.take(pa.array(language)), "phrase": pa.nulls(len(n), pa.string()) if phrase is None else phrase,
                            "n_words": pa.array(np.full(len(n), length), pa.int32()), "n": pa.array(n, pa.int64())})


def mine_collocations(docs: DataFrame, longest: int = 4, least: int = 30, within: int = 80, top: int = 2000,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase has 2 to ``longest`` words in a row, with A-Z in lower case, that no
    punctuation or line break parts, and occurs a times, at least ``least``.  Of
    all ways to cut it in two, the one with the lowest score counts: l and r are
    the occurrences of its parts and score is 2,000,000 a / (l + r), rounded
    down, so that 1,000,000 means that the parts never occur apart.  Phrases
    inside a longer one that has ``within`` percent of their occurrences are left
    out.  n is the number of words in the language.  Ties go to the more frequent
    phrase, then by its text.

    Null languages count as ``und``, null texts as empty; texts of any length are
    read whole; repeated rows count each time; an empty table gives an empty one;
    other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    counts = staged(count_phrases(texts, longest, least))
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    known = counts.where("phrase is not null").select("lang", "phrase", "n")
    candidates = counts.where("n_words > 1").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))

    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words")).alias("rest"))
    sides = [known.select("lang", F.col("phrase").alias(side), F.col("n").alias(n)) for side, n in (("first", "l"), ("rest", "r"))]
    score = F.expr("cast(2000000 * cast(a as decimal(20, 0)) div (l + r) as bigint)")
    lowest = (reduce(lambda rows, side: rows.join(side, ["lang", side.columns[1]]), sides, cuts)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = [part(F.lit(start), F.lit(length)) for length in range(2, longest) for start in range(1, longest - length + 2)]
    fits = [F.size("words") >= start + length - 1 + (start == 1)
            for length in range(2, longest) for start in range(1, longest - length + 2)]
    held = candidates.select("lang", F.explode(F.array_compact(F.array(*[F.when(f, i) for f, i in zip(fits, inner)]))).alias("phrase"), "a")
    covered = held.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    best = lambda rows, *group: rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    kept = lowest.join(covered, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < within * F.col("a"), F.lit(True)))
    # The best of a language are among the best of its shares, so no task sorts a whole language.
    return (best(best(kept.withColumn("share", F.pmod(F.hash("phrase"), F.lit(SHARES))), "lang", "share"), "lang")
            .join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return mine_collocations(documents(spark, folder))
