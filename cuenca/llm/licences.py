"""Recognise licence wording in texts by templates with optional and replaceable regions.

Templates use the markup of the public SPDX licence list: text between
``<<beginOptional>>`` and ``<<endOptional>>`` may be missing, and ``<<var...>>``
stands for a few words of any kind, such as the name of a copyright holder.  Each template is
compiled to an automaton over words.  Where the words that it begins with stand
in a text, the automaton reads on, holding the set of template positions reached
so far as the bits of one number; it accepts if all mandatory words follow, and
stops as soon as no position is left.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuenca.llm.batches import small_batches
from cuenca.llm.storage import documents
from cuenca.llm.tokens import Words, split_words

# ASCII letters, digits and all other characters form words.
GAPS = bytes(b for b in range(128) if not chr(b).isalnum())
MARKUP = re.compile(r"<<(beginOptional|endOptional|var)[^>]*>>")
MOST_REPLACED = 30     # words that a replaceable region may hold
BATCH_BYTES = 4 << 20

# Names that licences go by, with the label of each.
NAMES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}


@dataclass
class Automaton:
    """Position i is reached when i of the template's words have been read or passed over."""

    head: list[str]                                             # the words before the first region
    length: int = 0
    reads: dict[str, int] = field(default_factory=dict)         # word: positions from which it leads on
    anything: int = 0                                           # positions from which every word does
    skips: list[tuple[int, int]] = field(default_factory=list)  # from, to: without reading a word

    def closed(self, state: int) -> int:
        """``state`` with all positions that it reaches without reading a word."""
        for start, end in self.skips:
            if state >> start & 1:
                state |= 1 << end
        return state

    def end_of_match(self, words: Iterator[str]) -> int | None:
        """How many of ``words`` the shortest accepted text takes, if any."""
        state, read = self.closed(1), 0
        while not state >> self.length & 1:
            word = next(words, None)
            if word is None or not state:
                return None
            state = self.closed((state & (self.reads.get(word, 0) | self.anything)) << 1)
            read += 1
        return read


def compile_template(template: str) -> Automaton:
    """The automaton of a template.

    Regions at its very start or end don't decide whether a text is accepted, so
    they are left out.
    """
    items: list[tuple[str, str]] = []
    at = 0
    for mark in [*MARKUP.finditer(template), None]:
        text = template[at:mark.start() if mark else len(template)]
        items += [("word", w) for w in split_words(pa.array([text]), GAPS).values.to_pylist()]
        if mark:
            items.append((mark[1], ""))
            at = mark.end()
    items = _without_outer_regions(items)
    kinds = [kind for kind, _ in items]
    first = next((i for i, kind in enumerate(kinds) if kind != "word"), len(items))
    built, open_regions = Automaton([word for _, word in items[:first]]), []
    for kind, word in items[first:]:
        here = built.length
        if kind == "word":
            built.reads[word] = built.reads.get(word, 0) | 1 << here
            built.length += 1
        elif kind == "var":
            built.anything |= (1 << here + MOST_REPLACED) - (1 << here)
            built.skips += [(i, i + 1) for i in range(here, here + MOST_REPLACED)]
            built.length += MOST_REPLACED
        elif kind == "beginOptional":
            open_regions.append(here)
        else:
            built.skips.append((open_regions.pop(), here))
    built.skips.sort()
    return built


def _without_outer_regions(items: list[tuple[str, str]]) -> list[tuple[str, str]]:
    depth, mandatory = 0, []
    for i, (kind, _) in enumerate(items):
        depth += (kind == "beginOptional") - (kind == "endOptional")
        if kind == "word" and not depth:
            mandatory.append(i)
    if depth or not mandatory:
        raise ValueError("a template needs mandatory words, and an end for each optional region")
    return items[mandatory[0]:mandatory[-1] + 1]


def read_templates() -> dict[str, str]:
    """The templates that come with the library, by label: common licences and notices."""
    folder = resources.files("cuenca.llm") / "licences"
    return {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}


def find_matches(words: Words, automata: Mapping[str, Automaton]) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Label, starts and ends of the accepted texts of each template, as positions in ``words``."""
    distinct = words.coded.dictionary
    code = lambda word: pc.index(distinct, word).as_py()
    bounds = np.append(np.flatnonzero(np.diff(words.text, prepend=-1)), len(words.text))
    for label, automaton in automata.items():
        starts = np.flatnonzero(words.codes == code(automaton.head[0]))
        starts = starts[starts <= len(words.codes) - len(automaton.head)]
        for i, word in enumerate(automaton.head):
            starts = starts[words.codes[starts + i] == code(word)]
        ends = starts + len(automaton.head)
        whole = words.text[starts] == words.text[ends - 1]
        starts, ends = starts[whole], ends[whole]
        if automaton.length:
            limits = bounds[np.searchsorted(bounds, starts, "right")]
            read = [automaton.end_of_match(map(pa.StringScalar.as_py, words.values[a:min(b, a + automaton.length)]))
                    for a, b in zip(ends, limits)]
            accepted = np.array([r is not None for r in read], bool)
            starts, ends = starts[accepted], ends[accepted] + np.array([r for r in read if r is not None], np.int64)
        yield label, starts, ends


def scan_licences(docs: DataFrame, templates: Mapping[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_covered and matches.

    matches lists label, start and end of every place that a template accepts, in
    words from 0 with the end exclusive, by start and label; several may overlap.
    n_covered is the number of words in any of them.  ``templates`` maps labels to marked-up texts
    and defaults to :data:`NAMES` and :func:`read_templates`.  Case of A-Z,
    punctuation and spacing don't matter.  A null text counts as empty and has no
    matches; texts of any length are read whole; repeated rows are read each on
    its own; an empty table gives an empty one; other columns are ignored.
    """
    automata = {label: compile_template(text) for label, text in (templates or NAMES | read_templates()).items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            words = split_words(batch.column("text"), GAPS)
            firsts = np.searchsorted(words.text, np.arange(len(batch) + 1))
            found = [(np.full(len(starts), label), starts, ends) for label, starts, ends in find_matches(words, automata)]
            labels, starts, ends = (np.concatenate(column) for column in zip(*found))
            order = np.lexsort((labels, starts))
            labels, starts, ends = labels[order], starts[order], ends[order]
            marks = np.zeros(len(words.text) + 1, np.int64)
            np.add.at(marks, starts, 1)
            np.add.at(marks, ends, -1)
            covered = np.concatenate([[0], np.cumsum(np.cumsum(marks)[:-1] > 0)])[firsts]
            origin = firsts[words.text[starts]]
            matches = pa.StructArray.from_arrays(
                [pa.array(labels, pa.string()), pa.array(starts - origin, pa.int64()), pa.array(ends - origin, pa.int64())],
                ["label", "start", "end"])
            yield pa.record_batch({
                "id": batch.column("id"), "n_words": pa.array(np.diff(firsts), pa.int64()),
                "n_covered": pa.array(np.diff(covered), pa.int64()),
                "matches": pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, firsts), pa.int32()), matches)})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        scan, f"id {kind}, n_words long, n_covered long, matches array<struct<label string, start long, end long>>"
    ).withColumnRenamed("id", id_col)


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """What licences every document names or quotes, where, and how much of it is licence wording."""
    named = F.filter("matches", lambda m: m["label"].isin(list(NAMES)))
    listed = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return scan_licences(documents(spark, folder)).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(named["start"]).alias("first_word"), F.array_max(named["start"]).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.col("matches")).alias("labels"),
        F.coalesce(F.try_divide("n_covered", "n_words"), F.lit(0.0)).alias("score"))
