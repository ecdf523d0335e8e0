"""Exact, near, passage, line and vector duplicates against plain readings of small tables."""

import collections
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuenca.llm import exact_dedup, line_dedup, near_dedup, substring_dedup, vector_dedup
from cuenca.llm.components import connected_components
from tests.llm.texts import SCHEMA, corpus, lowered, words


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def groups_of(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def test_exact_copies(docs):
    ids = collections.defaultdict(list)
    for i, text, *_ in corpus():
        ids[lowered(text)].append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in ids.values() for i in g}
    assert {tuple(r) for r in exact_dedup.mark_exact_copies(docs).collect()} == want
    kept = exact_dedup.without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(ids)


def test_one_of_repeated_rows_stays(spark):
    rows = spark.createDataFrame([(1, "a", "s", 0)] * 3 + [(None, "A", None, 0)], SCHEMA)
    assert exact_dedup.mark_exact_copies(rows).where("kept").count() == 1


def test_repeated_passages(docs):
    runs = collections.Counter(tuple(w[i:i + 35]) for _, t, *_ in corpus() for w in [words(t)] for i in range(len(w) - 34))
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    removed = 0
    for i, text, *_ in corpus():
        w = words(text)
        gone = {j for s in range(len(w) - 34) if runs[tuple(w[s:s + 35])] > 1 for j in range(s, s + 35)}
        removed += len(gone)
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text == " ".join(x for j, x in enumerate(w) if j not in gone)
    assert removed


def test_repeated_lines(docs):
    seen, got = set(), {r.doc_id: r.kept_text for r in line_dedup.remove_repeated_lines(docs).collect()}
    for i, text, *_ in corpus():
        lines, gone = (text or "").split("\n"), set()
        for s, n in itertools.product(range(len(lines)), (1, 2, 3)):
            run = tuple(lines[s:s + n])
            if len(run) == n and (n == 3 or len(re.findall(r"[^\W\d_]{2,}", " ".join(run))) >= 5):
                if run in seen:
                    gone |= set(range(s, s + n))
                seen.add(run)
        assert got[i] == "\n".join(x for j, x in enumerate(lines) if j not in gone)


def test_short_passages_of_many_words(spark):
    notice, han = "This text may be copied by anyone.", "本文可以自由复制"
    texts = [f"one\n{notice}\ntwo", f"three\n{notice}\nfour", notice, f"Yes.\n{han}", f"Yes.\nNo.\n{han}",
             "may be copied\nby all\nsix", "seven\nmay be copied\nby all"]
    rows = spark.createDataFrame([(i, t, None, 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: (r.n_removed, r.kept_text) for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert got == {0: (0, texts[0]), 1: (1, "three\nfour"), 2: (1, ""), 3: (0, texts[3]), 4: (1, "Yes.\nNo."),
                   5: (0, texts[5]), 6: (2, "seven")}


@pytest.mark.parametrize("tile", [1024, 4])
def test_similar_texts(docs, monkeypatch, tile):
    monkeypatch.setattr(near_dedup, "TILE_TEXTS", tile)
    sets = {}
    for i, text, *_ in corpus():
        w = words(lowered(text))
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0]
    count, label = collections.Counter(x for pair in links for x in pair), groups_of(links, sets)
    want = {(i, count[i], label[i], label[i] == i) for i in sets}
    assert {tuple(r) for r in near_dedup.link_similar(docs).collect()} == want and links
    assert near_dedup.without_near_copies(docs).count() == len(set(label.values()))


def test_repeated_rows_of_similar_texts(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text + " more"), (3, text + " end"), (4, None), (4, ""), (None, ""), (None, None)]
    got = near_dedup.link_similar(spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA).repartition(3)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.component_id) for r in got if r.doc_id) == [
        (1, 3, 1), (1, 3, 1), (2, 3, 1), (3, 3, 1), (4, 0, 4), (4, 0, 4)]
    assert [(r.n_links, r.kept) for r in got if r.doc_id is None] == [(0, None)] * 2


@pytest.mark.parametrize("tile", [16384, 20])
def test_close_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_dedup, "TILE_VECTORS", tile)
    dice = np.random.default_rng(1)
    centres = dice.normal(size=(12, 8))
    vectors = [(centres[i % 12] + dice.normal(size=8) * 0.2).tolist() for i in range(80)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], vectors[0], vectors[0]]
    table = vectors + odd
    usable = [i for i, v in enumerate(table) if v and any(v) and None not in v and v[0] == v[0]]
    unit = {i: np.array(table[i]) / np.linalg.norm(table[i]) for i in usable}
    links = [(a, b) for a in usable for b in usable if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.9]
    count, label = collections.Counter(x for pair in links for x in pair), groups_of(links, range(len(table)))
    got = vector_dedup.link_close_vectors(spark.createDataFrame(list(enumerate(table)), "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in got.collect()} == {(i, count[i], label[i], label[i] == i) for i in range(len(table))} and links


def test_long_chain_is_one_component(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(chain).collect()} == {0}


@pytest.mark.parametrize("operator", [
    exact_dedup.mark_exact_copies, exact_dedup.without_exact_copies, substring_dedup.remove_repeated_passages,
    line_dedup.remove_repeated_lines, near_dedup.link_similar, near_dedup.without_near_copies])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
