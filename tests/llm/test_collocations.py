"""Phrases against a plain count of every phrase in a small made-up corpus."""

import collections
import random
import re

import numpy as np
import pytest

from cuenca.llm import collocations
from cuenca.llm.collocations import mine_collocations, summarise

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"  # names that the results use too


def corpus(seed=6):
    dice = random.Random(seed)
    phrases = ["red tape", "in the long run", "hot  dog stand", "a\tbad apple", "é ñ", "The Long Run"]
    texts = [" ".join(dice.choices([*"the a in red hot run of é".split(), "of. ", "so!", "\n", *phrases], k=dice.randint(1, 80)))
             for _ in range(120)] + [None, "", " ", ".,", "x" * 100_000]
    return [(i, t, dice.choice(["en", "de", None]), "p", 1) for i, t in enumerate(texts)]


def plainly(rows, least, top):
    found, words = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            found[lang or "und"].update(tuple(w[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(w) - n + 1))
    for lang, f in found.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            inside = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in inside):
                score, _, left, right = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, words[lang], -score


@pytest.mark.parametrize("held", [1 << 23, 50])
def test_every_frequent_phrase(spark, monkeypatch, held):
    monkeypatch.setattr(collocations, "HASHES_AT_ONCE", held)
    monkeypatch.setattr(collocations, "BATCH_BYTES", 2000)
    rows = corpus()
    got = mine_collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least=8, top=25)
    assert sorted(map(tuple, got.collect())) == sorted(plainly(rows, 8, 25))


def test_summaries_keep_what_is_frequent():
    dice = np.random.default_rng(7)
    stream = np.concatenate([dice.integers(0, 20_000, 40_000), np.repeat(np.arange(50), 30)]).astype(np.uint32)
    dice.shuffle(stream)
    keys, counts, lost = np.empty(0, np.uint32), np.empty(0, np.int64), 0
    for block in np.split(stream, 50):
        keys, counts, lost = summarise(keys, counts, block, np.ones(len(block), np.int64), lost, len(stream) // 30 + 1, 30)
        assert len(keys) <= len(stream) // 30 + 1 and lost < 30
    true = np.bincount(stream)
    assert set(np.flatnonzero(true >= 30)) <= set(keys[counts + lost >= 30])
    assert (counts <= true[keys]).all() and (true[keys] <= counts + lost).all()


def test_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_parts_are_summarised_together(spark):
    texts = spark.createDataFrame(corpus(), SCHEMA).selectExpr("coalesce(lang, 'und') as lang", "text")
    settings = {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("phrase filter", "")
        collocations.frequent_bits(texts, 4, 8, 10_000)
        tracker = spark.sparkContext.statusTracker()
        stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup("phrase filter") for s in tracker.getJobInfo(j).stageIds]
        assert len(tracker.getJobIdsForGroup("phrase filter")) < 32
        assert 32 in [s.numTasks for s in stages if s and s.numCompletedTasks == s.numTasks]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
