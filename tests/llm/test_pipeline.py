"""The corpus pipeline on small tables with odd rows, made up for the tests."""

import random

import pytest

import corpus_pipeline
from tests.llm.texts import words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _copies int, size long"


def corpus(dice):
    sentence = lambda n: " ".join("".join(dice.choices("aeiourstln", k=5)) for _ in range(n))
    junk = lambda: " ".join(dice.choice(["BUY!!", "$$$", "win###"]) for _ in range(60))
    texts = [sentence(60) for _ in range(60)] + [junk() for _ in range(60)]
    texts += [texts[0].upper(), texts[1] + " more", None, "", sentence(40_000), texts[2]]
    rows = [(i, t, dice.choice(["en", None]), dice.choice(["a", "b", None]), None, 7, 7) for i, t in enumerate(texts)]
    return [*rows, rows[5], (None, sentence(50), None, None, None, None, None)]


@pytest.fixture
def folder(spark, scratch):
    labels = [(i, int(i < 60), 0) for i in range(20, 100)] + [(None, 1, None), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_stage_keeps_columns_and_good_documents(spark, folder):
    rows = corpus(random.Random(4))
    docs = spark.createDataFrame(rows, DOCS)
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder))
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        seen[name] = [r.doc_id for r in docs.collect()]
    good, distinct, apart, mixed = seen.values()
    assert not set(good) & set(range(60, 120)) and set(range(60)) <= set(good)
    assert {5, None} <= set(distinct) and distinct.count(5) == 1
    assert not {0, 2} & set(distinct) and {120, 125} <= set(distinct)  # of equal texts the largest id stays
    assert set(distinct) - set(apart) == {121}  # one word more than document 1
    assert set(mixed) <= set(apart) and None in mixed

    text = {r[0]: r[1] or "" for r in rows}
    tokens = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert len(tokens) == len(mixed) and all(r.text == text[r.doc_id] for r in tokens)
    assert max(len(words(r.text)) for r in tokens) == 40_000


def test_empty_table(spark, folder):
    spark.createDataFrame([], DOCS).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
