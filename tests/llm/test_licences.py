"""Licence templates: hand-made texts and a plain reading of names."""

import random
import re

import pytest

from cuenca.llm.licences import NAMES, compile_template, read_templates, scan_licences

SCHEMA = "doc_id long, text string, n_words string"  # a name that the results use too
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def matches(spark, texts, templates):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    return {r.doc_id: [tuple(m) for m in r.matches] for r in scan_licences(rows, templates).collect()}


def test_optional_and_replaceable_words(spark):
    template = {"t": "<<var>> may use <<beginOptional>>and <<beginOptional>>freely<<endOptional>> copy<<endOptional>> it if <<var;x>> agrees."}
    texts = ["You may use it if Ann agrees", "MAY use, and copy it: if agrees", "may use and freely copy it if a b c agrees",
             "may use and freely it if Ann agrees", "may use it if", "may use it if " + "x " * 30 + "agrees",
             "may use it if " + "x " * 31 + "agrees", "may use may use it if agrees agrees", None]
    got = matches(spark, texts, template)
    assert [[m[1:] for m in got[i]] for i in range(9)] == [
        [(1, 7)], [(0, 7)], [(0, 11)], [], [], [(0, 35)], [], [(2, 7)], []]


def test_matches_end_with_their_text(spark):
    assert matches(spark, ["one two", "three one", "two three", ""], {"t": "two three", "u": "two <<var>> three"}) == {
        0: [], 1: [], 2: [("t", 0, 2), ("u", 0, 2)], 3: []}


def test_names_and_counts(spark):
    dice = random.Random(5)
    parts = [*"the cc by mit license gnu general public apache License é1 2.0 CC-BY".split(), *NAMES.values(), "\n", "-", "ñ"]
    texts = [" ".join(dice.choices(parts, k=dice.randint(0, 60))) for _ in range(40)] + [None, "", "mit license " * 5000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: r for r in scan_licences(rows, NAMES).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        want = sorted((at, label, at + len(name.split())) for label, name in NAMES.items()
                      for at in range(len(words)) if words[at:at + len(name.split())] == name.split())
        assert got[i].n_words == len(words)
        assert [(m.start, m.label, m.end) for m in got[i].matches] == want
        assert got[i].n_covered == len({w for start, _, end in want for w in range(start, end)})


def test_supplied_templates_accept_their_own_wording(spark):
    templates = read_templates()
    shown = {label: re.sub(r"<<.*?>>", " ", re.sub(r"<<var[^>]*>>", " someone ", text)) for label, text in templates.items()}
    got = matches(spark, shown.values(), templates)
    for i, label in enumerate(shown):
        assert label in {m[0] for m in got[i]}
    changed = shown["mit-terms"].replace("without restriction", "with restriction")
    assert matches(spark, [changed], templates) == {0: []}


@pytest.mark.parametrize("template", ["", "<<var>>", "a <<beginOptional>> b", "<<beginOptional>>a<<endOptional>>"])
def test_templates_without_mandatory_words(template):
    with pytest.raises(ValueError):
        compile_template(template)


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0
