"""Small corpora made up for the tests, with odd rows, and plain readings of them."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, size long"  # size clashes with a column of the results


def corpus(seed=0, n=60):
    """Texts of made-up words that share passages, copies, near copies and lines."""
    dice = random.Random(seed)
    word = lambda: "".join(dice.choices("abcdeé", k=dice.randint(1, 4)))
    passage = [word() for _ in range(50)]
    lines = [" ".join(word() for _ in range(4)) for _ in range(5)]
    texts = [None, "", " \t\n", "one two", "x" * 50_000, "ONE two"]
    while len(texts) < n:
        kind, own = dice.randrange(5), [word() for _ in range(dice.randint(1, 120))]
        if kind == 0:
            own[len(own) // 2:len(own) // 2] = passage
        if kind == 1 and len(texts) > 10:
            own = (texts[dice.randrange(6, len(texts))] or "").split(" ")
            if dice.random() < 0.6:
                own[dice.randrange(len(own))] = word()
        text = " ".join(own)
        texts.append("\n".join([text, *lines, text[:20]]) if kind == 2 else text)
    return [(i, t, dice.choice(["a", "b", None]), 0) for i, t in enumerate(texts)]


def words(text):
    return WORD.findall(text or "")


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})
