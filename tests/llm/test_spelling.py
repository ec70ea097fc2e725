"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter

from starloom.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1:] or len(a) == len(b) and a[k + 1:] == b[k + 1:])


def variants(texts):
    counts = Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
                     for text in texts for run in re.findall(spelling.WORD, text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_against_all_pairs(spark):
    """The words are made up for the test, with chains of ever rarer errors and letters beyond ASCII."""
    draw = random.Random(6)
    texts = []
    for _ in range(12):
        word, n = "".join(draw.choices("aeinrstéÜ", k=draw.randint(6, 9))), draw.choice([700, 625, 40])
        while n >= 5:
            texts += [f"{word.capitalize()}, {word}"] * (n // 2) + [word] * (n % 2)
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice("aeié") + word[at:], word[:at] + "s" + word[at + 1:]])
            n //= draw.choice([1, 2, 5, 5, 6])
            if draw.random() < 0.2:
                break
    texts += [None, "", "short " * 9, "abcdef " * 5, "abcdeg " * 5, "x" * 100_000]
    expected = variants(texts)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    assert {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()} == expected
    assert any(f and r != f for f, r, *_ in expected.values())  # some forms have forms
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_every_edit_is_in_the_neighbourhood(spark):
    from pyspark.sql import functions as F
    text = "abca"
    expected = {text[:k] + text[k + 1:] for k in range(4)} | {text[:k] + s + text[k + cut:] for s in spelling.SYMBOLS for cut in (0, 1) for k in range(5)}
    found = spark.range(1).select(spelling.one_edit_around(F.lit(text))).first()[0]
    assert len(found) == len(set(found)) and set(found) == expected
