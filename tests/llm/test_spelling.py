"""Spelling variants against a comparison of all words. All texts are made up for the tests."""

import random
import re
from collections import Counter

from topicsync.llm import spelling


def edit_distance_one(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts, ratio=5, least=6, count=5):
    words = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            lower = "".join(c.lower() if c.isascii() else c for c in run)
            words[lower] += len(lower) >= least
    words = {w: n for w, n in words.items() if n >= count}
    forms, near_counts = {}, {}
    for word, n in words.items():
        near = [w for w in words if edit_distance_one(w, word)]
        near_counts[word] = len(near)
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= ratio * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, near_counts[w], words.get(forms[w])) for w, n in words.items()}


def test_equal_to_comparing_all_words(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choice("abdeilnorstéÀ") for _ in range(rng.randint(5, 9))) for _ in range(25)] + ["aaaaaaaa", "aaaaaaa", "abababab"]
    words = []
    for stem in stems:
        form, number = stem, 400
        while number > 3:
            words += [form] * number
            at = rng.randrange(len(form))
            form = rng.choice([form[:at] + form[at + 1:], form[:at] + rng.choice("aenz") + form[at:], form[:at] + rng.choice("oen") + form[at + 1:]])
            number //= rng.choice([2, 5, 9])
    rng.shuffle(words)
    texts = [" ".join(w.title() if rng.random() < 0.1 else w for w in words[i::60]) for i in range(60)]
    texts += [None, "", "12 34", "word-less " * 3, texts[0], " ".join(["gebäude"] * 3000), "Überzug übErzug " * 4]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == expected(texts) and len(rows) == len(set(rows))
    assert any(r[2] not in (r[0], r[1]) for r in rows), "some form has a form itself"


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
