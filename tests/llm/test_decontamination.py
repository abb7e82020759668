"""Benchmark passages against a search of every window in every text. All texts are made up for the tests."""

import random
import re

from topicsync.llm import characters, decontamination


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(texts, items, window=10):
    found = []
    for text in texts:
        words, hit, ids = words_of(text), set(), set()
        for item, item_text in items:
            own = words_of(item_text)
            size = min(window, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1) if own else ():
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(item)
        found.append((len(words), len(hit), sorted(i for i in ids if i is not None)))
    return found


def check(spark, texts, items):
    docs = spark.createDataFrame([(n, t, n) for n, t in enumerate(texts)], "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.benchmark_passages(docs, benchmark).orderBy("id").collect()
    assert [(r.n_words, r.n_hit, sorted(r["items"])) for r in rows] == expected(texts, items)
    return rows


def test_equal_to_searching_every_window(spark):
    rng = random.Random(5)
    words = [f"w{n}" for n in range(40)] + ["Été", "naïve", "o'clock", "x-ray", "42"]
    items = [(n, " ".join(rng.choices(words, k=rng.randint(8, 40)))) for n in range(30)]
    items += [(30, "two words"), (31, "Rareword!"), (32, "w1 w2 w3"), (33, None), (34, "..."), (35, items[0][1]), (0, items[1][1]), (None, items[2][1])]
    texts = [None, "", "-- --", "two", "two words", "TWO,words rareword", " ".join(["w1 w2 w3"] * 50)]
    for _ in range(150):
        parts = [" ".join(rng.choices(words, k=rng.randint(0, 60)))]
        for _ in range(rng.randint(0, 3)):
            own = (rng.choice(items)[1] or "").split()
            a, b = sorted((rng.randint(0, len(own)), rng.randint(0, len(own))))
            parts += ["\n".join(own[a:b]).upper(), " ".join(rng.choices(words, k=rng.randint(0, 5)))]
        texts.append(" ".join(parts))
    rows = check(spark, texts, items)
    assert 20 < sum(r.n_hit > 0 for r in rows) < len(rows)


def test_long_texts_are_read_whole(spark, monkeypatch):
    """A passage that lies across the place where a long text is cut."""
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 500)
    passage = " ".join(f"p{n}" for n in range(30))
    text = "\n".join(f"n{n}" for n in range(characters.BLOCK_CHARS // 6000)) + "\n" + passage + " end" * 300
    assert list(decontamination.text_words([text, None, text])[0]) == [0] * len(words_of(text)) + [2] * len(words_of(text))
    check(spark, [text, text * 3], [(1, passage)])


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    row = decontamination.benchmark_passages(docs, items).first()
    assert (row.id, row.n_words, row.n_hit, row["items"], row.spans) == (1, 3, 0, [], [])
    assert decontamination.benchmark_passages(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
