"""Hard negatives against scoring all rows. All vectors are made up for the tests."""

import math
import random

from pyspark.sql import functions as F

from topicsync.llm import hard_negatives as hard


def expected(rows, every, positives=5, negatives=5):
    usable = {(i, l, tuple(math.floor(256 * x) for x in v)) for i, v, l in rows
              if i is not None and l is not None and v and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)}
    found = set()
    for anchor, label, own in usable:
        if anchor % every:
            continue
        scored = [(-sum(a * b for a, b in zip(own, v)), i, l) for i, l, v in usable if len(v) == len(own)]
        scored.sort()
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score]
            found |= {(anchor, positive, rank, s[1], -score, -s[0]) for rank, s in enumerate(near[:negatives], 1)}
    return found


def table(spark, rows):
    return spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, id int")


def test_equal_to_scoring_all_rows(spark, monkeypatch):
    monkeypatch.setattr(hard, "ROWS", 90)
    monkeypatch.setattr(hard, "ANCHORS", 20)
    rng = random.Random(6)
    centres = [[rng.gauss(0, 0.3) for _ in range(20)] for _ in range(4)]
    rows = []
    for n in range(400):
        centre = rng.choice(centres)
        # Whole eighths make many equal scores.
        rows.append((n, [round(8 * (c + rng.gauss(0, 0.2))) / 8 for c in centre], rng.randint(0, 3)))
    rows += [rows[0], rows[10], rows[11]]
    rows += [(500, None, 1), (510, [], 1), (520, [0.5] * 20, None), (530, [None] + [0.5] * 19, 1), (540, [math.nan] + [0.5] * 19, 1),
             (550, [math.inf] + [0.5] * 19, 1), (560, [1e30] + [0.5] * 19, 1), (570, [0.0] * 20, 1), (580, [0.5, 0.5], 1), (581, [0.5, 0.25], 1),
             (582, [0.5, 0.375], 2), (590, [0.5] * 20, 77), (None, [0.5] * 20, 1)]
    found = [tuple(r) for r in hard.hard_negatives(table(spark, rows), F.col("id") % 10 == 0).collect()]
    assert set(found) == expected(rows, 10) and len(found) == len(set(found))
    assert len(found) > 200


def test_no_anchors_or_rows(spark):
    assert hard.hard_negatives(table(spark, [(1, [1.0], 1), (2, [1.0], 2)]), F.col("id") % 10 == 0).count() == 0
    assert hard.hard_negatives(table(spark, []), F.col("id") % 10 == 0).count() == 0
