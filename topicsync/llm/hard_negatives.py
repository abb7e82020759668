"""Hard negatives: rows of another label that score almost as high as a positive.

An anchor's positives are its best rows of the same label. For each positive, the
best rows of other labels are wanted whose score lies between ``LOW`` percent of
the positive's score and that score. Scores are inner products of whole numbers,
so they are exact and ties are real ones.

Anchors meet all rows in blocks: each group of ``ANCHORS`` anchors and each slice
of ``ROWS`` rows share one task, which holds no more than these. A slice is read
by columns. For each anchor the dimensions are added in the order of its largest
components; the least and greatest value of the dimensions still to come bound
every row's final score. Rows leave as soon as their bounds tell that they are
outside all windows, or below enough rows that are certainly inside. What is
left at the end has its exact score.

Results for odd input: rows without label or vector, or with a component that is
NULL, not finite or beyond ``LARGEST`` after scaling take no part. Only vectors
of equal length are compared. Rows that are equal in id, label and vector count
once; an anchor is never its own positive. Ties go to the smaller id. Anchors
without positives, and positives without negatives, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicsync.session import checkpoint_root, prepare

POSITIVES = 5
NEGATIVES = 5
#: Percent of the positive's score that a negative must reach.
LOW = 80
SCALE = 256
#: Products of larger numbers could leave 64 bits.
LARGEST = 1 << 26
ANCHORS = 2048
ROWS = 8192
#: Dimensions added between two looks at the bounds.
STEP = 8


class Slice:
    """Rows by columns: one line of numbers for each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.columns = np.ascontiguousarray(vectors.T)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, wanted: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``rows`` left and their exact scores; ``wanted`` tells from lower and upper bounds which to keep."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.least, anchor * self.greatest])[:, order], axis=0)
        # What the dimensions from each place on can add at least and at most.
        rest = np.append(np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), np.int64), axis=1)
        scores = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), STEP):
            for dimension in order[at:at + STEP]:
                scores += anchor[dimension] * self.columns[dimension][rows]
            low, high = rest[:, min(at + STEP, len(order))]
            kept = wanted(scores + low, scores + high)
            rows, scores = rows[kept], scores[kept]
        return rows, scores


def _inside(low: int | None, high: int | None, number: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what may be among the ``number`` best from ``low`` to ``high``."""
    def wanted(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        kept = np.ones(len(lower), bool) if high is None else (upper >= low) & (lower <= high)
        certain = lower if high is None else lower[(lower >= low) & (upper <= high)]
        if len(certain) > number:
            kept &= upper >= np.partition(certain, -number)[-number]
        return kept

    return wanted


def _best(ids: np.ndarray, scores: np.ndarray, number: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:number]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def _meet(anchors: DataFrame, rows: DataFrame, found: Callable[[pa.Table, pa.Table], pa.Table], kind: str) -> DataFrame:
    """What ``found`` makes of each group of anchors and each slice of rows with as many dimensions."""
    groups, slices = -(-anchors.count() // ANCHORS), -(-rows.count() // ROWS)

    def dealt(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # New names for the columns tell both sides apart where one is a part of the other.
        return frame.select(*(F.col(c).alias(c) for c in frame.columns), F.size("vector").alias("dimensions"), F.pmod(F.xxhash64("id"), F.lit(max(parts, 1))).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(others, 1) - 1).cast("long"))).alias(other))

    by = ["dimensions", "anchor_group", "row_slice"]
    return (dealt(anchors, "anchor_group", groups, "row_slice", slices).groupBy(*by)
            .cogroup(dealt(rows, "row_slice", slices, "anchor_group", groups).groupBy(*by)).applyInArrow(found, kind))


def best_positives(anchors: DataFrame, rows: DataFrame, number: int = POSITIVES) -> DataFrame:
    """``anchor``, ``id`` and ``score`` of each anchor's best rows of the same label."""
    kind = "anchor long, id long, score long"

    def found(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        made: list[tuple] = []
        if len(anchors) and len(rows):
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            held = Slice(_matrix(rows["vector"], len(rows)))
            same = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
            for anchor, label, vector in zip(anchors["id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["vector"], len(anchors))):
                own = same.get(label, np.zeros(0, np.int64))
                left, scores = held.scan(vector, own[ids[own] != anchor], _inside(None, None, number))
                best = _best(ids[left], scores, number)
                made.append((np.full(len(best), anchor), ids[left][best], scores[best]))
        return _table(made, ["anchor", "id", "score"])

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    return (_meet(anchors, rows, found, kind).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= number).drop("rank"))


def best_negatives(anchors: DataFrame, rows: DataFrame, low: int = LOW, number: int = NEGATIVES) -> DataFrame:
    """The best rows of other labels for each of an anchor's ``targets``, the scores of its positives.

    Columns: ``anchor``, ``target``, ``rank``, ``id`` and ``score``.
    """
    kind = "anchor long, target long, id long, score long"

    def found(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        made: list[tuple] = []
        if len(anchors) and len(rows):
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            held = Slice(_matrix(rows["vector"], len(rows)))
            others = {label: np.flatnonzero(labels != label) for label in set(anchors["label"].to_pylist())}
            for anchor, label, targets, vector in zip(anchors["id"].to_numpy(), anchors["label"].to_pylist(), anchors["targets"].to_pylist(),
                                                      _matrix(anchors["vector"], len(anchors))):
                windows = [(-(-low * target // 100), target, _inside(-(-low * target // 100), target, number)) for target in targets]
                left, scores = held.scan(vector, others[label], lambda lower, upper: np.any([w(lower, upper) for _, _, w in windows], axis=0))
                for least, target, _ in windows:
                    inside = np.flatnonzero((scores >= least) & (scores <= target))
                    best = inside[_best(ids[left[inside]], scores[inside], number)]
                    made.append((np.full(len(best), anchor), np.full(len(best), target), ids[left[best]], scores[best]))
        return _table(made, ["anchor", "target", "id", "score"])

    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return (_meet(anchors, rows, found, kind).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= number))


def _table(made: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*made)] if made else [np.zeros(0, np.int64)] * len(names)
    return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def hard_negatives(rows: DataFrame, anchors: Column, *, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES, low: int = LOW) -> DataFrame:
    """Hard negatives for the rows where ``anchors``, a condition on ``id``, holds.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    checkpoint_root(prepare(rows.sparkSession))
    fits = F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST // scale, F.lit(False)))
    usable = (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
              .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & fits))
    usable = usable.select("id", "label", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector")).distinct().checkpoint()
    chosen = usable.where(anchors)
    best = best_positives(chosen, usable, positives).checkpoint()
    targets = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("targets"))  # no more than ``positives``
    found = best_negatives(chosen.join(targets, "id"), usable, low, negatives)
    wanted = best.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("target"))
    return found.join(wanted, ["anchor", "target"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        F.col("target").alias("positive_score"), F.col("score").alias("negative_score"))
