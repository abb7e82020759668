"""Near-duplicate embeddings: pairs of the same label with a high cosine.

Pairs are found by spherical-cap filters. A filter is a direction put together
from one random unit vector for each half of the dimensions, so that a few
hundred vectors stand for tens of thousands of directions. Each embedding
belongs to the ``FILTERS_EACH`` filters whose directions are nearest to it; these
are listed from the best scores of both halves, without looking at the others.
Embeddings that share a label and a filter are compared by cosine in double
precision, so no pair below the limit is ever linked.

The number of filters follows the number of embeddings, which keeps the members
of a filter few. The filters of an embedding are as many at every size, and a pair
at the limit has about half of them in common; it is missed only if it has none.
A random rotation beforehand gives both halves their share of every embedding,
whichever dimensions its values are in.

Equal embeddings of a label are one node from the start. The members of a large
filter are dealt into groups, and each two groups meet in a task of their own,
so neither memory nor a single task bounds how many embeddings lie close
together. Distinct pairs are counted, as every link is asked for.

Results for odd input: an embedding that is NULL, zero or holds NULL or
non-finite numbers, or has no label, has no links and is its own component. Only
embeddings of equal length are compared. Repeated rows count as copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync.llm.components import connected_components
from topicsync.session import checkpoint_root, prepare

MIN_COSINE = 0.98
#: Filters that an embedding is in.
FILTERS_EACH = 80
#: Embeddings with fewer dimensions are placed in a space of this many.
LEAST_DIMENSIONS = 16
#: Embeddings of one filter that meet at once.
GROUP = 1024


def _best(scores: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the highest scores of each row, highest first, and these scores."""
    number = min(number, scores.shape[1])
    places = np.argpartition(-scores, number - 1, axis=1)[:, :number]
    found = np.take_along_axis(scores, places, axis=1)
    order = np.argsort(-found, axis=1, kind="stable")
    return np.take_along_axis(places, order, axis=1), np.take_along_axis(found, order, axis=1)


@dataclass
class Caps:
    rotation: np.ndarray
    halves: tuple[np.ndarray, np.ndarray]  # unit vectors, one to a row
    each: int

    @classmethod
    def build(cls, dimensions: int, rows: int, each: int = FILTERS_EACH, seed: int = 3) -> Caps:
        """Codes for about twice as many filters as rows, and at least 4096."""
        bits = max(6, min(15, (int(2 * max(rows, 1)).bit_length() + 1) // 2))
        rng = np.random.default_rng([seed, dimensions])
        half = (max(dimensions, LEAST_DIMENSIONS) + 1) // 2
        rotation = np.linalg.qr(rng.normal(size=(2 * half, dimensions)))[0].T
        halves = []
        for _ in range(2):
            codes = rng.normal(size=(1 << bits, half))
            halves.append((codes / np.linalg.norm(codes, axis=1, keepdims=True)).astype(np.float32))
        return cls(rotation, tuple(halves), each)

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and number of the filters nearest to each vector, ``each`` for every one."""
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit = (unit / np.linalg.norm(unit, axis=1, keepdims=True) @ self.rotation).astype(np.float32)
        (left, left_scores), (right, right_scores) = (
            _best(part @ half.T, self.each) for part, half in zip(np.split(unit, 2, axis=1), self.halves))
        # A sum of the i-th and j-th best scores has i * j - 1 others that are no lower.
        i, j = np.array([(i, j) for i in range(left.shape[1]) for j in range(min(right.shape[1], self.each // (i + 1)))]).T
        chosen, _ = _best(left_scores[:, i] + right_scores[:, j], self.each)
        numbers = left[:, i].astype(np.int64) * len(self.halves[1]) + right[:, j]
        return np.repeat(np.arange(len(vectors)), chosen.shape[1]), np.take_along_axis(numbers, chosen, axis=1).ravel()


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def _members(distinct: DataFrame, caps: Caps) -> DataFrame:
    """``id`` and ``filter`` of every embedding's filters."""
    shared = distinct.sparkSession.sparkContext.broadcast(caps)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                rows, numbers = shared.value.filters(_matrix(part.column(1)))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), pa.array(numbers)], names=["id", "filter"])

    source = distinct.select("id", "vector")
    return source.mapInArrow(listed, source.select("id").schema.add("filter", "long"))


def _close_pairs(meeting: DataFrame, min_cosine: float) -> DataFrame:
    """Pairs of ids with a high cosine among rows of the same ``place``.

    Rows arrive sorted by place. Each is compared with the next one, the one
    after it and so on, as long as any two rows lie in the same place.
    """
    def compared(place: np.ndarray, group: np.ndarray, within: np.ndarray, ids: np.ndarray, unit: np.ndarray):
        left = np.arange(len(place))
        step = 1
        while True:
            left = left[left + step < len(place)]
            left = left[place[left] == place[left + step]]
            if not len(left):
                return
            right = left + step
            # Two groups meet to compare across; a group meets itself to compare within.
            wanted = within[left] | (group[left] != group[right])
            one, two = left[wanted], right[wanted]
            near = np.einsum("ij,ij->i", unit[one], unit[two]) >= min_cosine
            if near.any():
                a, b = ids[one[near]], ids[two[near]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
            step += 1

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            table = pa.Table.from_batches(held).combine_chunks()
            place = table["place"].to_numpy()
            done = int(np.searchsorted(np.append(False, np.cumsum(place[::-1] != place[-1]) > 0)[1:], True)) if len(place) else 0
            done = len(place) - done  # the last place may go on in the next batch
            yield from finished(table.slice(0, done))
            held = table.slice(done).to_batches()
        if held:
            yield from finished(pa.Table.from_batches(held))

    def finished(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table) > 1:
            vectors = _matrix(table["vector"].combine_chunks())
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            yield from compared(*(table[c].to_numpy() for c in ("place", "own", "within", "id")), unit)

    return meeting.mapInArrow(pairs, "a long, b long").distinct()


def similar_pairs(distinct: DataFrame, min_cosine: float = MIN_COSINE, group: int = GROUP) -> DataFrame:
    """``a`` < ``b`` of all pairs found; ``distinct`` has ``id``, ``label`` and ``vector``."""
    pairs = None
    for dimensions, rows in distinct.groupBy(F.size("vector")).count().orderBy(F.desc("count")).collect():
        own = distinct.where(F.size("vector") == dimensions)
        members = _members(own, Caps.build(dimensions, rows)).join(own.select("id", "label"), "id").checkpoint()
        # Filters with a single member are done; large ones meet group by group.
        shares = (members.groupBy("label", "filter").count().where("count > 1")
                  .select("label", "filter", F.ceil(F.col("count") / group).cast("int").alias("groups")))
        own_group = F.pmod(F.xxhash64("id"), F.col("groups")).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
        placed = (members.join(shares, ["label", "filter"])
                  .select("id", "label", "filter", own_group.alias("own"), other.alias("other"))
                  .select("id", "own", (F.col("own") == F.col("other")).alias("within"),
                          F.xxhash64("label", "filter", F.least("own", "other"), F.greatest("own", "other")).alias("place")))
        meeting = (placed.join(own.select("id", "vector"), "id").select("place", "own", "within", "id", "vector")
                   .repartition("place").sortWithinPartitions("place"))
        found = _close_pairs(meeting, min_cosine)
        pairs = found if pairs is None else pairs.union(found)
    return pairs if pairs is not None else distinct.sparkSession.createDataFrame([], "a long, b long")


def near_duplicates(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """``id``, ``n_links`` and ``component`` (the smallest id reachable by links) of every row."""
    checkpoint_root(prepare(rows.sparkSession))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    named = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    # One number for equal embeddings keeps them out of later joins.
    named = named.select("id", "label", "vector", F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = (named.where("usable").groupBy("label", "vector")
                .agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint())
    pairs = similar_pairs(distinct, min_cosine).checkpoint()
    weights = distinct.select(F.col("id").alias("b"), "copies")
    linked = (pairs.union(pairs.select("b", "a")).join(weights, "b")
              .groupBy("a").agg(F.sum("copies").alias("others")))
    groups = connected_components(pairs, "a", "b")
    nodes = (distinct.join(linked, distinct["id"] == linked["a"], "left").join(groups, distinct["id"] == groups["node"], "left")
             .select(F.col("label").alias("own_label"), F.col("vector").alias("own_vector"),
                     (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    same = F.col("usable") & (F.col("label") == F.col("own_label")) & (F.col("vector") == F.col("own_vector"))
    return named.join(nodes, same, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one of each group is kept."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
