"""Document quality from pooled random-indexing word vectors and a small network.

Every word has a sparse random index vector, chosen by its hash. Its word vector is
the sum of the index vectors of its neighbours, two to each side, over all documents;
the sums are made where the documents are and added up by word. So a word that no
labelled document has still lies near the words that are used like it. Words share
``BUCKETS`` vectors, which bounds the model whatever the number of words.

A document is the average vector of its tokens, with the shares of their shapes
(capitals, digits, symbols and so on) and of immediate repetitions. A network of two layers, trained
in numpy on a bounded sample of labelled documents, turns it into a score, whose
temperature is set on a part of the sample that the network did not see.

Results for odd input: NULL and empty texts get the score of a document without
tokens. Repeated rows get equal scores. Without labelled documents of both kinds
all scores are the share of good labels, or 0. A longer text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync.llm import characters
from topicsync.llm.training import annotate, labelled_sample, select_rows

#: Shapes of tokens; a repetition counts as that alone.
SHAPES = ("lower", "capitalised", "capitals", "digits", "symbol", "symbols", "repetition")
#: Word vectors; a power of two.
BUCKETS = 1 << 16
DIMENSIONS = 64
#: Entries of an index vector that are not zero, half of them negative.
NON_ZERO = 8
REACH = 2
#: Characters at once: the vectors of their words fit a processor's cache.
BLOCK_CHARS = 1 << 17
HIDDEN = 32
STEPS = 400
LEARNING_RATE = 0.01
#: Documents of each label that the model is fitted on, at most about.
ROWS_PER_LABEL = 3000
#: Documents below this score are not worth keeping.
MIN_SCORE = 0.3

_LOWER, _UPPER, _DIGIT, _SYMBOL = 1, 2, 3, 4
_kinds: list[np.ndarray] = []


def _kind_table() -> np.ndarray:
    """0 for white space, else the kind of each code point."""
    if not _kinds:
        table = np.full(0x110000, _SYMBOL, np.uint8)
        for code in range(0x32000):
            char = chr(code)
            if char.isspace():
                table[code] = 0
            elif char.isalpha():
                table[code] = _UPPER if char.isupper() else _LOWER
            elif char.isdigit():
                table[code] = _DIGIT
        _kinds.append(table)
    return _kinds[0]


def tokens(block: characters.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and shape of each run of letters, digits or symbols."""
    kinds = _kind_table()[block.codes]
    group = np.where(kinds == _UPPER, _LOWER, kinds)
    edges = np.flatnonzero(group[1:] != group[:-1]) + 1
    inside = group[edges[:-1]] > 0 if len(edges) else np.zeros(0, bool)
    starts, ends = edges[:-1][inside], edges[1:][inside]
    hashes = characters.word_hashes(block.codes, starts, ends)
    if not len(starts):
        return starts, hashes, np.zeros(0, np.int64)
    size = ends - starts
    upper = np.add.reduceat(kinds == _UPPER, edges[:-1], dtype=np.int64)[inside]
    kind = group[starts]
    shape = np.select([kind == _DIGIT, kind == _SYMBOL, upper == 0, (upper == size) & (size > 1)],
                      [SHAPES.index("digits"), np.where(size > 1, SHAPES.index("symbols"), SHAPES.index("symbol")),
                       SHAPES.index("lower"), SHAPES.index("capitals")], SHAPES.index("capitalised"))
    return starts, hashes, shape


def words(block: characters.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, bucket and shape of each token."""
    starts, hashes, shapes = tokens(block)
    shapes[np.flatnonzero(hashes[1:] == hashes[:-1]) + 1] = SHAPES.index("repetition")
    return starts, (hashes >> np.uint64(65 - BUCKETS.bit_length())).astype(np.int64), shapes


def index_vectors(seed: int = 11) -> np.ndarray:
    """A sparse vector of ones and minus ones for each bucket."""
    rng = np.random.default_rng(seed)
    places = np.argsort(rng.random((BUCKETS, DIMENSIONS), np.float32), axis=1)[:, :NON_ZERO]
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.int8)
    np.put_along_axis(vectors, places, np.resize([1, -1], NON_ZERO)[None], axis=1)
    return vectors


def add_neighbours(total: np.ndarray, index: np.ndarray, texts: Sequence[str | None]) -> None:
    """Add the index vectors of all words within reach to the row of each word."""
    for _, held in characters.blocks(texts, BLOCK_CHARS):
        block = characters.Block(held)
        starts, buckets, _ = words(block)
        if not len(starts):
            continue
        text = np.searchsorted(block.starts, starts, side="right")
        own = index[buckets]
        near = np.zeros_like(own)  # a few neighbours add up to small numbers
        for k in range(1, REACH + 1):
            near[:-k] += own[k:]
            near[k:] += own[:-k]
            apart = np.flatnonzero(text[k:] != text[:-k])
            near[apart] -= own[apart + k]
            near[apart + k] -= own[apart]
        order = np.argsort(buckets, kind="stable")
        found, first = np.unique(buckets[order], return_index=True)
        total[found] += np.add.reduceat(near[order].astype(np.int32), first, axis=0)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit word vectors from the neighbours in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(index_vectors())
    names = [f"d{k}" for k in range(DIMENSIONS)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, DIMENSIONS), np.int64)
        for batch in batches:
            add_neighbours(total, shared.value, batch.column(0).to_pylist())
        found = np.flatnonzero(total.any(axis=1))
        for at in range(0, len(found), 8192):
            part = found[at:at + 8192]
            yield pa.RecordBatch.from_arrays([pa.array(part), *map(pa.array, np.ascontiguousarray(total[part].T))], names=["bucket", *names])

    rows = (docs.select(text_col).mapInArrow(sums, ", ".join(f"{name} long" for name in ["bucket", *names]))
            .groupBy("bucket").agg(*(F.sum(name).alias(name) for name in names)).toArrow())
    total = np.zeros((BUCKETS, DIMENSIONS))
    total[rows["bucket"].to_numpy()] = np.stack([rows[name].to_numpy() for name in names], axis=1)
    return unit(total)


def unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(vectors: np.ndarray, texts: Sequence[str | None]) -> np.ndarray:
    """The average word vector of each text and the shares of its tokens' shapes."""
    sums = np.zeros((len(texts), vectors.shape[1] + len(SHAPES)))
    counts = np.zeros(len(texts))
    for rows, held in characters.blocks(texts, BLOCK_CHARS):
        block = characters.Block(held)
        starts, buckets, shapes = words(block)
        if not len(starts):
            continue
        text = np.searchsorted(block.starts, starts, side="right") - 1
        found, first = np.unique(text, return_index=True)
        own = np.asarray(rows)[found]
        np.add.at(sums[:, :vectors.shape[1]], own, np.add.reduceat(vectors[buckets], first, axis=0))
        shares = np.bincount(text * len(SHAPES) + shapes, minlength=len(held) * len(SHAPES)).reshape(-1, len(SHAPES))
        np.add.at(sums[:, vectors.shape[1]:], own, shares[found])
        np.add.at(counts, own, np.diff(np.append(first, len(starts))))
    return (sums / np.maximum(counts, 1)[:, None]).astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    layers: list[np.ndarray]  # weights and offsets of both layers
    temperature: float = 1.0

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.raw(pooled(self.vectors, texts)) / self.temperature))

    def raw(self, data: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.clip(np.maximum(data @ a + b, 0) @ c + d, -500, 500).astype(np.float64)


def fit(vectors: np.ndarray, texts: Sequence[str], good: Sequence[int],
        row_weights: np.ndarray | None = None, seed: int = 5) -> QualityModel:
    labels = np.asarray(good, np.float32)
    weight = np.ones(len(labels)) if row_weights is None else np.asarray(row_weights)
    weight = (weight / max(weight.sum(), 1e-9)).astype(np.float32)
    rng = np.random.default_rng(seed)
    inputs = vectors.shape[1] + len(SHAPES)
    layers = [rng.normal(0, (2 / inputs) ** 0.5, (inputs, HIDDEN)).astype(np.float32), np.zeros(HIDDEN, np.float32),
              rng.normal(0, (1 / HIDDEN) ** 0.5, HIDDEN).astype(np.float32), np.zeros(1, np.float32)]
    model = QualityModel(vectors, layers)
    if len(set(labels.tolist())) < 2:
        layers[2][:] = 0
        layers[3][:] = 50.0 if labels.sum() else -50.0
        return model
    data = pooled(vectors, texts)
    check = np.arange(len(labels)) % 5 == 4
    if len(set(labels[check].tolist())) < 2 or len(set(labels[~check].tolist())) < 2:
        check[:] = False
    x, y, w = data[~check], labels[~check], weight[~check] / weight[~check].sum()
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in layers]
    for step in range(1, STEPS + 1):
        a, b, c, d = layers
        hidden = np.maximum(x @ a + b, 0)
        error = (1 / (1 + np.exp(-np.clip(hidden @ c + d, -50, 50))) - y) * w
        back = np.outer(error, c) * (hidden > 0)
        slopes = [x.T @ back + 1e-4 * a, back.sum(axis=0), hidden.T @ error + 1e-4 * c, error.sum(keepdims=True)]
        for value, slope, (mean, square) in zip(layers, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    judged = check if check.any() else ~check
    model.temperature = _temperature(model.raw(data[judged]), labels[judged], weight[judged])
    return model


def _temperature(raw: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> float:
    """The divisor of raw scores that makes the labels likeliest."""
    sign = np.where(labels > 0, 1.0, -1.0)
    choices = np.geomspace(0.25, 16, 49)
    return float(min(choices, key=lambda t: (weight * np.logaddexp(0, -sign * raw / t)).sum()))


def fit_documents(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", rows_per_label: int = ROWS_PER_LABEL) -> QualityModel:
    """Word vectors from all documents, and the network from a bounded sample of the labelled ones."""
    texts, good, weights = labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_label)
    return fit(word_vectors(docs, text_col), texts, good, weights)


def quality(docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``keep`` of each document, with the ``score`` of its text."""
    return annotate(docs, keep, text_col, model, lambda m, texts: (m.score(texts),), {"score": "double"})


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that reach ``min_score``, with their columns as they are."""
    return select_rows(docs, text_col, model, lambda m, texts: m.score(texts) >= min_score)


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of the documents that the model is measured on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_documents(docs, labels.where(~held_out()))
    marked = docs.select("doc_id", held_out().alias("held_out"), "text")
    scored = quality(marked, model, keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_SCORE).cast("int"))
