"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word is the bag of its hashed character n-grams of three to five letters, its
ends included, so a misspelling that was never seen shares most vectors with
the word it stands for. The bag's average goes through a linear softmax, and a
document is as toxic as its most toxic word: one insult marks a long text as
well as a short one. Embeddings and softmax are trained together in numpy on a
bounded sample; while training, a document's words share its gradient by their
current weight, which settles on the words that set toxic documents apart. Words
of a single training document teach nothing about others and are left out, and a
fifth of the sample decides when to stop and how scores become probabilities.

As every step up to the softmax is linear, a fitted model needs one number for
each hash value to score with, not its vector.

Results for odd input: a text that is NULL, empty or without letters gets the
score of a document in which nothing was found. Repeated rows get equal scores.
Without labelled documents of both kinds all scores are the share of toxic
labels, or 0. A longer text is scored whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync.llm import characters
from topicsync.llm.training import annotate, labelled_sample

ORDERS = (3, 4, 5)
BITS = 18
DIMENSIONS = 8
#: Documents of each label that the model is fitted on, at most about.
ROWS_PER_LABEL = 2000
STEPS = 60
LEARNING_RATE = 0.05
#: Training documents that a word must occur in to be learned from.
MIN_DOCUMENTS = 4
#: Raw score of a word without n-grams, below that of any other.
NOTHING = -30.0


def word_grams(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each word, word by word, and their number; ``starts`` are its first letters."""
    positions, hashes = [], []
    for order in ORDERS:
        found, valid = characters.grams(letters, order, BITS)
        at = np.flatnonzero(valid)
        positions.append(at)
        hashes.append(found[at].astype(np.int32))
    # An n-gram belongs to the word whose leading blank is the last at or before it.
    owner = np.concatenate([np.searchsorted(starts - 1, at, side="right") - 1 for at in positions])
    order = np.argsort(owner, kind="stable")
    return np.concatenate(hashes)[order], np.bincount(owner, minlength=len(starts))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # embedding times softmax, for each hash value
    slope: float
    offset: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        return self.probability(self.raw(texts))

    def raw(self, texts: Sequence[str | None]) -> np.ndarray:
        """The score of each text's most toxic word."""
        raw = np.full(len(texts), NOTHING)
        for rows, held in characters.blocks(texts):
            block = characters.Block(held)
            letters = block.letters()
            starts, _ = characters.runs(letters != characters.BLANK)
            if not len(starts):
                continue
            total = np.zeros(len(letters), np.float32)
            number = np.zeros(len(letters), np.int8)
            for order in ORDERS:
                hashes, valid = characters.grams(letters, order, BITS)
                total[:len(hashes)] += np.where(valid, self.weights[hashes], np.float32(0))
                number[:len(hashes)] += valid
            sums = np.add.reduceat(total, starts - 1, dtype=np.float64)
            numbers = np.add.reduceat(number, starts - 1, dtype=np.int64)
            words = np.where(numbers > 0, sums / np.maximum(numbers, 1), NOTHING)
            first = np.searchsorted(starts, block.starts)
            some = np.diff(np.append(first, len(starts))) > 0
            np.maximum.at(raw, np.asarray(rows)[some], np.maximum.reduceat(words, first[some]))
        return raw

    def probability(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * np.maximum(raw, 0) + self.offset)))


def fit(texts: Sequence[str], toxic: Sequence[int], row_weights: np.ndarray | None = None,
        steps: int = STEPS, seed: int = 7) -> ToxicityModel:
    labels = np.asarray(toxic, np.float64)
    weight = np.ones(len(labels)) if row_weights is None else np.asarray(row_weights, np.float64)
    share = float((labels * weight).sum() / weight.sum()) if len(labels) else 0.0
    none = ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, np.log((share + 1e-9) / (1 - share + 1e-9)))
    check = np.arange(len(labels)) % 5 == 4
    if len(set(labels[check])) < 2 or len(set(labels[~check])) < 2:
        check[:] = False
    learned = np.flatnonzero(~check)
    grams, sizes, words, docs = _common_words([texts[k] for k in learned])
    if not 0 < share < 1 or not len(words):
        return none
    edges = np.cumsum(sizes) - sizes
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    spread = np.diff(np.append(first, len(docs)))
    target = labels[learned][docs[first]]
    balance = np.where(target > 0, 0.5 / max(target.sum(), 1), 0.5 / max((1 - target).sum(), 1))
    judged = np.flatnonzero(check) if check.any() else learned
    judged_texts = [texts[k] for k in judged]

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
    trained = np.bincount(grams, minlength=1 << BITS) > 0
    vectors[~trained] = 0  # n-grams that no training word has say nothing
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(1, np.float32)
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in (vectors, softmax, bias)]
    best, best_loss = none, np.inf
    for step in range(1, steps + 1):
        direction = softmax[:, 1] - softmax[:, 0]
        score = np.add.reduceat((vectors @ direction)[grams], edges) / sizes
        each = score[words]
        part = np.exp(each - np.repeat(np.maximum.reduceat(each, first), spread))
        part /= np.repeat(np.add.reduceat(part, first), spread)
        document = np.add.reduceat(part * each, first)
        error = (1 / (1 + np.exp(-(document + bias[0]))) - target) * balance
        by_word = np.bincount(words, np.repeat(error, spread) * part, len(sizes))
        by_gram = np.bincount(grams, np.repeat(by_word / sizes, sizes), 1 << BITS).astype(np.float32)
        pull = vectors.T @ by_gram
        slopes = (np.outer(by_gram, direction), np.stack([-pull, pull], 1), np.array([error.sum()], np.float32))
        for value, slope, (mean, square) in zip((vectors, softmax, bias), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= LEARNING_RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        if step % 10 == 0:
            model = ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), 1.0, 0.0)
            raw = np.maximum(model.raw(judged_texts), 0)
            model.slope, model.offset = _calibrate(raw, labels[judged], weight[judged])
            chance = np.clip(model.probability(raw), 1e-6, 1 - 1e-6)
            loss = -np.average(np.log(np.where(labels[judged] > 0, chance, 1 - chance)), weights=weight[judged])
            if loss < best_loss:
                best, best_loss = model, loss
    return best


def _common_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of several texts: n-grams and their number by word; words by text, once each, and the texts."""
    seen: dict[str, int] = {}
    words, docs = [], []
    letters = characters.lower_letters()
    for k, text in enumerate(texts):
        codes = letters[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        own = set(codes.tobytes().decode("utf-32-le", "surrogatepass").split())
        words += [seen.setdefault(w, len(seen)) for w in sorted(own)]
        docs += [k] * len(own)
    words, docs = np.array(words, np.int64), np.array(docs, np.int64)
    common = np.bincount(words, minlength=len(seen)) >= min(MIN_DOCUMENTS, len(texts))
    kept = common[words]
    words, docs = (np.cumsum(common) - 1)[words[kept]], docs[kept]
    laid = characters.Block([w for w, c in zip(seen, common) if c])
    grams, sizes = word_grams(laid.codes, laid.starts + 1)
    # A word of one letter has no n-gram of three; it stands for itself under hash value 0.
    alone = np.flatnonzero(sizes == 0)
    grams = np.insert(grams, np.cumsum(sizes)[alone], 0)
    return grams, np.maximum(sizes, 1), words, docs


def _calibrate(raw: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of a toxic label, by Newton's method."""
    scale = max(float(raw.max()), 1e-6)
    data = np.stack([raw / scale, np.ones_like(raw)], 1)
    fitted = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(data @ fitted, -30, 30)))
        slope = data.T @ (weight * (p - labels)) / weight.sum() + 1e-4 * fitted
        bend = (data * (weight * p * (1 - p))[:, None]).T @ data / weight.sum() + 1e-4 * np.eye(2)
        fitted -= np.clip(np.linalg.solve(bend, slope), -4, 4)
    return float(fitted[0] / scale), float(fitted[1])


def fit_documents(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", rows_per_label: int = ROWS_PER_LABEL) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents."""
    return fit(*labelled_sample(docs, labels, id_col, text_col, label_col, rows_per_label))


def toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``keep`` of each document, with the ``score`` of its text."""
    return annotate(docs, keep, text_col, model, lambda m, texts: (m.score(texts),), {"score": "double"})


def held_out(id_col: str = "doc_id") -> Column:
    """The fifth of the documents that the model is measured on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_documents(docs, labels.where(~held_out()))
    marked = docs.select("doc_id", held_out().alias("held_out"), "text")
    scored = toxicity(marked, model, keep=("doc_id", "held_out"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
