"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased, everything else counts as a blank, and the n-grams of
one to four characters within words are hashed. Log-probabilities of all
languages form one matrix, which is broadcast (its size is the number of hash
values times the number of languages); documents are scored in Arrow batches.

Results for odd input: a text that is NULL, empty or has no letter gets the
language ``und`` and score 0. Documents without a language are scored but not
learned from. Repeated rows get equal results. Without any labelled document
every text is ``und``. A longer text is scored whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync.llm import characters
from topicsync.llm.training import annotate, labelled_sample, select_rows

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)
BITS = 16
#: Documents of each language that the model is fitted on, at most about.
ROWS_PER_LANGUAGE = 2000
#: A text's evidence counts as that of so many n-grams at most, as neighbouring
#: n-grams overlap and would make every score 0 or 1.
EVIDENCE = 60
MIN_SCORE = 0.5


@dataclass
class LanguageModel:
    languages: list[str]
    log_probs: np.ndarray  # one row for each hash value, one column for each language

    def score(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        sums = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        for rows, held in characters.blocks(texts):
            block = characters.Block(held)
            letters = block.letters()
            for order in ORDERS:
                hashes, valid = characters.grams(letters, order, BITS)
                at = np.flatnonzero(valid)
                first = np.searchsorted(at, block.starts)
                n = np.diff(np.append(first, len(at)))
                some = n > 0
                if some.any():
                    found = np.add.reduceat(self.log_probs[hashes[at]], first[some], axis=0, dtype=np.float64)
                    np.add.at(sums, np.asarray(rows)[some], found)
                np.add.at(counts, rows, n)
        sums *= np.minimum(1.0, EVIDENCE / np.maximum(counts, 1))[:, None]
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        best = odds.argmax(axis=1)
        names = [self.languages[b] if n else UNDETERMINED for b, n in zip(best, counts)]
        return names, np.where(counts > 0, odds.max(axis=1), 0.0)


def fit(texts: Sequence[str], languages: Sequence[str]) -> LanguageModel:
    """Log-probabilities with add-one smoothing; all languages are equally likely beforehand."""
    names = sorted(set(languages))
    counts = np.zeros((len(names), 1 << BITS))
    for k, name in enumerate(names):
        for _, held in characters.blocks([t for t, x in zip(texts, languages) if x == name]):
            letters = characters.Block(held).letters()
            for order in ORDERS:
                hashes, valid = characters.grams(letters, order, BITS)
                counts[k] += np.bincount(hashes[valid], minlength=1 << BITS)
    counts += 1
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32).copy())


def fit_documents(docs: DataFrame, learn: Column | None = None, *, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample of the documents that ``learn`` allows, balanced by language."""
    docs = docs if learn is None else docs.where(learn)
    texts, names, _ = labelled_sample(docs, docs, id_col, text_col, lang_col, rows_per_language)
    return fit(texts, names)


def identify(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``keep`` of each document, with ``lang_pred`` and ``score``."""
    return annotate(docs, keep, text_col, model, lambda m, texts: m.score(texts), {"lang_pred": "string", "score": "double"})


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose language is clear, with their columns as they are."""
    def clear(m: LanguageModel, texts: Sequence[str | None]) -> np.ndarray:
        names, scores = m.score(texts)
        return (scores >= min_score) & (np.asarray(names, dtype=object) != UNDETERMINED)
    return select_rows(docs, text_col, model, clear)


def held_out(id_col: str = "doc_id") -> Column:
    """The third of the documents that the model is measured on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_documents(docs, ~held_out())
    marked = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify(marked, model, keep=("doc_id", "held_out"))
