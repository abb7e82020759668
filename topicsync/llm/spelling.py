"""Spelling variants: words that differ by one letter, each with the form that it most likely stands for.

Words are counted over all texts. Two words are near if one inserted, deleted or
replaced letter turns one into the other. Their letters, taken as a set of
numbered letters ("second e"), then differ in at most two elements. So the
alphabet is split into ``PARTS`` parts: the two words have equal letters in all
parts but two. Each word has one signature for every choice of the parts left
out, and near words meet in an equi-join on these. There a bit vector of the
letters sorts out most words that only share a signature, and the edit distance
decides.

The most frequent near word is a word's form if it occurs ``RATIO`` times as
often. Forms of forms lead to the root that a group of variants shares.

Results for odd input: NULL and empty texts have no words, and an empty table
gives no rows. Texts are read whole, whatever their length. Repeated rows count
as often as they occur. Of equally frequent forms the first in code-point order
is taken. Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync.session import checkpoint_root, prepare

#: Letters that make up a word.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
RATIO = 5
#: Parts of the alphabet; near words agree in all but two.
PARTS = 6
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_counts(docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its number in all texts, with A-Z in lower case."""
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(f"([{letters}]{{{min_letters},}})"), 1)).alias("run"))
    return (runs.groupBy(F.translate("run", _UPPER, _UPPER.lower()).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _alphabet_parts(words: DataFrame, parts: int) -> dict[int, int]:
    """The part of each code point, so that all parts are about equally frequent.

    There is one row for each distinct character, however many words there are.
    """
    counts = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect()
    loads = [0] * parts
    found = {}
    for letter, number in sorted(counts, key=lambda r: (-r[1], r[0])):
        if letter:
            part = loads.index(min(loads))
            found[ord(letter)] = part
            loads[part] += number
    return found


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def _signed(words: DataFrame, parts: int) -> DataFrame:
    """``word``, ``n``, the bit vector ``low`` and ``high`` of its letters, and one row for each ``signature``."""
    part_of = words.sparkSession.sparkContext.broadcast(_alphabet_parts(words, parts))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(0x110000, np.int64)
        table[list(part_of.value)] = list(part_of.value.values())
        for batch in batches:
            texts = batch.column(0).to_pylist()
            codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
            word = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
            # Number the equal letters of each word.
            order = np.lexsort((codes, word))
            codes, word = codes[order], word[order]
            fresh = np.append(True, (codes[1:] != codes[:-1]) | (word[1:] != word[:-1]))[:len(codes)]
            first = np.flatnonzero(fresh)
            place = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes))))
            element = _mixed((codes.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1))
            sums = np.zeros((len(texts), parts), np.uint64)
            np.add.at(sums, (word, table[codes]), element)
            bit = (element >> np.uint64(57)).astype(np.int64)
            vectors = np.zeros((len(texts), 2), np.uint64)
            np.bitwise_xor.at(vectors, (word, bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
            low, high = (pa.array(v.view(np.int64)) for v in vectors.T.copy())
            for number, left_out in enumerate(combinations(range(parts), 2)):
                value = np.full(len(texts), number + 1, np.uint64)
                for part in set(range(parts)) - set(left_out):
                    value = _mixed(value * np.uint64(31) + sums[:, part])
                yield pa.RecordBatch.from_arrays([*batch.columns, low, high, pa.array(value.view(np.int64))],
                                                 names=["word", "n", "low", "high", "signature"])

    return words.select("word", "n").mapInArrow(signed, "word string, n long, low long, high long, signature long")


def near_words(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """``a``, ``a_n``, ``b`` and ``b_n`` of every two near words, once with ``a`` before ``b``."""
    signed = _signed(words, parts)
    one = signed.select("signature", *(F.col(c).alias(f"a_{c}") for c in ("word", "n", "low", "high")))
    two = signed.select("signature", *(F.col(c).alias(f"b_{c}") for c in ("word", "n", "low", "high")))
    # Two elements that fall on one bit cancel out, so the bits never differ more than the letters.
    differing = F.bit_count(F.col("a_low").bitwiseXOR(F.col("b_low"))) + F.bit_count(F.col("a_high").bitwiseXOR(F.col("b_high")))
    near = (F.when(differing > 2, False).when(F.col("a_word") >= F.col("b_word"), False)
            .otherwise(F.levenshtein("a_word", "b_word", 1) == 1))
    return (one.join(two, (one["signature"] == two["signature"]) & near)
            .select(F.col("a_word").alias("a"), F.col("a_n"), F.col("b_word").alias("b"), F.col("b_n")).distinct())


def with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    Each round doubles the steps taken; forms grow in number from step to step,
    so a few rounds are enough.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        joined = joined.checkpoint()
        reached = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, text_col: str = "text", ratio: int = RATIO, parts: int = PARTS, **words_by) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word; ``words_by`` goes to ``word_counts``.

    A word without form is its own root.
    """
    checkpoint_root(prepare(docs.sparkSession))
    words = word_counts(docs, text_col, **words_by).checkpoint()
    pairs = near_words(words, parts)
    both = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best")
    near = (pairs.select(F.explode(both).alias("pair")).select("pair.*").groupBy("word", "n")
            .agg(F.count("*").alias("n_near"), best)
            .select("word", "n", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
            .withColumn("far", F.col("form_n") >= F.col("n") * ratio)
            .select("word", "n_near", F.when(F.col("far"), F.col("form")).alias("form"), F.when(F.col("far"), F.col("form_n")).alias("form_n"))
            .checkpoint())
    roots = with_roots(near.where(F.col("form").isNotNull()))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
