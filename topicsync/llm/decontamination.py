"""Benchmark decontamination: documents that hold passages of benchmark items.

An item is cut into windows of ``WINDOW`` consecutive words; a shorter item is
one window. A document is contaminated where a whole window occurs in it.

Windows are found by a prefix-filtered join. A window lies in a document only if
all its shingles (``SHINGLE`` words in a row) do, so it is enough to look for the
rarest one. Shingles are counted in all documents for this. Documents are
then joined with the windows on their rarest shingles; the place of the shingle
in the window says where the window would begin, which must lie within the
document, and the words there are compared one by one.

Only shingles that may be a window's rarest one leave a document. A bit set of
fixed size tells them apart, whatever the size of the benchmark, and adaptive
execution splits a shingle that very many documents share.

Results for odd input: a NULL or empty text has no words; such an item occurs
nowhere. Each row of documents gives a row, repeated ones too. Items that share
an id count as one, and those without id only mark words. Long texts are read
whole. Other columns are not looked at. Empty tables give no rows or no hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicsync.llm.characters import BLOCK_CHARS, Block, runs, word_hashes
from topicsync.session import checkpoint_root, prepare, scratch_dir

WINDOW = 10
SHINGLE = 3
#: Bits of the set of shingles, as a power of two: 16 MB.
FILTER_BITS = 27
#: Characters that separate words, once A-Z are in lower case.
_BETWEEN = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _pieces(texts: Sequence[str | None]) -> Iterator[tuple[int, str]]:
    """Row number and piece of each text; long texts are cut between words."""
    for row, text in enumerate(texts):
        start = 0
        text = text or ""
        while len(text) - start > BLOCK_CHARS and (end := _BETWEEN.search(text, start + BLOCK_CHARS)):
            yield row, text[start:end.end()]
            start = end.end()
        yield row, text[start:]


def text_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each word, in order."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held: list[tuple[int, str]] = []

    def take() -> None:
        block = Block([piece for _, piece in held])
        codes = block.codes + 32 * ((block.codes >= 65) & (block.codes <= 90)).astype(np.uint32)
        starts, ends = runs(((codes >= 48) & (codes <= 57)) | ((codes >= 97) & (codes <= 122)) | (codes >= 128))
        rows = np.array([row for row, _ in held])
        found.append((rows[np.searchsorted(block.starts, starts, side="right") - 1], word_hashes(codes, starts, ends)))

    size = 0
    for row, piece in _pieces(texts):
        held.append((row, piece))
        size += len(piece)
        if size >= BLOCK_CHARS:
            take()
            held, size = [], 0
    if held:
        take()
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(map(np.concatenate, zip(*found)))


def shingles(text: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, 0 where the text ends before."""
    value = np.full(len(words), size, np.uint64)
    number = max(len(words) - size + 1, 0)
    for k in range(size):
        value[:number] = (value[:number] ^ words[k:k + number]) * _MIX
        value[:number] ^= value[:number] >> np.uint64(31)
    value[number:] = 0
    value[:number][text[:number] != text[size - 1:size - 1 + number]] = 0
    return value


class ShingleSet:
    """A set of shingles in a fixed number of bits, which may hold a few others too."""

    def __init__(self, hashes: DataFrame, bits: int = FILTER_BITS):
        self.shift = np.uint64(64 - bits)
        slot = F.shiftrightunsigned("shingle", 64 - bits)
        # At most one row for each 64 bits of the set, however many shingles there are.
        filled = (hashes.groupBy(F.shiftright(slot, 6).alias("place"))
                  .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(shingle, {64 - bits}) & 63 AS INT))")).alias("mask")).toArrow())
        self.masks = np.zeros(1 << (bits - 6), np.uint64)
        self.masks[filled["place"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)

    def holds(self, values: np.ndarray) -> np.ndarray:
        slots = values >> self.shift
        return (self.masks[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def _batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _schema(kept: DataFrame, added: str) -> StructType:
    return StructType([*kept.schema.fields, *StructType.fromDDL(added).fields])


def _around(words: np.ndarray, text: np.ndarray, at: np.ndarray, before: int, after: int) -> pa.Array:
    """The words from ``before`` places ahead of each place to ``after`` behind it, 0 outside the text."""
    index = at[:, None] + np.arange(-before, after)
    inside = np.clip(index, 0, len(words) - 1)
    taken = np.where((index == inside) & (text[inside] == text[at][:, None]), words[inside], 0)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * (before + after)), pa.array(taken.view(np.int64).ravel()))


def _item_places(benchmark: DataFrame, id_col: str, text_col: str, window: int, shingle: int) -> DataFrame:
    """One row for each shingle of each item, with the words that follow from there."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            text, words = text_words(batch.column(2).to_pylist())
            if not len(words):
                continue
            n_words = np.bincount(text, minlength=len(batch))
            place = np.arange(len(text)) - (np.cumsum(n_words) - n_words)[text]
            size = np.minimum(n_words, shingle)[text]
            value = np.zeros(len(words), np.uint64)
            for k in range(1, shingle + 1):
                value = np.where(size == k, shingles(text, words, k), value)
            at = np.flatnonzero(value)
            rows = pa.array(text[at])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(place[at]), pa.array(n_words[text][at]), pa.array(size[at]),
                 pa.array(value[at].view(np.int64)), _around(words, text, at, 0, window)],
                names=["row", "item", "place", "n_words", "size", "shingle", "words"])

    source = benchmark.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("item"), F.col(text_col).alias("text"))
    return source.mapInArrow(placed, _schema(source.select("row", "item"), "place long, n_words long, size long, shingle long, words array<long>"))


def _shingle_counts(docs: DataFrame, text_col: str, known: ShingleSet, sizes: list[int]) -> DataFrame:
    """How often each known shingle occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches, 4096):
            text, words = text_words(batch.column(0).to_pylist())
            for size in sizes:
                values = shingles(text, words, size)
                values, counts = np.unique(values[shared.value.holds(values)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["shingle", "n"])

    return docs.select(text_col).mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def _windows(places: DataFrame, counts: DataFrame, window: int, shingle: int) -> DataFrame:
    """Each window's ``words`` with its rarest ``shingle`` and the place ``at`` of that in the window."""
    following = (Window.partitionBy("row").orderBy("place").rowsBetween(0, window - shingle))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "place")).over(following)
    length = F.least("n_words", F.lit(window)).cast("int")
    return (places.join(counts, "shingle", "left").withColumn("rarest", rarest)
            .where(F.col("place") + length <= F.col("n_words"))
            .select("item", F.col("rarest.shingle").alias("shingle"), (F.col("rarest.place") - F.col("place")).cast("int").alias("at"),
                    length.alias("length"), F.slice("words", F.lit(1), length).alias("words")).distinct())


def _probes(docs: DataFrame, id_col: str, text_col: str, known: ShingleSet, sizes: list[int], window: int, shingle: int) -> DataFrame:
    """Each document's number of words and the places of known shingles in it, with the words around them."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            text, words = text_words(batch.column(2).to_pylist())
            n_words = np.bincount(text, minlength=len(batch))
            first = np.cumsum(n_words) - n_words
            values = [shingles(text, words, size) for size in sizes]
            found = [np.flatnonzero(shared.value.holds(v) & (v != 0)) for v in values]
            at = np.concatenate([np.zeros(0, np.int64), *found])
            hashes = np.concatenate([np.zeros(0, np.uint64), *(v[f] for v, f in zip(values, found))])
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            around = _around(words, text, at, window - shingle, window) if len(at) else pa.array([], pa.list_(pa.int64()))
            probes = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(at - first[text[at]]), around], names=["shingle", "place", "around"])
            ends = np.searchsorted(text[at], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n_words), pa.ListArray.from_arrays(pa.array(ends), probes)],
                                             names=["row", "id", "n_words", "probes"])

    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(probed, _schema(source.select("row", "id"), "n_words long, probes array<struct<shingle: long, place: long, around: array<long>>>"))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """What each document holds of the benchmark.

    Columns: ``id``, ``n_words``, ``n_hit`` (words within passages), ``spans``
    (first word and length of each window found) and ``items`` (ids of their items).
    """
    spark = prepare(docs.sparkSession)
    checkpoint_root(spark)
    places = _item_places(benchmark, item_col, item_text_col, window, shingle).checkpoint()
    sizes = sorted(r["size"] for r in places.select("size").distinct().collect())  # at most ``shingle`` of them
    counts = _shingle_counts(docs, text_col, ShingleSet(places), sizes)
    windows = _windows(places, counts, window, shingle).checkpoint()
    path = scratch_dir(spark, "passages") + "/probes"
    _probes(docs, id_col, text_col, ShingleSet(windows), sizes, window, shingle).write.parquet(path)
    probed = spark.read.parquet(path)
    start = F.col("place") - F.col("at")
    there = F.slice("around", F.lit(window - shingle + 1) - F.col("at"), F.col("length"))
    hits = (probed.select("row", "n_words", F.explode("probes").alias("probe")).select("row", "n_words", "probe.*")
            .join(windows, "shingle")
            .where((start >= 0) & (start + F.col("length") <= F.col("n_words")) & (there == F.col("words")))
            .groupBy("row").agg(F.array_sort(F.collect_set(F.struct(start.alias("start"), "length"))).alias("spans"),
                                F.collect_set("item").alias("items")))
    # Windows overlap, so each adds only the words behind the end of those before it.
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")), lambda done, span: F.struct(
        (done["n"] + F.greatest(F.lit(0), span["start"] + span["length"] - F.greatest(done["end"], span["start"]))).alias("n"),
        F.greatest(done["end"], span["start"] + span["length"]).alias("end")))["n"]
    return (probed.select("row", "id", "n_words").join(hits, "row", "left")
            .select("id", "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"), F.coalesce("spans", F.array()).alias("spans"),
                    F.coalesce("items", F.array()).alias("items")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words within benchmark passages, and a digest of the items these come from."""
    found = benchmark_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
