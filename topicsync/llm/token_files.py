"""Token-id files: documents as token ids in Parquet, laid out for selective reads.

Each row is a document with its ids as a list column. Files are in ascending id
order, part after part, so a range of documents touches few files, few row
groups and, by the page indexes, few pages; metadata can be read without the
ids. Ids are dictionary encoded, and delta encoded where a dictionary grows too
large. Row groups and pages have set sizes, counted in bytes and rows.

Each row also has its offset within its part. The parts' sizes add up to the
global offset of every document, as in one long array of ids.

Words are looked up in a table of words met before; the tokenizer encodes each
new one. That gives the same ids as encoding the whole text, because this kind
of tokenizer never joins characters across the start of white space.

Results for odd input: a NULL or empty text has the end id alone. Repeated rows
are all written. An empty table gives no rows. Long texts are encoded whole.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from topicsync.session import prepare, scratch_dir

END_ID = 2
#: Layout of the files. The second writer version encodes numbers by their differences.
LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}
#: Words whose ids are remembered in each Python worker.
REMEMBERED = 1_000_000
# White space as the tokenizer's split pattern has it.
_SPACE = "\t-\r \x85\xa0  -     　"
# A blank with white space on both sides does not start a word.
_AMID = re.compile(f" (?<=[{_SPACE}] )[{_SPACE}]")

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+")


class WordTokenizer:
    """Encodes texts word by word; a word begins with the white space before it."""

    def __init__(self, data: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
        self.tokenizer = Tokenizer.from_buffer(data)
        # A text with one of these is split there first, so it is encoded as a whole.
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)) if special else None
        self.marks = {mark: self._whole(mark) for mark in ".,;:!?"}
        self.known: dict[str, bytes] = {}
        # How the vocabulary writes a blank and letters, and which of its pieces begin with a blank.
        written = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.blank = written(" ")[0][0]
        self.letters = str.maketrans({c: written(c)[0][0] for c in map(chr, range(0xC0, 0x250)) if _LETTERS.fullmatch(c)})
        vocabulary = self.tokenizer.get_vocab()
        self.opening = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opening[[k for piece, k in vocabulary.items() if piece.startswith(self.blank)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as 32-bit numbers."""
        split = [self._words(text) for text in texts]
        self._learn(set().union(*filter(None, split)))
        return [self._whole(text) if words is None else self._joined(text, words) for text, words in zip(texts, split)]

    def _words(self, text: str) -> list[str] | None:
        """The text at its start and the words that follow a blank each; None if it can't be cut there."""
        if _AMID.search(text) or (self.special and self.special.search(text)):
            return None
        return text.split(" ")

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() if text else b""

    def _joined(self, text: str, words: list[str]) -> bytes:
        return self._whole(words[0]) + b"".join(map(self.known.__getitem__, words[1:]))

    def _learn(self, words: set[str]) -> None:
        known = self.known
        new = words.difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = words
        # A mark behind a letter or digit always has ids of its own.
        marked = {w for w in new if w[-1:] in self.marks and w[-2:-1].isalnum()}
        plain = (new - marked).union({w[:-1] for w in marked}.difference(known))
        # The split pattern leaves a blank and letters together, so such words go straight to the merges.
        letters = list(filter(_LETTERS.fullmatch, plain))
        merged, blank, table = self.tokenizer.model.tokenize, self.blank, self.letters
        known.update((w, array("I", [t.id for t in merged(blank + (w if w.isascii() else w.translate(table)))]).tobytes())
                     for w in letters)
        others = plain.difference(letters)
        # Without white space at their starts, words keep their ids when they follow each other.
        apart = [w for w in others if not w or w[0].isspace()]
        known.update((w, self._whole(" " + w)) for w in apart)
        self._learn_row(list(others.difference(apart)))
        known.update((w, known[w[:-1]] + self.marks[w[-1]]) for w in marked)

    def _learn_row(self, words: list[str]) -> None:
        """Encode words as one text, which takes much less time than one by one. Only the first id
        of each stands for a blank, so these ids tell where words begin."""
        if not words:
            return
        row = " " + " ".join(words)
        if self.special and self.special.search(row):
            self.known.update((w, self._whole(" " + w)) for w in words)
            return
        ids = np.array(self.tokenizer.encode_batch_fast([row], add_special_tokens=False)[0].ids, np.uint32)
        edges = np.append(np.flatnonzero(self.opening[ids]), len(ids)) * 4
        data, edges = ids.tobytes(), edges.tolist()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, edges, edges[1:]))


@lru_cache(maxsize=2)
def _tokenizer(data: bytes) -> WordTokenizer:
    return WordTokenizer(data)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, layout: dict[str, str] | None = None) -> None:
    """Encode the documents and write them to ``path`` in ascending order of their id.

    Columns: ``doc_id``, ``part`` (ascending with the ids), ``part_start`` (ids of
    the part before the document), ``n_tokens`` and ``token_ids``.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        end = array("I", [end_id]).tobytes()
        start = 0
        for batch in batches:
            for at in range(0, len(batch), 256):
                piece = batch.slice(at, 256)
                ids = [found + end for found in tokenizer.encode([t or "" for t in piece.column(2).to_pylist()])]
                counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                ends = np.cumsum(counts)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)
                yield pa.RecordBatch.from_arrays([piece.column(0), piece.column(1), pa.array(start + ends - counts), pa.array(counts), lists],
                                                 names=["doc_id", "part", "part_start", "n_tokens", "token_ids"])
                start += int(ends[-1])

    ordered = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select("doc_id", F.spark_partition_id().alias("part"), "text"))
    schema = ordered.select("doc_id", "part").schema
    schema = schema.add("part_start", "long").add("n_tokens", "long").add("token_ids", ArrayType(IntegerType()))
    ordered.mapInArrow(encoded, schema).write.options(**(layout or LAYOUT)).parquet(path)


def read_token_files(spark: SparkSession, path: str, documents: Column | None = None) -> DataFrame:
    """The written rows with ``start``, the number of ids in all documents before.

    A condition on ``doc_id`` in ``documents`` skips files, row groups and pages;
    columns that are not used are not read.
    """
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    # One row for each part file: as few as the write had tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    rows = files if documents is None else files.where(documents)
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "n_tokens", "token_ids"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """The rows with ``ids_crc32`` in place of the ids, of their little-endian 32-bit form."""
    kept = [c for c in tokens.columns if c != "token_ids"]
    source = tokens.select(*kept, "token_ids")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(kept))
            ids = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            data = memoryview(ids.view(np.uint8))
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(np.append(0, ends[:-1]), ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(sums, pa.int64())], names=[*kept, "ids_crc32"])

    return source.mapInArrow(summed, source.select(*kept).schema.add("ids_crc32", "long"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids and read them back: place, number and checksum of each one's ids."""
    prepare(spark)
    path = scratch_dir(spark, "token-files") + "/tokens"
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return with_checksums(read_token_files(spark, path))
