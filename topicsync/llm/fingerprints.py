"""Near-duplicate documents by SimHash fingerprints of word shingles.

Two fingerprints of 64 bits are linked if at most ``max_bits`` bits differ. All
such pairs are found by a generalised pigeonhole rule: the bits are dealt into
parts, and thresholds that add up to ``max_bits`` less the number of parts plus
one are dealt to the parts, so any linked pair stays within the threshold of at
least one part. There it is found by equality with one side's variants, and then
checked on all bits.

* Bits that are often equal together share a part, which leaves the other parts
  more selective. Their correlations are counted over all fingerprints.
* The number of parts and each part's threshold come from dynamic programming
  over the estimated rows to probe and candidates to check, so small tables get
  short keys and large ones long keys with some tolerance. Every choice finds
  all pairs; it only changes the work.

Equal fingerprints count as one node from the start, so thousands of copies make
no pairs, and candidates are checked within the join.

Results for odd input: NULL and empty texts have fingerprint zero, which links
like any other. Fewer words than a shingle make one shingle of all of them.
Repeated rows get equal results. Long texts are read whole, in pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync.llm.components import connected_components
from topicsync.session import checkpoint_root, prepare

WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BITS = 64
PIECE_BYTES = 1 << 20
#: Work for checking one candidate against that for moving one row to probe with.
CHECK_COST = 0.1
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """Bits that are set in over half of the hashes of the text's shingles, repeats included."""
    ones = np.zeros(BITS, np.int64)
    total = 0
    carried: list[bytes] = []
    for found in _word_lists((text or "").encode("utf-8", "surrogatepass").lower()):
        held = carried + found
        shingles = list(map(b" ".join, zip(*(held[k:] for k in range(words)))))
        total += len(shingles)
        ones += _ones(shingles)
        carried = held[-(words - 1):] if words > 1 else []
    if not total and carried:
        total = 1
        ones = _ones([b" ".join(carried)])
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0]) if total else 0


def _word_lists(data: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(data):
        space = _SPACE.search(data, start + PIECE_BYTES) if len(data) - start > PIECE_BYTES else None
        end = space.start() if space else len(data)
        yield data[start:end].split()  # bytes split at exactly the white space above
        start = end


def _ones(shingles: list[bytes]) -> np.ndarray:
    """How often each bit is set in the shingles' hashes."""
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return ones


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed number) of every document."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["id", "fingerprint"])

    return source.mapInArrow(made, source.select("id").schema.add("fingerprint", "long"))


@dataclass
class Part:
    bits: tuple[int, ...]
    threshold: int  # below zero: not probed

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def changes(self) -> list[int]:
        """All sets of at most ``threshold`` bits to flip."""
        return [_signed(sum(1 << b for b in flipped)) for n in range(self.threshold + 1)
                for flipped in combinations(self.bits, n)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def bit_counts(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints have each two bits set, over all of them."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], names=["cell", "total"])

    cells = (distinct.select("fingerprint").mapInArrow(sums, "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).collect())
    counts = np.zeros(BITS * BITS)
    for cell, total in cells:
        counts[cell] = total
    return counts.reshape(BITS, BITS)


def plan_parts(counts: np.ndarray, rows: int, max_bits: int = MAX_BITS) -> list[Part]:
    """The parts and thresholds with the least estimated work, for ``rows`` fingerprints."""
    share = counts.diagonal() / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    together = np.abs(counts / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    differ = 2 * share * (1 - share)
    best: tuple[float, list[Part]] = (np.inf, [])
    for number in range(1, max_bits + 2):
        groups = _group_bits(together, number)
        best = min(best, _allocate(groups, differ, rows, max_bits), key=lambda x: x[0])
    return best[1]


def _group_bits(together: np.ndarray, number: int) -> list[tuple[int, ...]]:
    """Equal groups; each takes the bit that is most correlated with those it has."""
    left = set(range(BITS))
    groups = []
    for k in range(number):
        size = len(left) // (number - k)
        group = [max(sorted(left), key=lambda b: sum(together[b, c] for c in left if c != b))]
        left.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: together[b, group].sum()))
            left.discard(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def _allocate(groups: list[tuple[int, ...]], differ: np.ndarray, rows: int, max_bits: int) -> tuple[float, list[Part]]:
    """Thresholds of the groups by dynamic programming over the sum of threshold plus one."""
    pairs = rows * rows / 2
    options: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
    for group in groups:
        chance = np.zeros(max_bits + 1)  # of so many differing bits within the group
        chance[0] = 1
        for b in group:
            chance[1:] = chance[1:] * (1 - differ[b]) + chance[:-1] * differ[b]
            chance[0] *= 1 - differ[b]
        reached: dict[int, tuple[float, list[Part]]] = {}
        for used, (cost, parts) in options.items():
            for threshold in range(-1, max_bits - used + 1):
                more = 0.0
                if threshold >= 0:
                    probes = rows * (1 + sum(comb(len(group), n) for n in range(threshold + 1)))
                    more = probes + CHECK_COST * pairs * chance[:threshold + 1].sum()
                option = (cost + more, [*parts, Part(group, threshold)])
                if used + threshold + 1 not in reached or option[0] < reached[used + threshold + 1][0]:
                    reached[used + threshold + 1] = option
        options = reached
    cost, parts = options[max_bits + 1]
    return cost, [p for p in parts if p.threshold >= 0]


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of ids of different fingerprints with at most ``max_bits`` differing bits.

    ``distinct`` has one ``id`` for each ``fingerprint``. A pair may come up in
    several parts.
    """
    parts = plan_parts(bit_counts(distinct), distinct.count(), max_bits)
    probes = stored = None
    for k, part in enumerate(parts):
        own = F.col("fingerprint").bitwiseAND(F.lit(part.mask))
        flips = F.explode(F.array(*map(F.lit, part.changes())))
        left = (distinct.select("id", "fingerprint", own.alias("own"), flips.alias("flip"))
                .select(F.lit(k).alias("part"), F.col("own").bitwiseXOR(F.col("flip")).alias("bits"),
                        F.col("id").alias("a"), F.col("fingerprint").alias("fa")))
        right = distinct.select(F.lit(k).alias("part"), own.alias("bits"), F.col("id").alias("b"), F.col("fingerprint").alias("fb"))
        probes = left if probes is None else probes.union(left)
        stored = right if stored is None else stored.union(right)
    near = (F.col("fa") < F.col("fb")) & (F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits)
    return (probes.alias("p").join(stored.alias("s"), (F.col("p.part") == F.col("s.part")) & (F.col("p.bits") == F.col("s.bits")) & near)
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` (the smallest id reachable by links) of every document."""
    checkpoint_root(prepare(docs.sparkSession))
    made = fingerprints(docs, id_col, text_col, words).checkpoint()
    distinct = made.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(links(distinct, max_bits), "a", "b")
    classes = (distinct.join(groups, distinct["id"] == groups["node"], "left")
               .select("fingerprint", F.coalesce("component", "id").alias("component")))
    return made.join(classes, "fingerprint").select("id", "fingerprint", "component")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
