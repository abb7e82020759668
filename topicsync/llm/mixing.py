"""Interleaving sources so that every stretch of the output has the target weights.

The rows of each source are shuffled by a hash and cut into blocks. Were all
sources poured out at once, each at the rate of its weight, a block would begin
and end at certain times, counted in blocks of all sources. It is released at the
first, rounded down, and due at the second, rounded up; at each time the released
block with the earliest deadline comes next. So at no time is a source a whole
block ahead of or behind its share. When a source runs out, the others go on by
their weights, so every row is used once and no slot stays free.

Only the order of blocks is worked out in one place, from the weights and sizes of
the sources; the rows find their slots in a joined table.

Results for odd input: rows without a source are a source of their own. A source
without a given weight gets the smallest one given. Repeated rows are all placed; an
empty table gives no rows. All columns pass through as they are, whatever their names.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicsync.session import prepare

BLOCK_ROWS = 32
#: By default a source weighs its number of rows to this power, which lifts small sources.
FLATTENING = 0.5
#: Rows of a source that are put in order at once, about.
SORTED_ROWS = 5_000


def block_order(blocks: Sequence[int], weights: Sequence[float]) -> np.ndarray:
    """The source of each slot, for sources with so many ``blocks`` each."""
    sizes, rates = np.asarray(blocks, np.int64), np.asarray(weights, np.float64)
    ends = np.argsort(sizes / rates, kind="stable")
    times = (sizes / rates)[ends]
    finished = np.append(0, np.cumsum(sizes[ends]))
    running = np.append(np.cumsum(rates[ends][::-1])[::-1], 0)

    source = np.repeat(np.arange(len(sizes)), sizes)
    number = np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    def poured(blocks_done: np.ndarray) -> np.ndarray:
        """Blocks of all sources that are out when a source has put out so many of its own."""
        time = blocks_done / rates[source]
        over = np.searchsorted(times, time, side="left")
        # Rounding errors must not turn a whole number into its neighbour.
        return np.round(finished[over] + time * running[over], 6)

    released = np.floor(poured(number)).astype(np.int64)
    due = np.ceil(poured(number + 1)).astype(np.int64)
    order = np.argsort(released, kind="stable")
    coming = zip(released[order].tolist(), due[order].tolist(), source[order].tolist())
    following = next(coming, None)
    waiting: list[tuple[int, int]] = []
    slots = np.empty(len(source), np.int64)
    for slot in range(len(slots)):
        while following and (following[0] <= slot or not waiting):
            heapq.heappush(waiting, following[1:])
            following = next(coming, None)
        slots[slot] = heapq.heappop(waiting)[1]
    return slots


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, *, id_col: str = "doc_id",
        source_col: str = "source", block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, int]:
    """Every row as ``row`` with its ``source``, ``block``, ``slot`` and ``place`` in the block; and the number of slots.

    The mixed order is that of slot and place.
    """
    spark = prepare(docs.sparkSession)
    counts = [tuple(r) for r in docs.groupBy(F.col(source_col).alias("source")).count().orderBy(F.desc("count"), "source").collect()]
    total = sum(n for _, n in counts)
    given = {name: n ** FLATTENING for name, n in counts} if weights is None else weights
    least = min((given[name] for name, _ in counts if given.get(name, 0) > 0), default=1.0)
    order = block_order([-(-n // block_rows) for _, n in counts], [max(given.get(name, 0), least) for name, _ in counts])
    # A source's blocks keep their order, so its k-th slot is that of block k.
    slots = np.argsort(order, kind="stable")
    owner = order[slots]
    plan = spark.createDataFrame(pa.table({
        "number": owner.astype(np.int32), "block": np.arange(len(order)) - np.searchsorted(owner, owner), "slot": slots}))

    kind = docs.schema[source_col].dataType.simpleString()
    numbers = spark.createDataFrame([(name, k) for k, (name, _) in enumerate(counts)], f"name {kind}, number int")
    buckets = max(1, total // SORTED_ROWS)

    def keyed(*columns: Column) -> DataFrame:
        drawn = docs.select(*columns, F.col(source_col).alias("source"), F.xxhash64(F.col(id_col), F.lit("mix")).alias("draw"))
        return (drawn.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name")))
                .withColumn("bucket", F.floor((F.shiftrightunsigned("draw", 33) / F.lit(float(1 << 31))) * buckets)))

    before = F.sum("count").over(Window.partitionBy("number").orderBy("bucket")) - F.col("count")
    parts = keyed().groupBy("number", "bucket").count().select("number", "bucket", "count", before.alias("before"))
    # Each part gets the slots of its own blocks, so the rows themselves are joined once.
    reached = F.sequence(F.expr(f"before div {block_rows}"), F.expr(f"(before + count - 1) div {block_rows}"))
    parts = (parts.select("number", "bucket", "before", F.explode(reached).alias("block")).join(plan, ["number", "block"])
             .groupBy("number", "bucket", "before").agg(F.sort_array(F.collect_list("slot")).alias("slots")))
    index = F.row_number().over(Window.partitionBy("number", "bucket").orderBy("draw")) - 1 + F.col("before")
    placed = (keyed(F.struct("*").alias("row")).join(parts, ["number", "bucket"])
              .select("row", "source", "before", "slots", index.alias("index"))
              .select("row", "source", "before", "slots", F.expr(f"index div {block_rows}").alias("block"),
                      (F.col("index") % block_rows).cast("int").alias("place")))
    slot = F.get("slots", (F.col("block") - F.expr(f"before div {block_rows}")).cast("int"))
    return placed.select("row", "source", "block", slot.alias("slot"), "place"), len(order)


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, float] | None = None, *, id_col: str = "doc_id",
                   source_col: str = "source", partitions: int | None = None, position_col: str | None = None) -> DataFrame:
    """The rows with their own columns, in mixed order: partition after partition, and so file after file.

    Readers may join or split files in any order; ``position_col`` names a column
    for each row's position, by which the order can be had again.
    """
    mixed, n_slots = mix(docs, weights, id_col=id_col, source_col=source_col)
    partitions = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.expr(f"cast(slot * {partitions} div {max(n_slots, 1)} as int)")
    # A slot has one block, so no two rows have the same position.
    position = [] if position_col is None else [(F.col("slot") * BLOCK_ROWS + F.col("place")).alias(position_col)]
    return mixed.repartitionById(partitions, part).sortWithinPartitions("slot", "place").select("row.*", *position)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source")
    mixed, _ = mix(docs)
    return mixed.select("row.doc_id", "source", "block", "slot", "place")
