"""Bounded training samples, and applying a fitted model to every document."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Longer texts are scored whole but not learned from, which bounds the sample's size.
MAX_TRAINING_CHARS = 200_000
#: Rows of a batch that are held as Python objects at once.
SCORED_ROWS = 1024


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    per_label: int) -> tuple[list[str], list, np.ndarray]:
    """Texts, labels and weights of about ``per_label`` rows of each label, and never over twice that in all.

    ``labels`` is chosen from first, by a hash of the id, so a rerun picks the
    same rows and only their texts are fetched. Rows without text or label are
    left out. A weight is the number of rows that one chosen row stands for.
    """
    usable = labels.where(F.col(label_col).isNotNull())
    counts = usable.groupBy(label_col).count().orderBy(F.desc("count"), label_col).collect()
    if not counts:
        return [], [], np.zeros(0)
    shares = {r[0]: min(1.0, per_label / r[1]) for r in counts}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("training")), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = (usable.where(draw < share[F.col(label_col)])
              .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .limit(2 * per_label * len(counts)))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .where(F.length("text").between(1, MAX_TRAINING_CHARS)))
    # The chosen ids are few by the limit above, so they are sent to the texts.
    found = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").toArrow()
    # Tasks end in any order; the fitted model must not depend on it.
    found = found.sort_by([("id", "ascending")])
    names = found["label"].to_pylist()
    return found["text"].to_pylist(), names, np.array([1 / shares[x] for x in names])


def pieces(batches: Iterator[pa.RecordBatch], rows: int = SCORED_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def annotate(docs: DataFrame, keep: Sequence[str], text_col: str, model: object,
             score: Callable[[object, list[str | None]], tuple], fields: dict[str, str]) -> DataFrame:
    """The columns ``keep`` of each row and the ``fields`` that ``score`` makes from its text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*keep, F.col(text_col).alias("__text"))
    kept = len(keep)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            made = score(shared.value, batch.column(kept).to_pylist())
            arrays = [*batch.columns[:kept], *map(pa.array, made)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keep, *fields])

    schema = StructType(source.schema.fields[:kept])
    for name, kind in fields.items():
        schema = schema.add(name, kind)
    return source.mapInArrow(scored, schema)


def select_rows(docs: DataFrame, text_col: str, model: object,
                wanted: Callable[[object, list[str | None]], np.ndarray]) -> DataFrame:
    """The rows whose text the model wants, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield batch.filter(pa.array(wanted(shared.value, batch.column(at).to_pylist())))

    return docs.mapInArrow(selected, docs.schema)
