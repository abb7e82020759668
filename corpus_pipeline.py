"""From raw documents to sampled token ids of a clean, mixed corpus.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``; mixing adds their ``position``, and the last stage
returns token ids in that order. Between stages the table
is written to the folder that the cluster shares for checkpoints and read again,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicsync.llm import fingerprints, language, mixing, quality, segmentation
from topicsync.session import prepare, scratch_dir


#: Settings that bound the memory of tasks which read and write whole texts:
#: rows sent to Python at once, and bytes of a row group before it is written.
TEXT_SETTINGS = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1024", "parquet.block.size": str(16 << 20)}

#: Characters that a task segments together. Workers keep much of the memory that this takes,
#: and the stages before have already filled their executors.
SEGMENTED_CHARS = 1 << 18


def _with_text_settings(spark: SparkSession) -> None:
    prepare(spark)
    for name, value in TEXT_SETTINGS.items():
        spark.conf.set(name, value)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a clear language, such as those with NULL or empty texts."""
    _with_text_settings(spark)
    return language.keep_identified(docs, language.fit_documents(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, as learned from the labelled ones. Without labels none is dropped."""
    _with_text_settings(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    if labels.where("quality IS NOT NULL").isEmpty():
        return docs
    return quality.keep_good(docs, quality.fit_documents(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each group of near duplicates: one with the smallest id.

    An id can have several rows, with equal or different texts, so rows are told
    apart by id and text. Of rows that share both, the first one as JSON is kept.
    Which rows stay is settled by id alone; texts are read once for the result.
    """
    _with_text_settings(spark)
    keyed = docs.withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("text_hash")))
    found = fingerprints.near_duplicates(keyed, id_col="__key")
    marked = (found.groupBy(F.col("id").alias("__key"), "component").agg(F.count("*").alias("rows"))
              .where("__key <> component or rows > 1")
              .select("__key", (F.col("__key") == F.col("component")).alias("__stays")).checkpoint())
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    joined = keyed.join(marked, "__key", "left").where("__stays IS NULL OR __stays")
    repeated = (joined.where("__stays").groupBy("__key").agg(F.min_by(own, F.to_json(own)).alias("row")).select("row.*"))
    return joined.where("__stays IS NULL").select(own.alias("row")).select("row.*").union(repeated)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order in which small sources have more than their share, file after file.

    Their place in it is the new column ``position``; an earlier column of that
    name is kept under another.
    """
    _with_text_settings(spark)
    if "position" in docs.columns:
        free = next(name for n in count(1) if (name := f"position_{n}") not in docs.columns)
        docs = docs.withColumnRenamed("position", free)
    return mixing.in_mixed_order(docs, position_col="position")


def encode_samples(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of sampled segmentations of each document, in mixed order and with its ``position``.
    A text without any character has one sample without ids."""
    _with_text_settings(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ordered = docs.repartitionByRange("position").sortWithinPartitions("position")
    return segmentation.sample_segmentations(ordered, model, keep=["position"], batch_chars=SEGMENTED_CHARS).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify_language", identify_language),
    ("filter_quality", filter_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_samples", encode_samples),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one wrote."""
    prepare(spark)
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
