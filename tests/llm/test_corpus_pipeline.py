"""The stages of the corpus pipeline on small tables. All texts are made up for the tests."""

import os

import pytest

import corpus_pipeline
from topicsync import session


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_token_rows_keep_the_mixed_order(spark):
    docs = spark.createDataFrame([(n, f"text number {n} " * (n % 7 * 40 + 1), f"s{n % 3}") for n in range(900)],
                                 "doc_id long, text string, source string")
    folder = session.scratch_dir(spark, "mixed")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    wanted = [r.doc_id for r in mixed.select("doc_id").collect()]
    mixed.write.parquet(f"{folder}/mixed")
    corpus_pipeline.encode_samples(spark, spark.read.parquet(f"{folder}/mixed"), "").write.parquet(f"{folder}/tokens")
    files = sorted(name for name in os.listdir(f"{folder}/tokens") if name.endswith(".parquet"))
    rows = [r for name in files for r in spark.read.parquet(f"{folder}/tokens/{name}").select("doc_id", "position", "sample").collect()]
    assert list(dict.fromkeys(r.doc_id for r in rows)) == wanted
    assert [(r.position, r.sample) for r in rows] == sorted((r.position, r.sample) for r in rows)


def test_few_characters_are_segmented_at_once(spark, monkeypatch):
    """A worker takes some 250 bytes for each character that it segments at once."""
    given = {}

    def segmented(docs, model, **options):
        given.update(options)
        return docs.withColumnRenamed("doc_id", "id")

    monkeypatch.setenv("TOKENIZER_DIR", "")
    monkeypatch.setattr(corpus_pipeline.segmentation, "sample_segmentations", segmented)
    docs = spark.createDataFrame([(1, "text", 0)], "doc_id long, text string, position long")
    corpus_pipeline.encode_samples(spark, docs, "")
    assert given["batch_chars"] * 250 < 100_000_000


def test_one_row_of_each_near_duplicate_group_stays(spark):
    texts = [" ".join(f"{start}{k * k % 97}" for k in range(60)) for start in "abcd"]
    rows = [(1, texts[0], "x"), (1, texts[0], "x"), (1, texts[0], "w"), (2, texts[1], "x"),
            (3, texts[1], "x"), (3, texts[2], "x"), (4, texts[2], "x"), (4, texts[3], "x"),
            (None, texts[3], "x"), (5, None, "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, texts[0], "w"), (2, texts[1], "x"), (3, texts[2], "x"), (None, texts[3], "x"), (5, None, "x")], key=str)


def test_columns_of_any_name_and_type(spark):
    text = " ".join(f"w{k * k % 97}" for k in range(60))
    docs = (spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, text, "y"), (3, None, None)], "doc_id long, text string, source string")
            .selectExpr("*", "map('a', doc_id) AS position", "'kept' AS id", "array(map(1, 2)) AS `a.b`", "'kept' AS component"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]
    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert sorted((r.doc_id, r.position_1, r.position) for r in mixed.collect()) == [(1, {"a": 1}, r.position) for r in mixed.collect() if r.doc_id == 1] + [
        (3, {"a": 3}, r.position) for r in mixed.collect() if r.doc_id == 3]


def test_filters_drop_rejected_documents(spark, tmp_path):
    english = "the quick brown fox and the lazy dog went over to the river with some of their friends "
    german = "der schnelle braune fuchs und der faule hund gingen mit ihren freunden über den fluss nach hause "
    texts = [(english, german)[n % 2] * (1 + n % 3) for n in range(60)] + [None, "", "12 34"]
    docs = spark.createDataFrame([(n, t, ("en", "de")[n % 2] if t and n < 60 else None, "s") for n, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(60))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.filter_quality(spark, docs, str(tmp_path)).count() == len(texts)
