"""Searches of several blocks of queries, and segmentations with their ids. All texts are made up for the tests."""

import os

import numpy as np
import pyarrow as pa
import pytest

from topicsync import session
from topicsync.llm import segmentation

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_documents_get_the_ids_of_their_segmentations(spark):
    folder = session.scratch_dir(spark, "texts")
    texts = {1: "two plain words", 2: "", 3: None, 4: "é 中"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = segmentation.document_segmentations(spark, folder)
    decoded = segmentation.decode(found, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()
    assert {r.doc_id for r in decoded} == set(texts)
    assert all(r.text == (texts[r.doc_id] or "") and r.n_tokens == len(r.token_ids) for r in decoded)


def test_few_texts_are_segmented_at_once():
    """What a worker holds is bounded by the characters of a part, some 130 bytes each."""
    texts = pa.array(["word " * 20_000] * 50)
    batch = pa.RecordBatch.from_arrays([pa.array(range(50)), pa.array(range(50)), texts], names=["id", "key", "text"])
    parts = list(segmentation._slices(batch, segmentation.BATCH_CHARS))
    assert sum(map(len, parts)) == 50
    assert max(len(p) for p in parts) * 100_000 * 130 < 100_000_000


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder of tokenizers")
def test_pieces_of_a_word_have_the_same_order_in_any_batch():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as data:
        pieces = segmentation.Pieces(data.read())
    rng = np.random.default_rng(1)
    words = list(dict.fromkeys("▁" + "".join(rng.choice(["th", "on", "re", "AN", "!!", "öß", "|", "ing"], 5)) for _ in range(20_000)))

    def edges(given):
        lattice = segmentation.Lattice(pieces, given)
        return {word: lattice.ids[lattice.first[a]:lattice.first[b]].tolist() for word, a, b in zip(given, lattice.start, lattice.end)}

    assert edges(words) == edges(words[::-1])
