"""Text classifiers: accuracy on texts they have not seen, and defined results for odd input."""

import re
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa

from paperlane.llm import quality, toxicity
from paperlane.llm.texts import fit_sample, release_memory
from tests.llm.corpus import ODD_TEXTS, prose


def accuracy(score, texts, labels):
    return np.mean((score(pa.array(texts, pa.string())) >= 0.5) == (labels == 1))


def test_toxicity_on_unseen_texts():
    labels = np.arange(900) % 3 == 0
    # Made-up insults stand for toxic words.
    texts = [prose(i, 60) + " " + ("grobnik " if i % 2 else "zlotch you ") * 2 * bool(y) for i, y in enumerate(labels)]
    model = toxicity.fit(texts[:600], labels[:600].astype(int))
    assert accuracy(model.scorer(), texts[600:], labels[600:]) > 0.95


def test_quality_on_unseen_texts():
    labels = np.arange(600) % 2
    texts = [prose(i, 80) if y else " | ".join(prose(i, 80).upper().split()) for i, y in enumerate(labels)]
    model = quality.fit(texts[:400], labels[:400])
    assert accuracy(model.scorer(), texts[400:], labels[400:]) > 0.95


def test_dictionary_draws_on_all_parts_of_all_texts():
    sign = "Subscribe to the made-up Velmora newsletter for weekly grobnik offers and more"
    texts = [prose(i, 400) + (sign if i >= 300 else "") for i in range(400)]
    content = quality.dictionary(texts)
    assert sign.encode() in content and len(content) <= quality.DICTIONARY_BYTES
    assert quality.dictionary(["a b", "c"]) == b"a b\nc"
    assert 0 < len(quality.dictionary([prose(1, 60_000)])) <= quality.DICTIONARY_BYTES


def test_scores_of_a_table(spark, tmp_path):
    """The held-out fold has wrong labels here: a model that learned from it would score its own rows wrongly."""
    ids = range(600)
    kept_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in ids]
    for module, label, threshold in ((quality, "quality", 0.3), (toxicity, "toxic", 0.5)):
        marks = [int(i % 2 == 0) for i in ids]
        texts = [prose(i, 60) + " zlotch grobnik" * 4 if y else " | ".join(prose(i, 60).upper().split()) for i, y in zip(ids, marks, strict=True)]
        folder = tmp_path / label
        spark.createDataFrame(list(zip(ids, texts, strict=True)) + [(None, None), (600, ""), (3, texts[3])], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        given = [(i, 1 - y if out else y) for i, y, out in zip(ids, marks, kept_out, strict=True)]
        spark.createDataFrame(given, f"doc_id long, {label} int").write.parquet(f"{folder}/labels.parquet")
        rows = module.score_documents(spark, str(folder)).collect()
        assert len(rows) == 603
        for row in rows:
            assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= threshold)
            assert row["held_out"] == (row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        right = [row["predicted"] == marks[row["doc_id"]] for row in rows if row["held_out"] and row["doc_id"] < 600]
        assert sum(right) > 0.95 * len(right)
        empty = tmp_path / f"{label}-empty"
        for name in ("documents", "labels"):
            spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
        assert module.score_documents(spark, str(empty)).count() == 0


def test_odd_texts_and_no_labels():
    for module in (toxicity, quality):
        for texts, labels in (([], []), (["a b"], [1]), (["", "x y"], [0, 1])):
            scores = module.fit(texts, np.array(labels, dtype=int)).scorer()(pa.array(ODD_TEXTS, pa.string()))
            assert len(scores) == len(ODD_TEXTS) and ((scores >= 0) & (scores <= 1)).all()


def test_training_texts_stay_in_one_column(spark):
    docs = spark.createDataFrame([(i, None if i == 1 else f"text {i}") for i in range(30)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int")
    column, marks = fit_sample(docs, labels, "toxic", 100, lambda texts, marks: (texts, marks))
    ids = [i for i in range(30) if zlib.crc32(str(i).encode()) % 5]
    assert isinstance(column, pa.Array) and column.type == pa.large_string()
    assert column.to_pylist() == ["" if i == 1 else f"text {i}" for i in ids] and list(marks) == [i % 2 for i in ids]


def test_training_takes_lists_and_columns_alike():
    texts, labels = [prose(i % 40, 30) for i in range(200)], np.arange(200) % 2
    a, b = toxicity.fit(texts, labels), toxicity.fit(pa.array(texts, pa.large_string()), labels)
    assert (a.slots == b.slots).all() and (a.weights == b.weights).all() and a.bias == b.bias


def test_training_takes_little_memory_besides_its_texts():
    texts, labels = [prose(i % 40, 30) for i in range(200)], np.arange(200) % 2
    tracemalloc.start()
    try:
        toxicity.fit(texts, labels)
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_free_memory_between_used_pieces_goes_back():
    def resident() -> int:
        return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) // 1024

    pieces = [np.ones(12_000) for _ in range(2_000)]  # 183 MB in all
    last, before = pieces[-1], resident()
    del pieces
    release_memory()
    assert before - resident() > 120 and last.all()
