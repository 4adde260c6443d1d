"""Repeated passages against looking up every window."""

import hashlib
import random
from collections import Counter

import pytest

from paperlane.llm import repeats
from tests.llm.corpus import ODD_TEXTS, documents, prose


def brute(texts):
    data = [(text or "").encode() for text in texts]
    size = repeats.WINDOW
    often = Counter(text[i : i + size] for text in data for i in range(len(text) - size + 1))
    for text in data:
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if often[text[i : i + size]] > 1:
                gone[i : i + size] = b"\x01" * size
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        yield len(text), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(text, gone, strict=True) if not g)).hexdigest()


@pytest.mark.parametrize("group", [repeats.GROUP_PASSAGES, 4])
def test_removed_bytes_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP_PASSAGES", group)
    pick = random.Random(6)
    shared = [prose(i, 60) for i in range(4)]
    texts = [*ODD_TEXTS, "ab" * 400, "é" * 300, shared[0], shared[0]]
    for i in range(60):
        a, b = sorted(pick.randrange(len(shared[i % 4])) for _ in range(2))
        texts.append(prose(50 + i, 30) + shared[i % 4][a:b] + prose(200 + i, 30))
    base = prose(9, 250)
    for i in range(20):
        at = pick.randrange(len(base))
        texts.append(base[:at] + f"edit{i}" + base[at + pick.randrange(9) :])
    rows = {row["doc_id"]: row for row in repeats.measure_repeats(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for doc_id, expected in enumerate(brute(texts)):
        assert tuple(rows[doc_id])[1:] == expected, texts[doc_id]


def test_passages_are_cut(spark):
    passage = prose(3, 90)
    docs = documents(spark, [f"start {passage} end", f"other {passage} words", None, "short"])
    cut = repeats.cut_repeats(docs)
    assert cut.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in cut.collect()} == {0: "startend", 1: "otherwords", 2: None, 3: "short"}
    assert repeats.measure_repeats(docs.limit(0)).count() == 0
