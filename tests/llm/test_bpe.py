"""Encoding against the reference library and exact round trips."""

import hashlib
import os
import random
import time

import pyarrow as pa
import pytest
import tiktoken

from paperlane.llm import bpe, bytescan
from tests.llm.corpus import ODD_TEXTS, documents, prose

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(None, os.path.join(bpe.tokenizer_dir(), bpe.RANKS_FILE))


def test_ids_and_round_trip(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*ODD_TEXTS, "''s 'tis 'S  '  're\n'd", " \n \t x", "1٣²ⅷ", *(prose(i, 200) for i in range(10))]
    ids = {r["doc_id"]: r["ids"] for r in bpe.encode_texts(documents(spark, texts), ranks).collect()}
    for row in bpe.digest_texts(documents(spark, texts), ranks).collect():
        text = texts[row["doc_id"]] or ""
        expected = library.encode_ordinary(text)
        assert ids[row["doc_id"]] == expected
        assert row["n_tokens"] == len(expected)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, expected)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_long_words(ranks):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(4)
    texts = ["".join(pick.choices("etaoinshrdlu", k=300_000)), "ab" * 9_000, "=" * 70_001, "\u1c89\ua7da's \u1c89x", "日本" * 3_000]
    encoder, begun = bpe.Encoder(ranks), time.monotonic()
    for chunk in bytescan.chunks(pa.array(texts)):
        ids, first = encoder.encode(chunk)
        for row, (start, end) in enumerate(zip(first[:-1], first[1:], strict=True), chunk.first_row):
            assert ids[start:end].tolist() == library.encode_ordinary(texts[row])
    assert time.monotonic() - begun < 30


def test_empty_table(spark, ranks):
    assert bpe.digest_texts(documents(spark, []), ranks).count() == 0
