"""Packing: every token is placed once, sequences have no gaps, and few are used."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from paperlane.llm import bpe, packing
from tests.llm.corpus import ODD_TEXTS, documents, prose


def test_pieces_are_placed_without_gaps(spark):
    ranks = bpe.read_ranks(None, os.path.join(bpe.tokenizer_dir(), bpe.RANKS_FILE))
    library = Tokenizer.from_file(os.path.join(bpe.tokenizer_dir(), "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    texts = [*ODD_TEXTS, *(prose(i, 20 + 37 * i % 900) for i in range(120))]
    docs = documents(spark, texts).repartition(5)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_texts(docs, ranks, with_ids=True).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append(row)
        assert row["length"] == len(row["ids"])
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], dtype="<u4").tobytes())
    for doc_id, text in enumerate(texts):
        own = sorted(pieces[doc_id], key=lambda r: r["piece"])
        expected = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert [i for r in own for i in r["ids"]] == expected
        assert [r["piece"] for r in own] == list(range(-(-len(expected) // packing.CAPACITY)))
        assert [r["start"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1]]
        assert all(r["length"] == packing.CAPACITY for r in own[1:])
    total = 0
    for own in sequences.values():
        at = 0
        for row in sorted(own, key=lambda r: r["offset"]):
            assert row["offset"] == at
            at += row["length"]
        assert at <= packing.CAPACITY
        total += at
    assert len(sequences) <= -(-total // packing.CAPACITY) + 1


def test_fullest_combination_matches_search(spark):
    rng = np.random.default_rng(3)
    for _ in range(50):
        counts = np.zeros(41, dtype=np.int64)
        counts[rng.integers(1, 41, 5)] = rng.integers(1, 4, 5)
        room = int(rng.integers(1, 41))
        sums = {0}
        for length in np.flatnonzero(counts):
            for _ in range(counts[length]):
                sums |= {s + length for s in sums}
        chosen = packing.fullest(counts, room)
        assert all(copies <= counts[length] for length, copies in chosen.items())
        assert sum(k * v for k, v in chosen.items()) == max(s for s in sums if s <= room)


def test_empty_table(spark):
    ranks = bpe.read_ranks(None, os.path.join(bpe.tokenizer_dir(), bpe.RANKS_FILE))
    assert packing.pack_texts(documents(spark, []), ranks).count() == 0
