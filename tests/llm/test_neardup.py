"""Components against comparing every pair of documents."""

import random
import re

import numpy as np

from paperlane.llm import neardup
from paperlane.llm.components import connected, local_components
from tests.llm.corpus import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute(texts, size, percent):
    sets = [shingles(text, size) for text in texts]
    left, right = [], []
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                left.append(i)
                right.append(j)
    return [len(s) for s in sets], local_components(len(texts), np.array(left, dtype=int), np.array(right, dtype=int))


def edited(text, changes, seed):
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(99)}"
    return " ".join(words)


def test_components_match_all_pairs(spark):
    base = prose(1, 150)
    texts = [*ODD_TEXTS, *(edited(base, i % 9, i) for i in range(120)), *[base.upper()] * 40]
    for i in range(30):
        own = prose(100 + i, 30 + 5 * i)
        texts += [own, edited(own, 1 + i % 4, i)]
    for near in (neardup.Similarity(words=3, percent=85), neardup.Similarity(family_shingles=9000)):
        sizes, roots = brute(texts, near.words, near.percent)
        out = neardup.group_documents(documents(spark, texts), near).collect()
        assert len(out) == len(texts)
        for row in out:
            assert row["n_shingles"] == sizes[row["doc_id"]]
            assert row["component_id"] == roots[row["doc_id"]], texts[row["doc_id"]]
            assert row["kept"] == (row["component_id"] == row["doc_id"])


def test_one_of_each_group_stays(spark):
    texts = [prose(1, 80), prose(1, 80), None, "", prose(2, 80), prose(1, 80).upper()]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 4"))
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]
    assert neardup.drop_near_duplicates(docs.limit(0)).count() == 0


def test_one_stays_where_ids_are_missing_or_shared(spark):
    a, b = prose(5, 200), prose(6, 200)
    rows = [(None, a), (None, edited(a, 1, 1)), (7, b), (7, edited(b, 1, 2)), (7, edited(b, 1, 3)), (None, b), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = neardup.drop_near_duplicates(docs).collect()
    assert len(kept) == 4
    assert sum(r["doc_id"] == 7 for r in kept) == 1
    assert sum(bool(r["text"]) for r in kept) == 2


def test_connected_components(spark):
    rng = np.random.default_rng(2)
    left, right = np.arange(0, 400), np.arange(1, 401)  # one long chain, and a star with some random edges
    left, right = np.append(left, [1000] * 300), np.append(right, np.arange(1001, 1301))
    left, right = np.append(left, rng.integers(2000, 2300, 150)), np.append(right, rng.integers(2000, 2300, 150))
    expected = local_components(2300, left, right)
    edges = spark.createDataFrame([(int(a), int(b)) for a, b in zip(left, right, strict=True)], "a long, b long")
    out = {r["node"]: r["root"] for r in connected(edges).collect()}
    assert out == {i: int(root) for i, root in enumerate(expected) if root != i}
