"""Mixes against targets and cuts worked out in plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from paperlane.llm import mixing

WORDS = ("a", "bé", "c d", "x" * 40)


def plain_targets(sizes):
    """Share by weight and share the excess again until no source has over twice its size."""
    weight = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, open_sources = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if weight[s] * level >= 2 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_sources}
        for source in over:
            target[source] = 2.0 * sizes[source]
            left -= target[source]
        open_sources -= over
    return target


def corpus(spark, path, seed=1, rows=400):
    pick = random.Random(seed)
    docs = [(0, None, "b"), (1, "", None), (2, " \n\t", "b"), (3, "one", "lonely"), (3, "one", "lonely"), (None, "two words", "b")]
    docs += [(i, " ".join(pick.choices(WORDS, k=pick.randrange(90))), pick.choice(["a"] * 6 + ["b", "é", "Z", None])) for i in range(10, rows)]
    docs.append((rows, "long " * 30_000, "a"))
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, number int, target string")
    frame.write.parquet(f"{path}/documents.parquet")
    return [(i, len((text or "").replace(" ", "_").split()), source) for i, text, source in docs]


def test_documents_meet_their_sources_targets(spark, scratch_dir):
    docs = corpus(spark, scratch_dir)
    sizes = Counter()
    for _, size, source in docs:
        sizes[source] += size
    targets = plain_targets(sizes)
    rows = mixing.measure_mix(spark, scratch_dir).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted([(r["doc_id"], r["size"]) for r in rows], key=key) == sorted([d[:2] for d in docs], key=key)
    source_of, taken = {d[:2]: d[2] for d in docs}, Counter()
    for row in rows:
        source = source_of[row["doc_id"], row["size"]]
        assert row["source_size"] == sizes[source] and row["target"] == pytest.approx(targets[source])
        assert row["taken"] <= 2 * row["size"]
        taken[source] += row["taken"]
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    assert sorted(map(tuple, mixing.measure_mix(spark, scratch_dir).collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_slots_are_full_and_sources_alternate(spark, scratch_dir):
    docs = corpus(spark, scratch_dir, seed=2)
    placed, contents = mixing.mix(spark.read.parquet(f"{scratch_dir}/documents.parquet"), block=64)
    slots, read = defaultdict(list), Counter()
    for row in contents.collect():
        slots[row["slot"]].append(row)
        read.update((row["number"], row["before"], word) for word in range(row["first_word"], row["first_word"] + row["words"]))
    assert max(read.values()) <= 2
    order = [slots[slot][0]["number"] for slot in sorted(slots)]
    assert all(len({row["number"] for row in rows}) == 1 for rows in slots.values())
    short = [slot for slot, rows in slots.items() if sum(row["words"] for row in rows) != 64]
    assert len(short) <= len({d[2] for d in docs})  # only the last block of each source
    share = Counter(order)
    for number, count in share.items():  # every stretch of the mix holds each source in about its share
        for cut in range(0, len(order), 50):
            assert abs(order[:cut].count(number) - cut * count / len(order)) <= 2 + len(order).bit_length()


def test_empty_tables_and_texts(spark, scratch_dir):
    docs = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    docs.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    docs.write.parquet(f"{scratch_dir}/blank/documents.parquet")
    assert mixing.measure_mix(spark, f"{scratch_dir}/none").count() == 0
    assert sorted(map(tuple, mixing.measure_mix(spark, f"{scratch_dir}/blank").collect())) == [(1, 0, 0, 0.0, 0), (2, 0, 0, 0.0, 0)]
