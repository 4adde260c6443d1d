"""Recall and exact scores against brute force."""

import re

import numpy as np
from pyspark.sql import functions as F

from paperlane.llm import neighbours


def exact(ids, data, query, count):
    others = ids != query
    scores = data[others] @ data[ids == query][0]
    order = np.lexsort((ids[others], -scores))[:count]
    return list(zip(ids[others][order].tolist(), scores[order], strict=True))


def test_recall_over_blocks(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(9000, 32))
    data[:3000] = data[0]  # one vector holds a third of the rows
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(data)]
    odd = [(9001, None, ""), (9002, [0.0] * 32, ""), (9003, [float("nan")] * 32, ""), (9004, [None] * 32, ""), (9005, [1.0], ""), (None, [1.0] * 32, "")]
    table = spark.createDataFrame(rows + odd + rows[40:41], "vec_id long, embedding array<double>, score string")
    out = neighbours.nearest(table, F.col("vec_id") % 200 == 0, 10, neighbours.Forest(block_rows=4500)).collect()
    found = {}
    for row in sorted(out, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert set(found) == set(range(0, 9000, 200))
    hits = 0
    for query, own in found.items():
        assert len(own) == 10
        expected = exact(np.arange(9000), data, query, 10)
        worst = expected[-1][1] - 1e-9
        hits += sum(score >= worst for _, score in own)
        for other, score in own:
            assert abs(score - data[other] @ data[query]) < 1e-9
    assert hits >= 0.9 * 10 * len(found)


def test_copies_leave_room_for_other_neighbours(spark):
    rng = np.random.default_rng(8)
    topics = rng.normal(size=(40, 64))
    data = topics[np.arange(15_000) % 40] + 0.65 * rng.normal(size=(15_000, 64))
    data /= np.linalg.norm(data, axis=1)[:, None]
    data[1::3] = data[0]  # one vector of the first topic holds a third of the rows
    ids = np.arange(len(data))
    queries = ids[(ids % 40 == 0) & (ids % 3 != 1)]
    table = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, data, strict=True)], "vec_id long, embedding array<double>")
    hits = dict.fromkeys(queries.tolist(), 0)
    worst = {query: exact(ids, data, query, 20)[-1][1] - 1e-9 for query in hits}
    for row in neighbours.nearest(table, F.col("vec_id").isin(list(hits)), 20).collect():
        hits[row["query_id"]] += row["score"] >= worst[row["query_id"]]
    assert min(hits.values()) >= 18


def test_copies_in_order_of_id(spark):
    vectors = [[1.0, 0.0], [0.0, 1.0], [2.0, -0.0], [2.0, 0.0], [2.0, 5.0]]
    table = spark.createDataFrame([(i, vectors[i % 5]) for i in range(50)], "vec_id long, embedding array<double>")
    out = neighbours.nearest(table, F.col("vec_id") == 0, 7).orderBy("rank").collect()
    assert [r["vec_id"] for r in out] == [2, 3, 4, 7, 8, 9, 12]


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 9.0])], "vec_id long, embedding array<float>")
    out = neighbours.nearest(table, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in out] == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 0.5)]
    assert neighbours.nearest(table.limit(0), F.col("vec_id") == 0, 20).count() == 0


def test_rows_are_sent_once_for_each_block_of_queries(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))]
    rows += [*rows[:40], (None, [1.0] * 8), (700, None), (720, []), (740, [0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    def found(block_queries):
        """The rows, and how many blocks each row and each query goes to."""
        forest = neighbours.Forest(enough=100, block_rows=200, block_queries=block_queries)
        out = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5, forest)
        copies = re.findall(r"explode\(sequence\(0, (\d+)", out._jdf.queryExecution().analyzed().toString())
        return sorted(map(tuple, out.collect())), sorted(int(last) + 1 for last in copies)

    together, copies = found(100)
    assert len(together) == 30 * 5 and copies == [1, 4]
    assert found(8) == (together, [4, 4])
