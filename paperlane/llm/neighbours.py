"""Approximate nearest neighbours by a forest of long hash strings.

Each tree rotates the vectors at random and writes a vector as the signed names
of its largest coordinates, largest first. Similar vectors share long prefixes.
Every tree keeps its strings in a sorted array, so the vectors that share a
prefix with a query stand next to each other. A search starts from the longest
prefix in all trees and moves up one symbol at a time in all of them together,
until enough candidates are found; those are scored exactly.

The rows are dealt at random into blocks of bounded size, each with a forest of
its own. A vector that occurs many times is thereby spread over the blocks like
any other rows. The queries are dealt into blocks of their own and meet every
block of rows. Each block of queries has the forests grown anew, so its size
depends on the number of queries, not on that of rows. A forest holds each
vector of its block once, so copies do not crowd out other candidates; the rows
of the chosen vectors are looked up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlane.llm.texts import read_table

NEIGHBOURS = 20


@dataclass(frozen=True)
class Forest:
    """Size of the forest, and how many candidates (counted once per tree) end the way up."""

    trees: int = 72
    symbols: int = 3
    enough: int = 3_000
    block_rows: int = 16_384
    block_queries: int = 4_096
    seed: int = 11


def hash_strings(vectors: np.ndarray, rotation: np.ndarray, symbols: int) -> np.ndarray:
    """One integer per vector, whose digits name its largest rotated coordinates with their signs."""
    turned = vectors @ rotation
    sizes, rows = np.abs(turned), np.arange(len(turned))
    codes = np.zeros(len(turned), dtype=np.int64)
    for _ in range(min(symbols, turned.shape[1])):
        largest = sizes.argmax(axis=1)
        codes = codes * (2 * turned.shape[1]) + 2 * largest + (turned[rows, largest] > 0)
        sizes[rows, largest] = -1
    return codes


def search(queries: np.ndarray, vectors: np.ndarray, forest: Forest) -> Iterator[np.ndarray]:
    """Candidate rows of `vectors` for each query."""
    dimensions = vectors.shape[1]
    symbols = min(forest.symbols, dimensions)
    random = np.random.default_rng(forest.seed)
    orders = np.empty((forest.trees, len(vectors)), dtype=np.int32)
    ranges = np.empty((symbols, forest.trees, 2, len(queries)), dtype=np.int32)
    small_vectors, small_queries = vectors.astype(np.float32), queries.astype(np.float32)
    for tree in range(forest.trees):
        rotation = np.linalg.qr(random.normal(size=(dimensions, dimensions)))[0].astype(np.float32)
        codes = hash_strings(small_vectors, rotation, symbols)
        orders[tree] = np.argsort(codes, kind="stable")
        codes, wanted = codes[orders[tree]], hash_strings(small_queries, rotation, symbols)
        for up in range(symbols):
            unit = (2 * dimensions) ** up
            prefix = wanted // unit * unit
            ranges[up, tree] = np.searchsorted(codes, prefix), np.searchsorted(codes, prefix + unit)
    found = (ranges[:, :, 1] - ranges[:, :, 0]).sum(axis=1) >= forest.enough
    marked = np.zeros(len(vectors), dtype=bool)
    for query in range(len(queries)):
        levels = np.flatnonzero(found[:, query])
        if not len(levels):  # the root of every tree holds all rows
            yield np.arange(len(vectors))
            continue
        marked[:] = False
        spans = zip(orders, ranges[levels[0], :, :, query].tolist(), strict=True)
        marked[np.concatenate([order[low:high] for order, (low, high) in spans])] = True
        yield np.flatnonzero(marked)


@dataclass(frozen=True)
class Distinct:
    """A block's different vectors; those of `vectors[i]` are the rows `rows[first[i]:first[i + 1]]`, smallest id first."""

    ids: np.ndarray
    vectors: np.ndarray
    rows: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Distinct:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order] + 0.0  # makes -0.0 and 0.0 the same bytes
        _, example, group = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
        rows = np.argsort(group, kind="stable")
        return cls(ids, vectors[example], rows, np.searchsorted(group[rows], np.arange(len(example) + 1)))

    def best(self, query_id: int, query: np.ndarray, candidates: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `count` best rows among the candidate vectors, without the query's own."""
        scores = self.vectors[candidates] @ query
        own = np.searchsorted(self.ids, query_id, side="right") - np.searchsorted(self.ids, query_id)
        enough = count + own
        if len(scores) > enough:
            near = scores >= np.partition(scores, -enough)[-enough]
            candidates, scores = candidates[near], scores[near]
        sizes = np.minimum(self.first[candidates + 1] - self.first[candidates], enough)
        at = np.arange(sizes.sum()) + np.repeat(self.first[candidates] - np.cumsum(sizes) + sizes, sizes)
        ids, scores = self.ids[self.rows[at]], np.repeat(scores, sizes)
        others = ids != query_id
        ids, scores = ids[others], scores[others]
        best = np.lexsort((ids, -scores))[:count]
        return ids[best], scores[best]


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(-1, dimensions)


def usable(vector: str) -> Column:
    """Whether a vector takes part: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, count: int = NEIGHBOURS, forest: Forest = Forest()) -> DataFrame:
    """For each row of (vec_id, embedding) chosen by `queries`, the `count` rows of largest inner product.

    Returns query_id, rank (from 1), vec_id and score; equal scores are ordered
    by vec_id. Rows without an id, vectors that are null, zero or not finite,
    and vectors of another length than most take no part; a repeated id is one
    query, and never its own neighbour.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & usable("vector"))
    sizes = rows.groupBy(F.size("vector").alias("dimensions")).agg(F.count(F.lit(1)).alias("total"), F.count_if(queries).alias("asked"))
    dimensions, total, asked_rows = sizes.orderBy(F.desc("total"), "dimensions").first() or (1, 0, 0)
    rows = rows.where(F.size("vector") == dimensions)
    blocks = {"row_block": max(1, -(-total // forest.block_rows)), "query_block": max(1, -(-asked_rows // forest.block_queries))}

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks[own])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
        return frame.withColumn(own, block).withColumn(other, every).groupBy("row_block", "query_block")

    def best_of_block(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: dict[str, list[np.ndarray]] = {"query_id": [np.empty(0, np.int64)], "vec_id": [np.empty(0, np.int64)], "score": [np.empty(0)]}
        if len(asked) and len(held):
            query_ids, wanted = asked["vec_id"].to_numpy(), _matrix(asked["vector"], dimensions)
            data = Distinct.of(held["vec_id"].to_numpy(), _matrix(held["vector"], dimensions))
            for query_id, query, candidates in zip(query_ids, wanted, search(wanted, data.vectors, forest), strict=True):
                ids, scores = data.best(query_id, query, candidates, count)
                out["query_id"].append(np.full(len(ids), query_id))
                out["vec_id"].append(ids)
                out["score"].append(scores)
        return pa.table({name: np.concatenate(parts) for name, parts in out.items()})

    asked = dealt(rows.where(queries).dropDuplicates(["vec_id"]), "query_block", "row_block")
    held = dealt(rows, "row_block", "query_block")
    found = asked.cogroup(held).applyInArrow(best_of_block, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
