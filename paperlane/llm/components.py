"""Connected components of a graph given by its edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.llm.work import stored


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of `size` nodes the smallest node connected with it."""
    labels = np.arange(size)
    while True:
        lower = np.minimum(labels[left], labels[right])
        before = labels.copy()
        np.minimum.at(labels, labels[left], lower)
        np.minimum.at(labels, labels[right], lower)
        labels = labels[labels[labels]]
        if np.array_equal(before, labels):
            return labels


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node connected with each node: (node, root), for nodes other than roots.

    `edges` has two long columns, a and b. Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest node in sight; only the
    minimum per node is aggregated, so a node with very many neighbours costs
    no more than its edges. Ends when a round changes nothing.
    """

    def hang(pairs: DataFrame) -> DataFrame:
        """For (high, low) pairs, connect each low and its high with the smallest low."""
        lowest = pairs.groupBy("high").agg(F.min("low").alias("root"))
        moved = pairs.join(lowest, "high").where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        return lowest.select("high", F.col("root").alias("low")).union(moved)

    def spread(pairs: DataFrame) -> DataFrame:
        """Connect each node's larger neighbours with the smallest node among all its neighbours and itself."""
        both = pairs.union(pairs.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        return both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("root").alias("low"))

    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    pairs, seen = stored(pairs.distinct()), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("root"))
        seen = state
        pairs = stored(hang(spread(pairs)).distinct())
