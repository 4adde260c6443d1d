"""A filter of fixed size for 64-bit hashes, to send fewer rows into an exact join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def build(values: DataFrame, name: str) -> np.ndarray:
    """A bit for every value's leading FILTER_BITS bits: 8 MB at most, however many values there are.

    It lets through all given values, and others now and then; later joins are exact.
    """
    word = F.shiftrightunsigned(name, 64 - FILTER_BITS + 6)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({name}, {64 - FILTER_BITS}) & 63 as int))")
    words = values.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, dtype=np.int64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy()
    return out.view(np.uint64)


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the filter lets each of some unsigned 64-bit hashes through."""
    lead = values >> np.uint64(64 - FILTER_BITS)
    return (bits[(lead >> np.uint64(6)).astype(np.int64)] >> (lead & np.uint64(63)) & np.uint64(1)).astype(bool)
