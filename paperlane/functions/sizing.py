"""How many tasks share the work on an input."""

from __future__ import annotations

from pyspark.sql import DataFrame

INPUT_PARTITIONS = "paperlane.inputPartitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Give CPU-heavy work more tasks than the input has splits, where asked for.

    A table stored as a handful of large Parquet row groups scans as a handful
    of tasks, and everything fused into them (decoding, regular expressions,
    JSON parsing) runs on that many cores.  ``partitions``, or the session
    setting ``paperlane.inputPartitions``, deals the rows out to that many
    tasks; without either the table is read as it is.
    """
    target = partitions or df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(target)) if target else df
