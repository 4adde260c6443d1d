"""Replay-safe sinks for ``foreachBatch``.

A micro-batch may be replayed after a failure.  Every sink here writes the
batch to a folder named by its epoch with overwrite, so a replay replaces
what the first attempt wrote instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def epoch_path(out_dir: str, epoch_id: int) -> str:
    return f"{out_dir.rstrip('/')}/epoch={epoch_id}"


def changelog_writer(out_dir: str):
    """A ``foreachBatch`` function appending each epoch's updated rows."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(epoch_path(out_dir, epoch_id))
    return write


SNAPSHOT = "_snapshot"  # hidden from readers of the changelog folder


def _snapshot_dir(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/{SNAPSHOT}"


def _has_snapshot(spark: SparkSession, out_dir: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(f"{_snapshot_dir(out_dir)}/_CURRENT")
    return p.getFileSystem(conf).exists(p)


def _changelog(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Snapshot rows plus the epochs written after it."""
    log = spark.read.schema(f"{schema}, epoch bigint").parquet(out_dir)
    if not _has_snapshot(spark, out_dir):
        return log
    from paperlane.sources.store import read_published

    snap = read_published(spark, _snapshot_dir(out_dir), f"{schema}, epoch bigint")
    upto = snap.agg(F.max("epoch")).first()[0]
    newer = log if upto is None else log.where(F.col("epoch") > F.lit(upto))  # prunes epoch folders
    return snap.unionByName(newer)


def latest_by_key(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The newest version of each key across a changelog written by
    ``changelog_writer`` from an update-mode aggregation.

    Keys of an aggregation are few per epoch relative to the input, and the
    max over (epoch, row) merges map-side.  After ``compact_changelog`` only
    the snapshot and later epochs are read.
    """
    log = _changelog(spark, out_dir, schema)
    others = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("epoch", *others)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])


def compact_changelog(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> str:
    """Fold the changelog into a snapshot of the newest row per key.

    Later reads take the snapshot and only the epochs after it, so read cost
    stops growing with the stream's age; the epoch folders themselves stay
    until a retention policy removes them.
    """
    from paperlane.sources.store import publish_table

    log = _changelog(spark, out_dir, schema)
    others = [c for c in log.columns if c not in keys and c != "epoch"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("epoch", *others)).alias("_v"))
    snapshot = latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others], F.col("_v.epoch").alias("epoch"))
    return publish_table(snapshot, _snapshot_dir(out_dir))


def run_to_completion(query_builder, checkpoint: str, trigger: str = "availableNow",
                      state_partitions: int | None = None):
    """Start a stream writer with a checkpoint and wait until it drains.

    ``availableNow`` processes everything present and stops, which is how a
    scheduled run resumes from its checkpoint; ``trigger`` may also be a
    processing-time interval such as ``"5 minutes"`` for a long-running job.
    ``state_partitions`` sets how many partitions a new query's state is
    split into (fixed in the checkpoint at the first run); by default it is
    the session's shuffle partitions, at most four per core.
    """
    spark = SparkSession.getActiveSession()
    writer = query_builder.option("checkpointLocation", checkpoint)
    if trigger == "availableNow":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if state_partitions is None:
        state_partitions = min(int(before), 4 * spark.sparkContext.defaultParallelism)
    spark.conf.set(key, str(state_partitions))
    try:
        query = writer.start()
    finally:
        spark.conf.set(key, before)
    if trigger == "availableNow":
        query.awaitTermination()
    return query
