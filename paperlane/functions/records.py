"""Record selection helpers shared by the review and reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEWEST_ORDER = ["created_at", "batch_id"]


def newest_per_file(records: DataFrame, key: str = "file_name") -> DataFrame:
    """Each file's newest record: latest ``created_at``, then larger ``batch_id``.

    Written as a max over a struct led by the ordering columns instead of a
    window: the aggregate is combined map-side, so a file with millions of
    reprocessing runs collapses to one row per task before the shuffle and no
    single task has to sort a hot file's history.  The remaining columns
    break full ties, which keeps the choice deterministic.
    """
    others = [c for c in records.columns if c not in (key, *NEWEST_ORDER)]
    packed = F.struct(*[F.col(c) for c in NEWEST_ORDER + others])
    return (
        records.groupBy(key)
        .agg(F.max(packed).alias("_newest"))
        .select(key, *[F.col(f"_newest.{c}").alias(c) for c in NEWEST_ORDER + others])
    )


def distinct_events(events: DataFrame, key: str) -> DataFrame:
    """One row per event id: replayed copies share the id and are equal."""
    return events.dropDuplicates([key])
