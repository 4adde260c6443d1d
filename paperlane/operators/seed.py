"""A first registry for a new installation, copied from another one's tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seed_registry(doc_types: DataFrame, prompts: DataFrame, labels: list[str] | None = None,
                  now: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """The given types (all, or those in ``labels``) and their questions, created ``now``."""
    created = F.lit(now or datetime.now()).cast("timestamp_ntz")
    chosen = [table if labels is None else table.where(F.col("document_type").isin(labels)) for table in (doc_types, prompts)]
    return tuple(table.withColumn("created_at", created) for table in chosen)
