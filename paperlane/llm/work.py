"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from paperlane.session import work_root


def stored(frame: DataFrame) -> DataFrame:
    """Write a table to a new folder under the session's checkpoint folder and read it back.

    This cuts the lineage, so a lost executor never makes finished steps run
    again, and later steps see the same rows however often they read them.
    """
    path = f"{work_root(frame.sparkSession)}/step-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
