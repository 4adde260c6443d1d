"""Records-table maintenance: de-duplication and locator rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.functions.text import stage_uri
from paperlane.sources.tables import RECORD_COLUMNS


def apply_validation(records: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Set ``validation_json`` on the records named by ``verdicts``
    (``file_name, batch_id, validation_json``); other rows stay as they are.

    Matching on (file_name, batch_id) keeps one run's verdict off the file's
    other runs.
    """
    v = verdicts.select(F.col("file_name").alias("_vf"), F.col("batch_id").alias("_vb"),
                        F.col("validation_json").alias("_vj"), F.lit(True).alias("_hit"))
    joined = records.join(v, (records["file_name"] == v["_vf"]) & (records["batch_id"] == v["_vb"]), "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col("_vj")).otherwise(F.col(c)).alias(c) if c == "validation_json" else F.col(c)
        for c in records.columns
    ])


def conform_table(df: DataFrame, table: str, now: str) -> DataFrame:
    """Shape ``df`` as one of the intake tables.

    Columns are cast to the table's types; omitted columns get the table's
    defaults (``approved`` false, ``sort_order`` 0, ``created_at`` now) or
    NULL.  A NULL given explicitly stays NULL.
    """
    from pyspark.sql.types import _parse_datatype_string

    from paperlane.sources.tables import SCHEMAS

    defaults = {"approved": F.lit(False), "sort_order": F.lit(0), "created_at": F.lit(now)}
    schema = _parse_datatype_string(SCHEMAS[table])
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(defaults.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def compact_records(records: DataFrame) -> DataFrame:
    """Each distinct row once with its number of copies (NULLs compare equal)."""
    return records.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def rewrite_file_urls(records: DataFrame, root: str = "stage://docs") -> DataFrame:
    """Every record with ``file_url`` replaced by the stable stage locator;
    ``old_url`` keeps the stored value."""
    return records.select(
        *[stage_uri(root, "file_name").alias(c) if c == "file_url" else F.col(c) for c in records.columns],
        F.col("file_url").alias("old_url"),
    )


# Expected results stated as DuckDB SQL (tables as views).
COMPACT_RECORDS_SQL = """
SELECT file_name, file_url, document_type, extract_json, validation_json, approved, approved_at,
       created_at, batch_id, error, count(*) AS copies
FROM raw_records GROUP BY ALL
"""

REWRITE_FILE_URLS_SQL = """
SELECT file_name, batch_id, created_at, 'stage://docs/' || file_name AS file_url, file_url AS old_url
FROM raw_records
"""


def compact_records_table(spark, table_dir: str) -> str:
    """Replace a published records table by its compacted form, atomically for
    readers; returns the new version's path.  Copies counts are dropped so
    the table keeps its schema."""
    from paperlane.sources.store import publish_table, read_published
    from paperlane.sources.tables import SCHEMAS

    records = read_published(spark, table_dir, SCHEMAS["raw_records"])
    return publish_table(compact_records(records).drop("copies"), table_dir)
