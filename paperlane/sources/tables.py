"""Explicit schemas of the intake tables and a reader that uses them.

Reading with a declared schema skips inference, keeps the column types
stable (timestamps stay without time zone) and lets Catalyst prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "doc_types": "document_type string, description string, created_at timestamp_ntz",
    "type_prompts": (
        "document_type string, field_name string, retrieval_prompt string, "
        "sort_order decimal(38,0), created_at timestamp_ntz"
    ),
    "type_saves": (
        "save_id bigint, document_type string, description string, payload string, saved_at timestamp_ntz"
    ),
    "stage_files": (
        "file_name string, path string, length bigint, modification_time timestamp_ntz, content binary"
    ),
    "uploads": (
        "upload_id bigint, batch_id bigint, file_name string, content binary, "
        "uploaded_at timestamp_ntz, error string"
    ),
    "stage_events": (
        "event_id bigint, file_name string, action string, length bigint, "
        "modification_time timestamp_ntz, seen_at timestamp_ntz"
    ),
    "raw_records": (
        "file_name string, file_url string, document_type string, extract_json string, "
        "validation_json string, approved boolean, approved_at timestamp_ntz, "
        "created_at timestamp_ntz, batch_id bigint, error string"
    ),
    "field_edits": (
        "edit_id bigint, session_id bigint, file_name string, row_no int, field_name string, "
        "value string, edited_at timestamp_ntz"
    ),
}
# The archive of files whose records people have checked against their text.
SCHEMAS["reviewed_files"] = SCHEMAS["stage_files"]
SCHEMAS["reviewed_records"] = "record_id bigint, " + SCHEMAS["raw_records"]

RECORD_COLUMNS = [
    "file_name", "file_url", "document_type", "extract_json", "validation_json",
    "approved", "approved_at", "created_at", "batch_id", "error",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under folder ``base``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` in ``folder`` as a stream.

    A table stored as a folder of part files is read from there. Otherwise the
    files named ``name.parquet`` or ``name-*.parquet`` landing in ``folder``
    are its parts. New files become new micro-batches; ``files_per_batch``
    bounds each micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    own = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    if own.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).isDirectory(own):
        return reader.parquet(table_path(folder, name))
    return reader.option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}").parquet(folder.rstrip("/"))
