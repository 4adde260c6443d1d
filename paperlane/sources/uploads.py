"""Uploads from the upload screen: admission, outcomes and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.functions.sql_fragments import FILE_KIND
from paperlane.functions.text import file_kind, month_start, trim_ws

UNSUPPORTED = "unsupported file type"


def upload_outcomes(uploads: DataFrame) -> DataFrame:
    """One outcome per upload: whether it was stored, else the reason.

    An upload is stored when its kind is pdf or image and the transfer did
    not fail (``error`` NULL; any error text, even empty, is a failure).
    """
    kind = file_kind("file_name")
    stored = (kind != "unknown") & F.col("error").isNull()
    return uploads.select(
        "upload_id", "batch_id", "file_name", "uploaded_at",
        kind.alias("kind"),
        stored.alias("stored"),
        F.when(stored, F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("error"), F.lit(UNSUPPORTED))).alias("reason"),
    )


def ingest_uploads(uploads: DataFrame) -> DataFrame:
    """Per file name, the winning stored upload and how many versions arrived.

    The winner is the latest arrival, ties by larger upload id.  Bytes are
    measured before the shuffle; only the length travels.
    """
    kind = file_kind("file_name")
    stored = uploads.where((kind != "unknown") & F.col("error").isNull()).select(
        "file_name", "upload_id", "uploaded_at", kind.alias("kind"),
        F.octet_length("content").cast("bigint").alias("length"))
    return stored.groupBy("file_name").agg(
        F.max(F.struct("uploaded_at", "upload_id", "kind", "length")).alias("_w"),
        F.count(F.lit(1)).alias("versions"),
    ).select(
        "file_name", F.col("_w.upload_id").alias("upload_id"), F.col("_w.kind").alias("kind"),
        F.col("_w.length").alias("length"), F.col("_w.uploaded_at").alias("uploaded_at"), "versions",
    )


def winning_documents(uploads: DataFrame, root: str = "stage://docs") -> DataFrame:
    """The winning upload of each file name, as a stage file."""
    winners = ingest_uploads(uploads).select("upload_id")
    return uploads.join(winners, "upload_id", "left_semi").select(
        "file_name",
        F.concat(F.lit(root.rstrip("/") + "/"), F.col("file_name")).alias("path"),
        F.octet_length("content").cast("bigint").alias("length"),
        F.col("uploaded_at").alias("modification_time"),
        "content",
    )


def admitted_documents(stored: DataFrame, uploads: DataFrame, root: str = "stage://docs") -> DataFrame:
    """The document store after an upload round.

    ``stored`` is the current store (stage schema); each winning upload
    replaces the stored file of the same name, and other files stay.
    """
    incoming = winning_documents(uploads, root)
    kept = stored.join(incoming.select("file_name"), "file_name", "left_anti")
    return kept.select(*incoming.columns).unionByName(incoming)


def upload_batch_summary(uploads: DataFrame) -> DataFrame:
    """Per upload click: stored and failed counts, sorted error lines, status."""
    out = upload_outcomes(uploads)
    entry = F.when(~F.col("stored"), F.concat_ws(": ", F.col("file_name"), F.col("reason")))
    return summarize_batches(out.select("batch_id", "stored", entry.alias("entry")))


def summarize_batches(outcomes: DataFrame) -> DataFrame:
    """Status per batch from (batch_id, stored, entry) rows."""
    agg = outcomes.groupBy("batch_id").agg(
        F.count_if(F.col("stored")).alias("stored"),
        F.count_if(~F.col("stored")).alias("failed"),
        F.array_sort(F.collect_list("entry")).alias("_errors"),
    )
    return finish_batch_summary(agg)


def finish_batch_summary(agg: DataFrame) -> DataFrame:
    status = (
        F.when((F.col("stored") > 0) & (F.col("failed") == 0), "success")
        .when((F.col("stored") > 0) & (F.col("failed") > 0), "partial")
        .otherwise("failed")
    )
    return agg.select(
        "batch_id", F.col("stored").cast("bigint"), F.col("failed").cast("bigint"),
        F.array_join(F.array_sort("_errors"), "\n").alias("errors"), status.alias("status"),
    )


def upload_error_report(uploads: DataFrame) -> DataFrame:
    """Failed uploads per month and message."""
    msg = F.coalesce(F.nullif(trim_ws("error"), F.lit("")), F.lit("(empty)"))
    rows = uploads.where(F.col("error").isNotNull()).select(
        month_start("uploaded_at").alias("month"), msg.alias("message"),
        "file_name", "uploaded_at")
    return rows.groupBy("month", "message").agg(
        F.count(F.lit(1)).alias("failures"),
        F.count_distinct("file_name").alias("files"),
        F.min("uploaded_at").alias("first_at"),
        F.max("uploaded_at").alias("last_at"),
    )


def duplicate_content_uploads(uploads: DataFrame) -> DataFrame:
    """Identical contents uploaded under two or more names.

    Contents are hashed where they are read; only the digest and the name
    are shuffled.
    """
    rows = uploads.where(F.col("error").isNull() & (F.octet_length("content") > 0)).select(
        F.sha2(F.col("content"), 256).alias("content_sha256"), "file_name")
    agg = rows.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("uploads"), F.array_sort(F.collect_set("file_name")).alias("names"))
    return agg.where(F.size("names") >= 2)


# Expected results stated as DuckDB SQL (tables as views).
_KIND = FILE_KIND.format("file_name")

INGEST_UPLOADS_SQL = f"""
WITH s AS (SELECT *, {_KIND} AS kind FROM uploads),
ok AS (SELECT * FROM s WHERE kind <> 'unknown' AND error IS NULL)
SELECT file_name, upload_id, kind, CAST(octet_length(content) AS BIGINT) AS length, uploaded_at,
       count(*) OVER (PARTITION BY file_name) AS versions
FROM ok QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
"""

UPLOAD_BATCH_SUMMARY_SQL = f"""
WITH o AS (
  SELECT batch_id, ({_KIND}) <> 'unknown' AND error IS NULL AS stored,
         file_name || ': ' || coalesce(error, 'unsupported file type') AS entry
  FROM uploads),
a AS (
  SELECT batch_id, count(*) FILTER (WHERE stored) AS stored, count(*) FILTER (WHERE NOT stored) AS failed,
         coalesce(string_agg(entry, chr(10) ORDER BY entry) FILTER (WHERE NOT stored), '') AS errors
  FROM o GROUP BY batch_id)
SELECT batch_id, stored, failed, errors,
       CASE WHEN stored > 0 AND failed = 0 THEN 'success' WHEN stored > 0 THEN 'partial' ELSE 'failed' END AS status
FROM a
"""

UPLOAD_ERROR_REPORT_SQL = """
SELECT CAST(date_trunc('month', uploaded_at) AS DATE) AS month,
       coalesce(nullif(regexp_replace(error, '^\\s+|\\s+$', '', 'g'), ''), '(empty)') AS message,
       count(*) AS failures, count(DISTINCT file_name) AS files,
       min(uploaded_at) AS first_at, max(uploaded_at) AS last_at
FROM uploads WHERE error IS NOT NULL GROUP BY ALL
"""

DUPLICATE_CONTENT_UPLOADS_SQL = """
SELECT sha256(content) AS content_sha256, count(*) AS uploads, list_sort(list(DISTINCT file_name)) AS names
FROM uploads WHERE error IS NULL AND octet_length(content) > 0
GROUP BY 1 HAVING count(DISTINCT file_name) >= 2
"""
