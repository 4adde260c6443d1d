"""Reviewers' approvals applied to the records table as their grid rows arrive.

The stream's state holds each edit session's rows, which are the cells of one
reviewer's grid. A session is rebuilt whenever rows of it arrive, and its newest
version is written to a changelog. The changelog then tells which session of a
file is the last one, so a late older session changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.operators.edits import edit_sessions_to_approvals
from paperlane.plans.intake import approve_in_table, written
from paperlane.plans.process import read_records, start_records
from paperlane.session import apply_job_conf, fresh_dir
from paperlane.sources.tables import read_table, stream_table
from paperlane.streaming.sinks import changelog_writer, latest_by_key, run_to_completion

SESSION_SCHEMA = "session_id bigint, file_name string, approved_json string, fields int, edited_at timestamp_ntz"


def last_sessions(sessions: DataFrame) -> DataFrame:
    """Each file's last session (latest edit, then larger id) and the number of its sessions."""
    last = F.max(F.struct("edited_at", "session_id", "approved_json")).alias("_last")
    return sessions.groupBy("file_name").agg(last, F.count(F.lit(1)).alias("sessions")).select(
        "file_name", "_last.session_id", F.col("_last.edited_at").alias("approved_at"), "_last.approved_json", "sessions")


def approvals_run(spark: SparkSession, source: str, records_dir: str, out_dir: str, checkpoint: str,
                  files_per_batch: int | None = None, trigger: str = "availableNow"):
    """Apply the sessions in ``source``'s new ``field_edits`` rows to the records table in ``records_dir``.

    Each micro-batch looks only at the files whose sessions it touches, and
    rewrites only the runs with a record that does not hold the file's last
    approval yet. Repeating a micro-batch therefore changes nothing, and a run
    without new edits has no micro-batch at all. ``out_dir`` keeps the sessions.
    """
    edits = stream_table(spark, source, "field_edits", files_per_batch)
    cells = F.collect_set(F.struct(*[c for c in edits.columns if c != "session_id"])).alias("cells")
    keep_sessions = changelog_writer(out_dir)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        keep_sessions(edit_sessions_to_approvals(batch.select("session_id", F.inline("cells"))), epoch_id)
        sessions = read_sessions(spark, out_dir)
        touched = spark.read.parquet(out_dir).where(F.col("epoch") == epoch_id).select("file_name").distinct()
        approvals = last_sessions(sessions.join(touched, "file_name", "left_semi"))
        approve_in_table(spark, records_dir, written(approvals, "approvals"))

    writer = edits.groupBy("session_id").agg(cells).writeStream.outputMode("update").foreachBatch(handle)
    return run_to_completion(writer, checkpoint, trigger)


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of every session seen so far."""
    return latest_by_key(spark, out_dir, ["session_id"], SESSION_SCHEMA)


def read_approvals(spark: SparkSession, records_dir: str, out_dir: str) -> DataFrame:
    """Each approved file with a record: its last session, the approved answers, and how many records hold them."""
    records = read_records(spark, records_dir).groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    return last_sessions(read_sessions(spark, out_dir)).join(records, "file_name")


def stream_approvals(spark: SparkSession, base: str, records_dir: str | None = None) -> DataFrame:
    """Approve records as reviewers' grid rows stream in, and report each file's approved answers.

    Without ``records_dir`` the job starts a new records table from the stored records.
    """
    apply_job_conf(spark)
    work = fresh_dir(spark, "stream_approvals")
    if records_dir is None:
        records_dir = f"{work}/records"
        start_records(read_table(spark, base, "raw_records"), records_dir)
    approvals_run(spark, base, records_dir, f"{work}/sessions", f"{work}/checkpoint")
    return read_approvals(spark, records_dir, f"{work}/sessions")
