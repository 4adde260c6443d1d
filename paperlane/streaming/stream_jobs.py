"""Streaming jobs over tables that grow by new Parquet files.

Each job reads a folder as a stream (``stream_table``), keeps its progress in
a checkpoint and writes through a replay-safe ``foreachBatch`` sink.  A
``*_run`` function drains what is available and returns; a ``read_*``
function gives the current result.  The ``(spark, tables_dir)`` functions
run one drain into a fresh work folder and return the result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.functions.text import file_kind, hour_start
from paperlane.plans.process import DEFAULT_ROOT, append_records, conform_records, process_documents
from paperlane.session import apply_job_conf, fresh_dir
from paperlane.sources.changes import normalized_action
from paperlane.sources.folder import stream_listing, with_contents
from paperlane.sources.stage import DEFAULT_NAME_BUCKETS, fetch_from_bucketed
from paperlane.sources.tables import read_table, stream_table
from paperlane.sources.uploads import UNSUPPORTED, finish_batch_summary
from paperlane.streaming.sinks import changelog_writer, epoch_path, latest_by_key, run_to_completion


# -- live summaries -------------------------------------------------------------

def stage_listing_run(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      files_per_batch: int | None = None, trigger: str = "availableNow"):
    """Maintain the current stage listing from the change feed.

    State is the last event per file; ``max`` over the event struct is
    idempotent, so replayed events change nothing.
    """
    events = stream_table(spark, source, "stage_events", files_per_batch)
    last = events.groupBy("file_name").agg(
        F.max(F.struct("seen_at", "event_id", normalized_action().alias("action"), "length",
                       "modification_time")).alias("last"))
    return run_to_completion(
        last.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir)), checkpoint, trigger)


def read_stage_listing(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("file_name string, last struct<seen_at:timestamp_ntz,event_id:bigint,action:string,"
              "length:bigint,modification_time:timestamp_ntz>")
    latest = latest_by_key(spark, out_dir, ["file_name"], schema)
    return latest.where(F.col("last.action") == "INSERT").select(
        "file_name", F.col("last.length").alias("length"), F.col("last.modification_time").alias("modification_time"))


def processing_volume_run(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, trigger: str = "availableNow"):
    """Records and failures per hour and type, late rows included."""
    records = stream_table(spark, source, "raw_records", files_per_batch)
    counts = records.groupBy(hour_start("created_at").alias("hour"), "document_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("error").isNotNull()).alias("errors"))
    return run_to_completion(
        counts.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir)), checkpoint, trigger)


def read_processing_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_by_key(spark, out_dir, ["hour", "document_type"],
                         "hour timestamp_ntz, document_type string, records bigint, errors bigint")


def review_backlog_run(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, trigger: str = "availableNow"):
    """Each file's newest record, whatever the arrival order, kept as state."""
    records = stream_table(spark, source, "raw_records", files_per_batch)
    newest = records.groupBy("file_name").agg(
        F.max(F.struct("created_at", "batch_id", "approved", "document_type")).alias("newest"))
    return run_to_completion(
        newest.writeStream.outputMode("update").foreachBatch(changelog_writer(out_dir)), checkpoint, trigger)


def read_review_backlog(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = ("file_name string, newest struct<created_at:timestamp_ntz,batch_id:bigint,approved:boolean,"
              "document_type:string>")
    latest = latest_by_key(spark, out_dir, ["file_name"], schema)
    return latest.groupBy(F.col("newest.document_type").alias("document_type")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.coalesce(F.col("newest.approved") != F.lit(True), F.lit(True))).alias("pending"),
    )


def ingest_summary_run(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, trigger: str = "availableNow"):
    """Per upload batch: stored and failed counts and error lines, kept current.

    Counts and lists of lines add up, so the stream needs no state: each
    micro-batch writes what its own rows add, and readers add it all up.
    """
    uploads = stream_table(spark, source, "uploads", files_per_batch)
    stored = (file_kind("file_name") != "unknown") & F.col("error").isNull()
    entry = F.when(~stored, F.concat_ws(": ", F.col("file_name"), F.coalesce(F.col("error"), F.lit(UNSUPPORTED))))
    write = changelog_writer(out_dir)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write(batch.groupBy("batch_id").agg(
            F.count_if(stored).alias("stored"), F.count_if(~stored).alias("failed"),
            F.collect_list(entry).alias("_errors")), epoch_id)

    return run_to_completion(uploads.writeStream.foreachBatch(handle), checkpoint, trigger)


def read_ingest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    added = spark.read.schema("batch_id bigint, stored bigint, failed bigint, _errors array<string>").parquet(out_dir)
    return finish_batch_summary(added.groupBy("batch_id").agg(
        F.sum("stored").alias("stored"), F.sum("failed").alias("failed"),
        F.flatten(F.collect_list("_errors")).alias("_errors")))


# -- incremental processing -----------------------------------------------------

def run_name(checkpoint: str, epoch_id: int) -> str:
    """Names a micro-batch in the records table, apart from those of streams with other checkpoints."""
    return f"stream-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}-{epoch_id}"


def process_new_documents_run(spark: SparkSession, source: str, tables: str, out_dir: str, checkpoint: str,
                              now: str, files_per_batch: int | None = None, batch_base: int = 0,
                              root: str = DEFAULT_ROOT, backend=None, bucketed_stage: str | None = None,
                              stage_buckets: int = DEFAULT_NAME_BUCKETS,
                              trigger: str = "availableNow"):
    """Process every INSERT event of the change feed exactly once; one drain.

    Events are de-duplicated by id in streaming state, so a replayed event
    is dropped.  Each micro-batch reloads the registry, processes its files
    with the batch plan, and writes records and per-event results as a run of
    its own with overwrite, so a replayed micro-batch replaces its output.
    Records carry ``batch_base`` + epoch as their ``batch_id``.  Returns the run's summary text.

    The files' bytes come from ``stage_files`` under ``tables``, or, when
    ``bucketed_stage`` names a stage written by ``write_bucketed_stage``,
    from only the name buckets the micro-batch touches.

    Every event id ever seen is kept in state, so a replay is dropped however
    late it comes, and a first event is processed however late it comes.

    With ``trigger="availableNow"`` (a scheduled run) the call drains what is
    there and returns the summary; with an interval such as ``"5 minutes"``
    it returns the running query.
    """
    events = stream_table(spark, source, "stage_events", files_per_batch)
    inserts = events.where(normalized_action() == "INSERT").select("event_id", "file_name", "seen_at")
    inserts = inserts.dropDuplicates(["event_id"])
    inserts = inserts.select("event_id", "file_name")
    counts: list[int] = []

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch_id = batch_base + epoch_id
        batch = batch.persist()
        n = batch.count()
        if n:
            doc_types = read_table(spark, tables, "doc_types")
            prompts = read_table(spark, tables, "type_prompts")
            names = batch.select("file_name").distinct()
            if bucketed_stage:
                stage = fetch_from_bucketed(spark.read.parquet(bucketed_stage), names, stage_buckets)
            else:
                stage = read_table(spark, tables, "stage_files")
            found = stage.join(names, "file_name", "left_semi")
            records = process_documents(found, doc_types, prompts, batch_id, now, backend, root)
            missing = names.join(stage.select("file_name"), "file_name", "left_anti").select(
                "file_name",
                F.lit(None).cast("string").alias("document_type"),
                F.lit(None).cast("string").alias("extract_json"),
                F.lit(None).cast("string").alias("validation_json"),
                F.lit("file not found on stage").alias("error"),
            )
            records = records.unionByName(conform_records(missing, batch_id, now, root)).persist()
            append_records(records, f"{out_dir}/records", run_name(checkpoint, epoch_id))
            on_stage = stage.select("file_name").join(names, "file_name", "left_semi").withColumn("found", F.lit(True))
            results = (
                batch.join(on_stage, "file_name", "left")
                .join(records.select("file_name", "document_type", "error"), "file_name", "left")
                .select("event_id", "file_name", F.coalesce("found", F.lit(False)).alias("found"),
                        "document_type", "error")
            )
            results.write.mode("overwrite").parquet(epoch_path(f"{out_dir}/events", epoch_id))
            records.unpersist()
        batch.unpersist()
        counts.append(n)

    query = run_to_completion(inserts.writeStream.foreachBatch(handle), checkpoint, trigger)
    if trigger != "availableNow":
        return query
    return f"OK (processed {sum(counts)} file(s))"


def read_event_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(
        "event_id bigint, file_name string, found boolean, document_type string, error string, epoch bigint"
    ).parquet(f"{out_dir}/events").drop("epoch")


# -- runnable jobs over a tables folder -----------------------------------------

def _prepare(spark: SparkSession, name: str) -> tuple[str, str]:
    apply_job_conf(spark)
    work = fresh_dir(spark, name)
    return f"{work}/out", f"{work}/checkpoint"


def stream_stage_listing(spark, base):
    """The current stage listing, maintained from the change feed as a stream."""
    out, ckpt = _prepare(spark, "stream_stage_listing")
    stage_listing_run(spark, base, out, ckpt)
    return read_stage_listing(spark, out)


def stream_processing_volume(spark, base):
    """Records and failures per hour and type, kept current."""
    out, ckpt = _prepare(spark, "stream_processing_volume")
    processing_volume_run(spark, base, out, ckpt)
    return read_processing_volume(spark, out)


def stream_review_backlog(spark, base):
    """Files and pending files per type by newest record, kept current."""
    out, ckpt = _prepare(spark, "stream_review_backlog")
    review_backlog_run(spark, base, out, ckpt)
    return read_review_backlog(spark, out)


def stream_ingest_summary(spark, base):
    """The per-click upload summary, kept current as uploads stream in."""
    out, ckpt = _prepare(spark, "stream_ingest_summary")
    ingest_summary_run(spark, base, out, ckpt)
    return read_ingest_summary(spark, out)


def process_new_documents(spark, base, now: str = "2027-01-01 00:00:00"):
    """Each INSERT event of the change feed processed exactly once, as a restartable stream."""
    out, ckpt = _prepare(spark, "process_new_documents")
    process_new_documents_run(spark, base, base, out, ckpt, now)
    return read_event_results(spark, out)


def stream_stage_folder(spark: SparkSession, root: str) -> DataFrame:
    """Files added to a stage folder or overwritten there, as a stream of stage rows.

    Every trigger lists the folder and passes on the versions of files that the
    query's state has not seen, with their bytes.
    """
    return with_contents(stream_listing(spark, root), root)


def process_stage_folder_run(spark: SparkSession, root: str, tables: str, out_dir: str, checkpoint: str,
                             now: str, batch_base: int = 0, backend=None, uri_root: str = DEFAULT_ROOT,
                             trigger: str = "availableNow"):
    """Process files as they land in a stage folder; one drain.

    Each micro-batch reads the bytes of its new and overwritten files only.
    Records are written as a run per micro-batch with overwrite, so a replay
    replaces its batch.  Returns the run's summary.
    """
    files = stream_stage_folder(spark, root)
    counts: list[int] = []

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        n = batch.count()
        if n:
            doc_types = read_table(spark, tables, "doc_types")
            prompts = read_table(spark, tables, "type_prompts")
            records = process_documents(batch, doc_types, prompts, batch_base + epoch_id, now, backend, uri_root)
            append_records(records, f"{out_dir}/records", run_name(checkpoint, epoch_id))
        batch.unpersist()
        counts.append(n)

    query = run_to_completion(files.writeStream.foreachBatch(handle), checkpoint, trigger)
    if trigger != "availableNow":
        return query
    return f"OK (processed {sum(counts)} file(s))"


# Expected final results stated as DuckDB SQL (tables as views): a stream
# drained over the whole table equals these batch statements.
STREAM_PROCESSING_VOLUME_SQL = """
SELECT date_trunc('hour', created_at) AS hour, document_type, count(*) AS records, count(error) AS errors
FROM raw_records GROUP BY ALL
"""

STREAM_REVIEW_BACKLOG_SQL = """
WITH newest AS (
  SELECT * FROM raw_records
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY created_at DESC, batch_id DESC) = 1)
SELECT document_type, count(*) AS files, count(*) FILTER (WHERE approved IS NOT TRUE) AS pending
FROM newest GROUP BY document_type
"""
