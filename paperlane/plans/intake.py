"""Processing the part of the stage that needs it, and the whole cycle on one records table.

Which files to process is decided from names and times alone; file contents are
read only for the files picked.  Every run gets a run id that no record has yet,
so that appending never replaces an earlier run's records.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.functions.text import file_kind, stage_uri
from paperlane.operators import edits, registry
from paperlane.plans.process import (
    DEFAULT_ROOT, RUN, append_records, failed_files, pick_files, process_documents, read_records, read_runs, write_runs,
)
from paperlane.session import fresh_dir
from paperlane.sources import uploads as sent_files
from paperlane.sources.stage import put_documents
from paperlane.sources.tables import RECORD_COLUMNS


def next_batch_id(records: DataFrame) -> int:
    """A run id larger than any in the records table."""
    return (records.agg(F.max("batch_id")).first()[0] or 0) + 1


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared work folder and read back."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def files_to_process(stage: DataFrame, records: DataFrame, file_names: list[str] | None = None) -> DataFrame:
    """Stage files without any record, or those of the given names.

    Given names that are not on the stage are logged and give no row.
    """
    if file_names is None:
        return pick_files(stage, stage.select("file_name").join(records.select("file_name").distinct(), "file_name", "left_anti"))
    names = stage.sparkSession.createDataFrame([(name,) for name in set(file_names)], "file_name string")
    absent = [row.file_name for row in names.join(stage.select("file_name"), "file_name", "left_anti").collect()]
    if absent:
        logging.getLogger("paperlane").warning("not on the stage: %s", sorted(absent))
    return pick_files(stage, names)


def process_uploads(uploads: DataFrame, doc_types: DataFrame, prompts: DataFrame, now: str, backend=None,
                    root: str = DEFAULT_ROOT) -> DataFrame:
    """One record per upload click and file name, made from the bytes that click sent.

    Within a click the latest upload of a name counts, ties by larger upload id.
    """
    stored = uploads.where((file_kind("file_name") != "unknown") & F.col("error").isNull())
    winners = stored.groupBy("batch_id", "file_name").agg(F.max(F.struct("uploaded_at", "upload_id")).alias("_w"))
    # Processing tells files apart by name, so each upload gets a folder of its own for it.
    folder = F.concat_ws("/", "batch_id", "upload_id", "file_name").alias("file_name")
    names = winners.select(F.concat_ws("/", "batch_id", "_w.upload_id", "file_name").alias("file_name"))
    sent = pick_files(stored.select(folder, "content"), names)
    parts = F.split("file_name", "/", 3)
    records = process_documents(sent, doc_types, prompts, 0, now, backend, root)
    return records.withColumns({
        "batch_id": parts[0].cast("bigint"), "upload_id": parts[1].cast("bigint"), "file_name": parts[2],
        "file_url": stage_uri(root, parts[2]),
    }).select("upload_id", *RECORD_COLUMNS)


def upload_and_process(spark: SparkSession, stage_dir: str, records_dir: str, uploads: DataFrame, doc_types: DataFrame,
                       prompts: DataFrame, now: str, backend=None, run: str | None = None) -> DataFrame:
    """Store uploaded files on the stage, process what each click sent, append the records, and report each click.

    The records form a run of their own, whatever clicks they name, so earlier
    records stay; give ``run`` to repeat a call that broke off.

    Per click: files processed, those with an error, the errors of files that
    were not stored, files whose newest version the click sent, and how many
    records the table now has for the click's files.
    """
    run = run or f"uploads-{uuid.uuid4().hex}"
    put_documents(spark, stage_dir, sent_files.winning_documents(uploads))
    append_records(process_uploads(uploads, doc_types, prompts, now, backend), records_dir, run)

    records = read_runs(spark, records_dir)
    done = records.where(F.col(RUN) == run).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("processed"), F.count("error").alias("record_errors"))
    stored = sent_files.upload_outcomes(uploads).where("stored")
    winners = sent_files.ingest_uploads(uploads).select("upload_id")
    current = stored.join(winners, "upload_id", "left_semi").groupBy("batch_id").agg(F.count(F.lit(1)).alias("current_files"))
    per_file = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("file_records"))
    held = stored.select("batch_id", "file_name").distinct().join(per_file, "file_name").groupBy("batch_id").agg(
        F.sum("file_records").alias("file_records"))
    clicks = sent_files.upload_batch_summary(uploads).select("batch_id", F.col("errors").alias("upload_errors"))
    for found in (done, current, held):
        clicks = clicks.join(found, "batch_id", "left")
    counts = ["processed", "record_errors", "current_files", "file_records"]
    return clicks.fillna(0, counts).select("batch_id", "processed", "record_errors", "upload_errors", "current_files", "file_records")


def affected_files(records: DataFrame, prompts: DataFrame, new_prompts: DataFrame, types_added: bool) -> DataFrame:
    """Unapproved files that a new registry may answer differently: file_name, reason, old_document_type.

    ``questions``: those of the file's type changed.  ``new_type``: the file
    matched no type, and there are new ones.
    """
    asked = [frame.select("document_type", "field_name", "retrieval_prompt") for frame in (prompts, new_prompts)]
    changed = asked[0].subtract(asked[1]).union(asked[1].subtract(asked[0])).select(F.col("document_type").alias("changed")).distinct()
    newest = records.groupBy("file_name").agg(F.min(F.struct(
        (-F.unix_micros(F.col("created_at").cast("timestamp"))).alias("created"), (-F.col("batch_id")).alias("batch"),
        (~F.coalesce("approved", F.lit(False))).alias("open"), F.col("document_type").isNull().alias("untyped"), "document_type",
    )).alias("_r")).where("_r.open").select("file_name", F.col("_r.document_type").alias("old_document_type"))
    unmatched = (F.col("old_document_type") == registry.NO_MATCH) & F.lit(types_added)
    reason = F.when(F.col("changed").isNotNull(), "questions").when(unmatched, "new_type")
    return newest.join(changed, F.col("old_document_type") == F.col("changed"), "left").select(
        "file_name", reason.alias("reason"), "old_document_type").where(F.col("reason").isNotNull())


def reprocess_after_type_changes(saves: DataFrame, doc_types: DataFrame, prompts: DataFrame, records: DataFrame,
                                 stage: DataFrame, now: str, backend=None) -> DataFrame:
    """Fresh records for the unapproved files that the type editor's saves affect, with the reason."""
    new_types = written(registry.register_doc_types(doc_types, saves), "doc-types")
    new_prompts = written(registry.configure_prompts(prompts, saves), "type-prompts")
    added = not new_types.join(doc_types, "document_type", "left_anti").where(F.col("document_type").isNotNull()).isEmpty()
    affected = written(affected_files(records, prompts, new_prompts, added), "affected")
    fresh = process_documents(pick_files(stage, affected), new_types, new_prompts, next_batch_id(records), now, backend)
    return fresh.join(affected, "file_name").select("reason", "old_document_type", *RECORD_COLUMNS)


def approve_in_table(spark: SparkSession, records_dir: str, approvals: DataFrame) -> None:
    """Apply approvals to a records table in place, rewriting only the runs that hold a record they change.

    Spark puts the new rows into a staging folder of the table and replaces runs only
    when all are written, so they can be made from the very rows they replace.
    """
    records = read_runs(spark, records_dir)
    given = approvals.select("file_name", F.struct(F.lit(True), "approved_json", "approved_at").alias("_given"))
    # A record that is not approved yet changes whatever its answers are, so those need not be compared or shuffled.
    held = F.struct("approved", F.when(F.col("approved"), F.col("extract_json")), "approved_at").alias("_held")
    touched = records.select(RUN, "file_name", held).join(given, "file_name").where(
        ~F.col("_held").eqNullSafe(F.col("_given"))).select(RUN).distinct()
    runs = [row[RUN] for row in touched.collect()]  # names of folders, which Spark has listed for the table already
    if not runs:
        return
    # Picked by name, the other runs are not read, and no record is shuffled to find out whether its run is touched.
    write_runs(edits.approve_records(records.where(F.col(RUN).isin(runs)), approvals), records_dir)


def run_intake_cycle(spark: SparkSession, records_dir: str, stage: DataFrame, doc_types: DataFrame, prompts: DataFrame,
                     field_edits: DataFrame, now: str, backend=None) -> DataFrame:
    """Process new and failed files, apply the reviewers' approvals, and report each file's state.

    All steps read and write the one records table in ``records_dir``.
    """
    records = read_records(spark, records_dir)
    batch_id = next_batch_id(records)
    known = failed_files(records)
    todo = stage.select("file_name").join(known, "file_name", "left").where(F.coalesce("failed", F.lit(True)))
    append_records(process_documents(pick_files(stage, todo), doc_types, prompts, batch_id, now, backend), records_dir)
    approvals = written(edits.last_approvals(field_edits).withColumn("approved_at", F.lit(now).cast("timestamp_ntz")), "approvals")
    approve_in_table(spark, records_dir, approvals)
    state = read_records(spark, records_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("batch_id") == batch_id).alias("new_records"),
        F.max("created_at").alias("last_created_at"),
        F.count_if("approved").alias("approved_records"),
        F.max("approved_at").alias("last_approved_at"),
    )
    return state.join(approvals.select("file_name", "approved_json"), "file_name", "left")
