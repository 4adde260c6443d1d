"""Runnable jobs: each takes a SparkSession and the folder holding the tables
(``<name>.parquet`` for each table) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
``operators``, ``sources``, ``plans`` and ``streaming``.  Jobs that change a
table return the next state; the matching ``write_*``/``append_*`` helpers
persist it.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.operators import edits, evidence, exports, maintenance, registry, reports, review
from paperlane.plans import intake, process
from paperlane.functions.sizing import spread
from paperlane.session import apply_job_conf, fresh_dir
from paperlane.sources import changes, stage, uploads
from paperlane.sources.tables import read_table, table_path

DEFAULT_NOW = "2027-01-01 00:00:00"
DEFAULT_BATCH = 1_000_000
# Retries get their own run id by default, so appending them never replaces a
# processing run that used the default id.
DEFAULT_RETRY_BATCH = DEFAULT_BATCH + 1


# Tables whose rows carry heavy per-row work (document bytes, JSON text).
SPREAD_TABLES = ("stage_files", "raw_records", "reviewed_files", "reviewed_records")


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    apply_job_conf(spark)
    df = read_table(spark, base, name)
    return spread(df) if name in SPREAD_TABLES else df


# -- registry ---------------------------------------------------------------

def type_label_list(spark, base):
    """Every registered label, sorted by bytes and joined by ', '."""
    return registry.type_label_list(_t(spark, base, "doc_types"))


def extraction_specs(spark, base):
    """Per label, its ordered (field, question) pairs, field names and count."""
    return registry.extraction_specs(_t(spark, base, "type_prompts"))


def list_doc_types(spark, base):
    """Labels for pickers with their ascending position."""
    return registry.list_doc_types(_t(spark, base, "doc_types"))


def list_prompts(spark, base, document_type: str = "PERMIT"):
    """One type's questions in display order, with their position."""
    return registry.list_prompts(_t(spark, base, "type_prompts"), document_type)


def type_filter_options(spark, base):
    """Review-screen filter choices: All, sorted labels, then NO_MATCH."""
    return registry.type_filter_options(_t(spark, base, "doc_types"))


DESCRIBE_LABELS = ("PERMIT", "Receipt", "RECEIPT", "INVOICE", "CLAIM", "NEW_TYPE")


def describe_doc_type(spark, base, labels: tuple[str, ...] = DESCRIBE_LABELS):
    """Description of requested labels; '' when unknown."""
    requested = spark.createDataFrame([(label,) for label in labels], "label string")
    return registry.describe_doc_type(_t(spark, base, "doc_types"), requested)


def normalize_prompts(spark, base):
    """Prompt-editor grid rows cleaned before saving."""
    return registry.normalize_prompts(_t(spark, base, "type_prompts"))


def configure_prompts(spark, base):
    """The prompt registry after applying the type editor's saves."""
    return registry.configure_prompts(_t(spark, base, "type_prompts"), _t(spark, base, "type_saves")).select(
        "document_type", "field_name", "retrieval_prompt", "sort_order")


def register_doc_types(spark, base):
    """The type registry after insert-only registration of saved labels."""
    return registry.register_doc_types(_t(spark, base, "doc_types"), _t(spark, base, "type_saves"))


def registry_audit(spark, base):
    """Per label, registry problems that silently break extraction."""
    return registry.registry_audit(_t(spark, base, "doc_types"), _t(spark, base, "type_prompts"))


def label_registry_mismatch(spark, base):
    """Stored labels against the registry: exact, case or spacing slip, NO_MATCH, empty, unknown."""
    return registry.label_registry_mismatch(_t(spark, base, "raw_records"), _t(spark, base, "doc_types"))


def route_mix(spark, base):
    """How stored labels route against the current prompt registry."""
    return registry.route_mix(_t(spark, base, "raw_records"), _t(spark, base, "type_prompts"))


# -- review -------------------------------------------------------------------

def review_queue(spark, base, doc_type: str = "PERMIT", approval: str = "Not Approved"):
    """Filtered records, newest first, with their queue position."""
    return review.review_queue(_t(spark, base, "raw_records"), doc_type, approval)


def record_detail(spark, base, doc_type: str = "All", approval: str = "All"):
    """For every file of the filtered queue, its newest matching record."""
    return review.record_detail(_t(spark, base, "raw_records"), doc_type, approval)


def review_card(spark, base):
    """Each file's newest record as a card: badge, approval, minute, verdict, notes."""
    return review.review_card(_t(spark, base, "raw_records"))


def response_fields(spark, base):
    """Each file's newest answers as sorted (field, value) grid rows."""
    return review.response_fields(_t(spark, base, "raw_records"))


def validation_context(spark, base):
    """What the validator sees for each file's newest record."""
    return review.validation_context(_t(spark, base, "raw_records"), _t(spark, base, "doc_types"),
                                     _t(spark, base, "type_prompts")).drop("extract_json")


def model_requests(spark, base):
    """The validator's JSON request for each file whose newest record was extracted."""
    return review.model_requests(_t(spark, base, "raw_records"), _t(spark, base, "doc_types"),
                                 _t(spark, base, "type_prompts")).select("file_name", "request")


# -- edits and approvals ------------------------------------------------------

def edit_sessions_to_approvals(spark, base):
    """Each reviewer session's grid as one flat approved object."""
    return edits.edit_sessions_to_approvals(_t(spark, base, "field_edits"))


def approve_edited_records(spark, base):
    """The records table after applying all edit sessions."""
    out = edits.approve_edited_records(_t(spark, base, "raw_records"), _t(spark, base, "field_edits"))
    return out.select("file_name", "batch_id", "created_at", "document_type", "extract_json", "validation_json",
                      "approved", "approved_at", "error")


def reviewer_correction_rates(spark, base):
    """Per field, how often reviewers changed the extracted answer."""
    return edits.reviewer_correction_rates(_t(spark, base, "raw_records"), _t(spark, base, "field_edits"))


# -- reports ------------------------------------------------------------------

def approval_backlog_by_type(spark, base):
    """Files awaiting approval per type and the age of the oldest one."""
    return reports.approval_backlog_by_type(_t(spark, base, "raw_records"))


def validation_outcome_counts(spark, base):
    """Valid, review, skipped and missing verdicts per type and day."""
    return reports.validation_outcome_counts(_t(spark, base, "raw_records"))


def reprocessed_files(spark, base):
    """Files processed more than once and whether their label changed."""
    return reports.reprocessed_files(_t(spark, base, "raw_records"))


def unprocessed_stage_files(spark, base):
    """Stage files that no record mentions."""
    return reports.unprocessed_stage_files(_t(spark, base, "stage_files"), _t(spark, base, "raw_records"))


def orphan_records(spark, base):
    """Files with records that are no longer on the stage."""
    return reports.orphan_records(_t(spark, base, "raw_records"), _t(spark, base, "stage_files"))


def field_fill_rates(spark, base):
    """How often each requested field was filled by a file's newest extraction."""
    return reports.field_fill_rates(_t(spark, base, "raw_records"), _t(spark, base, "type_prompts"))


def field_value_top_k(spark, base, k: int = 5):
    """The five most frequent answers of each field of each type."""
    return reports.field_value_top_k(_t(spark, base, "raw_records"), k)


def review_turnaround(spark, base):
    """Hours from processing to approval per type, with exact percentiles."""
    return reports.review_turnaround(_t(spark, base, "raw_records"))


def processing_volume_daily(spark, base):
    """Records, distinct files, failures and approvals per day and type."""
    return reports.processing_volume_daily(_t(spark, base, "raw_records"))


def approval_throughput_daily(spark, base):
    """Approved records and files per day of approval and type."""
    return reports.approval_throughput_daily(_t(spark, base, "raw_records"))


def batch_run_report(spark, base):
    """Per processing run: rows, files, failures, routes, time span and approvals."""
    return reports.batch_run_report(_t(spark, base, "raw_records"))


def review_aging(spark, base, as_of: str = "2027-01-01 00:00:00"):
    """Pending files per type bucketed by how long they have waited."""
    return reports.review_aging(_t(spark, base, "raw_records"), as_of)


def permit_cost_by_month(spark, base):
    """Total and average estimated permit cost per month."""
    return reports.permit_cost_by_month(_t(spark, base, "raw_records"))


def stale_extractions(spark, base):
    """Files whose newest extraction no longer matches the type's current fields."""
    return reports.stale_extractions(_t(spark, base, "raw_records"), _t(spark, base, "type_prompts"))


def export_approved_permits(spark, base):
    """Approved building permits as a typed table."""
    return reports.export_approved_permits(_t(spark, base, "raw_records"))


def export_approved_contractors(spark, base):
    """Approved contractor licence applications as a typed table."""
    return reports.export_approved_contractors(_t(spark, base, "raw_records"))


def export_approved_types(spark, base, out_dir: str | None = None):
    """Approved answers of every type with questions; each type's table is written below ``out_dir``."""
    prompts = _t(spark, base, "type_prompts")
    answers = exports.approved_answers(_t(spark, base, "raw_records"), prompts)
    # Rows in order of their type let each type's table be written from its own row groups.
    answers = intake.written(answers.sortWithinPartitions("document_type"), "approved_answers")
    exports.write_type_tables(answers, prompts, out_dir or fresh_dir(spark, "type_tables"))
    return answers


def question_version_outcomes(spark, base):
    """Verdicts and filled answers under each saved version of a type's questions."""
    return reports.question_version_outcomes(_t(spark, base, "raw_records"), _t(spark, base, "type_saves"))


def locate_answers(spark, base):
    """The pages of the reviewed files on which each extracted answer stands."""
    return evidence.locate_answers(_t(spark, base, "reviewed_files"), _t(spark, base, "reviewed_records"))


def applicant_directory(spark, base):
    """Applicants of approved permits and applications by normalised e-mail."""
    return reports.applicant_directory(_t(spark, base, "raw_records"))


def approx_distinct_field_values(spark, base):
    """Estimated distinct answers per type and field (HyperLogLog++)."""
    return reports.approx_distinct_field_values(_t(spark, base, "raw_records"))


def approx_cost_quantiles(spark, base):
    """Monthly p50, p90 and p99 of extracted permit costs (quantile sketch)."""
    return reports.approx_cost_quantiles(_t(spark, base, "raw_records"))


def approx_daily_distinct_files(spark, base):
    """Records and estimated distinct files per day."""
    return reports.approx_daily_distinct_files(_t(spark, base, "raw_records"))


# -- maintenance --------------------------------------------------------------

def compact_records(spark, base):
    """Each distinct record once, with its number of copies."""
    return maintenance.compact_records(_t(spark, base, "raw_records"))


def rewrite_file_urls(spark, base, root: str = "stage://docs"):
    """Records with expiring signed links replaced by stable stage locators."""
    return maintenance.rewrite_file_urls(_t(spark, base, "raw_records"), root).select(
        "file_name", "batch_id", "created_at", "file_url", "old_url")


# -- stage, uploads, change feed ----------------------------------------------

def scan_stage(spark, base, root: str = "stage://docs"):
    """The stage listing: name, kind, stable locator, size and time; no bytes."""
    return stage.scan_stage(_t(spark, base, "stage_files"), root)


def stage_kind_mix(spark, base):
    """Per file kind: files, bytes, empty files and the largest size."""
    return stage.stage_kind_mix(_t(spark, base, "stage_files"))


def document_quarantine(spark, base):
    """Stage files that cannot feed extraction, with the reason."""
    return stage.document_quarantine(_t(spark, base, "stage_files"))


def document_pages(spark, base):
    """Every stage file as numbered pages of text, split at form feeds."""
    return stage.document_pages(_t(spark, base, "stage_files"))


def ingest_uploads(spark, base):
    """Per file name, the winning stored upload and how many versions arrived."""
    return uploads.ingest_uploads(_t(spark, base, "uploads"))


def upload_batch_summary(spark, base):
    """Per upload click: stored and failed counts, sorted error lines, status."""
    return uploads.upload_batch_summary(_t(spark, base, "uploads"))


def upload_error_report(spark, base):
    """Failed uploads per month and message."""
    return uploads.upload_error_report(_t(spark, base, "uploads"))


def duplicate_content_uploads(spark, base):
    """Identical contents uploaded under two or more names."""
    return uploads.duplicate_content_uploads(_t(spark, base, "uploads"))


def document_changes(spark, base):
    """Inserted files to process from the change feed, marked when a later change superseded them."""
    return changes.document_changes(_t(spark, base, "stage_events"))


def stage_churn(spark, base):
    """Per file: inserts, deletes, the last action and whether it is present now."""
    return changes.stage_churn(_t(spark, base, "stage_events"))


def refresh_stage_feed(spark, base, feed_dir: str | None = None, now: str = DEFAULT_NOW):
    """Append to the change feed the events it lacks to tell what is on the stage, and return them.

    ``feed_dir`` is the tables folder of the feed, which the stream that
    processes new documents reads, too; without it a new feed is started from
    the stored events.
    """
    if feed_dir is None:
        feed_dir = fresh_dir(spark, "feed")
        _t(spark, base, "stage_events").write.parquet(table_path(feed_dir, "stage_events"))
    missing = changes.missing_events(read_table(spark, feed_dir, "stage_events"), _t(spark, base, "stage_files"), now)
    missing = intake.written(missing, "missing_events")
    missing.write.mode("append").parquet(table_path(feed_dir, "stage_events"))
    return missing


# -- processing ---------------------------------------------------------------

def _records(spark, base, records_dir: str | None) -> DataFrame:
    return process.read_records(spark, records_dir) if records_dir else _t(spark, base, "raw_records")


def _appended(fresh: DataFrame, records_dir: str | None) -> DataFrame:
    """The new records, after adding them to a records table if one is given."""
    if records_dir:
        fresh = intake.written(fresh, "fresh")
        process.append_records(fresh, records_dir)
    return fresh


def process_documents(spark, base, batch_id: int = DEFAULT_BATCH, now: str = DEFAULT_NOW, backend=None,
                      decoder=None):
    """One record per stage file: type, answers, verdict, locator, run id, error."""
    return process.process_documents(_t(spark, base, "stage_files"), _t(spark, base, "doc_types"),
                                     _t(spark, base, "type_prompts"), batch_id, now, backend, decoder=decoder)


def retry_failed_records(spark, base, batch_id: int = DEFAULT_RETRY_BATCH, now: str = DEFAULT_NOW, backend=None):
    """Fresh records for stage files whose newest record failed or has no verdict."""
    return process.retry_failed_records(_t(spark, base, "raw_records"), _t(spark, base, "stage_files"),
                                        _t(spark, base, "doc_types"), _t(spark, base, "type_prompts"),
                                        batch_id, now, backend)


def classify_documents(spark, base, backend=None):
    """Each stage file's label (registered, upper-cased) or NO_MATCH."""
    return process.classify_documents(_t(spark, base, "stage_files"), _t(spark, base, "doc_types"), backend)


def extract_fields(spark, base, backend=None):
    """Answers for every file routed to extraction, one request per file."""
    return process.extract_fields(_t(spark, base, "stage_files"), _t(spark, base, "doc_types"),
                                  _t(spark, base, "type_prompts"), backend)


def validate_extractions(spark, base, backend=None):
    """Each file's newest extraction judged against its type and requested fields."""
    return process.validate_extractions(_t(spark, base, "raw_records"), _t(spark, base, "doc_types"),
                                        _t(spark, base, "type_prompts"), backend)


def process_unprocessed_files(spark, base, file_names: list[str] | None = None, now: str = DEFAULT_NOW,
                              batch_id: int | None = None, backend=None, records_dir: str | None = None):
    """Records for the stage files that have none yet, or for the files of the given names.

    With ``records_dir``, the records table there decides, and the new records
    are appended to it.
    """
    records, files = _records(spark, base, records_dir), _t(spark, base, "stage_files")
    batch_id = intake.next_batch_id(records) if batch_id is None else batch_id
    fresh = process.process_documents(intake.files_to_process(files, records, file_names), _t(spark, base, "doc_types"),
                                      _t(spark, base, "type_prompts"), batch_id, now, backend)
    return _appended(fresh, records_dir)


def process_uploads(spark, base, now: str = DEFAULT_NOW, backend=None):
    """Records for the files of each upload click, made from the bytes it sent."""
    return intake.process_uploads(_t(spark, base, "uploads"), _t(spark, base, "doc_types"),
                                  _t(spark, base, "type_prompts"), now, backend)


def upload_and_process(spark, base, stage_dir: str | None = None, records_dir: str | None = None, now: str = DEFAULT_NOW,
                       backend=None):
    """Store all uploads on the stage, process and append what each click sent, and report each click.

    With ``stage_dir`` and ``records_dir`` the stage and the records table there
    are carried on; without them the job starts an empty stage and a new table
    from the stored records.
    """
    if records_dir is None:
        records_dir = fresh_dir(spark, "records")
        process.start_records(_t(spark, base, "raw_records"), records_dir)
    names = ("uploads", "doc_types", "type_prompts")
    return intake.upload_and_process(spark, stage_dir or f"{fresh_dir(spark, 'stage')}/files", records_dir,
                                     *(_t(spark, base, name) for name in names), now, backend)


def load_folder(spark, folder, stage_dir: str | None = None):
    """Copy all files below a folder to the stage, and list the stage."""
    stage_dir = stage_dir or f"{fresh_dir(spark, 'stage')}/files"
    stage.load_folder(spark, folder, stage_dir)
    return stage.read_bucketed_stage(spark, stage_dir).select(
        "file_name", "length", F.sha2("content", 256).alias("content_sha256"))


def reprocess_after_type_changes(spark, base, now: str = DEFAULT_NOW, backend=None, records_dir: str | None = None):
    """Fresh records for the unapproved files that changed questions or new types affect.

    With ``records_dir``, the records table there decides, and the new records
    are appended to it.
    """
    tables = [_t(spark, base, name) for name in ("type_saves", "doc_types", "type_prompts")]
    fresh = intake.reprocess_after_type_changes(*tables, _records(spark, base, records_dir), _t(spark, base, "stage_files"), now, backend)
    return _appended(fresh, records_dir)


def record_question_versions(spark, base):
    """For every record, the saved version of its type's questions that was in force."""
    return registry.record_question_versions(_t(spark, base, "raw_records"), _t(spark, base, "type_saves"))


def run_intake_cycle(spark, base, records_dir: str | None = None, now: str = DEFAULT_NOW, backend=None):
    """Process, retry and approve on one records table, then report each file's state.

    With ``records_dir`` the cycle goes on with the records table there;
    without it, it starts a new one from the stored records.
    """
    if records_dir is None:
        records_dir = fresh_dir(spark, "records")
        process.start_records(_t(spark, base, "raw_records"), records_dir)
    names = ("stage_files", "doc_types", "type_prompts", "field_edits")
    return intake.run_intake_cycle(spark, records_dir, *(_t(spark, base, name) for name in names), now, backend)


# -- jobs that persist their result -----------------------------------------------
# Each reads the tables under ``base`` and publishes the next state of a table
# under ``table_dir`` (see ``sources.store``), so readers switch atomically.

def publish_configured_prompts(spark, base, table_dir):
    """Write the prompt table after applying the editor's saves."""
    from paperlane.sources.store import publish_table

    return publish_table(registry.configure_prompts(_t(spark, base, "type_prompts"), _t(spark, base, "type_saves")),
                         table_dir)


def publish_registered_types(spark, base, table_dir):
    """Write the type table after registering new labels; warn about labels
    the upper-casing classifier can never match."""
    import logging

    from paperlane.sources.store import publish_table

    doc_types = _t(spark, base, "doc_types")
    updated = registry.register_doc_types(doc_types, _t(spark, base, "type_saves"))
    odd = [r.document_type for r in registry.labels_not_upper(doc_types, updated).collect()]
    if odd:
        logging.getLogger("paperlane").warning(
            "new document types that are not upper case will never match a classifier answer: %s", odd)
    return publish_table(updated, table_dir)


def publish_approved_records(spark, base, table_dir):
    """Write the records table after applying all reviewer edit sessions."""
    from paperlane.sources.store import publish_table

    return publish_table(edits.approve_edited_records(_t(spark, base, "raw_records"), _t(spark, base, "field_edits")),
                         table_dir)


def publish_rewritten_urls(spark, base, table_dir, root: str = "stage://docs"):
    """Write the records table with stable stage locators."""
    from paperlane.sources.store import publish_table

    return publish_table(maintenance.rewrite_file_urls(_t(spark, base, "raw_records"), root).drop("old_url"), table_dir)


def publish_compacted_records(spark, base, table_dir):
    """Write the records table without exact repeated rows."""
    from paperlane.sources.store import publish_table

    return publish_table(maintenance.compact_records(_t(spark, base, "raw_records")).drop("copies"), table_dir)


def store_uploads(spark, base, store_dir, outcomes_dir, current_store: str | None = None):
    """Admit a batch of uploads: write the document store (winners replace
    earlier versions) and one outcome row per upload."""
    from paperlane.sources.store import publish_table, read_published
    from paperlane.sources.tables import SCHEMAS

    ups = _t(spark, base, "uploads")
    stored = (read_published(spark, current_store, SCHEMAS["stage_files"]) if current_store
              else spark.createDataFrame([], SCHEMAS["stage_files"]))
    store = publish_table(uploads.admitted_documents(stored, ups), store_dir)
    outcomes = publish_table(uploads.upload_outcomes(ups), outcomes_dir)
    return store, outcomes


def quarantine_stage(spark, base, quarantine_dir, accepted_dir):
    """Write quarantined stage files apart from the ones that can proceed."""
    from paperlane.sources.store import publish_table

    bad, good = stage.split_quarantine(_t(spark, base, "stage_files"))
    return publish_table(bad, quarantine_dir), publish_table(good, accepted_dir)


def process_and_append(spark, base, records_dir, batch_id: int = DEFAULT_BATCH, now: str = DEFAULT_NOW,
                       backend=None, decoder=None):
    """Process every stage file and add the batch to the records table in one
    write; rerunning a batch replaces it."""
    process.append_records(process_documents(spark, base, batch_id, now, backend, decoder), records_dir)


def retry_and_append(spark, base, records_dir, batch_id: int | None = None, now: str = DEFAULT_NOW,
                     backend=None):
    """Reprocess failed or unverified files and append the fresh records.

    Without a run id the call gets a new one, so that it never replaces an
    earlier run's records; repeat a call with its id to replace its records.
    """
    batch_id = time.time_ns() // 1000 if batch_id is None else batch_id
    process.append_records(retry_failed_records(spark, base, batch_id, now, backend), records_dir)


def classification_agreement(spark, base, backend=None):
    """Reviewed label against the backend's label, as confusion counts."""
    from paperlane.plans import evaluation

    return evaluation.classification_agreement(_t(spark, base, "stage_files"), _t(spark, base, "raw_records"),
                                               _t(spark, base, "doc_types"), backend)


def extraction_agreement(spark, base, backend=None):
    """Per type and field of the reviewed archive, how often the backend's answer equals the approved one."""
    from paperlane.plans import evaluation

    return evaluation.extraction_agreement(_t(spark, base, "reviewed_files"), _t(spark, base, "reviewed_records"),
                                           _t(spark, base, "doc_types"), _t(spark, base, "type_prompts"), backend)
