"""Process documents into records: classify, route, extract, validate, append.

One linear plan per batch of files; each step adds columns to every row::

    stage -> failure check -> classify -> attach spec -> route
          route failed     : error kept, answers and verdict NULL
          route no_match   : {}                    , verdict skipped
          route no_prompts : {"warning": ...}      , verdict skipped
          route extract    : {"response": {...}}   , verdict from the validator
          -> records (one row per file) -> one write

The registry (labels, specs, descriptions) is small and is broadcast after a
size check, or read as scalar subqueries.  Document bytes are decoded once
and dropped after extraction, before anything is shuffled.  Each backend
step acts only on the rows routed to it: the rule backend's expressions
yield NULL elsewhere, and the model backend sends only those rows to the
model.  Model answers are checkpointed, so no call is ever repeated by a
re-evaluation of the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.backends.rules import RuleBackend
from paperlane.functions.text import document_text, file_kind, is_utf8, stage_uri
from paperlane.operators.registry import NO_MATCH, extraction_specs, resolved_descriptions
from paperlane.session import fresh_dir, work_root
from paperlane.sources.tables import RECORD_COLUMNS

SKIPPED_VERDICT = '{"status":"skipped","reason":"no document type or prompts"}'
NO_PROMPTS = '{"warning":"NO_PROMPTS_CONFIGURED"}'
DEFAULT_ROOT = "stage://docs"

ERRORS = {
    "unsupported": "unsupported file type",
    "empty": "empty file",
    "not_utf8": "content is not UTF-8 text",
}


def _failure(backend) -> F.Column:
    reason = (
        F.when(file_kind("file_name") == "unknown", ERRORS["unsupported"])
        .when(F.octet_length("content") == 0, ERRORS["empty"])
    )
    if backend.needs_text:
        reason = reason.when(~is_utf8("content"), ERRORS["not_utf8"])
    return reason


def attach_specs(classified: DataFrame, prompts: DataFrame) -> DataFrame:
    """Add each label's ``spec`` and ordered ``fields``, keeping unmatched rows.

    Labels match prompt types exactly; the registry side is one row per type
    and is broadcast after its size is checked.
    """
    specs = extraction_specs(prompts).select(
        F.col("document_type").alias("spec_type"), "spec",
        F.filter("fields", lambda f: f.isNotNull()).alias("fields"))
    return classified.join(specs, F.col("document_type") == F.col("spec_type"), "left").drop("spec_type")


def process_documents(stage: DataFrame, doc_types: DataFrame, prompts: DataFrame, batch_id: int,
                      now: str, backend=None, root: str = DEFAULT_ROOT, decoder=None) -> DataFrame:
    """One record per stage file, as the records table stores it.

    ``now`` is the processing time (``yyyy-MM-dd HH:mm:ss``); ``batch_id``
    identifies the run.  Files that cannot be read get a record with an
    ``error`` and NULL answers; the rest continue.  A text backend reads
    UTF-8 files natively; with ``decoder`` (see ``sources.stage.decoded_pages``)
    every supported file's text comes from the decoder instead.

    The plan is one linear pass over the stage: every step adds columns and
    each backend step acts only on the rows routed to it, so no branch
    re-reads the stage and no union re-runs classification.
    """
    backend = backend or RuleBackend()
    if backend.expensive:
        return conform_records(ask_once_per_content(stage, doc_types, prompts, backend), batch_id, now, root)
    if backend.needs_text and decoder is not None:
        from paperlane.sources.stage import decoded_pages

        files = decoded_pages(stage, decoder).select(
            "file_name", F.when(F.col("error") == "unsupported", ERRORS["unsupported"])
            .when(F.col("error") == "empty", ERRORS["empty"])
            .when(F.col("error").isNotNull(), "decoder could not read the file").alias("error"),
            F.array_join("pages", "\n").alias("text"))
    else:
        files = stage.select("file_name", "content").withColumn("error", _failure(backend))
        if backend.needs_text:
            files = files.select("file_name", "error",
                                 F.when(F.col("error").isNull(), document_text("content")).alias("text"))

    classified = backend.classify(files, doc_types)
    routed = route_documents(classified.withColumn(
        "document_type", F.when(F.col("error").isNull(), F.upper("answer"))).drop("answer"), prompts)
    extracted = backend.extract(routed).drop("text", "spec")
    return conform_records(judge(extracted, backend), batch_id, now, root)


def route_documents(classified: DataFrame, prompts: DataFrame) -> DataFrame:
    """Add each file's spec and ``route``: failed, no_match, no_prompts or extract."""
    with_spec = attach_specs(classified, prompts)
    is_no_match = F.coalesce(F.col("document_type") == F.lit(NO_MATCH), F.lit(False))
    no_spec = F.col("spec").isNull() | (F.size("spec") == 0)
    return with_spec.withColumn(
        "route", F.when(F.col("error").isNotNull(), "failed")
        .when(is_no_match, "no_match").when(no_spec, "no_prompts").otherwise("extract"))


def judge(extracted: DataFrame, backend) -> DataFrame:
    """The answers of routed files as JSON, with the verdict on them."""
    extracted = extracted.withColumn(
        "extract_json",
        F.when(F.col("route") == "no_match", F.lit("{}"))
        .when(F.col("route") == "no_prompts", F.lit(NO_PROMPTS))
        .when(F.col("answers").isNotNull(), F.to_json(F.struct(F.col("answers").alias("response")))),
    )
    validated = backend.validate(extracted)
    validation_json = (
        F.when(F.col("route").isin("no_match", "no_prompts"), F.lit(SKIPPED_VERDICT))
        .when(F.col("route") == "extract", F.col("verdict"))
    )
    return validated.select("file_name", "document_type", "extract_json", validation_json.alias("validation_json"), "error")


def ask_once_per_content(stage: DataFrame, doc_types: DataFrame, prompts: DataFrame, backend) -> DataFrame:
    """Results for every stage file from a model that sees each distinct content once.

    Of files with equal bytes, the first by name stands for all of them.  The
    bytes go from the scan to the model: what is shuffled, returned or written
    is names, digests and answers.  Answers are written to the shared folder
    at once, so that neither a lost executor nor a later step repeats a call.
    """
    work_root(stage.sparkSession)  # the shared checkpoint folder must be known
    digest = F.when(F.col("error").isNull(), F.sha2("content", 256)).otherwise(F.concat(F.lit("name:"), F.col("file_name")))
    files = stage.select("file_name", "content").withColumn("error", _failure(backend))
    seen = files.select("file_name", "error", digest.alias("digest")).checkpoint()
    asked = seen.groupBy("digest").agg(F.min(F.struct("file_name", "error")).alias("_f")).select("digest", "_f.*")

    readable = pick_files(files, asked.where("error is null"))
    answers = backend.classify(readable, doc_types).select("file_name", "answer", "error").checkpoint()
    labels = answers.select("file_name", "error", F.when(F.col("error").isNull(), F.upper("answer")).alias("document_type"))
    labels = labels.unionByName(asked.where("error is not null").select("file_name", "error", F.lit(None).cast("string").alias("document_type")))

    routed = route_documents(labels, prompts)
    path = fresh_dir(stage.sparkSession, "to-extract")
    routed.where("route = 'extract'").select("file_name", "document_type").write.parquet(path)
    typed = stage.sparkSession.read.schema("file_name string, document_type string").parquet(path)
    to_extract = files.drop("error").join(typed, "file_name").withColumn("error", F.lit(None).cast("string"))
    extracted = backend.extract(route_documents(to_extract, prompts)).drop("spec").checkpoint()
    extracted = extracted.unionByName(routed.where("route <> 'extract'").drop("spec"), allowMissingColumns=True)

    descriptions = resolved_descriptions(doc_types).withColumnRenamed("document_type", "desc_type")
    described = extracted.join(descriptions, F.col("document_type") == F.col("desc_type"), "left").drop("desc_type")
    results = judge(described, backend).checkpoint()
    by_digest = results.join(asked.select("file_name", "digest"), "file_name").drop("file_name")
    return seen.select("file_name", "digest").join(by_digest, "digest").drop("digest")


def conform_records(results: DataFrame, batch_id: int, now: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Shape results as records: stable locator, not approved, stamped ``now``."""
    return results.select(
        "file_name",
        stage_uri(root, "file_name").alias("file_url"),
        "document_type", "extract_json", "validation_json",
        F.lit(False).alias("approved"),
        F.lit(None).cast("timestamp_ntz").alias("approved_at"),
        F.lit(now).cast("timestamp_ntz").alias("created_at"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        "error",
    ).select(*RECORD_COLUMNS)


def failed_files(records: DataFrame) -> DataFrame:
    """Every file with a record, and whether its newest one failed or never got a verdict.

    Where several records are newest, one failure among them is enough.
    """
    failed = F.col("error").isNotNull() | F.col("validation_json").isNull()
    return records.groupBy("file_name").agg(F.max(F.struct("created_at", "batch_id", failed.alias("failed"))).alias("_newest")).select(
        "file_name", F.col("_newest.failed").alias("failed"))


def pick_files(stage: DataFrame, names: DataFrame) -> DataFrame:
    """The stage files of the given names.

    The names are written to the shared work folder first.  Spark then knows
    how many bytes they take, and can send them to the files instead of
    shuffling the files' contents.
    """
    path = fresh_dir(stage.sparkSession, "names")
    names.select("file_name").distinct().write.parquet(path)
    return stage.join(stage.sparkSession.read.schema("file_name string").parquet(path), "file_name", "left_semi")


def retry_candidates(records: DataFrame, stage: DataFrame) -> DataFrame:
    """Stage files whose newest record failed or never got a verdict."""
    return pick_files(stage, failed_files(records).where("failed"))


def retry_failed_records(records: DataFrame, stage: DataFrame, doc_types: DataFrame, prompts: DataFrame,
                         batch_id: int, now: str, backend=None, root: str = DEFAULT_ROOT) -> DataFrame:
    """Fresh records for the files whose newest record failed or has no verdict."""
    return process_documents(retry_candidates(records, stage), doc_types, prompts, batch_id, now, backend, root)


RUN = "run"
"""Partition column of the records table: the run that wrote a row."""


def append_records(records: DataFrame, path: str, run: str | None = None, files_per_run: int | None = None,
                   cluster_by_name: bool = True) -> None:
    """Add a run's records to the records table in one write.

    A run is named by ``run``, or by its rows' ``batch_id`` without one.  The
    table is partitioned by run and written with dynamic partition overwrite,
    so repeating a run replaces its records instead of adding rows, and those
    of other runs are untouched.  Give ``run`` where ``batch_id`` says something
    else, such as the upload click a file came with.
    """
    name = F.lit(run) if run else F.col("batch_id").cast("string")
    write_runs(records.select(*RECORD_COLUMNS, name.alias(RUN)), path, files_per_run, cluster_by_name)


STORED_PARTS = 32


def start_records(records: DataFrame, path: str) -> None:
    """Start a records table from earlier records, whatever runs they name.

    A long history names thousands of runs of a few rows each. Here they share
    ``STORED_PARTS`` runs, dealt by file name, so the table has few folders and
    an approval rewrites only those with its file. Later runs leave them as
    they are, also one with an earlier record's ``batch_id``.
    """
    part = F.concat(F.lit("stored-"), F.pmod(F.xxhash64("file_name"), F.lit(STORED_PARTS)))
    write_runs(records.select(*RECORD_COLUMNS, part.alias(RUN)), path)


def write_runs(records: DataFrame, path: str, files_per_run: int | None = None, cluster_by_name: bool = True) -> None:
    """Replace the runs that occur in ``records``, which have a ``run`` column.

    Each run's rows are brought together first, so a small run is one file and
    a large one a few.  ``files_per_run`` spreads a run over that many files by
    a hash of the file name instead; ``cluster_by_name`` sorts rows by file name
    inside each file so Parquet statistics let lookups by name skip row groups.
    """
    if files_per_run:
        records = records.repartition(files_per_run, RUN, F.pmod(F.xxhash64("file_name"), F.lit(files_per_run)))
    else:
        records = records.hint("rebalance", F.col(RUN))
    if cluster_by_name:
        records = records.sortWithinPartitions(RUN, "file_name")
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The records table with the run of each record."""
    from paperlane.sources.tables import SCHEMAS

    return spark.read.schema(f"{SCHEMAS['raw_records']}, {RUN} string").parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records table written by ``append_records``."""
    return read_runs(spark, path).select(*RECORD_COLUMNS)


def classify_documents(stage: DataFrame, doc_types: DataFrame, backend=None) -> DataFrame:
    """Each readable stage file's label (registered, upper-cased) or NO_MATCH.

    The classifier sees only the label list.  Files that cannot be read get
    a NULL label and the reason in ``error``.
    """
    backend = backend or RuleBackend()
    files = stage.select("file_name", "content").withColumn("error", _failure(backend))
    if backend.needs_text:
        files = files.select("file_name", "error",
                             F.when(F.col("error").isNull(), document_text("content")).alias("text"))
    classified = backend.classify(files, doc_types)
    return classified.select("file_name", F.when(F.col("error").isNull(), F.upper("answer")).alias("document_type"),
                             "error")


def extract_fields(stage: DataFrame, doc_types: DataFrame, prompts: DataFrame, backend=None) -> DataFrame:
    """Answers for every file routed to extraction, one request per file.

    Returns ``file_name, document_type, field_count, extract_json`` where the
    answers object holds exactly the spec's distinct field names.
    """
    backend = backend or RuleBackend()
    files = stage.select("file_name", "content").withColumn("error", _failure(backend))
    if backend.needs_text:
        files = files.where(F.col("error").isNull()).select(
            "file_name", "error", document_text("content").alias("text"))
    classified = backend.classify(files, doc_types).withColumn("document_type", F.upper("answer"))
    if backend.expensive:
        work_root(stage.sparkSession)
        classified = stage.select("file_name", "content").join(classified.checkpoint(), "file_name")
    specs = extraction_specs(prompts).select(F.col("document_type").alias("spec_type"), "spec")
    routed = classified.join(specs, F.col("document_type") == F.col("spec_type")).where(
        F.col("error").isNull() & (F.col("document_type") != F.lit(NO_MATCH)) & (F.size("spec") > 0)
    ).withColumn("route", F.lit("extract"))
    out = backend.extract(routed).where(F.col("error").isNull())
    return out.select(
        "file_name", "document_type", F.size("answers").cast("int").alias("field_count"),
        F.to_json(F.struct(F.col("answers").alias("response"))).alias("extract_json"),
    )


def validate_extractions(records: DataFrame, doc_types: DataFrame, prompts: DataFrame, backend=None) -> DataFrame:
    """Judge each file's newest extracted record against its type and fields.

    Files whose newest record is NO_MATCH or has no requested fields are
    skipped, as processing does.  Returns ``file_name, document_type, valid,
    notes, validation_json``.
    """
    from paperlane.functions import json as J
    from paperlane.operators.review import validation_context

    backend = backend or RuleBackend()
    ctx = validation_context(records, doc_types, prompts)
    routed = ctx.where(F.col("fields").isNotNull() & (F.size("fields") > 0)
                       & ~F.col("document_type").eqNullSafe(F.lit(NO_MATCH)))
    routed = routed.withColumn(
        "answers", F.coalesce(J.payload_object("extract_json"), F.create_map().cast(J.VMAP))
    ).withColumn("error", F.lit(None).cast("string"))
    judged = backend.validate(routed)
    verdict = J.as_object(J.parse("verdict"))
    return judged.select(
        "file_name", "document_type",
        F.try_variant_get(F.element_at(verdict, F.lit("valid")), "$", "boolean").alias("valid"),
        J.item_text(F.element_at(verdict, F.lit("notes"))).alias("notes"),
        F.col("verdict").alias("validation_json"),
    )
