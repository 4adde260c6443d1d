"""Jobs that write the next state of a table."""

from __future__ import annotations

import os

from paperlane import jobs
from paperlane.plans.process import read_records
from paperlane.sources.store import current_version, read_published


def test_publish_jobs_write_readable_versions(spark, sf0001, scratch_dir):
    for fn, cols in [
        (jobs.publish_configured_prompts, {"document_type", "field_name", "retrieval_prompt", "sort_order"}),
        (jobs.publish_registered_types, {"document_type", "description", "created_at"}),
        (jobs.publish_approved_records, {"file_name", "extract_json", "approved", "approved_at"}),
        (jobs.publish_rewritten_urls, {"file_name", "file_url"}),
        (jobs.publish_compacted_records, {"file_name", "batch_id"}),
    ]:
        table = os.path.join(scratch_dir, fn.__name__)
        first = fn(spark, sf0001, table)
        second = fn(spark, sf0001, table)
        assert first != second and current_version(spark, table) == second
        assert cols <= set(read_published(spark, table).columns)


def test_compacted_table_has_no_repeats(spark, sf0001, scratch_dir):
    table = os.path.join(scratch_dir, "records")
    jobs.publish_compacted_records(spark, sf0001, table)
    df = read_published(spark, table)
    assert df.count() == df.distinct().count() == jobs.compact_records(spark, sf0001).count()


def test_store_uploads_and_quarantine(spark, sf0001, scratch_dir):
    store, outcomes = jobs.store_uploads(spark, sf0001, os.path.join(scratch_dir, "store"),
                                         os.path.join(scratch_dir, "outcomes"))
    stored = spark.read.parquet(store)
    assert stored.count() == jobs.ingest_uploads(spark, sf0001).count()
    assert spark.read.parquet(outcomes).count() == jobs._t(spark, sf0001, "uploads").count()
    bad, good = jobs.quarantine_stage(spark, sf0001, os.path.join(scratch_dir, "q"), os.path.join(scratch_dir, "ok"))
    total = jobs._t(spark, sf0001, "stage_files").count()
    assert spark.read.parquet(bad).count() + spark.read.parquet(good).count() == total
    assert spark.read.parquet(bad).count() == jobs.document_quarantine(spark, sf0001).count()


def test_process_and_retry_append(spark, sf0001, scratch_dir):
    path = os.path.join(scratch_dir, "records")
    jobs.process_and_append(spark, sf0001, path, batch_id=5)
    jobs.process_and_append(spark, sf0001, path, batch_id=5)
    jobs.retry_and_append(spark, sf0001, path, batch_id=6)
    records = read_records(spark, path)
    n_stage = jobs._t(spark, sf0001, "stage_files").count()
    assert records.where("batch_id = 5").count() == n_stage
    assert records.where("batch_id = 6").count() == jobs.retry_failed_records(spark, sf0001).count()


def test_compact_records_table_in_place(spark, sf0001, scratch_dir):
    from paperlane.operators.maintenance import compact_records_table
    from paperlane.sources.store import publish_table
    from paperlane.sources.tables import read_table

    table = os.path.join(scratch_dir, "records")
    records = read_table(spark, sf0001, "raw_records")
    first = publish_table(records.unionByName(records), table)  # every row twice
    second = compact_records_table(spark, table)
    assert current_version(spark, table) == second != first
    assert read_published(spark, table).count() == records.distinct().count()
    assert spark.read.parquet(first).count() == 2 * records.count()  # readers of the old version keep it
