"""Streaming jobs: restartable, replay-safe, and equal to the batch result."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from paperlane import jobs
from paperlane.operators import edits
from paperlane.plans.process import append_records, read_records
from paperlane.sources import changes
from paperlane.streaming import approvals
from paperlane.streaming import stream_jobs as S
from tests.helpers import compare, duck


def land(src_base, name, folder, parts, start, stop, replay_of=None):
    """Write slices of a table into a landing folder as new files."""
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"{name}-{i:03d}.parquet"))
    if replay_of is not None:
        lo, hi = n * replay_of // parts, n * (replay_of + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"{name}-replay{replay_of:03d}.parquet"))
    return table


def test_process_new_documents_exactly_once(spark, sf001, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ckpt"))
    events = land(sf001, "stage_events", landing, 4, 0, 2).to_pandas()
    first = S.process_new_documents_run(spark, landing, sf001, out, ckpt, "2026-12-01 00:00:00", files_per_batch=1)
    land(sf001, "stage_events", landing, 4, 2, 4, replay_of=1)  # a replayed file arrives too
    second = S.process_new_documents_run(spark, landing, sf001, out, ckpt, "2026-12-02 00:00:00", files_per_batch=1)
    third = S.process_new_documents_run(spark, landing, sf001, out, ckpt, "2026-12-03 00:00:00")
    assert third == "OK (processed 0 file(s))"

    inserts = events.assign(a=events.action.str.strip().str.upper())
    inserts = inserts[inserts.a == "INSERT"].drop_duplicates("event_id")
    n_first = int(first.split("processed ")[1].split(" ")[0])
    n_second = int(second.split("processed ")[1].split(" ")[0])
    assert n_first + n_second == len(inserts)

    results = S.read_event_results(spark, out).collect()
    assert sorted(r.event_id for r in results) == sorted(inserts.event_id)
    on_stage = set(pq.read_table(os.path.join(sf001, "stage_files.parquet"), columns=["file_name"])
                   .column("file_name").to_pylist())
    for r in results:
        assert r.found == (r.file_name in on_stage)
        assert (r.error is not None) or r.found
    records = spark.read.parquet(os.path.join(out, "records"))
    assert records.select("batch_id").distinct().count() >= 2


def test_stage_listing_stream_matches_batch(spark, sf001, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ckpt"))
    land(sf001, "stage_events", landing, 3, 0, 1)
    S.stage_listing_run(spark, landing, out, ckpt, files_per_batch=1)
    land(sf001, "stage_events", landing, 3, 1, 3, replay_of=0)
    S.stage_listing_run(spark, landing, out, ckpt, files_per_batch=1)
    compare(S.read_stage_listing(spark, out), duck(sf001), changes.STAGE_LISTING_SQL)


def test_ingest_summary_stream_matches_batch(spark, sf001, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ckpt"))
    land(sf001, "uploads", landing, 4, 0, 2)
    S.ingest_summary_run(spark, landing, out, ckpt, files_per_batch=1)
    land(sf001, "uploads", landing, 4, 2, 4)
    S.ingest_summary_run(spark, landing, out, ckpt, files_per_batch=1)
    want = jobs.upload_batch_summary(spark, sf001)
    got = S.read_ingest_summary(spark, out)
    assert sorted(got.collect()) == sorted(want.collect())


def test_volume_and_backlog_streams_match_batch(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    table = land(sf001, "raw_records", landing, 3, 0, 2)
    # Late rows: the last slice holds rows of every age.
    vol_out, vol_ckpt = os.path.join(scratch_dir, "vol"), os.path.join(scratch_dir, "vol-ckpt")
    bl_out, bl_ckpt = os.path.join(scratch_dir, "bl"), os.path.join(scratch_dir, "bl-ckpt")
    S.processing_volume_run(spark, landing, vol_out, vol_ckpt, files_per_batch=1)
    S.review_backlog_run(spark, landing, bl_out, bl_ckpt, files_per_batch=1)
    land(sf001, "raw_records", landing, 3, 2, 3)
    S.processing_volume_run(spark, landing, vol_out, vol_ckpt, files_per_batch=1)
    S.review_backlog_run(spark, landing, bl_out, bl_ckpt, files_per_batch=1)
    assert table.num_rows > 0

    records = jobs._t(spark, sf001, "raw_records")
    from pyspark.sql import functions as F

    want_vol = records.groupBy(F.date_trunc("hour", "created_at").alias("hour"), "document_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("error").isNotNull()).alias("errors"))
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(S.read_processing_volume(spark, vol_out).collect(), key=key) == sorted(want_vol.collect(), key=key)
    backlog = jobs.approval_backlog_by_type(spark, sf001).select(
        "document_type", "files", F.col("pending_files").alias("pending"))
    got = sorted(S.read_review_backlog(spark, bl_out).collect(), key=lambda r: (r.document_type or "", r.files))
    want = sorted(backlog.collect(), key=lambda r: (r.document_type or "", r.files))
    assert got == want


def test_process_new_documents_from_bucketed_stage(spark, sf001, scratch_dir):
    from paperlane.sources.stage import fetch_from_bucketed, write_bucketed_stage

    bucketed = os.path.join(scratch_dir, "stage")
    write_bucketed_stage(jobs._t(spark, sf001, "stage_files"), bucketed, buckets=32)
    names = spark.createDataFrame([("permit_b99a.pdf",), ("no such file",)], "file_name string")
    fetched = fetch_from_bucketed(spark.read.parquet(bucketed), names, 32)
    import re

    plan = fetched._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[name_bucket#\d+ IN \(\d+(,\d+)?\)\]", plan)
    assert [r.file_name for r in fetched.collect()] == ["permit_b99a.pdf"]

    results = {}
    for layout in ("table", "bucketed"):
        landing, out, ckpt = (os.path.join(scratch_dir, layout, d) for d in ("landing", "out", "ckpt"))
        land(sf001, "stage_events", landing, 2, 0, 2)
        S.process_new_documents_run(spark, landing, sf001, out, ckpt, "2026-12-01 00:00:00",
                                    bucketed_stage=bucketed if layout == "bucketed" else None, stage_buckets=32)
        results[layout] = sorted(tuple(r) for r in S.read_event_results(spark, out).select(
            "event_id", "file_name", "found", "document_type").collect())
    assert results["table"] == results["bucketed"]


def test_compacted_changelog_reads_the_same(spark, sf001, scratch_dir):
    from paperlane.streaming.sinks import compact_changelog

    landing, out, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ckpt"))
    land(sf001, "stage_events", landing, 4, 0, 2)
    S.stage_listing_run(spark, landing, out, ckpt, files_per_batch=1)
    schema = ("file_name string, last struct<seen_at:timestamp_ntz,event_id:bigint,action:string,"
              "length:bigint,modification_time:timestamp_ntz>")
    compact_changelog(spark, out, ["file_name"], schema)
    land(sf001, "stage_events", landing, 4, 2, 4)
    S.stage_listing_run(spark, landing, out, ckpt, files_per_batch=1)
    compact_changelog(spark, out, ["file_name"], schema)
    land(sf001, "stage_events", landing, 4, 0, 1, replay_of=3)
    S.stage_listing_run(spark, landing, out, ckpt, files_per_batch=1)
    compare(S.read_stage_listing(spark, out), duck(sf001), changes.STAGE_LISTING_SQL)


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch_dir):
    for name in ("stage_events", "raw_records"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(
            os.path.join(scratch_dir, f"{name}.parquet"))
    for job in (S.stream_stage_listing, S.stream_review_backlog):
        folders, files = (sorted(map(str, job(spark, base).collect())) for base in (scratch_dir, sf0001))
        assert folders == files and files


def test_process_new_documents_on_a_schedule(spark, sf001, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ckpt"))
    events = land(sf001, "stage_events", landing, 2, 0, 2).to_pandas()
    query = S.process_new_documents_run(spark, landing, sf001, out, ckpt, "2026-12-01 00:00:00", trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    inserts = events.assign(a=events.action.str.strip().str.upper())
    inserts = inserts[inserts.a == "INSERT"].drop_duplicates("event_id")
    assert sorted(r.event_id for r in S.read_event_results(spark, out).collect()) == sorted(inserts.event_id)


def test_approvals_stream_matches_batch(spark, sf0001, scratch_dir):
    landing, out, ckpt, table = (os.path.join(scratch_dir, d) for d in ("landing", "out", "ckpt", "records"))
    records = jobs._t(spark, sf0001, "raw_records")
    append_records(records, table)
    rows = pq.read_table(os.path.join(sf0001, "field_edits.parquet"))
    os.makedirs(landing)
    # Rows of one session lie in several files, the newest rows first, and one file arrives twice.
    order = rows.sort_by([("row_no", "ascending"), ("edited_at", "descending")])
    for i in range(2):
        half = order.slice(i * len(rows) // 2, (i + 1) * len(rows) // 2 - i * len(rows) // 2)
        pq.write_table(half, os.path.join(landing, f"field_edits-{i}.parquet"))
        approvals.approvals_run(spark, landing, table, out, ckpt, files_per_batch=1)
    pq.write_table(order.slice(0, len(rows) // 2), os.path.join(landing, "field_edits-again.parquet"))
    written = {path: os.stat(path).st_mtime_ns for path in files_below(table)}
    for _ in range(2):
        approvals.approvals_run(spark, landing, table, out, ckpt)
    assert written == {path: os.stat(path).st_mtime_ns for path in files_below(table)}

    want = edits.approve_edited_records(records, jobs._t(spark, sf0001, "field_edits"))
    got = read_records(spark, table)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(*got.columns).collect()))
    grids = edits.edit_sessions_to_approvals(jobs._t(spark, sf0001, "field_edits")).collect()
    stored = [r.file_name for r in records.select("file_name").collect()]
    expected = {}
    for name in {g.file_name for g in grids} & set(stored):
        own = [g for g in grids if g.file_name == name]
        last = max(own, key=lambda g: (g.edited_at, g.session_id))
        expected[name] = (last.session_id, last.edited_at, last.approved_json, len(own), stored.count(name))
    report = approvals.read_approvals(spark, table, out).collect()
    assert len(report) == len(expected)
    assert {r.file_name: (r.session_id, r.approved_at, r.approved_json, r.sessions, r.records) for r in report} == expected


def files_below(folder):
    return [os.path.join(top, name) for top, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
