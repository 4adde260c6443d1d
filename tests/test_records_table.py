"""Tables that jobs start from a long history: few folders, every record."""

from __future__ import annotations

import glob
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paperlane import jobs
from paperlane.plans import intake
from paperlane.plans.process import append_records, read_records, read_runs, start_records, write_runs
from paperlane.session import work_root
from paperlane.sources.tables import SCHEMAS
from paperlane.streaming.approvals import stream_approvals

RUNS = 150
AT = "timestamp_ntz'2026-05-01 10:00:00'"


@pytest.fixture
def history(spark, scratch_dir) -> str:
    """Made-up tables: one record for each of many runs, and one new file, upload and edit."""
    rows = {
        "raw_records": f"select concat('f', id % 40, '.pdf') file_name, '{{}}' extract_json, '{{}}' validation_json, false approved, "
                       f"{AT} created_at, id batch_id from range({RUNS})",
        "stage_files": f"select 'new.pdf' file_name, 'stage://docs/new.pdf' path, 5L length, {AT} modification_time, binary('hello') content",
        "uploads": f"select 1L upload_id, 7L batch_id, 'f1.pdf' file_name, binary('hello') content, {AT} uploaded_at, string(null) error",
        "field_edits": f"select 1L edit_id, 1L session_id, 'f1.pdf' file_name, 1 row_no, 'name' field_name, 'x' value, {AT} edited_at",
        "doc_types": f"select 'PERMIT' document_type, 'A permit' description, {AT} created_at",
        "type_prompts": f"select 'PERMIT' document_type, 'name' field_name, 'Who?' retrieval_prompt, 1 sort_order, {AT} created_at",
    }
    for name, query in rows.items():
        empty = spark.createDataFrame([], SCHEMAS[name])
        table = empty.unionByName(spark.sql(query), allowMissingColumns=True)
        table.select(*[table[f.name].cast(f.dataType) for f in empty.schema]).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def tables_below(root: str) -> set[str]:
    return set(glob.glob(f"{root}/records-*")) | set(glob.glob(f"{root}/*/records"))


@pytest.mark.parametrize(("job", "added"), [(jobs.run_intake_cycle, 1), (stream_approvals, 0), (jobs.upload_and_process, 1)])
def test_long_history_takes_few_folders(spark, history, job, added):
    before = tables_below(work_root(spark))
    job(spark, history).collect()
    table, = tables_below(work_root(spark)) - before
    assert len(glob.glob(f"{table}/run=*")) < RUNS / 3
    batches = Counter(row.batch_id for row in read_records(spark, table).collect())
    assert sum(batches.values()) == RUNS + added and set(range(RUNS)) <= set(batches)


def test_later_runs_leave_the_history_alone(spark, history, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    records = jobs._t(spark, history, "raw_records")
    for _ in range(2):  # a start that broke off can be repeated
        start_records(records, table)
    assert sorted(map(str, read_records(spark, table).collect())) == sorted(map(str, records.collect()))
    for _ in range(2):
        append_records(records.where("batch_id = 5"), table)
    assert read_records(spark, table).count() == RUNS + 1


def test_stage_buckets_are_single_files(spark, scratch_dir):
    from paperlane.sources.stage import put_documents, read_bucketed_stage

    stage = os.path.join(scratch_dir, "stage")
    files = spark.sql(f"select concat('f', id, '.pdf') file_name, 'p' path, 1L length, {AT} modification_time, binary('a') content from range(400)")
    put_documents(spark, stage, files, buckets=8)
    assert len(glob.glob(f"{stage}/*/*.parquet")) == 8
    put_documents(spark, stage, files.where("file_name < 'f2'").withColumn("path", files.path), buckets=8)
    assert read_bucketed_stage(spark, stage).count() == 400


def test_approvals_read_and_rewrite_only_their_runs(spark, history, scratch_dir, monkeypatch):
    table = os.path.join(scratch_dir, "table")
    records = jobs._t(spark, history, "raw_records")
    nameless = records.where("batch_id = 1").withColumn("batch_id", F.lit(None).cast("bigint"))
    append_records(records.unionByName(nameless), table)
    approvals = spark.sql(f"select 'f1.pdf' file_name, '{{\"a\":1}}' approved_json, {AT} approved_at union all select 'none.pdf', '{{}}', {AT}")
    plans, write_runs = [], intake.write_runs

    def watched(frame, path):
        plans.append(frame._jdf.queryExecution().optimizedPlan().toString())
        write_runs(frame, path)

    monkeypatch.setattr(intake, "write_runs", watched)
    files, copies = set(glob.glob(f"{table}/run=*/*.parquet")), set(os.listdir(work_root(spark)))
    intake.approve_in_table(spark, table, approvals)
    assert set(os.listdir(work_root(spark))) == copies  # the records go straight from the table to the table
    kept = files & set(glob.glob(f"{table}/run=*/*.parquet"))
    runs = {str(i) for i in range(RUNS) if i % 40 == 1}
    assert {f.split("run=")[1].split("/")[0] for f in files - kept} == runs
    picked = re.search(r"Filter run#\d+ IN \(([\w,]+)\)", plans[0])
    assert picked and set(picked[1].split(",")) - {"null"} == runs
    after = read_records(spark, table).collect()
    assert len(after) == RUNS + 1
    assert {str(r.batch_id) for r in after if r.approved} == runs and {r.extract_json for r in after if r.approved} == {'{"a":1}'}

    files = set(glob.glob(f"{table}/run=*/*.parquet"))
    intake.approve_in_table(spark, table, approvals)  # what is approved already is left as it is
    assert set(glob.glob(f"{table}/run=*/*.parquet")) == files


def test_failed_rewrite_leaves_the_table_alone(spark, history, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    append_records(jobs._t(spark, history, "raw_records"), table)
    before = Counter(map(str, read_records(spark, table).collect()))
    broken = F.when(F.col("batch_id") == RUNS - 1, F.raise_error(F.lit("broken"))).otherwise(F.lit("{}"))
    with pytest.raises(Exception, match="broken"):
        write_runs(read_runs(spark, table).withColumn("extract_json", broken), table)
    assert Counter(map(str, read_records(spark, table).collect())) == before


def test_only_runs_with_another_state_are_rewritten(spark, scratch_dir):
    table = os.path.join(scratch_dir, "table")
    states = [  # run, approved, answers, time of approval, whether approving changes the record
        (0, "true", "'{}'", AT, False), (1, "false", "'{}'", AT, True), (2, "null", "'{}'", AT, True), (3, "true", "null", AT, True),
        (4, "true", "'{\"a\":1}'", AT, True), (5, "true", "'{}'", "null", True), (6, "false", "null", "null", True),
    ]
    rows = " union all ".join(f"select 'f.pdf' file_name, {run}L batch_id, boolean({approved}) approved, string({answers}) extract_json, "
                              f"cast({at} as timestamp_ntz) approved_at" for run, approved, answers, at, _ in states)
    append_records(spark.createDataFrame([], SCHEMAS["raw_records"]).unionByName(spark.sql(rows), allowMissingColumns=True), table)
    files = set(glob.glob(f"{table}/run=*/*.parquet"))
    intake.approve_in_table(spark, table, spark.sql(f"select 'f.pdf' file_name, '{{}}' approved_json, {AT} approved_at"))
    rewritten = {int(f.split("run=")[1].split("/")[0]) for f in files - set(glob.glob(f"{table}/run=*/*.parquet"))}
    assert rewritten == {run for run, *_, changes in states if changes}
    assert {(r.approved, r.extract_json) for r in read_records(spark, table).collect()} == {(True, "{}")}
