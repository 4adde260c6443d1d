"""Processing documents end to end, on small made-up stages and on the tables."""

from __future__ import annotations

import glob
import json
import os
import time
import uuid
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from paperlane import jobs
from paperlane.backends import CallableBackend
from paperlane.plans.process import append_records, process_documents, read_records
from paperlane.sources.tables import SCHEMAS

T0 = datetime(2026, 1, 1)

# Made-up forms for the test; the names and numbers are invented.
PERMIT_TEXT = (
    "Application for Building Permit\nApplicant name: Ann Lee\nEMAIL: ann@example.com\n"
    "Permit types: [x] electrical [ ] plumbing [x] roofing\nEstimated cost: 1,200.50\n"
    "Has signature: true\nHas seal: YES\nOwner name: unknown\fContractor license: C-1\n"
)
FILES = [
    ("permit_1.pdf", PERMIT_TEXT.encode()),
    ("memo.PDF", b"Memo\nNothing to see here.\n"),
    ("invoice.jpg", b"Invoice\nTotal: 12\n"),
    ("empty.pdf", b""),
    ("photo.png", b"\xff\xd8\xff\xe0binary"),
    ("notes.docx", b"Application for Building Permit\n"),
]


def stage_df(spark, files=FILES):
    rows = [(n, f"file:/stage/{n}", len(c), T0, bytearray(c)) for n, c in files]
    return spark.createDataFrame(rows, SCHEMAS["stage_files"])


def registry(spark):
    doc_types = spark.createDataFrame(
        [("PERMIT", "Building permit request", T0), ("INVOICE", "Supplier invoice", T0), ("Receipt", None, T0)],
        SCHEMAS["doc_types"])
    rows = [
        ("PERMIT", "applicant_name", "Full name", 1), ("PERMIT", "email", "E-mail", 2),
        ("PERMIT", "email", "Second e-mail", 2), ("PERMIT", "permit_types", "Kinds, as an array of strings", 3),
        ("PERMIT", "estimated_cost", "Cost as a number", 4), ("PERMIT", "has_signature", "Signed, true/false", 5),
        ("PERMIT", "has_seal", "Seal present, YES/NO", 6), ("PERMIT", "contractor_license", "Licence", 7),
        ("PERMIT", "owner_name", "Owner", 8), ("PERMIT", None, "No name", 9),
    ]
    prompts = spark.createDataFrame(
        [(t, f, p, o, T0) for t, f, p, o in rows],
        "document_type string, field_name string, retrieval_prompt string, sort_order int, created_at timestamp_ntz",
    ).withColumn("sort_order", F.col("sort_order").cast("decimal(38,0)"))
    return doc_types, prompts


def test_routes_answers_and_failures(spark):
    doc_types, prompts = registry(spark)
    out = {r.file_name: r for r in process_documents(stage_df(spark), doc_types, prompts, 7, "2026-05-01 10:00:00").collect()}
    assert set(out) == {n for n, _ in FILES}

    permit = out["permit_1.pdf"]
    assert permit.document_type == "PERMIT" and permit.error is None
    answers = json.loads(permit.extract_json)["response"]
    assert set(answers) == {"applicant_name", "email", "permit_types", "estimated_cost", "has_signature",
                            "has_seal", "contractor_license", "owner_name"}
    assert answers["applicant_name"] == "Ann Lee"
    assert answers["email"] == "ann@example.com"
    assert answers["permit_types"] == ["electrical", "roofing"]
    assert answers["estimated_cost"] == 1200.5
    assert answers["has_signature"] is True and answers["has_seal"] == "YES"
    assert answers["contractor_license"] == "C-1"  # on the second page
    assert answers["owner_name"] is None
    verdict = json.loads(permit.validation_json)
    assert verdict["valid"] is False and "owner_name" in verdict["notes"]
    assert permit.file_url == "stage://docs/permit_1.pdf"
    assert permit.batch_id == 7 and permit.created_at == datetime(2026, 5, 1, 10) and permit.approved is False

    assert out["memo.PDF"].document_type == "NO_MATCH" and json.loads(out["memo.PDF"].extract_json) == {}
    assert json.loads(out["memo.PDF"].validation_json)["status"] == "skipped"
    assert json.loads(out["invoice.jpg"].extract_json) == {"warning": "NO_PROMPTS_CONFIGURED"}
    for name in ("empty.pdf", "photo.png", "notes.docx"):
        row = out[name]
        assert row.error and row.extract_json is None and row.validation_json is None and row.document_type is None


def test_one_record_per_stage_file_on_tables(spark, sf0001):
    stage = jobs._t(spark, sf0001, "stage_files")
    out = jobs.process_documents(spark, sf0001).cache()
    assert out.count() == stage.count() == out.select("file_name").distinct().count()
    prompts = jobs._t(spark, sf0001, "type_prompts").toPandas()
    extracted = out.where(F.col("extract_json").startswith('{"response"')).collect()
    assert extracted
    for r in extracted:
        want = set(prompts[(prompts.document_type == r.document_type) & prompts.field_name.notna()].field_name)
        assert set(json.loads(r.extract_json)["response"]) == want
        assert set(json.loads(r.validation_json)) == {"valid", "notes"}


def test_rerunning_a_batch_replaces_it(spark, scratch_dir):
    doc_types, prompts = registry(spark)
    path = os.path.join(scratch_dir, "records")
    batch = process_documents(stage_df(spark), doc_types, prompts, 1, "2026-05-01 10:00:00")
    append_records(batch, path)
    append_records(process_documents(stage_df(spark), doc_types, prompts, 2, "2026-05-02 10:00:00"), path)
    append_records(batch, path)
    records = read_records(spark, path)
    assert records.count() == 2 * len(FILES)
    assert sorted(r.batch_id for r in records.select("batch_id").distinct().collect()) == [1, 2]


def _logger(folder, step):
    def log(names):
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{step}-{uuid.uuid4().hex}"), "w") as fh:
            fh.write("\n".join(names))
    return log


def _calls(folder, step):
    names = []
    for f in os.listdir(folder):
        if f.startswith(step + "-"):
            names += open(os.path.join(folder, f)).read().split("\n")
    return sorted(n for n in names if n)


def test_model_backend_sees_only_routed_rows(spark, scratch_dir):
    log_dir = os.path.join(scratch_dir, "calls")

    def classify(df: pd.DataFrame) -> pd.Series:
        _logger(log_dir, "classify")(list(df.file_name))
        text = df.content.map(lambda b: bytes(b).decode("utf-8", "replace").lower())
        return text.map(lambda t: "PERMIT" if "permit" in t else ("INVOICE" if "invoice" in t else "NO_MATCH"))

    def extract(df: pd.DataFrame) -> pd.Series:
        _logger(log_dir, "extract")(list(df.file_name))
        return df.spec_json.map(lambda s: json.dumps({e["field_name"]: "x" for e in json.loads(s)}))

    def validate(df: pd.DataFrame) -> pd.Series:
        _logger(log_dir, "validate")(list(df.file_name))
        return df.request.map(lambda r: json.dumps({"valid": True, "notes": json.loads(r)["document_type"]}))

    doc_types, prompts = registry(spark)
    backend = CallableBackend(classify, extract, validate)
    out = {r.file_name: r for r in process_documents(stage_df(spark), doc_types, prompts, 3, "2026-05-01 10:00:00",
                                                     backend).collect()}
    # The model sees image bytes too, so only empty and unsupported files are skipped.
    assert _calls(log_dir, "classify") == sorted(["permit_1.pdf", "memo.PDF", "invoice.jpg", "photo.png"])
    assert _calls(log_dir, "extract") == ["permit_1.pdf"]
    assert _calls(log_dir, "validate") == ["permit_1.pdf"]
    assert json.loads(out["permit_1.pdf"].validation_json) == {"valid": True, "notes": "PERMIT"}
    assert json.loads(out["invoice.jpg"].extract_json) == {"warning": "NO_PROMPTS_CONFIGURED"}


def test_model_failure_marks_only_its_row(spark, scratch_dir):
    def classify(df):
        if "memo.PDF" in set(df.file_name):
            if len(df) > 1:
                raise RuntimeError("batch failed")
            raise RuntimeError("cannot read memo")
        return pd.Series(["PERMIT"] * len(df))

    doc_types, prompts = registry(spark)
    backend = CallableBackend(classify, lambda df: pd.Series(["{}"] * len(df)),
                              lambda df: pd.Series(['{"valid": false, "notes": ""}'] * len(df)), retries=0)
    out = {r.file_name: r for r in process_documents(stage_df(spark), doc_types, prompts, 3, "2026-05-01 10:00:00",
                                                     backend).collect()}
    assert "cannot read memo" in out["memo.PDF"].error
    assert out["permit_1.pdf"].error is None and out["permit_1.pdf"].document_type == "PERMIT"


def test_agreement_with_reviewed_records(spark):
    from paperlane.plans.evaluation import classification_agreement, extraction_agreement

    doc_types, prompts = registry(spark)
    rows = [  # made-up reviewed records for two of the files
        ("permit_1.pdf", None, "PERMIT", '{"applicant_name": "Ann Lee", "email": "other@example.com"}', None,
         True, T0, T0, 1, None),
        ("memo.PDF", None, "PERMIT", "{}", None, True, T0, T0, 1, None),
    ]
    records = spark.createDataFrame(rows, SCHEMAS["raw_records"])
    conf = {(r.reviewed_label, r.predicted_label): r.files
            for r in classification_agreement(stage_df(spark), records, doc_types).collect()}
    assert conf == {("PERMIT", "PERMIT"): 1, ("PERMIT", "NO_MATCH"): 1}
    agree = {r.field_name: (r.compared, r.agreed) for r in extraction_agreement(
        stage_df(spark), records, doc_types, prompts).collect()}
    assert agree == {"applicant_name": (1, 1), "email": (1, 0)}


def test_rule_plan_is_native_with_broadcast_registry(spark, sf0001):
    plan = jobs.process_documents(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    for python_node in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython"):
        assert python_node not in plan
    assert "Union" not in plan  # one linear pass over the stage


def test_append_spreads_and_clusters_a_batch(spark, scratch_dir):
    doc_types, prompts = registry(spark)
    path = os.path.join(scratch_dir, "records")
    append_records(process_documents(stage_df(spark), doc_types, prompts, 9, "2026-05-01 10:00:00"), path,
                   files_per_run=3)
    files = glob.glob(os.path.join(path, "run=9", "*.parquet"))
    assert 1 <= len(files) <= 3
    assert read_records(spark, path).count() == len(FILES)


def test_model_backend_retries_a_failed_batch(spark, scratch_dir):
    log_dir = os.path.join(scratch_dir, "attempts")

    def flaky_classify(df: pd.DataFrame) -> pd.Series:
        # Made-up transient failure: the first call for a batch fails, the retry succeeds.
        _logger(log_dir, "classify")(list(df.file_name))
        marker = os.path.join(log_dir, "failed-once-" + "-".join(sorted(df.file_name)).replace("/", "_"))
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise TimeoutError("model busy")
        return pd.Series(["PERMIT"] * len(df))

    doc_types, prompts = registry(spark)
    backend = CallableBackend(flaky_classify, lambda df: pd.Series(["{}"] * len(df)),
                              lambda df: pd.Series(['{"valid": true, "notes": ""}'] * len(df)),
                              retries=1, backoff_seconds=0.01, batch_rows=2)
    try:
        out = process_documents(stage_df(spark), doc_types, prompts, 4, "2026-05-01 10:00:00", backend).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert all(r.error is None for r in out if r.file_name in ("permit_1.pdf", "memo.PDF", "invoice.jpg", "photo.png"))
    assert {r.document_type for r in out if r.error is None} == {"PERMIT"}


def test_model_is_called_once_per_distinct_content(spark, scratch_dir):
    """Ten copies of a form cause one call of each kind and ten records; bytes stay out of shuffles."""
    log_dir = os.path.join(scratch_dir, "calls")
    os.makedirs(log_dir)

    def counted(step, answer):
        def call(batch):
            with open(os.path.join(log_dir, f"{step}-{uuid.uuid4().hex}"), "w") as out:
                out.write("\n".join(batch["file_name"]))
            return [answer] * len(batch)
        return call

    doc_types, prompts = registry(spark)
    files = [(f"copy_{i}.pdf", b"made-up permit") for i in range(10)] + [("other.pdf", b"another"), ("bad.docx", b"made-up permit"), ("empty.pdf", b"")]
    stage = spark.createDataFrame([(n, "x", len(c), T0, bytearray(c)) for n, c in files], SCHEMAS["stage_files"])
    backend = CallableBackend(counted("classify", "permit"), counted("extract", '{"applicant_name": "Ann"}'),
                              counted("validate", '{"valid": true, "notes": ""}'))
    records = {r.file_name: r for r in process_documents(stage, doc_types, prompts, 1, "2026-05-01 10:00:00", backend).collect()}
    assert set(records) == {name for name, _ in files}
    for step in ("classify", "extract", "validate"):
        asked = [name for path in glob.glob(f"{log_dir}/{step}-*") for name in open(path).read().split("\n")]
        assert sorted(asked) == ["copy_0.pdf", "other.pdf"], step
    assert len({(r.document_type, r.extract_json, r.validation_json, r.error) for n, r in records.items() if n.startswith("copy_")}) == 1
    assert records["copy_7.pdf"].file_url.endswith("/copy_7.pdf") and json.loads(records["copy_7.pdf"].validation_json)["valid"]
    assert records["bad.docx"].error and records["empty.pdf"].error


def test_calls_open_at_once_are_bounded(spark, scratch_dir):
    log_dir = os.path.join(scratch_dir, "open")
    os.makedirs(log_dir)

    def slow(batch):
        mark = os.path.join(log_dir, uuid.uuid4().hex)
        open(mark, "w").close()
        at_once = len([name for name in os.listdir(log_dir) if not name.endswith(".seen")])
        open(f"{log_dir}/{uuid.uuid4().hex}-{at_once}.seen", "w").close()
        time.sleep(0.05)
        os.remove(mark)
        return ["memo"] * len(batch)

    files = [(f"{i}.pdf", "x", 1, T0, bytearray(b"%d" % i)) for i in range(24)]
    stage = spark.createDataFrame(files, SCHEMAS["stage_files"]).repartition(8)
    backend = CallableBackend(slow, None, None, batch_rows=1, max_calls=2)
    labels = backend.classify(stage.select("file_name", "content", F.lit(None).cast("string").alias("error")), registry(spark)[0])
    assert labels.count() == 24
    seen = [int(name.split("-")[1].split(".")[0]) for name in os.listdir(log_dir)]
    assert len(seen) == 24 and max(seen) <= 2
