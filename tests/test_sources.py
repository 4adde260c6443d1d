"""Real files on disk, listing changes, and table conformance."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F

from paperlane.operators import maintenance, registry, seed
from paperlane.plans.process import process_documents
from paperlane.sources import changes, stage
from paperlane.sources.tables import SCHEMAS
from paperlane.streaming.sinks import run_to_completion
from paperlane.streaming.stream_jobs import stream_stage_folder
from tests.test_processing import FILES, registry as small_registry

T0 = datetime(2026, 2, 1)

# Made-up files that Spark's own file sources leave out or rename.
ODD_NAMES = [("_a.pdf", b"x"), (".b.pdf", b"y"), ("_c/.d/e.PDF", b"z"), ("a%20b#1?.pdf", b"%"), ("zoë/ß.pdf", b""), ("_empty", b"")]


def write_files(folder, files):
    for name, content in files:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)


def test_stage_folder_gives_same_records_as_table(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stage docs")
    files = [(f"inbox/2026/{n}", c) for n, c in FILES]
    write_files(root, files)
    folder = stage.read_stage_folder(spark, root)
    doc_types, prompts = small_registry(spark)
    from_folder = process_documents(folder, doc_types, prompts, 1, "2026-05-01 00:00:00")
    table = spark.createDataFrame([(f"inbox/2026/{n}", "x", len(c), T0, bytearray(c)) for n, c in FILES],
                                  SCHEMAS["stage_files"])
    from_table = process_documents(table, doc_types, prompts, 1, "2026-05-01 00:00:00")
    assert sorted(from_folder.collect()) == sorted(from_table.collect())
    assert stage.fetch_documents(folder, spark.createDataFrame([("inbox/2026/memo.PDF",)], "file_name string")).count() == 1


def test_stage_folder_stream(spark, scratch_dir):
    root, out, ckpt = (os.path.join(scratch_dir, d) for d in ("stage", "out", "ckpt"))
    write_files(root, FILES[:3])
    q = lambda: run_to_completion(
        stream_stage_folder(spark, root).select("file_name", "length").writeStream.format("parquet")
        .option("path", out), ckpt)
    q()
    write_files(root, FILES[3:] + ODD_NAMES)
    q()
    q()
    write_files(root, [(FILES[0][0], b"another version")])
    q()
    got = sorted((r.file_name, r.length) for r in spark.read.parquet(out).collect())
    assert got == sorted([(n, len(c)) for n, c in FILES + ODD_NAMES] + [(FILES[0][0], len(b"another version"))])


def test_every_file_of_a_folder_is_listed(spark, scratch_dir):
    root = os.path.join(scratch_dir, "stage docs")
    many = [(f"{i % 7}/{i % 3}/{i}.pdf", b"%d" % i) for i in range(60)]
    write_files(root, ODD_NAMES + many)
    got = {r.file_name: bytes(r.content) for r in stage.read_stage_folder(spark, root).collect()}
    assert got == dict(ODD_NAMES + many)
    few = spark.read.format("folder_listing").option("tasks", 4).load(root)
    assert sorted(r.file_name for r in few.collect()) == sorted(got)
    os.makedirs(f"{root} empty")
    assert stage.read_stage_folder(spark, f"{root} empty").count() == 0


def test_folder_is_copied_to_the_stage(spark, scratch_dir):
    from paperlane import jobs

    source, target = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "stage")
    write_files(source, ODD_NAMES + FILES)
    kept = spark.createDataFrame([("kept.pdf", "x", 1, T0, b"k"), (FILES[0][0], "x", 3, T0, b"old")], SCHEMAS["stage_files"])
    stage.put_documents(spark, target, kept, buckets=4)
    want = dict(ODD_NAMES + FILES) | {"kept.pdf": b"k"}
    for _ in range(2):
        stage.load_folder(spark, source, target, buckets=4)
        got = stage.read_bucketed_stage(spark, target).collect()
        assert len(got) == len(want) and {r.file_name: bytes(r.content) for r in got} == want
    assert jobs.load_folder(spark, source).count() == len(want) - 1


def test_listing_changes(spark):
    cols = "file_name string, length bigint, modification_time timestamp_ntz"
    before = spark.createDataFrame([("a", 1, T0), ("b", 2, T0), ("c", 3, T0)], cols)
    after = spark.createDataFrame([("a", 1, T0), ("b", 5, T0), ("d", 4, T0)], cols)
    got = sorted(tuple(r) for r in changes.listing_changes(before, after).collect())
    assert got == [("b", "DELETE"), ("b", "INSERT"), ("c", "DELETE"), ("d", "INSERT")]


def test_equal_parts_of_listings_are_skipped(spark):
    names = "concat('folder ', id % 7, '/', id, '.pdf') as file_name"
    before = spark.range(20_000).selectExpr(names, "id as length", "timestamp_ntz'2026-01-01 00:00:00' as modification_time")
    after = before.where("length != 5").withColumn("length", F.expr("if(length = 77, 1, length)"))
    assert changes.changed_parts(before, after, 512).count() == 2
    assert changes.changed_parts(before, before, 512).count() == 0
    got = sorted(tuple(r) for r in changes.listing_changes(before, after, 512).collect())
    assert got == [("folder 0/77.pdf", "DELETE"), ("folder 0/77.pdf", "INSERT"), ("folder 5/5.pdf", "DELETE")]


def test_pages_come_one_by_one(spark):
    def pages(content, kind):  # a made-up format: the number of pages, and perhaps a page that is broken
        count, _, broken = content.decode().partition("!")
        for i in range(int(count)):
            if broken and i == int(broken):
                raise ValueError("broken page")
            yield f"page {i}"

    files = [("long.pdf", b"120000"), ("broken.pdf", b"9!4"), ("none.png", b"0")]
    rows = spark.createDataFrame([(n, "x", len(c), T0, bytearray(c)) for n, c in files], SCHEMAS["stage_files"])
    out = stage.document_pages_decoded(rows, pages).cache()
    assert sorted(tuple(r) for r in out.where("file_name != 'long.pdf'").collect()) == [
        ("broken.pdf", None, None, None, "unreadable"), ("none.png", None, 0, None, None)]
    assert out.where("file_name = 'long.pdf' and page_count = 120000 and text = concat('page ', page_no - 1)").count() == 120_000


def test_apply_validation_matches_file_and_batch(spark):
    recs = spark.createDataFrame(
        [("f", None, "T", "{}", None, False, None, T0, 1, None), ("f", None, "T", "{}", None, False, None, T0, 2, None)],
        SCHEMAS["raw_records"])
    verdicts = spark.createDataFrame([("f", 2, '{"valid": true, "notes": ""}')],
                                     "file_name string, batch_id bigint, validation_json string")
    got = {r.batch_id: r.validation_json for r in maintenance.apply_validation(recs, verdicts).collect()}
    assert got == {1: None, 2: '{"valid": true, "notes": ""}'}


def test_conform_table_defaults(spark):
    df = spark.createDataFrame([("T", "f", "q", None)], "document_type string, field_name string, "
                                                        "retrieval_prompt string, sort_order int")
    row = maintenance.conform_table(df.drop("sort_order"), "type_prompts", "2026-01-01 00:00:00").first()
    assert row.sort_order == 0 and row.created_at == datetime(2026, 1, 1)
    row = maintenance.conform_table(df, "type_prompts", "2026-01-01 00:00:00").first()
    assert row.sort_order is None


def test_seed_registry_and_replace(spark):
    known = spark.createDataFrame([(t, "", T0) for t in ("PERMIT", "CONTRACTOR", "MEMO")], SCHEMAS["doc_types"])
    rows = [(t, f"field_{i}", "?", None, T0) for t in ("PERMIT", "CONTRACTOR", "MEMO") for i in range(23)]
    doc_types, prompts = seed.seed_registry(known, spark.createDataFrame(rows, SCHEMAS["type_prompts"]),
                                            ["PERMIT", "CONTRACTOR"], T0)
    counts = {r.document_type: r["count"] for r in prompts.groupBy("document_type").count().collect()}
    assert counts == {"PERMIT": 23, "CONTRACTOR": 23} and doc_types.count() == 2
    empty = spark.createDataFrame([], SCHEMAS["type_prompts"])
    cleared = registry.replace_prompts(prompts, ["PERMIT"], empty)
    assert cleared.where(F.col("document_type") == "PERMIT").count() == 0
    assert cleared.where(F.col("document_type") == "CONTRACTOR").count() == 23


def test_stage_folder_processing_stream(spark, sf0001, scratch_dir):
    from paperlane.plans.process import read_records
    from paperlane.streaming.stream_jobs import process_stage_folder_run

    root, out, ckpt = (os.path.join(scratch_dir, d) for d in ("stage", "out", "ckpt"))
    # Made-up forms that land in two waves.
    write_files(root, [("a/permit_1.pdf", b"Application for Building Permit\nApplicant name: Ann Lee\n"),
                       ("memo.pdf", b"Memo\n")])
    first = process_stage_folder_run(spark, root, sf0001, out, ckpt, "2026-06-01 00:00:00")
    write_files(root, [("b/contractor_2.pdf", b"Contractor License Application\nCity: Springfield\n")])
    second = process_stage_folder_run(spark, root, sf0001, out, ckpt, "2026-06-02 00:00:00")
    third = process_stage_folder_run(spark, root, sf0001, out, ckpt, "2026-06-03 00:00:00")
    assert (first, second, third) == ("OK (processed 2 file(s))", "OK (processed 1 file(s))",
                                      "OK (processed 0 file(s))")
    got = {r.file_name: r.document_type for r in read_records(spark, os.path.join(out, "records")).collect()}
    assert got == {"a/permit_1.pdf": "PERMIT", "memo.pdf": "NO_MATCH", "b/contractor_2.pdf": "CONTRACTOR"}


def latin1_decoder(content: bytes, kind: str) -> list[str]:
    """A stand-in decoder for the tests: Latin-1 text split at form feeds;
    bytes that look like an image are refused."""
    if content.startswith(b"\xff\xd8"):
        raise ValueError("image without text")
    return content.decode("latin-1").split("\f")


def test_pages_and_processing_through_a_decoder(spark):
    from paperlane.sources.stage import document_pages_decoded

    # Made-up files: a Latin-1 permit form that is not valid UTF-8, and an image.
    files = [("latin.pdf", "Application for Building Permit\nApplicant name: Zoë Ortiz\fpage two".encode("latin-1")),
             ("photo.png", b"\xff\xd8\xff\xe0binary"), ("empty.pdf", b""), ("notes.docx", b"x")]
    stage_rows = spark.createDataFrame([(n, "x", len(c), T0, bytearray(c)) for n, c in files], SCHEMAS["stage_files"])
    native = {r.file_name: r.error for r in stage.document_pages(stage_rows).collect()}
    assert native["latin.pdf"] == "unreadable"
    pages = sorted((r.file_name, r.page_no, r.page_count, r.text, r.error)
                   for r in document_pages_decoded(stage_rows, latin1_decoder).collect())
    assert pages == [("empty.pdf", None, None, None, "empty"),
                     ("latin.pdf", 1, 2, "Application for Building Permit\nApplicant name: Zoë Ortiz", None),
                     ("latin.pdf", 2, 2, "page two", None),
                     ("notes.docx", None, None, None, "unsupported"),
                     ("photo.png", None, None, None, "unreadable")]
    doc_types, prompts = small_registry(spark)
    out = {r.file_name: r for r in process_documents(stage_rows, doc_types, prompts, 1, "2026-05-01 00:00:00",
                                                     decoder=latin1_decoder).collect()}
    assert out["latin.pdf"].document_type == "PERMIT"
    assert json.loads(out["latin.pdf"].extract_json)["response"]["applicant_name"] == "Zoë Ortiz"
    assert out["photo.png"].error and out["notes.docx"].error and out["empty.pdf"].error


def test_listings_never_read_file_bytes(spark, sf001):
    import re

    from paperlane import jobs

    for fn in (jobs.scan_stage, jobs.stage_kind_mix, jobs.unprocessed_stage_files):
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
        assert schemas and all("content" not in s for s in schemas), (fn.__name__, schemas)


def test_review_filters_reach_the_scan(spark, sf001):
    import re

    from paperlane import jobs

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = jobs.review_queue(spark, sf001, "PERMIT", "Not Approved")._jdf.queryExecution().executedPlan().toString()
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", plan))
    assert "EqualTo(document_type,PERMIT)" in pushed
    assert "EqualTo(approved,false)" in pushed or "Not(EqualTo(approved,true))" in pushed
