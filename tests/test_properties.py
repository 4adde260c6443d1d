"""Properties: idempotence, round trips, partition independence, and
generated inputs checked against plain-Python definitions."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paperlane import jobs
from paperlane.functions.text import file_kind
from paperlane.operators import registry
from tests.helpers import norm_row

T0 = datetime(2026, 4, 1)


def py_kind(name):
    if name is None or "." not in name:
        return "unknown"
    ext = name.rsplit(".", 1)[1].lower()
    return "pdf" if ext == "pdf" else ("image" if ext in ("png", "jpg", "jpeg") else "unknown")


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aB.pdfPNGjJeE _/ü", max_size=12)), min_size=1, max_size=25))
def test_file_kind_matches_definition(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert [r.k for r in df.select(file_kind("n").alias("k")).collect()] == [py_kind(n) for n in names]


def test_registry_writes_are_idempotent(spark, sf001):
    doc_types = jobs._t(spark, sf001, "doc_types")
    saves = jobs._t(spark, sf001, "type_saves")
    once = registry.register_doc_types(doc_types, saves)
    twice = registry.register_doc_types(once, saves)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    prompts = jobs._t(spark, sf001, "type_prompts")
    p1 = registry.configure_prompts(prompts, saves)
    p2 = registry.configure_prompts(p1, saves)
    assert sorted(map(tuple, p1.collect()), key=str) == sorted(map(tuple, p2.collect()), key=str)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    names = ["approval_backlog_by_type", "field_value_top_k", "review_queue", "reviewer_correction_rates",
             "review_turnaround", "edit_sessions_to_approvals", "document_changes", "process_documents",
             "approve_edited_records", "response_fields"]
    before = {n: sorted((norm_row(tuple(r)) for r in getattr(jobs, n)(spark, sf001).collect()), key=repr)
              for n in names}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        for n in names:
            df = getattr(jobs, n)(spark, sf001)
            assert sorted((norm_row(tuple(r)) for r in df.collect()), key=repr) == before[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)), min_size=1, max_size=60))
def test_nearest_rank_matches_definition(spark, rows):
    from paperlane.functions.ranking import nearest_rank_percentiles

    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "x", {"p50": 0.5, "p90": 0.9}, accuracy=50).collect()}
    for g in {k for k, _ in rows}:
        vals = sorted(x for k, x in rows if k == g)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            assert got[g][col] == vals[max(1, math.ceil(round(q * len(vals), 9))) - 1]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="ab: \t", max_size=8), st.one_of(st.none(), st.text(alphabet="q :", max_size=5)),
                          st.one_of(st.none(), st.integers(min_value=-50, max_value=50))),
                min_size=1, max_size=20))
def test_normalize_prompts_matches_definition(spark, rows):
    df = spark.createDataFrame([("T", f, p, o, T0) for f, p, o in rows],
                               "document_type string, field_name string, retrieval_prompt string, "
                               "sort_order int, created_at timestamp_ntz").withColumn(
        "sort_order", F.col("sort_order").cast("decimal(38,0)"))
    want = []
    for f, p, o in rows:
        if (p is None or p == "") and ":" in f:
            f, p = f.split(":", 1)
        f, p = re.sub(r"^\s+|\s+$", "", f), (None if p is None else re.sub(r"^\s+|\s+$", "", p))
        if f and p:
            want.append(("T", f, p, 0 if o is None else o))
    got = sorted(tuple(r) for r in registry.normalize_prompts(df).collect())
    assert got == sorted(want)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=72 * 60), st.integers(min_value=0, max_value=3)),
                min_size=1, max_size=40))
def test_queue_position_matches_definition(spark, rows):
    from paperlane.functions.ranking import descending_position

    stamped = [(T0 + timedelta(minutes=m), b) for m, b in rows]
    df = spark.createDataFrame(stamped, "created_at timestamp_ntz, batch_id bigint")
    got = sorted((r.created_at, r.batch_id, r.position)
                 for r in descending_position(df, "created_at", "batch_id").collect())
    want = sorted((t, b, 1 + sum(1 for t2, b2 in stamped if t2 > t or (t2 == t and b2 > b))) for t, b in stamped)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.integers(min_value=0, max_value=5 * 24 * 60),
                          st.sampled_from(["s", "r"])), min_size=1, max_size=40))
def test_asof_latest_matches_definition(spark, rows):
    from paperlane.operators.edits import asof_latest

    lefts = [(f, T0 + timedelta(minutes=m), i) for i, (f, m, side) in enumerate(rows) if side == "s"]
    rights = [(f, T0 + timedelta(minutes=m), i) for i, (f, m, side) in enumerate(rows) if side == "r"]
    if not lefts:
        return
    ldf = spark.createDataFrame(lefts, "k string, t timestamp_ntz, id int")
    rdf = spark.createDataFrame(rights or [("none", T0, -1)], "k string, t timestamp_ntz, id int").select(
        "k", F.col("t").alias("rt"), F.struct(F.col("t"), F.col("id")).alias("pay"))
    got = {r.id: (None if r.pay is None else r.pay.id) for r in asof_latest(ldf, rdf, "k", "t", "rt", "pay").collect()}
    for f, t, i in lefts:
        before = [(rt, rid) for rf, rt, rid in rights if rf == f and rt < t]
        assert got[i] == (max(before)[1] if before else None)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.text(alphabet="xyzXé", min_size=1, max_size=3),
                          st.integers(min_value=1, max_value=4)), min_size=1, max_size=50, unique_by=lambda r: (r[0], r[1])))
def test_top_k_matches_definition(spark, rows):
    from paperlane.functions.ranking import top_k_per_group

    df = spark.createDataFrame(rows, "g string, value string, count long")
    got = sorted((r.g, r["rank"], r.value, r["count"]) for r in top_k_per_group(
        df, ["g"], [F.col("count").desc(), F.col("value").asc()], 3, salt_buckets=4, salt_of="value").collect())
    want = []
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1].encode()))
        want += [(g, i + 1, v, c) for i, (_, v, c) in enumerate(ordered[:3])]
    assert got == sorted(want)
