"""Edge cases of the operators on small rows built here (odd values included)."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from paperlane.functions import json as J
from paperlane.functions.text import file_kind, trim_ws
from paperlane.operators import edits, registry
from paperlane.sources.tables import SCHEMAS

T0 = datetime(2026, 3, 1)


def test_file_kind(spark):
    names = ["a.PDF", "a.b.jpeg", "x.Png", "pdf", "a.", "a.txt", "", None, "dir.pdf/file", "tar.gz", "b.pdf.bak"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.k for r in df.select(file_kind("n").alias("k")).collect()]
    assert got == ["pdf", "image", "image", "unknown", "unknown", "unknown", "unknown", "unknown", "unknown",
                   "unknown", "unknown"]


def test_trim_ws_strips_tabs_and_breaks(spark):
    df = spark.createDataFrame([("\t a \n",), (" ",), (None,)], "s string")
    assert [r.t for r in df.select(trim_ws("s").alias("t")).collect()] == ["a", "", None]


def _prompts(spark, rows):
    return spark.createDataFrame(
        [(t, f, p, o, T0) for t, f, p, o in rows],
        "document_type string, field_name string, retrieval_prompt string, sort_order double, created_at timestamp_ntz",
    ).withColumn("sort_order", F.col("sort_order").cast("decimal(38,0)"))


def test_normalize_prompts(spark):
    rows = [("T", "total: Sum: net", "", 2.0), ("T", "a:b", "keep", 1.0), ("T", "  ", "blank", 1.0),
            ("T", " n ", None, None), ("T", "x", " q ", None), (None, "f", "p", 1.0)]
    got = sorted(tuple(r) for r in registry.normalize_prompts(_prompts(spark, rows)).collect())
    assert got == [("T", "a:b", "keep", 1), ("T", "total", "Sum: net", 2), ("T", "x", "q", 0)]


def test_type_label_list_of_empty_registry(spark):
    empty = spark.createDataFrame([], SCHEMAS["doc_types"])
    assert registry.type_label_list(empty).collect()[0].labels == ""


def test_register_is_insert_only(spark):
    doc_types = spark.createDataFrame([("PERMIT", "old", T0)], SCHEMAS["doc_types"])
    saves = spark.createDataFrame(
        [(1, "PERMIT", "new text", "[]", T0), (2, "permit", "lower", "[]", T0), (3, "permit", "later", "[]", T0)],
        SCHEMAS["type_saves"])
    got = sorted(tuple(r)[:2] for r in registry.register_doc_types(doc_types, saves).collect())
    assert got == [("PERMIT", "old"), ("permit", "lower")]
    warned = [r.document_type for r in registry.labels_not_upper(doc_types, registry.register_doc_types(doc_types, saves)).collect()]
    assert warned == ["permit"]


def test_configure_prompts_replaces_and_clears(spark):
    prompts = _prompts(spark, [("A", "a1", "q", 1.0), ("A", "a2", "q", 2.0), ("B", "b1", "q", 1.0), ("C", "c", "q", 1.0)])
    saves = spark.createDataFrame([
        (1, "A", None, json.dumps([{"field_name": " x ", "retrieval_prompt": " Q ", "sort_order": "2.5"},
                                   {"field_name": "", "retrieval_prompt": "dropped"},
                                   {"field_name": "y", "sort_order": 1},
                                   {"field_name": "z", "retrieval_prompt": "", "sort_order": "x"},
                                   {"field_name": "z", "retrieval_prompt": "", "sort_order": -1.5}]), T0),
        (2, "B", None, "[]", T0),
        (3, "C", None, '{"field_name": "obj"}', T0),
        (4, "C", None, '[{"field_name": "trunc"', T0),
        (5, "C", None, None, T0),
    ], SCHEMAS["type_saves"])
    got = sorted(((r.document_type, r.field_name, r.retrieval_prompt, None if r.sort_order is None else int(r.sort_order))
                  for r in registry.configure_prompts(prompts, saves).collect()), key=str)
    assert got == sorted([("A", "x", " Q ", 3), ("A", "z", "", -2), ("A", "z", "", None), ("C", "c", "q", 1)], key=str)


def _coerce(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [json.loads(r.j) for r in df.select(F.to_json(J.coerce_object("t")).alias("j")).collect()]


def test_coerce_object(spark):
    assert _coerce(spark, [None, "oops", "3", "[1]", '{"a": 1}', "303 Main St"]) == [
        {}, {"raw": "oops"}, {"value": 3}, {"value": [1]}, {"a": 1}, {"raw": "303 Main St"}]


def _records(spark, rows):
    full = []
    for r in rows:
        d = dict(file_name=None, file_url=None, document_type=None, extract_json=None, validation_json=None,
                 approved=False, approved_at=None, created_at=T0, batch_id=0, error=None)
        d.update(r)
        full.append(tuple(d[c] for c in d))
    return spark.createDataFrame(full, SCHEMAS["raw_records"])


def test_edit_sessions_and_approval(spark):
    e = [  # made-up reviewer grid rows
        (1, 10, "f.pdf", 0, " a", '"first"', T0), (2, 10, "f.pdf", 1, "a", '"second"', T0),
        (3, 10, "f.pdf", 2, " ", '"blank"', T0), (4, 10, "f.pdf", 3, "n", None, T0),
        (5, 10, "f.pdf", 4, "t", "plain text", T0), (5, 10, "f.pdf", 4, "t", "plain text", T0),
        (6, 11, "other.pdf", 0, None, "1", T0),
    ]
    edits_df = spark.createDataFrame(e, SCHEMAS["field_edits"])
    got = {r.session_id: r for r in edits.edit_sessions_to_approvals(edits_df).collect()}
    assert json.loads(got[10].approved_json) == {"a": "second", "n": None, "t": "plain text"} and got[10].fields == 3
    assert json.loads(got[11].approved_json) == {} and got[11].fields == 0
    recs = _records(spark, [dict(file_name="f.pdf", validation_json='{"valid": false, "notes": "x"}'),
                            dict(file_name="f.pdf", batch_id=1), dict(file_name="g.pdf")])
    out = {(r.file_name, r.batch_id): r for r in edits.approve_edited_records(recs, edits_df).collect()}
    assert out[("f.pdf", 0)].approved and out[("f.pdf", 1)].approved
    assert out[("f.pdf", 0)].validation_json == '{"valid": false, "notes": "x"}'
    assert out[("g.pdf", 0)].approved is False and out[("g.pdf", 0)].extract_json is None


def test_top_k_is_exact_under_salting(spark):
    from paperlane.functions.ranking import top_k_per_group

    rows = [("g", f"v{i:03d}", (i * 7919) % 50) for i in range(500)] + [("h", "only", 1)]
    df = spark.createDataFrame(rows, "g string, value string, count long")
    got = top_k_per_group(df, ["g"], [F.col("count").desc(), F.col("value").asc()], 5, salt_buckets=16,
                          salt_of="value").collect()
    want = sorted(rows[:-1], key=lambda r: (-r[2], r[1]))[:5]
    assert [(r.value, r["count"]) for r in sorted(got, key=lambda r: (r.g, r.rank)) if r.g == "g"] == [(v, c) for _, v, c in want]


def test_nearest_rank_percentiles_exact(spark):
    import math
    import random

    from paperlane.functions.ranking import nearest_rank_percentiles

    rnd = random.Random(7)
    rows = [("a", rnd.random() * 100) for _ in range(5000)] + [(None, float(i)) for i in range(1, 11)] + [("b", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in nearest_rank_percentiles(df, ["g"], "x", {"p50": 0.5, "p90": 0.9}, accuracy=100).collect()}
    for g in ("a", None, "b"):
        vals = sorted(x for k, x in rows if k == g)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            assert got[g][col] == vals[max(1, math.ceil(round(q * len(vals), 9))) - 1]


def test_nearest_rank_stays_exact_when_a_band_misses(spark, monkeypatch):
    import math

    from paperlane.functions import ranking

    real = ranking.F.percentile_approx

    def wrong_band(col, percentage, accuracy):  # bands far below every value
        return F.array(*[F.lit(-1e12) for _ in percentage])

    monkeypatch.setattr(ranking.F, "percentile_approx", wrong_band)
    rows = [("a", float(i)) for i in range(1, 101)] + [("b", 5.0), ("b", 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r for r in ranking.nearest_rank_percentiles(df, ["g"], "x", {"p50": 0.5, "p90": 0.9}).collect()}
    monkeypatch.setattr(ranking.F, "percentile_approx", real)
    for g in ("a", "b"):
        vals = sorted(x for k, x in rows if k == g)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            assert got[g][col] == vals[max(1, math.ceil(round(q * len(vals), 9))) - 1]


def test_approve_files_with_a_fixed_clock(spark):
    recs = _records(spark, [dict(file_name="a", extract_json='{"response": {}}', validation_json='{"valid": true}'),
                            dict(file_name="a", batch_id=1), dict(file_name="b")])
    approvals = spark.createDataFrame([("a", '{"x": 1}'), ("zzz", '{"y": 2}')], "file_name string, approved_json string")
    out = edits.approve_files(recs, approvals, "2024-01-01 00:00:00").collect()
    a_rows = [r for r in out if r.file_name == "a"]
    assert len(a_rows) == 2 and all(r.approved and r.extract_json == '{"x": 1}' for r in a_rows)
    assert all(r.approved_at == datetime(2024, 1, 1) for r in a_rows)
    assert [r.validation_json for r in a_rows if r.batch_id == 0] == ['{"valid": true}']
    assert [r.approved for r in out if r.file_name == "b"] == [False]


def test_text_after_a_json_value_makes_it_invalid(spark):
    from paperlane.functions import json as J

    texts = ['{"a":1}}', '{"a":1},"b":2', "12 }", "[1]}", '{"a":1}', " 12 ", "null", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(J.parse("t").isNotNull().alias("valid")).collect()
    assert [r.valid for r in rows] == [False] * 4 + [True] * 3 + [False]
