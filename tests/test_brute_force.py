"""JSON-heavy queries against plain-Python versions over whole tables."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest

from paperlane import jobs
from tests import brute
from tests.conftest import data_root
from tests.helpers import norm_row

SCALES = ["sf0.01", "odd"]


def tables(scale):
    base = os.path.join(data_root(), scale)
    if not os.path.exists(base):
        pytest.skip(f"no tables at {base}")
    return base


def same(got_rows, want_rows, json_idx=()):
    got = Counter(norm_row(tuple(r), json_idx) for r in got_rows)
    want = Counter(norm_row(tuple(r), json_idx) for r in want_rows)
    assert got == want, f"missing {list((want - got))[:3]} extra {list((got - want))[:3]}"


@pytest.mark.parametrize("scale", SCALES)
def test_response_fields(spark, scale):
    base = tables(scale)
    same(jobs.response_fields(spark, base).collect(), brute.response_fields(brute.load(base, "raw_records")))


@pytest.mark.parametrize("scale", SCALES)
def test_review_card(spark, scale):
    base = tables(scale)
    same(jobs.review_card(spark, base).collect(), brute.review_card(brute.load(base, "raw_records")))


@pytest.mark.parametrize("scale", SCALES)
def test_edit_sessions(spark, scale):
    base = tables(scale)
    got = jobs.edit_sessions_to_approvals(spark, base).collect()
    same(got, brute.edit_sessions_to_approvals(brute.load(base, "field_edits")), json_idx=(2,))


@pytest.mark.parametrize("scale", SCALES)
def test_field_fill_rates(spark, scale):
    base = tables(scale)
    want = brute.field_fill_rates(brute.load(base, "raw_records"), brute.load(base, "type_prompts"))
    same(jobs.field_fill_rates(spark, base).collect(), want)


@pytest.mark.parametrize("scale", SCALES)
def test_field_value_top_k(spark, scale):
    base = tables(scale)
    same(jobs.field_value_top_k(spark, base).collect(), brute.field_value_top_k(brute.load(base, "raw_records")))


@pytest.mark.parametrize("scale", SCALES)
def test_stale_extractions(spark, scale):
    base = tables(scale)
    want = brute.stale_extractions(brute.load(base, "raw_records"), brute.load(base, "type_prompts"))
    same(jobs.stale_extractions(spark, base).collect(), want)


PERMIT = [("applicant_name", "text"), ("email", "text"), ("project_address", "text"), ("parcel_number", "text"),
          ("estimated_cost", "double"), ("permit_types", "list"), ("has_signature", "bool")]
CONTRACTOR = [("business_name", "text"), ("state", "text"), ("zip", "text"), ("insurance_provider", "text"),
              ("policy_number", "text"), ("years_experience", "bigint"), ("bonded", "bool"),
              ("license_types", "list")]


@pytest.mark.parametrize("scale", SCALES)
def test_exports(spark, scale):
    base = tables(scale)
    records = brute.load(base, "raw_records")
    same(jobs.export_approved_permits(spark, base).collect(), brute.export_approved(records, "PERMIT", PERMIT))
    same(jobs.export_approved_contractors(spark, base).collect(),
         brute.export_approved(records, "CONTRACTOR", CONTRACTOR))


@pytest.mark.parametrize("scale", SCALES)
def test_applicant_directory(spark, scale):
    base = tables(scale)
    same(jobs.applicant_directory(spark, base).collect(), brute.applicant_directory(brute.load(base, "raw_records")))


@pytest.mark.parametrize("scale", SCALES)
def test_reviewer_correction_rates(spark, scale):
    base = tables(scale)
    want = brute.reviewer_correction_rates(brute.load(base, "raw_records"), brute.load(base, "field_edits"))
    same(jobs.reviewer_correction_rates(spark, base).collect(), want)


@pytest.mark.parametrize("scale", SCALES)
def test_approve_edited_records(spark, scale):
    base = tables(scale)
    records = brute.load(base, "raw_records")
    sess = brute.sessions(brute.load(base, "field_edits"))
    last = {}
    for sid, (f, obj, t) in sess.items():
        if f not in last or (t, sid) > last[f][0]:
            last[f] = ((t, sid), obj)
    want = []
    for r in records.itertuples():
        if r.file_name in last:
            (t, _), obj = last[r.file_name]
            want.append((r.file_name, r.batch_id, r.created_at, r.document_type, json.dumps(obj, sort_keys=True),
                         r.validation_json, True, t, r.error))
        else:
            want.append((r.file_name, r.batch_id, r.created_at, r.document_type, r.extract_json,
                         r.validation_json, r.approved, r.approved_at, r.error))
    same(jobs.approve_edited_records(spark, base).collect(), want, json_idx=(4,))


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_aggregates_within_bounds(spark, scale):
    base = tables(scale)
    records = brute.load(base, "raw_records")
    days = jobs.approx_daily_distinct_files(spark, base).collect()
    exact = records.assign(day=records.created_at.map(lambda t: t.date())).groupby("day").file_name.nunique()
    for r in days:
        assert abs(r.distinct_files - exact[r.day]) <= 0.03 * exact[r.day]
    costs = {}
    for r in records[records.document_type == "PERMIT"].itertuples():
        p = brute.payload(r.extract_json)
        c = None if p is None else p.get("estimated_cost")
        if isinstance(c, (int, float)) and not isinstance(c, bool):
            costs.setdefault(r.created_at.date().replace(day=1), []).append(float(c))
    got = {r.month: r for r in jobs.approx_cost_quantiles(spark, base).collect()}
    assert set(got) == set(costs)
    for m, vals in costs.items():
        assert got[m].n == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_q = brute.nearest_rank(vals, q)
            assert abs(got[m][col] - exact_q) <= 0.02 * abs(exact_q)


@pytest.mark.parametrize("scale", SCALES)
def test_configure_prompts(spark, scale):
    base = tables(scale)
    want = brute.configure_prompts(brute.load(base, "type_prompts"), brute.load(base, "type_saves"))
    same(jobs.configure_prompts(spark, base).collect(), want)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_field_values_within_five_percent(spark, scale):
    base = tables(scale)
    exact = brute.approx_distinct_exact(brute.load(base, "raw_records"))
    got = {(r.document_type, r.field_name): r.distinct_values
           for r in jobs.approx_distinct_field_values(spark, base).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_validation_context_and_requests(spark, scale):
    base = tables(scale)
    want = brute.validation_context(brute.load(base, "raw_records"), brute.load(base, "doc_types"),
                                    brute.load(base, "type_prompts"))
    same(jobs.validation_context(spark, base).collect(), [w[:4] for w in want])
    expected = []
    for f, t, d, fields, x in want:
        if t == "NO_MATCH" or fields is None:
            continue
        v, ok = brute.parse(x)
        expected.append((f, json.dumps({"document_type": t, "description": d or "", "fields": fields,
                                        "extracted": v if ok else None}, sort_keys=True)))
    same(jobs.model_requests(spark, base).collect(), expected, json_idx=(1,))
