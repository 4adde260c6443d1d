"""Exports, evidence and the stage feed against plain-Python versions over whole tables."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paperlane import jobs
from paperlane.functions import json as J
from paperlane.operators import evidence, exports
from paperlane.sources import changes
from paperlane.sources.tables import SCHEMAS, read_table
from tests import brute
from tests.test_brute_force import SCALES, tables


def payload(text):
    """Like brute.payload, with numbers as they are written."""
    try:
        v = json.loads(text, parse_float=Decimal, parse_int=Decimal) if text is not None else None
    except ValueError:
        return None
    v = v.get("response", v) if isinstance(v, dict) else None
    return v if isinstance(v, dict) else None


def plain(v):
    if isinstance(v, str):
        return v
    if isinstance(v, Decimal):
        text = f"{v:f}"
        return text.rstrip("0").rstrip(".") if "." in text else text
    if isinstance(v, list):
        return ", ".join("null" if x is None else plain(x) for x in v)
    return None if v is None else json.dumps(v)


def newest(records, keys, order):
    kept = {}
    for row in records.to_dict("records"):
        key, rank = tuple(row[k] for k in keys), tuple(row[o] for o in order)
        if key not in kept or rank > kept[key][0]:
            kept[key] = (rank, row)
    return [row for _, row in kept.values()]


def test_plain_numbers(spark):
    written = ["5", "5.0", "-0.50", "100", "1e3", "1.5E2", "12.5e-4", "-3e-7", "1.25e1", "0.1", "146481.0", "1e20", "2.50e0"]
    rows = spark.createDataFrame([(w,) for w in written], "w string")
    got = {r.w: r.text for r in rows.select("w", J.plain_text(J.parse("w")).alias("text")).collect()}
    assert got == {w: plain(Decimal(w)) for w in written}


@pytest.mark.parametrize("scale", SCALES)
def test_export_approved_types(spark, scale, scratch_dir):
    base = tables(scale)
    got = {(r.document_type, r.file_name): (r.approved_at, [tuple(a) for a in r.answers])
           for r in jobs.export_approved_types(spark, base, scratch_dir).collect()}
    specs = {r.document_type: list(dict.fromkeys(f for f in r.fields if f is not None)) for r in jobs.extraction_specs(spark, base).collect()}
    records = brute.load(base, "raw_records")
    approved = records[[a is True and bool(specs.get(t)) for a, t in zip(records["approved"], records["document_type"])]]
    want = {}
    for row in newest(approved, ["document_type", "file_name"], ["created_at", "batch_id"]):
        answers = payload(row["extract_json"]) or {}
        want[row["document_type"], row["file_name"]] = [(f, plain(answers.get(f))) for f in specs[row["document_type"]]]
    assert {key: answers for key, (_, answers) in got.items()} == want
    written = {name for name in os.listdir(scratch_dir) if name.startswith("type=")}
    assert len(written) == sum(map(bool, specs.values()))
    permits = spark.read.parquet(os.path.join(scratch_dir, "type=PERMIT"))
    assert permits.columns == ["file_name", "approved_at", *exports.column_names(specs["PERMIT"])]
    assert sorted(map(tuple, permits.drop("approved_at").collect()), key=str) == sorted(
        ((name, *(value for _, value in answers)) for (kind, name), answers in want.items() if kind == "PERMIT"), key=str)


def test_column_names_never_clash():
    assert exports.column_names(["Email", "email", "file_name", " ", "email_2"]) == ["Email", "email_2", "file_name_2", "field", "email_2_2"]


def letter(char):
    return unicodedata.category(char)[0] == "L" or unicodedata.category(char) == "Nd"


def stands(text, value):
    at = text.find(value)
    while at >= 0:
        end = at + len(value)
        if not (at and letter(text[at - 1])) and not (end < len(text) and letter(text[end])):
            return True
        at = text.find(value, at + 1)
    return False


def flat(text):
    return re.sub("[ \t\r\n]+", " ", text).lower()


@pytest.mark.parametrize("scale", SCALES)
def test_locate_answers(spark, scale):
    base = tables(scale)
    pages = {}
    for row in jobs.stage.document_pages(read_table(spark, base, "reviewed_files")).where("error is null").collect():
        pages.setdefault(row.file_name, {})[row.page_no] = flat(row.text)
    want = set()
    for row in newest(brute.load(base, "reviewed_records"), ["file_name"], ["created_at", "batch_id", "record_id"]):
        answers = payload(row["extract_json"]) or {}
        for field, value in ({} if "warning" in answers else answers).items():
            for item in value if isinstance(value, list) else [value]:
                if isinstance(item, Decimal) or isinstance(item, str) and item.strip():
                    text, known = plain(item), pages.get(row["file_name"])
                    found = None if known is None else tuple(n for n, page in sorted(known.items()) if stands(page, flat(text).strip(" ")))
                    want.add((row["file_name"], field, text, found))
    got = [(r.file_name, r.field_name, r.value, None if r.pages is None else tuple(r.pages)) for r in jobs.locate_answers(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_answers_with_special_characters(spark):
    # Made-up values with the characters that patterns use.
    rows = spark.createDataFrame([("(a+b)* costs $5", "(a+b)*"), (r"x \E y", r"\e"), ("plan 12", "1"), ("plan 12, 1", "1"), ("naïve", "na")], "text string, value string")
    got = [r[0] for r in rows.select(evidence.stands_alone(F.lower("text"), F.col("value"))).collect()]
    assert got == [True, True, False, True, False]


@pytest.mark.parametrize("scale", SCALES)
def test_refresh_stage_feed(spark, scale, scratch_dir):
    base = tables(scale)
    read_table(spark, base, "stage_events").write.parquet(f"{scratch_dir}/stage_events.parquet")
    before = read_table(spark, base, "stage_events").agg(F.max("event_id"), F.max("seen_at")).first()
    listed = {r.file_name: r[1:] for r in changes.current_listing(read_table(spark, base, "stage_events")).collect()}
    staged = {r.file_name: r[1:] for r in read_table(spark, base, "stage_files").select("file_name", "length", "modification_time").collect()}
    added = jobs.refresh_stage_feed(spark, base, scratch_dir).collect()
    want = [(name, "DELETE", *file) for name, file in listed.items() if staged.get(name) != file]
    want += [(name, "INSERT", *file) for name, file in staged.items() if listed.get(name) != file]
    assert Counter((r.file_name, r.action, r.length, r.modification_time) for r in added) == Counter(want)
    assert len({r.event_id for r in added}) == len(added) and all(r.event_id > before[0] and r.seen_at >= before[1] for r in added)
    ids = {(r.file_name, r.action): r.event_id for r in added}
    assert all(ids[name, "INSERT"] > i for (name, action), i in ids.items() if action == "DELETE" and (name, "INSERT") in ids)
    feed = read_table(spark, scratch_dir, "stage_events")
    assert {r.file_name: r[1:] for r in changes.current_listing(feed).collect()} == staged
    assert jobs.refresh_stage_feed(spark, base, scratch_dir).count() == 0


def test_feed_of_an_empty_stage(spark):
    events, stage = (spark.createDataFrame([], SCHEMAS[name]) for name in ("stage_events", "stage_files"))
    assert changes.missing_events(events, stage, jobs.DEFAULT_NOW).count() == 0
