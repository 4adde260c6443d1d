"""Plain-Python versions of the JSON-heavy queries, written from their
definitions, used as brute-force oracles over small tables."""

from __future__ import annotations

import json
import math
import re

import pandas as pd

WS = re.compile(r"^\s+|\s+$")


def tw(s):
    return None if s is None else WS.sub("", s)


def load(base, name):
    df = pd.read_parquet(f"{base}/{name}.parquet")
    return df.astype(object).where(df.notna(), None)


def parse(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


def payload(text):
    v, ok = parse(text)
    if not ok or not isinstance(v, dict):
        return None
    if "response" in v:
        return v["response"] if isinstance(v["response"], dict) else None
    return v


def item_text(v):
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def value_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return ", ".join(item_text(x) for x in v)
    return item_text(v)


def newest(records, where=None):
    rows = records if where is None else records[where(records)]
    rows = rows.sort_values(["created_at", "batch_id"], ascending=False, kind="stable")
    return rows.drop_duplicates("file_name", keep="first")


def coerce(text):
    if text is None:
        return {}
    v, ok = parse(text)
    if not ok:
        return {"raw": text}
    if isinstance(v, dict):
        return v
    return {"value": v}


def response_fields(records):
    out = []
    for r in newest(records).itertuples():
        obj = coerce(r.extract_json)
        p = obj["response"] if "response" in obj else obj
        if not isinstance(p, dict):
            continue
        for i, k in enumerate(sorted(p, key=lambda s: s.encode())):
            out.append((r.file_name, k, value_text(p[k]), i + 1))
    return out


def review_card(records):
    out = []
    for r in newest(records).itertuples():
        v = coerce(r.validation_json)
        if "response" in v:
            inner = v["response"]
            v = coerce(inner) if isinstance(inner, str) else (inner if isinstance(inner, dict) else {"value": inner})
        valid = v.get("valid")
        verdict = "VALID" if (valid is not None and item_text(valid).lower() in ("true", "yes", "1")) else "REVIEW"
        notes = ""
        for key in ("notes", "message"):
            t = v.get(key)
            if t is not None and item_text(t) != "":
                notes = item_text(t)
                break
        out.append((r.file_name, (r.document_type or "").upper(),
                    "APPROVED" if r.approved is True else "NOT APPROVED",
                    r.created_at.strftime("%Y-%m-%d %H:%M"), verdict, notes))
    return out


def cell(text):
    if text is None:
        return None
    v, ok = parse(text)
    return v if ok else text


def sessions(edits):
    e = edits.drop_duplicates("edit_id")
    out = {}
    for sid, g in e.groupby("session_id"):
        last = g.sort_values(["edited_at", "edit_id"]).iloc[-1]
        obj = {}
        best = {}
        for r in g.itertuples():
            name = tw(r.field_name)
            if name is None or name == "":
                continue
            key = (r.row_no, r.edit_id)
            if name not in best or key > best[name]:
                best[name] = key
                obj[name] = cell(r.value)
        out[sid] = (last.file_name, obj, last.edited_at)
    return out


def edit_sessions_to_approvals(edits):
    return [(sid, f, json.dumps(o, sort_keys=True), len(o), t) for sid, (f, o, t) in sessions(edits).items()]


def field_fill_rates(records, prompts):
    fields = {}
    for r in prompts.itertuples():
        if r.document_type is not None and r.field_name is not None:
            fields.setdefault(r.document_type, set()).add(r.field_name)
    rows = newest(records, lambda d: d.document_type.isin(list(fields)))
    counts = {}
    for r in rows.itertuples():
        p = payload(r.extract_json) or {}
        for f in fields[r.document_type]:
            v = p.get(f)
            filled = f in p and v is not None and not (isinstance(v, str) and tw(v) == "") and v != []
            c = counts.setdefault((r.document_type, f), [0, 0])
            c[0] += 1
            c[1] += int(filled)
    return [(t, f, n, k, k / n) for (t, f), (n, k) in counts.items()]


def field_value_top_k(records, k=5):
    rows = newest(records, lambda d: d.document_type.notna())
    counts = {}
    for r in rows.itertuples():
        p = payload(r.extract_json)
        if p is None:
            continue
        for f, v in p.items():
            t = value_text(v)
            if t is None:
                continue
            counts[(r.document_type, f, t)] = counts.get((r.document_type, f, t), 0) + 1
    groups = {}
    for (t, f, v), n in counts.items():
        groups.setdefault((t, f), []).append((v, n))
    out = []
    for (t, f), vals in groups.items():
        vals.sort(key=lambda x: (-x[1], x[0].encode()))
        for i, (v, n) in enumerate(vals[:k]):
            out.append((t, f, v, n, i + 1))
    return out


def stale_extractions(records, prompts):
    fields = {}
    for r in prompts.itertuples():
        if r.document_type is not None and r.field_name is not None:
            fields.setdefault(r.document_type, set()).add(r.field_name)

    def has_response(d):
        def ok(t):
            v, good = parse(t)
            return good and isinstance(v, dict) and isinstance(v.get("response"), dict)
        return d.extract_json.map(ok)

    out = []
    for r in newest(records, has_response).itertuples():
        keys = set(json.loads(r.extract_json)["response"])
        cur = fields.get(r.document_type, set())
        missing = sorted(cur - keys, key=str.encode)
        extra = sorted(keys - cur, key=str.encode)
        if missing or extra:
            out.append((r.file_name, r.document_type, missing, extra))
    return out


def _text(v):
    return None if v is None else item_text(v)


def _bool(v):
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and tw(v).lower() in ("true", "false"):
        return tw(v).lower() == "true"
    return None


def _list(v):
    if isinstance(v, list):
        return [item_text(x) for x in v]
    if isinstance(v, str):
        return [tw(x) for x in v.split(",") if tw(x) != ""]
    return None


def _double(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", tw(v)):
        return float(tw(v))
    return None


def _bigint(v):
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", tw(v)):
        return int(tw(v))
    return None


def export_approved(records, doc_type, spec):
    rows = newest(records, lambda d: (d.document_type == doc_type) & (d.approved == True))  # noqa: E712
    out = []
    for r in rows.itertuples():
        p = payload(r.extract_json) or {}
        vals = [r.file_name, r.approved_at]
        for name, kind in spec:
            v = p.get(name)
            vals.append({"text": _text, "double": _double, "list": _list, "bool": _bool, "bigint": _bigint}[kind](v))
        out.append(tuple(vals))
    return out


def applicant_directory(records):
    rows = newest(records)
    rows = rows[(rows.approved == True) & rows.document_type.isin(["PERMIT", "CONTRACTOR"])]  # noqa: E712
    acc = {}
    for r in rows.itertuples():
        p = payload(r.extract_json) or {}
        e = p.get("email")
        if e is None:
            continue
        e = tw(item_text(e)).lower()
        if "@" not in e:
            continue
        a = acc.setdefault(e, [set(), 0, None])
        n = p.get("applicant_name")
        if isinstance(n, str) and tw(n) != "":
            a[0].add(tw(n))
        a[1] += 1
        if r.approved_at is not None and (a[2] is None or r.approved_at > a[2]):
            a[2] = r.approved_at
    return [(e, sorted(a[0], key=str.encode), a[1], a[2]) for e, a in acc.items()]


def reviewer_correction_rates(records, edits):
    def resp(t):
        v, ok = parse(t)
        return v["response"] if ok and isinstance(v, dict) and isinstance(v.get("response"), dict) else None

    recs = records.assign(_r=records.extract_json.map(resp))
    recs = recs[recs._r.notna()]
    by_file = {f: g.sort_values(["created_at", "batch_id"]) for f, g in recs.groupby("file_name")}
    stats = {}
    for sid, (f, obj, t) in sessions(edits).items():
        g = by_file.get(f)
        if g is None:
            continue
        before = g[g.created_at < t]
        if before.empty:
            continue
        base = before.iloc[-1]._r
        for k, v in obj.items():
            if k not in base:
                continue
            s = stats.setdefault(k, [0, 0])
            s[0] += 1
            s[1] += int(value_text(v) != value_text(base[k]))
    return [(k, n, c, c / n) for k, (n, c) in stats.items()]


def nearest_rank(values, q):
    vals = sorted(values)
    return vals[max(1, math.ceil(round(q * len(vals), 9))) - 1]


def configure_prompts(prompts, saves):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    final = {}
    for s in saves.sort_values(["saved_at", "save_id"]).itertuples():
        v, ok = parse(s.payload)
        if not ok or not isinstance(v, list):
            continue
        rows = []
        for e in v:
            if not isinstance(e, dict):
                continue
            name = e.get("field_name")
            name = None if name is None else tw(item_text(name))
            if name is None or name == "" or e.get("retrieval_prompt") is None:
                continue
            order = e.get("sort_order")
            try:
                order = None if order is None else int(Decimal(item_text(order)).quantize(Decimal(1), ROUND_HALF_UP))
            except InvalidOperation:
                order = None
            rows.append((s.document_type, name, item_text(e["retrieval_prompt"]), order))
        final[s.document_type] = rows
    out = [(r.document_type, r.field_name, r.retrieval_prompt, r.sort_order)
           for r in prompts.itertuples() if r.document_type not in final]
    for rows in final.values():
        out += rows
    return out


def approx_distinct_exact(records):
    out = {}
    for r in records[records.document_type.notna()].itertuples():
        p = payload(r.extract_json)
        if p is None:
            continue
        for k, v in p.items():
            if v is None:
                continue
            out.setdefault((r.document_type, k), set()).add(value_text(v))
    return {k: len(v) for k, v in out.items()}


def validation_context(records, doc_types, prompts):
    desc = {}
    for r in doc_types.sort_values(["created_at", "description"], na_position="first").itertuples():
        if r.document_type is not None and r.document_type not in desc:
            desc[r.document_type] = r.description
    fields = {}
    p = prompts[prompts.document_type.notna()].copy()
    for t, g in p.groupby("document_type"):
        g = g.assign(_n=g.sort_order.isna()).sort_values(
            ["_n", "sort_order", "field_name", "retrieval_prompt"], na_position="last",
            key=lambda c: c.map(lambda x: x.encode() if isinstance(x, str) else x))
        fields[t] = [f for f in g.field_name if f is not None]
    out = []
    for r in newest(records).itertuples():
        out.append((r.file_name, r.document_type, desc.get(r.document_type), fields.get(r.document_type),
                    r.extract_json))
    return out
