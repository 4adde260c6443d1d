"""Result comparison for tests: order-insensitive, type-normalising."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["doc_types", "type_prompts", "type_saves", "stage_files", "uploads", "stage_events",
          "raw_records", "field_edits"]


def norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _numbers_as_values(v):
    """JSON compared as values: 3.0 and 3 are the same number."""
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _numbers_as_values(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_numbers_as_values(x) for x in v]
    return v


def norm_row(row, json_idx=()):
    out = []
    for i, v in enumerate(row):
        if i in json_idx and v is not None:
            try:
                v = json.dumps(_numbers_as_values(json.loads(v)), sort_keys=True)
            except ValueError:
                pass
        out.append(norm(v))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-7 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match leftover rows that differ only by floating-point summation order."""
    missing, extra = Counter(missing), Counter(extra)
    for m in list(missing.elements()):
        for e in list(extra.elements()):
            if _close(m, e):
                missing[m] -= 1
                extra[e] -= 1
                if not missing[m]:
                    del missing[m]
                if not extra[e]:
                    del extra[e]
                break
    return missing, extra


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def compare(spark_df, con, sql: str, json_cols: tuple[str, ...] = ()):
    """Assert the Spark result and the SQL result are the same multiset."""
    got_cols = spark_df.columns
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    assert got_cols == want_cols, f"columns differ: {got_cols} vs {want_cols}"
    idx = tuple(i for i, c in enumerate(got_cols) if c in json_cols)
    want = Counter(norm_row(r, idx) for r in res.fetchall())
    got = Counter(norm_row(tuple(r), idx) for r in spark_df.collect())
    missing = want - got
    extra = got - want
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
