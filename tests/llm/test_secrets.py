"""Secrets against plain regular expressions; every credential here is made up for the test."""

import hashlib
import random
import re
import string

from paperlane.llm import secrets
from tests.llm.corpus import ODD_TEXTS, documents, prose

BASE = (
    (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
)


def plain(text):
    return sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(BASE) for m in re.finditer(pattern, text or "", re.A) if valid(m))


def written(spans):
    return ",".join(f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in spans)


def test_base_spans_match_plain_search(spark):
    pick = random.Random(8)
    bits = ["token", "Password", "=", ":", " ", '"', "é𝒳", "abc", "secretx", "AKIA", "ABCDEFGH12345678", "deadbeef" * 3, "0a1b" * 7, "passwd: hunter22", "API_KEY='x.y-z/9'", "ſecret=abcdefgh", "\n"]
    texts = [*ODD_TEXTS, *("".join(pick.choices(bits, k=pick.randint(1, 9))) for _ in range(400)), prose(1, 50)]
    for row in secrets.find_in_texts(documents(spark, texts)).collect():
        spans = plain(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(written(spans).encode()).hexdigest(), texts[row["doc_id"]]
        assert [row[1 + k] for k in range(3)] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert set(written(spans).split(",")) <= set(row["spans"].split(",")) or not spans


def test_random_strings_stand_out(spark):
    pick = random.Random(9)
    keys = ["".join(pick.choices(string.ascii_letters + string.digits, k=40)) for _ in range(60)]
    dull = ["a1" * 20, "version2version2version2", "aaaaaaaaaaaaaaaaaaaaaaaa1", "1234567890abcdefghijklmnopqrstuvwxyz", "part1part2part3part4part5"] * 12
    out = {r["doc_id"]: r["spans"] for r in secrets.find_in_texts(documents(spark, [f"x {w} y" for w in keys + dull])).collect()}
    assert sum("random:2:42" in out[i] for i in range(60)) >= 54
    assert sum("random" in out[i] for i in range(60, 120)) <= 6


def test_many_secrets_in_one_text(spark):
    text = " ".join(f"é {i:032x}" for i in range(30_000))
    row = secrets.find_in_texts(documents(spark, [text])).first()
    spans = plain(text)
    assert row["n_hex"] == 30_000
    assert row["base_sha256"] == hashlib.sha256(written(spans).encode()).hexdigest()


def test_empty_table(spark):
    assert secrets.find_in_texts(documents(spark, [])).count() == 0
