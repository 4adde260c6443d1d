"""Anchored search against plain regular expressions; all data in the texts are made up."""

import hashlib
import random
import re

from paperlane.llm import personal
from tests.llm.corpus import ODD_TEXTS, documents, prose

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
VALID = {
    "email": lambda m: True,
    "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
    "card": lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and personal.luhn(re.sub(r"\D", "", m)),
    "phone": lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15,
}


def plain(text):
    found = [(m.start(), k, m.end()) for k, kind in enumerate(BASE) for m in re.finditer(BASE[kind], text or "", re.A) if VALID[kind](m[0])]
    return sorted(found)


def test_base_spans_match_plain_search(spark):
    pick = random.Random(4)
    bits = ["a.b@c.d", "@", "x@y", ".", "-", "+", "+49 30 1234567", "10.0.0.255", "1.2.3.4.5", "256.1.1.1", "4111 1111 1111 1111", "12", " ", "é", "0", "(", "%", "@b.cc-", "٣"]
    texts = [*ODD_TEXTS, *("".join(pick.choices(bits, k=pick.randint(1, 9))) for _ in range(3000)), prose(1, 50)]
    for row in personal.find_in_texts(documents(spark, texts)).collect():
        spans = plain(texts[row["doc_id"]])
        assert row["base_sha256"] == hashlib.sha256(personal.written(spans).encode()).hexdigest(), texts[row["doc_id"]]
        assert [row[1 + k] for k in range(4)] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert set(personal.written(spans).split(",")) <= set(row["spans"].split(",")) or not spans


def test_redaction(spark):
    texts = ["Write to ann@example.org or +49 30 1234567.", "IBAN: DE02 1203 0000 0000 2020 51, see ftp://bob:pw1@host.example/x", None, "nothing here"]
    out = {r["doc_id"]: r["text"] for r in personal.redact_texts(documents(spark, texts)).collect()}
    assert out == {0: "Write to <EMAIL> or <PHONE>.", 1: "IBAN: <ACCOUNT>, see <LOGIN>/x", 2: None, 3: "nothing here"}


def test_account_numbers_inside_sentences():
    find = personal.finder()
    for text, expected in {
        "IBAN DE02120300000000202051 was used for the payment": "IBAN <ACCOUNT> was used for the payment",
        "Her IBAN is below. IBAN: GB82 WEST 1234 5698 7654 32 belongs to the shop": "Her IBAN is below. IBAN: <ACCOUNT> belongs to the shop",
        "pay to iban nl91 abna 0417 1643 00 before noon": "pay to iban <ACCOUNT> before noon",
        "IBAN MT84 MALT 0110 0001 2345 MTLC AST0 01S is Maltese": "IBAN <ACCOUNT> is Maltese",
        "IBAN GB00 WEST 1234 5698 7654 32 has wrong check digits": "IBAN <ACCOUNT> has wrong check digits",
        "account no. 12345678 2nd reminder": "account no. <ACCOUNT> 2nd reminder",
        "passport C 1234567 expired": "passport <ACCOUNT> expired",
        "account holders should read the 2019 report": "account holders should read the 2019 report",
        "the account 2019 was closed": "the account 2019 was closed",
        "account 1234 5678 " + "1111 " * 9 + "in a table": "account <ACCOUNT> 1111 1111 1111 in a table",
    }.items():
        assert personal.redact(text, [span for span in find(text) if span[1] == 5]) == expected


def test_cues_in_any_spelling():
    find = personal.finder()
    for cue in ("Social Security number", "SOCIAL Security", "social security", "Iban", "iBAN", "PassPort no.", "\u0130\u0130 SSN"):
        text = f"{cue}: 123-45-6789 is made up"
        assert personal.redact(text, find(text)) == f"{cue}: <ACCOUNT> is made up"


def test_empty_table(spark):
    assert personal.find_in_texts(documents(spark, [])).count() == 0
