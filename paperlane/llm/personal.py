"""Personal data found by expanding anchors.

An Aho-Corasick automaton passes over each text once and stops at anchors: at
signs, plus signs, digits, scheme separators and words that announce an
identifier. A small parser per kind then expands from the anchor to the bounds
of the address or number and validates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paperlane.llm.texts import map_texts, read_table, replace_texts

EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_INFO = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
CUE_END = re.compile(r"(?: ?(?:no|nr|number|id)\b\.?)?[ :#=]{1,3}", re.I)
GROUP = re.compile(r"[ -]?(?![0-9]+(?:st|nd|rd|th)\b)([A-Z0-9]+)", re.I | re.A)
SERIES = re.compile(r"[A-Z]{1,2}[ -][0-9]{5}")
IBAN_START = re.compile(r"[A-Z]{2}[0-9]{2}", re.I | re.A)
LONGEST_ACCOUNT = 34
DIGITS = frozenset("0123456789")
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")

KINDS = ("email", "ip", "card", "phone", "login", "account")
"""The first four are counted; `login` (credentials in a URL) and `account` (numbers after a cue) only add spans."""
CUES = ("iban", "account", "passport", "ssn", "social security")

Span = tuple[int, int, int]  # start, place in KINDS, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


@dataclass
class _Scan:
    """One text and, per kind, where the last match ended."""

    text: str
    ends: list[int]
    spans: list[Span]

    def take(self, kind: int, start: int, end: int, valid: bool) -> None:
        self.ends[kind] = end
        if valid:
            self.spans.append((start, kind, end))


def _email(scan: _Scan, at: int) -> None:
    start = at
    while start > scan.ends[0] and scan.text[start - 1] in LOCAL_PART:
        start -= 1
    domain = EMAIL_DOMAIN.match(scan.text, at + 1)
    if domain and start < at:
        scan.take(0, start, domain.end(), True)


def _digit(scan: _Scan, at: int) -> None:
    if at >= scan.ends[1] and (at == scan.ends[1] or scan.text[at - 1] not in DIGITS):
        if found := IP.match(scan.text, at):
            scan.take(1, at, found.end(), all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in found[0].split(".")))
    if at >= scan.ends[2] and (found := CARD.match(scan.text, at)):
        digits = found[0].replace(" ", "").replace("-", "")
        scan.take(2, at, found.end(), 14 <= len(digits) <= 19 and luhn(digits))


def _phone(scan: _Scan, at: int) -> None:
    if found := PHONE.match(scan.text, at):
        scan.take(3, at, found.end(), 10 <= sum(c in DIGITS for c in found[0]) <= 15)


def _login(scan: _Scan, at: int) -> None:
    found = USER_INFO.match(scan.text, at + 3)
    start = at
    while start > scan.ends[4] and scan.text[start - 1].isalpha():
        start -= 1
    if found and start < at:
        scan.take(4, start, found.end(), True)


def is_iban(written: str) -> bool:
    """Whether letters and digits without separators have the form and the check digits of an IBAN."""
    if len(written) < 15 or not IBAN_START.match(written):
        return False
    return int("".join(str(int(c, 36)) for c in written[4:] + written[:4])) % 97 == 1


def _account(scan: _Scan, after: int) -> None:
    """Take the groups with digits after a cue, up to the first ordinary word.

    Groups of letters belong to the number only as a series before it, as the
    bank code of an IBAN, or where an IBAN's check digits need them.
    """
    cue = CUE_END.match(scan.text, after)
    if not cue or cue.end() < scan.ends[5]:
        return
    start = at = end = cue.end()
    held, plain = "", True
    while (found := GROUP.match(scan.text, at)) and len(held) + len(found[1]) <= LONGEST_ACCOUNT:
        group = found[1]
        if plain and (group.isalpha() or (held and len(group) == 1)):
            series = not held and SERIES.match(scan.text, at)
            bank = len(held) == len(group) == 4 and IBAN_START.match(held) and held.isupper() == group.isupper()
            plain = bool(series or bank)
            if not plain and (is_iban(held) or not IBAN_START.match(held)):
                break
        held, at = held + group, found.end()
        if plain and not group.isalpha():
            end = at
        elif not plain and is_iban(held):
            end = at
            break
    number = scan.text[start:end]
    if len(number.replace(" ", "").replace("-", "")) >= 6 and re.search("[0-9]{4}", number):
        scan.take(5, start, end, True)


def finder() -> Callable[[str], list[Span]]:
    """A function from a text to its spans in order of start and kind."""
    anchors = ahocorasick.Automaton()
    for anchor, parser in (("@", _email), ("+", _phone), ("://", _login), *((digit, _digit) for digit in "0123456789")):
        anchors.add_word(anchor, (parser, len(anchor) - 1))
    for cue in CUES:
        anchors.add_word(cue, (_account, -1))
    anchors.make_automaton()

    def find(text: str) -> list[Span]:
        scan = _Scan(text, [0] * len(KINDS), [])
        # Only ASCII letters are lowered, as others could change the length and so the offsets.
        for end, (parser, back) in anchors.iter(text.encode().lower().decode()):
            parser(scan, end - back)
        return sorted(scan.spans)

    return find


def once(build: Callable[[], Callable]) -> Callable:
    """Build a function at its first call, so that each worker makes its own."""
    built: list[Callable] = []

    def call(*args: object) -> object:
        if not built:
            built.append(build())
        return built[0](*args)

    return call


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_in_texts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, counts per base kind, a digest of the base spans, and all spans.

    Spans are written kind:start:end in code points, end exclusive, joined by
    commas. A null or empty text has none.
    """
    find = once(finder)

    def compute(texts: pa.Array) -> dict[str, object]:
        out: dict[str, list] = {**{f"n_{kind}": [] for kind in KINDS[:4]}, "base_sha256": [], "spans": []}
        for text in texts.to_pylist():
            spans = find(text) if text else []
            for kind in range(4):
                out[f"n_{KINDS[kind]}"].append(sum(span[1] == kind for span in spans))
            out["base_sha256"].append(hashlib.sha256(written([span for span in spans if span[1] < 4]).encode()).hexdigest())
            out["spans"].append(written(spans))
        return {name: pa.array(values, pa.int64() if name.startswith("n_") else pa.string()) for name, values in out.items()}

    return map_texts(docs, compute, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_texts(docs: DataFrame) -> DataFrame:
    """`docs` with personal data in each text replaced by its kind; null texts stay null."""
    find = once(finder)

    def rewrite(texts: pa.Array) -> pa.Array:
        return pa.array([text and redact(text, find(text)) for text in texts.to_pylist()], texts.type)

    return replace_texts(docs, rewrite)


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_in_texts(read_table(spark, tables_dir, "documents"))
