"""Line-first cleaning of web text.

Each line is judged by punctuation and symbols, by whether it reads like
navigation, and by boilerplate phrases. Lines without end punctuation are judged
together with their neighbours, which tell a menu from a heading. Lines that
fail are removed, and a document that loses too large a share of its words this
way is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paperlane.llm import bytescan
from paperlane.llm.texts import map_texts, read_table

SYMBOLS = b"#*$%&|<>"
LINE_END = [mark.encode() for mark in ".!?:;,\"')]}”’»…。！？؟।۔"]
SEPARATORS = b"|>"  # between the entries of a menu, like the closing guillemet
# Phrases of notices and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of service", "terms of use", "privacy policy", "cookie policy", "use cookies",
    "click here", "read more", "sign up", "log in", "subscribe to", "enable javascript", "powered by", "licensed under",
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3


@dataclass(frozen=True)
class LineRules:
    """Limits per line, and how much of its words a document may lose."""

    symbol_share: float = 0.12
    exclamation_share: float = 0.25
    menu_separators: int = 3
    menu_words: int = 3
    menu_lines: int = 3
    menu_entry_bytes: int = 48
    heading_words: int = 10
    boilerplate_words: int = 25
    max_lost_share: float = 0.5


def _is_in(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


IS_SYMBOL, IS_SEPARATOR, IS_STOP = map(_is_in, (SYMBOLS, SEPARATORS, b".!?"))


@dataclass(frozen=True)
class Lines:
    """A chunk's lines: byte bounds without the newline, row, and number of words."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    words: np.ndarray


def find_lines(chunk: bytescan.Chunk, word_starts: np.ndarray) -> Lines:
    data = chunk.data
    starts = np.union1d(chunk.offsets[:-1], np.flatnonzero(data == 0x0A) + 1)
    starts = starts[starts < len(data)]
    following = np.append(starts, len(data))[1:]
    ends = following - (data[following - 1] == 0x0A)
    words = np.diff(np.searchsorted(word_starts, np.append(starts, len(data))))
    return Lines(starts, ends, np.searchsorted(starts, chunk.offsets), words)


def _counts(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return total[ends] - total[starts]


def _stands_at(mark: bytes, data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the character whose last byte is at `last` is `mark`."""
    return np.logical_and.reduce([data[np.maximum(last - k, 0)] == byte for k, byte in enumerate(reversed(mark))])


def _goes_on(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a text can go on in the middle of a sentence at `at`: with a letter that is not a capital."""
    lead, second = data[at], data[np.minimum(at + 1, len(data) - 1)]
    capital = ((lead == 0xC3) & (second < 0x9F)) | ((lead == 0xCE) & (second < 0xAC)) | ((lead == 0xD0) & (second < 0xB0))
    mark = (lead == 0xC2) | (lead == 0xE2)  # quotation marks, dashes and bullets
    return ((lead >= 0x61) & (lead <= 0x7A)) | ((lead >= 0x80) & ~capital & ~mark)


def unfinished_lines(chunk: bytescan.Chunk, lines: Lines, rules: LineRules) -> tuple[np.ndarray, np.ndarray]:
    """Which lines have no end punctuation, and which of these are menu entries or fragments of prose.

    Several very short ones in a row are a menu; fewer are headings. One longer
    than a heading is a fragment, unless it holds the end of a sentence or goes
    on in the line below, as in text wrapped at a fixed width.
    """
    data, unended, failed = chunk.data, *np.zeros((2, len(lines.words)), dtype=bool)
    held = np.flatnonzero(lines.words > 0)
    if not len(held):
        return unended, failed
    inside = np.flatnonzero(bytescan.IS_WORD_BYTE[data])
    begin = inside[np.searchsorted(inside, lines.starts[held])]
    last = inside[np.searchsorted(inside, lines.ends[held]) - 1]
    rows, words = bytescan.row_of(lines.first)[held], lines.words[held]
    is_open = ~np.logical_or.reduce([_stands_at(mark, data, last) for mark in LINE_END])

    entry = is_open & (words <= rules.menu_words) & (last - begin < rules.menu_entry_bytes)
    new = np.ones(len(held), dtype=bool)
    new[1:] = (entry[1:] != entry[:-1]) | (rows[1:] != rows[:-1])
    run = np.cumsum(new) - 1
    menu = entry & (np.bincount(run)[run] >= rules.menu_lines)

    long = is_open & (words > rules.heading_words)
    below, goes_on = np.zeros((2, len(held)), dtype=bool)
    below[:-1] = (rows[1:] == rows[:-1]) & (held[1:] == held[:-1] + 1)
    goes_on[:-1] = below[:-1] & _goes_on(data, begin[1:])
    # Wrapped lines can also go on with a name or a number; most others of such a text show that it is wrapped.
    wrapped = 2 * np.bincount(rows, long & goes_on) > np.bincount(rows, long & below)
    stops = IS_STOP[data]
    stops[:-1] &= ~bytescan.IS_WORD_BYTE[data[1:]]
    fragment = long & ~goes_on & ~(below & wrapped[rows]) & (_counts(stops, lines.starts[held], lines.ends[held]) == 0)
    unended[held], failed[held] = is_open, menu | fragment
    return unended, failed


def failed_lines(chunk: bytescan.Chunk, lines: Lines, rules: LineRules) -> np.ndarray:
    """Which lines fail one of the rules; lines without words never do."""
    data, size = chunk.data, np.maximum(lines.ends - lines.starts, 1)
    symbols = _counts(IS_SYMBOL[data], lines.starts, lines.ends) > rules.symbol_share * size
    shouted = _counts(data == 0x21, lines.starts, lines.ends) > rules.exclamation_share * np.maximum(lines.words, 1)
    is_separator = IS_SEPARATOR[data]
    is_separator[1:] |= (data[1:] == 0xBB) & (data[:-1] == 0xC2)
    separators = _counts(is_separator, lines.starts, lines.ends)
    menu = (separators >= rules.menu_separators) & (separators * rules.menu_words >= lines.words)
    unended, unfinished = unfinished_lines(chunk, lines, rules)
    menu |= unended & (lines.words <= rules.menu_words) & (separators > 0)
    failed = symbols | (shouted & (lines.words > rules.menu_words)) | menu | unfinished
    lowered = bytescan.LOWER_ASCII[data].tobytes()
    for phrase in BOILERPLATE:
        at = lowered.find(phrase.encode())
        while at >= 0:
            line = np.searchsorted(lines.starts, at, side="right") - 1
            failed[line] |= lines.words[line] <= rules.boilerplate_words and at + len(phrase) <= lines.ends[line]
            at = lowered.find(phrase.encode(), at + 1)
    return failed & (lines.words > 0)


def _repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items share their key with another item of the same row, and which are not the first such."""
    keys = keys ^ bytescan.mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    shared, later = np.zeros((2, len(keys)), dtype=bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = later[order[1:][same]] = True
    return shared, later


def measure(texts: pa.Array, rules: LineRules) -> dict[str, np.ndarray]:
    """Counts and verdicts for each text of a column."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    parts: dict[str, list[np.ndarray]] = {name: [np.empty(0, bool if name in names[5:] else np.int64)] for name in names}
    for chunk in bytescan.chunks(texts):
        starts, ends, first = bytescan.words(chunk)
        n_words = np.diff(first)
        prefix = bytescan.prefix_hash(chunk.data)
        lines = find_lines(chunk, starts)
        with_words = np.flatnonzero(lines.words > 0)
        line_rows = bytescan.row_of(lines.first)
        spans = bytescan.span_hash(prefix, lines.starts[with_words], lines.ends[with_words])
        repeated_line = _repeated(spans, line_rows[with_words])[1]

        hashes = bytescan.span_hash(prefix, starts, ends)
        windows = np.maximum(n_words - WINDOW + 1, 0)
        at = np.arange(windows.sum()) + np.repeat(first[:-1] - np.cumsum(windows) + windows, windows)
        keys = hashes[at]
        for k in range(1, WINDOW):
            keys = bytescan.mix(keys * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[at + k])
        shared = at[_repeated(keys, np.repeat(np.arange(len(chunk)), windows))[0]]
        covered = np.zeros(len(starts), dtype=bool)
        for k in range(WINDOW):
            covered[shared + k] = True
        n_repeat = bytescan.row_sums(covered, first)

        failed = failed_lines(chunk, lines, rules)
        lost = bytescan.row_sums(np.where(failed, lines.words, 0), lines.first)
        base_failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
        inside = bytescan.IS_WORD_BYTE[chunk.data] & ((chunk.data & 0xC0) != 0x80)
        bounds = chunk.offsets[:-1], chunk.offsets[1:]
        for name, values in zip(
            names,
            (
                n_words,
                _counts(inside, *bounds),
                _counts(IS_SYMBOL[chunk.data], *bounds),
                np.bincount(line_rows[with_words][repeated_line], minlength=len(chunk)),
                n_repeat,
                base_failed,
                ~base_failed & (lost <= rules.max_lost_share * n_words),
            ),
            strict=True,
        ):
            parts[name].append(values)
    return {name: np.concatenate(values) for name, values in parts.items()}


def clean_column(texts: pa.Array, rules: LineRules) -> Iterator[bytes]:
    """Each text without its failed lines."""
    for chunk in bytescan.chunks(texts):
        lines = find_lines(chunk, bytescan.words(chunk)[0])
        failed = failed_lines(chunk, lines, rules)
        raw = chunk.data.tobytes()
        for row in range(len(chunk)):
            of_row = range(lines.first[row], lines.first[row + 1])
            yield b"\n".join(raw[lines.starts[i] : lines.ends[i]] for i in of_row if not failed[i])


def judge_texts(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Per row: doc_id, counts of words, symbols and repetition, base_failed and kept.

    A null or empty text has no words and therefore fails.
    """
    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return map_texts(docs, lambda texts: measure(texts, rules), columns)


def clean_texts(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """doc_id, the text without failed lines, and whether the document is kept."""

    def compute(texts: pa.Array) -> dict[str, object]:
        return {"text": pa.array(clean_column(texts, rules), pa.binary()).cast(pa.string()), "kept": measure(texts, rules)["kept"]}

    return map_texts(docs, compute, "text string, kept boolean")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line rules applied to every document."""
    return judge_texts(read_table(spark, tables_dir, "documents"))
