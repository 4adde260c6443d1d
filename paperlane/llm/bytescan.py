"""Vectorised scans over the UTF-8 bytes of many texts at once.

Arrow hands a task its texts as one byte buffer with row offsets. The helpers
here find words, lines and substring hashes in such a buffer with a fixed
number of numpy passes, so the cost per byte does not depend on how many texts
a buffer holds. Work goes through the buffer in chunks of about CHUNK_BYTES;
only a single text longer than that makes a larger chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# Word separators: space and the control characters tab to carriage return.
IS_WORD_BYTE = np.ones(256, dtype=bool)
IS_WORD_BYTE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, dtype=np.uint64), _INVERSE: np.ones(1, dtype=np.uint64)}


@dataclass(frozen=True)
class Chunk:
    """Consecutive rows' bytes: row i of the chunk is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(texts: pa.Array, target: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Split a string or binary column into chunks; null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    if len(texts) == 0:
        return
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + target, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Chunk(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def _power_table(base: int, size: int) -> np.ndarray:
    """At least `size` powers of `base`; those for a usual chunk are kept, longer tables are made anew."""
    table = _powers[base]
    if len(table) < size:
        usual = CHUNK_BYTES + 1
        table = np.full(max(size, usual), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= usual:
            _powers[base] = table
    return table


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash (modulo 2**64) from which any substring's hash follows."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data) + 1)[: len(data)], out=out[1:])
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def raw_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like span_hash, but only the leading bits are spread evenly."""
    return (prefix[ends] - prefix[starts]) * _power_table(_INVERSE, len(prefix))[starts]


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of data[start:end], equal for equal bytes wherever they stand."""
    return mix(raw_hash(prefix, starts, ends))


def words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per row the index of its first word (one more at the end)."""
    inside = IS_WORD_BYTE[chunk.data]
    if not len(inside):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(chunk.offsets), np.int64)
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    edges = chunk.offsets[1:-1]
    before[edges[edges < len(inside)]] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, chunk.offsets)


def row_of(first: np.ndarray) -> np.ndarray:
    """For items grouped by row, whose firsts are given with one more at the end, each item's row."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's items, 0 for rows without any."""
    total = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of `size` words, and their firsts by row.

    A row with fewer words has its whole word sequence as its only shingle; a
    row without words has none.
    """
    counts = np.diff(first)
    kept = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    out_first = np.concatenate(([0], np.cumsum(kept)))
    at = np.arange(out_first[-1]) - np.repeat(out_first[:-1] - first[:-1], kept)
    limit = np.repeat(first[1:], kept)
    padded = np.append(hashes, np.zeros(size, dtype=np.uint64))
    combined = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        combined *= np.uint64(0xC2B2AE3D27D4EB4F)
        combined += np.where(at + k < limit, padded[at + k], np.uint64(k + 1))
    return mix(combined), out_first
