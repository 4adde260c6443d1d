"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut at the boundaries of the usual split pattern (contractions, runs
of letters, of numbers, of other characters, and white space). Each distinct
piece is merged once per worker and remembered. To merge a piece, a segment
tree over its byte positions keeps the leftmost minimum of the ranks of
adjacent pairs: the root names the next merge, and a merge updates three leaves
and their ancestors. New pieces of similar length advance together, one merge
each per step, as rows of one array; where only a few share a length, which
includes all very long ones, each has a tree of its own.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from paperlane.llm import bytescan
from paperlane.llm.texts import map_texts, read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"

SPACE, LETTER, NUMBER, OTHER = range(4)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# What may follow an apostrophe as a piece of its own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

NO_PAIR = np.int64(1) << 60
FEW_PIECES = 16
FAN = 32  # children of a node in the tree of a single piece
CACHE_BITS = 20
CACHE_IDS = 1 << 23

Ranks = dict[bytes, int]


def read_ranks(spark: SparkSession, path: str) -> Ranks:
    """Ranks from a file with one base64 token and its rank per line."""
    lines = spark.read.text(path).toArrow()["value"].to_pylist() if "://" in path else open(path).read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def tokenizer_dir() -> str:
    """The folder of vocabulary files named by the environment."""
    return os.environ["TOKENIZER_DIR"]


def concatenated(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """pool[start:start + length] for each item, one after the other."""
    before = np.cumsum(lengths)
    total = int(before[-1]) if len(before) else 0
    return pool[np.repeat(starts - before + lengths, lengths) + np.arange(total)]


def characters_of(category: str) -> np.ndarray:
    """Code points of a Unicode category, by the tables of the tokenizer library.

    Python's own tables may be of an older Unicode version.
    """
    library = tiktoken.Encoding("category", pat_str=rf"\p{{{category}}}+", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    found = []
    for first in range(0, 0x110000, 0x800):  # in parts, as each byte becomes a number of its own
        if first != 0xD800:  # surrogates are no characters
            part = "".join(map(chr, range(first, first + 0x800)))
            found.append(library.decode_bytes(library.encode_ordinary(part)).decode())
    return np.frombuffer("".join(found).encode("utf-32-le"), dtype=np.uint32)


class _Pool:
    """Byte strings by id, stored end to end."""

    def __init__(self, strings: dict[int, bytes]) -> None:
        self.lengths = np.zeros(max(strings, default=0) + 1, dtype=np.int64)
        for i, string in strings.items():
            self.lengths[i] = len(string)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(strings[i] for i in sorted(strings)), dtype=np.uint8)

    def join(self, ids: np.ndarray, first: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The strings of all ids, and where each row's part starts."""
        lengths = self.lengths[ids]
        return memoryview(concatenated(self.data, self.starts[ids], lengths)), np.concatenate(([0], np.cumsum(lengths)))[first]


class _PairRanks:
    """Rank of the token that two adjacent tokens form, looked up for whole arrays."""

    def __init__(self, ranks: Ranks) -> None:
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 20 | right] = rank
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int64, len(pairs))
        self.tables = []
        factor = 0x9E3779B97F4A7C15
        while len(keys):
            slots = self._slots(keys, factor)
            table_keys, table_values = np.full(1 << 20, -1, dtype=np.int64), np.zeros(1 << 20, dtype=np.int32)
            table_keys[slots], table_values[slots] = keys, values
            self.tables.append((factor, table_keys, table_values))
            left_out = table_keys[slots] != keys
            keys, values = keys[left_out], values[left_out]
            factor = factor * 0xD1342543DE82EF95 + 2 & (1 << 64) - 1 | 1

    @staticmethod
    def _slots(keys: np.ndarray, factor: int) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(factor) >> np.uint64(44)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 20 | right
        out = np.full(len(keys), NO_PAIR)
        for factor, table_keys, table_values in self.tables:
            slots = self._slots(keys, factor)
            found = table_keys[slots] == keys
            out[found] = table_values[slots[found]]
        return out


class Encoder:
    """Encodes columns of texts to token ids and back; build one per worker."""

    def __init__(self, ranks: Ranks) -> None:
        self.ranks = ranks
        self.names = {rank: token for token, rank in ranks.items()}
        self.pair_ranks = _PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self.tokens = _Pool(self.names)
        self.decimals = _Pool({i: b"%d " % i for i in range(len(self.tokens.lengths))})
        self.classes = np.full(0x110000, OTHER, dtype=np.uint8)
        self.classes[characters_of("L")] = LETTER
        self.classes[characters_of("N")] = NUMBER
        self.classes[WHITE_SPACE] = SPACE
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(1 << CACHE_BITS, dtype=np.uint64)
        self.entry = np.zeros(1 << CACHE_BITS, dtype=np.int64)
        self.ids = np.zeros(CACHE_IDS, dtype=np.int32)
        self.starts = np.zeros(1 << CACHE_BITS, dtype=np.int64)
        self.lengths = np.zeros(1 << CACHE_BITS, dtype=np.int64)
        self.entries = self.used = 0

    def pieces(self, chunk: bytescan.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Byte starts of the split pattern's matches (and the end), and the firsts by row."""
        text = np.frombuffer(chunk.data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
        size = len(text)
        at_byte = np.append(np.flatnonzero((chunk.data & 0xC0) != 0x80), len(chunk.data))
        rows = np.searchsorted(at_byte, chunk.offsets)
        kind = self.classes[text]
        changes = np.ones(size + 1, dtype=bool)
        changes[1:-1] = kind[1:] != kind[:-1]
        row_start = np.zeros(size + 1, dtype=bool)
        row_start[rows] = True
        changes |= row_start
        blank = np.zeros(size + 1, dtype=bool)
        blank[1:] = text == 0x20
        white = kind == SPACE
        # Run starts, except after a plain space, which belongs to the piece it precedes ...
        start = changes[:-1] & (white | ~blank[:-1] | row_start[:-1])
        # ... and the last white space before a visible character.
        start |= white & changes[1:] & ~row_start[1:]
        for at in np.flatnonzero((text == 0x27) & start & changes[1:] & ~row_start[1:]):
            after = text[at + 1 : at + 3]
            for ending in CONTRACTIONS:
                end = at + 1 + len(ending)
                if end <= size and all(map(int.__eq__, after.tolist(), ending.encode())) and not row_start[at + 1 : end].any():
                    start[at + 1] = False
                    start[at + 2 : end] = False
                    if end < size:
                        start[end] |= kind[end] == LETTER
                    break
        starts = np.flatnonzero(start)
        return at_byte[np.append(starts, size)], np.searchsorted(starts, rows)

    def encode(self, chunk: bytescan.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows, one after the other, and the firsts by row."""
        if not len(chunk.data):
            return np.empty(0, np.int32), np.zeros(len(chunk.offsets), np.int64)
        edges, first = self.pieces(chunk)
        hashes = bytescan.span_hash(bytescan.prefix_hash(chunk.data), edges[:-1], edges[1:])
        if self.entries + len(hashes) > len(self.starts) or self.used + len(chunk.data) > len(self.ids):
            self._forget()
            if len(hashes) > len(self.starts) or len(chunk.data) > len(self.ids):
                self.starts, self.lengths = np.zeros((2, len(hashes)), dtype=np.int64)
                self.ids = np.zeros(len(chunk.data), dtype=np.int32)
        slots = (hashes >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
        entry = np.where(self.known[slots] == hashes, self.entry[slots], -1)
        unknown = np.flatnonzero(entry < 0)
        if len(unknown):
            new, at, inverse = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            at = unknown[at]
            ids, lengths = self._merge(chunk.data, edges[at], edges[at + 1])
            own = self.entries + np.arange(len(new))
            self.starts[own] = self.used + np.cumsum(lengths) - lengths
            self.lengths[own] = lengths
            self.ids[self.used : self.used + len(ids)] = ids
            self.used += len(ids)
            self.entries += len(new)
            entry[unknown] = own[inverse]
            self.known[slots[at]], self.entry[slots[at]] = new, own
            stored = self.known[slots[at]] == new
            self.entry[slots[at[stored]]] = own[stored]
        lengths = self.lengths[entry]
        return concatenated(self.ids, self.starts[entry], lengths), np.concatenate(([0], np.cumsum(lengths)))[first]

    def _merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge each piece data[start:end] to its token ids; pieces of similar length go together."""
        sizes = ends - starts
        lengths = np.zeros(len(starts), dtype=np.int64)
        widths = np.maximum(2, 1 << np.ceil(np.log2(sizes)).astype(np.int64))
        parts = []
        for width in np.unique(widths):
            own = np.flatnonzero(widths == width)
            for group in np.array_split(own, min(len(own), -(-len(own) * int(width) // (1 << 16)))):
                if len(group) < FEW_PIECES:
                    alone = [self._merge_alone(data[starts[i] : ends[i]]) for i in group]
                    lengths[group] = list(map(len, alone))
                    parts.append((group, np.concatenate(alone)))
                    continue
                ids = self._merge_equal(data, starts[group], sizes[group], int(width))
                lengths[group] = (ids >= 0).sum(axis=1)
                parts.append((group, ids[ids >= 0]))
        out = np.empty(lengths.sum(), dtype=np.int32)
        at = np.cumsum(lengths) - lengths
        for group, ids in parts:
            out[np.repeat(at[group] - np.cumsum(lengths[group]) + lengths[group], lengths[group]) + np.arange(len(ids))] = ids
        return out, lengths

    def _merge_equal(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
        position = np.arange(width)
        inside = position < sizes[:, None]
        ids = np.where(inside, self.byte_ids[data[np.minimum(starts[:, None] + position, len(data) - 1)]], -1)
        following = np.where(position + 1 < sizes[:, None], position + 1, -1)
        previous = np.broadcast_to(position - 1, ids.shape).copy()
        tree = np.full((len(ids), 2 * width), NO_PAIR)
        row, at = np.nonzero(following >= 0)
        ranks = self.pair_ranks(ids[row, at], ids[row, at + 1])
        # A node holds rank * width + position, so its minimum is the leftmost of the lowest ranks.
        tree[row, width + at] = np.where(ranks < NO_PAIR, ranks * width + at, NO_PAIR)
        level = width
        while level > 1:
            half = level // 2
            tree[:, half:level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level = half
        live = np.flatnonzero(tree[:, 1] < NO_PAIR)
        while len(live):
            rank, at = np.divmod(tree[live, 1], width)
            gone = following[live, at]
            after = following[live, gone]
            before = previous[live, at]
            ids[live, at], ids[live, gone] = rank, -1
            following[live, at] = after
            linked = after >= 0
            previous[live[linked], after[linked]] = at[linked]
            tree[live, width + gone] = NO_PAIR
            for left, right, has in ((at, after, linked), (before, at, before >= 0)):
                own = live[has]
                ranks = self.pair_ranks(ids[own, left[has]], ids[own, right[has]])
                tree[own, width + left[has]] = np.where(ranks < NO_PAIR, ranks * width + left[has], NO_PAIR)
            tree[live[~linked], width + at[~linked]] = NO_PAIR
            nodes = [width + gone, width + at, width + np.maximum(before, 0)]
            for _ in range(width.bit_length() - 1):
                nodes = [node // 2 for node in nodes]
                for node in nodes:
                    tree[live, node] = np.minimum(tree[live, 2 * node], tree[live, 2 * node + 1])
            live = live[tree[live, 1] < NO_PAIR]
        return ids

    def _merge_alone(self, piece: np.ndarray) -> np.ndarray:
        """Merge one piece by a tree of plain numbers, which suits single updates."""
        size, nothing = len(piece), int(NO_PAIR)
        start = self.byte_ids[piece]
        ranks = self.pair_ranks(start[:-1], start[1:])
        leaves = [*np.where(ranks < NO_PAIR, ranks * size + np.arange(size - 1), NO_PAIR).tolist(), nothing]
        levels = [leaves]
        while len(levels) == 1 or len(levels[-1]) > 1:
            levels.append([min(levels[-1][i : i + FAN]) for i in range(0, len(levels[-1]), FAN)])
        steps, root = list(zip(levels[:-1], levels[1:], strict=True)), levels[-1]
        ids, following, previous = start.tolist(), list(range(1, size + 1)), list(range(-1, size - 1))
        names, known = self.names, self.ranks

        def update(leaf: int, left: int, right: int) -> None:
            rank = known.get(names[ids[left]] + names[ids[right]]) if left >= 0 and right < size else None
            leaves[leaf] = nothing if rank is None else rank * size + leaf
            for below, above in steps:
                leaf //= FAN
                lowest = min(below[leaf * FAN : leaf * FAN + FAN])
                if above[leaf] == lowest:
                    return
                above[leaf] = lowest

        while root[0] < nothing:
            rank, at = divmod(root[0], size)
            gone, before = following[at], previous[at]
            after = following[gone]
            ids[at], ids[gone], following[at] = rank, -1, after
            if after < size:
                previous[after] = at
            update(gone, -1, size)
            update(at, at, after)
            if before >= 0:
                update(before, before, at)
        merged = np.array(ids, dtype=np.int64)
        return merged[merged >= 0]

    def decode(self, ids: np.ndarray, first: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """Bytes of all rows' ids, and where each row's part starts."""
        return self.tokens.join(ids, first)


def encoder_once(ranks: Ranks):
    """A function that returns the worker's encoder and builds it at the first call."""
    built: list[Encoder] = []

    def get() -> Encoder:
        if not built:
            built.append(Encoder(ranks))
        return built[0]

    return get


def encode_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Each row's token ids: doc_id, ids. A null or empty text has none."""
    encoder = encoder_once(ranks)

    def compute(texts: pa.Array) -> dict[str, object]:
        parts, offsets, total = [np.empty(0, np.int32)], [np.zeros(1, np.int64)], 0
        for chunk in bytescan.chunks(texts):
            ids, first = encoder().encode(chunk)
            parts.append(ids)
            offsets.append(first[1:] + total)
            total += len(ids)
        offsets = np.concatenate(offsets).astype(np.int32)
        return {"ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))}

    return map_texts(docs, compute, "ids array<int>")


def digest_texts(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode each row's text, decode the ids again, and return counts and digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    space) and decoded_sha256 (of the decoded bytes), both as lowercase hex.
    """
    encoder = encoder_once(ranks)

    def compute(texts: pa.Array) -> dict[str, object]:
        counts, written, decoded = [], [], []
        for chunk in bytescan.chunks(texts):
            ids, first = encoder().encode(chunk)
            counts.append(np.diff(first))
            text, at = encoder().decimals.join(ids, first)
            written += [hashlib.sha256(text[a : max(a, b - 1)]).hexdigest() for a, b in zip(at[:-1], at[1:], strict=True)]
            text, at = encoder().decode(ids, first)
            decoded += [hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:], strict=True)]
        return {"n_tokens": np.concatenate([np.empty(0, np.int64), *counts]), "ids_sha256": written, "decoded_sha256": decoded}

    return map_texts(docs, compute, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def digest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document under the 50k byte-level vocabulary."""
    ranks = read_ranks(spark, os.path.join(tokenizer_dir(), RANKS_FILE))
    return digest_texts(read_table(spark, tables_dir, "documents"), ranks)
