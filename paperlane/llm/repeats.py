"""Passages that stand in more than one place of a corpus, to the byte.

Every string of WINDOW bytes that starts in two places is found by grouping the
strings by hashes, coarse ones first, and going on only with groups that still
have two members. The strings themselves are never put in order of their bytes.

1. The first hash of a string is that of its anchor: of its pieces of ANCHOR
   bytes, the one with the smallest hash. Neighbouring strings mostly share
   their anchor, so only one entry per anchor has to be counted. An anchor that
   stands in one place alone settles all its strings as unique.
2. The second hash is that of the whole passage of neighbouring strings with the
   same anchor. Passages that are equal throughout are settled as repeated.
3. What is left are passages that are alike in part, at the edges of copies and
   around edits. Only of these are the bytes brought together, one example of
   each passage, and the hashes of their strings compared.

Equality is that of 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperlane.llm import bytescan, keyfilter
from paperlane.llm.texts import map_batches, read_table
from paperlane.llm.work import stored

WINDOW = 200
ANCHOR = 64
GROUP_PASSAGES = 40_000


def passages(chunk: bytescan.Chunk, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one anchor: first window, number of windows, anchor hash, row."""
    size, span = len(chunk.data), WINDOW - ANCHOR + 1
    if size < WINDOW:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    at = np.arange(size - ANCHOR + 1)
    hashes = bytescan.raw_hash(prefix, at, at + ANCHOR)
    # The low bits hold the position from the end, so that of equal hashes the last one is the smallest.
    low = np.uint64((1 << max(22, size.bit_length())) - 1)
    keys = (hashes & ~low) | (low - at.astype(np.uint64))
    padded = np.full(-(-len(keys) // span) * span, np.uint64(0xFFFFFFFFFFFFFFFF))
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, span)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = size - WINDOW + 1
    anchors = (low - (np.minimum(backward[:windows], forward[span - 1 : span - 1 + windows]) & low)).astype(np.int64)

    counts = np.maximum(np.diff(chunk.offsets) - WINDOW + 1, 0)
    rows = np.repeat(np.arange(len(chunk)), counts)
    starts = np.arange(len(rows)) + np.repeat(chunk.offsets[:-1] - np.cumsum(counts) + counts, counts)
    anchors = anchors[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return starts[first], np.diff(np.append(first, len(starts))), bytescan.mix(hashes[anchors[first]]), rows[first]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _place(row_keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Identifies a passage's place in the corpus."""
    return bytescan.mix(row_keys.view(np.uint64) ^ bytescan.mix(starts.astype(np.uint64) + np.uint64(1)))


def _scan(docs: DataFrame, columns: str, emit: Callable[..., list[pa.Array]]) -> DataFrame:
    """Run `emit` over the passages of every text; it gets their places, sizes, anchors, passage hashes and bytes."""
    schema = StructType.fromDDL(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_keys = batch.column(0).to_numpy()
            for chunk in bytescan.chunks(batch.column(1)):
                prefix = bytescan.prefix_hash(chunk.data)
                starts, sizes, anchors, rows = passages(chunk, prefix)
                whole = bytescan.span_hash(prefix, starts, starts + sizes + WINDOW - 1)
                keys = row_keys[chunk.first_row + rows]
                yield pa.RecordBatch.from_arrays(emit(chunk.data, starts, starts - chunk.offsets[rows], sizes, anchors, whole, keys), names=schema.names)

    return map_batches(docs.select(_row_key().alias("row_key"), "text"), run, schema)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_windows(data: np.ndarray, first: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For passages stored end to end, which windows (by start) occur more than once in their group."""
    counts = np.diff(first) - WINDOW + 1
    starts = np.arange(counts.sum()) + np.repeat(first[:-1] - np.cumsum(counts) + counts, counts)
    hashes = bytescan.span_hash(bytescan.prefix_hash(data), starts, starts + WINDOW)
    hashes ^= np.repeat(bytescan.mix(groups.view(np.uint64)), counts)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), dtype=bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _order_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find repeated windows within groups of passages; the rows come sorted by group."""

    def settle(rows: pa.Table) -> pa.RecordBatch:
        held = rows["bytes"].combine_chunks()
        first = np.frombuffer(held.buffers()[1], dtype=np.int32)[held.offset : held.offset + len(held) + 1].astype(np.int64)
        data = np.frombuffer(held.buffers()[2], dtype=np.uint8)[first[0] : first[-1]]
        flags = repeated_windows(data, first - first[0], rows["part"].to_numpy())
        edges = np.concatenate(([0], np.cumsum(np.diff(first) - WINDOW + 1)))
        some = np.flatnonzero(np.add.reduceat(flags, edges[:-1], dtype=np.int64))
        found = pa.array([flags[edges[i] : edges[i + 1]].tobytes() for i in some], pa.binary())
        return pa.RecordBatch.from_arrays([rows["passage"].combine_chunks().take(pa.array(some)), found], names=["passage", "flags"])

    open_rows: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if open_rows is None else pa.concat_tables([open_rows, table])
        groups = table["part"].to_numpy()
        cut = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
        if cut:
            yield settle(table.slice(0, cut))
        open_rows = table.slice(cut)
    if open_rows is not None and len(open_rows):
        yield settle(open_rows)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Per row with repeated windows: row_key and places, a list of (start, size, flags).

    A place holds `size` windows from byte `start` on; `flags` has a byte for
    each that is not 0 if the window is repeated, or is null if all are.
    """
    counted = _scan(docs, "anchor long", lambda data, at, start, size, anchor, whole, key: [_signed(anchor)])
    often = keyfilter.build(stored(counted.groupBy("anchor").count().where("count > 1").select("anchor")), "anchor")

    def shared(data, at, start, size, anchor, whole, key):
        use = keyfilter.passes(often, anchor)
        return [_signed(x[use]) for x in (whole, anchor, _place(key, start))]

    known = _scan(docs, "passage long, anchor long, place long", shared).groupBy("passage")
    known = stored(known.agg(F.count(F.lit(1)).alias("copies"), F.min("anchor").alias("anchor"), F.min("place").alias("place")))
    mixed = stored(known.groupBy("anchor").count().where("count > 1"))
    examples = keyfilter.build(known.join(mixed.select("anchor"), "anchor", "left_semi").select("place"), "place")
    # An anchor with very many different passages has them dealt into parts of which every two meet.
    hot = {row["anchor"]: -(-2 * row["count"] // GROUP_PASSAGES) for row in mixed.where(F.col("count") > GROUP_PASSAGES).collect()}

    def brought(data, at, start, size, anchor, whole, key):
        use = np.flatnonzero(keyfilter.passes(often, anchor) & keyfilter.passes(examples, _place(key, start)))
        parts, rows = [anchor[use].view(np.int64)], [use]
        if hot:
            split = np.isin(parts[0], list(hot))
            rows, parts = [use[~split]], [parts[0][~split]]
            for row in use[split]:
                blocks = hot[int(anchor[row : row + 1].view(np.int64)[0])]
                own, others = int(whole[row] % np.uint64(blocks)), np.arange(blocks, dtype=np.uint64)
                others = others[others != own]
                pairs = np.minimum(others, np.uint64(own)) * np.uint64(blocks) + np.maximum(others, np.uint64(own))
                parts.append(bytescan.mix(anchor[row] ^ bytescan.mix(pairs + np.uint64(1))).view(np.int64))
                rows.append(np.full(len(pairs), row))
        rows = np.concatenate(rows)
        lengths = size[rows] + WINDOW - 1
        held = [data[a : a + n].tobytes() for a, n in zip(at[rows], lengths, strict=True)]
        return [pa.array(np.concatenate(parts)), _signed(whole[rows]), pa.array(held, pa.binary())]

    grouped = _scan(docs, "part long, passage long, bytes binary", brought).repartition("part").sortWithinPartitions("part")
    partly = map_batches(grouped, _order_groups, "passage long, flags binary")
    settled = known.where("copies > 1").select("passage", F.lit(None).cast("binary").alias("flags"))
    repeated = stored(settled.union(partly.join(known.where("copies = 1").select("passage"), "passage", "left_semi")))

    def placed(data, at, start, size, anchor, whole, key):
        use = keyfilter.passes(often, anchor)
        return [_signed(whole[use]), pa.array(key[use]), pa.array(start[use].astype(np.int32)), pa.array(size[use].astype(np.int32))]

    found = _scan(docs, "passage long, row_key long, start int, size int", placed).join(repeated, "passage")
    return found.groupBy("row_key").agg(F.collect_set(F.struct("start", "size", "flags")).alias("places"))


def covered(size: int, places: list[dict]) -> np.ndarray:
    """Which of a text's bytes are part of a repeated window."""
    starts = np.zeros(size + 1, dtype=np.int64)
    for place in places:
        flags = place["flags"]
        starts[place["start"] : place["start"] + place["size"]] |= 1 if flags is None else np.frombuffer(flags, dtype=np.uint8) != 0
    total = np.concatenate((np.zeros(WINDOW, dtype=np.int64), np.cumsum(starts[:-1])))
    return total[WINDOW:] > total[:-WINDOW]


def _with_places(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns and, last, the row's places, under a name that none of the columns has."""
    rows = docs.select(_row_key().alias("row_key"), F.struct(*columns).alias("own"))
    last = "_".join(("places", *columns))
    return rows.join(find_repeats(docs), "row_key", "left").select("own.*", F.col("places").alias(last))


def measure_repeats(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans and the digest of the bytes that stay.

    A byte is removed if a repeated window covers it, in every place where the
    window stands. A null text counts as empty. Repeated rows are copies of
    each other like any two documents.
    """
    joined = _with_places(docs, ["doc_id", "text"])
    schema = StructType([joined.schema["doc_id"], *StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, places in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                gone = covered(len(data), places.as_py() or []) if places.is_valid else np.zeros(len(data), dtype=bool)
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                out.append((len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
            columns = [list(x) for x in zip(*out, strict=True)] or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in columns[:3]), pa.array(columns[3], pa.string())], names=schema.names)

    return map_batches(joined, run, schema)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut out of the texts; null texts stay null.

    Characters of which a window covers only some bytes go as a whole.
    """
    joined = _with_places(docs, docs.columns)
    names = docs.columns
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, places = batch.columns
            texts = columns[at].to_pylist()
            for i in np.flatnonzero(places.is_valid()):
                data = np.frombuffer(texts[i].encode(), dtype=np.uint8)
                texts[i] = data[~covered(len(data), places[int(i)].as_py())].tobytes().decode(errors="ignore")
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return map_batches(joined, run, docs.schema)


def measure_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to passages of 200 bytes that also stand elsewhere."""
    return measure_repeats(read_table(spark, tables_dir, "documents"))
