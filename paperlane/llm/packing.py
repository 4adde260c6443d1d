"""Packing tokenised documents into fixed-length training sequences.

Sequences are filled by minimum bin slack: the longest piece left opens a
sequence, and a subset-sum over the available lengths, kept as the bits of one
integer, finds the combination that fills the rest best. Pieces of equal length
are interchangeable, so all decisions need only the number of pieces of each
length: at most CAPACITY counts, whatever the size of the corpus. The resulting
recipe (this combination, that many times) is then dealt out to the pieces by
their running number among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperlane.llm import bpe, bytescan
from paperlane.llm.texts import map_batches, read_table
from paperlane.llm.work import stored

CAPACITY = 1024
END_ID = 2

PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long"


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """The combination of available lengths whose sum comes closest to `room` without passing it."""
    reachable, layers, limit = 1, [], (1 << room + 1) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        before = reachable
        for _ in range(min(int(counts[length]), room // length)):
            grown = (reachable | reachable << length) & limit
            if grown == reachable:
                break
            reachable = grown
        layers.append((length, before))
        if reachable >> room:
            break
    total, chosen = reachable.bit_length() - 1, {}
    for length, before in reversed(layers):
        while not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


class Recipe:
    """Where the k-th piece of each length goes."""

    def __init__(self, counts: np.ndarray, capacity: int) -> None:
        left = counts.astype(np.int64).copy()
        runs: list[tuple[int, int, int, int, int]] = []
        used, sequences = np.zeros_like(left), 0
        while left.any():
            longest = int(np.flatnonzero(left)[-1])
            left[longest] -= 1
            chosen = fullest(left, capacity - longest)
            left[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            times = min(int(left[length]) // copies for length, copies in chosen.items())
            offset = 0
            for length, copies in sorted(chosen.items(), reverse=True):
                runs.append((length, int(used[length]), sequences, copies, offset))
                used[length] += copies * times
                left[length] -= copies * times
                offset += length * copies
            sequences += times
        self.sequences = sequences
        runs.sort()
        self.lengths, self.firsts, self.bases, self.copies, self.offsets = np.array(runs, dtype=np.int64).reshape(-1, 5).T

    def place(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, given their lengths and running numbers among equal lengths."""
        shift = 48
        run = np.searchsorted(self.lengths << shift | self.firsts, lengths << shift | numbers, side="right") - 1
        turn, copy = np.divmod(numbers - self.firsts[run], self.copies[run])
        return self.bases[run] + turn, self.offsets[run] + copy * lengths


def cut_documents(docs: DataFrame, ranks: bpe.Ranks, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenise each text, add the end id, and cut what is longer than a sequence.

    Only the first piece of a long document may be shorter than a sequence. A
    null or empty text gives one piece with the end id alone. `part` and
    `number` count the pieces of equal length within each task.
    """
    rows = docs.select("doc_id", "text")
    added = f"{PIECE_COLUMNS}, {'ids array<int>, ' * with_ids}part int, number long"
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.encoder_once(ranks)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            for chunk in bytescan.chunks(batch.column(1)):
                ids, first = encoder().encode(chunk)
                ids = np.insert(ids, first[1:], END_ID)
                first = first + np.arange(len(first))
                totals = np.diff(first)
                pieces = -(-totals // capacity)
                row = np.repeat(np.arange(len(totals)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                shortest = (totals - capacity * (pieces - 1))[row]
                lengths = np.where(piece == 0, shortest, capacity)
                starts = np.where(piece == 0, 0, shortest + capacity * (piece - 1))
                edges = np.append(first[row] + starts, len(ids))
                raw = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                order = np.argsort(lengths, kind="stable")
                counts = np.bincount(lengths, minlength=capacity + 1)
                numbers = np.empty(len(lengths), dtype=np.int64)
                numbers[order] = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
                numbers += seen[lengths]
                seen += counts
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(chunk.first_row + row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                        *([pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(ids.astype(np.int32)))] * with_ids),
                        pa.array(np.full(len(row), part, dtype=np.int32)),
                        pa.array(numbers),
                    ],
                    names=schema.names,
                )

    return map_batches(rows, run, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored pieces that carry length, part and number."""
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(counts.withColumn("first", F.coalesce(F.sum("pieces").over(before), F.lit(0))))
    totals = np.zeros(capacity + 1, dtype=np.int64)
    for row in firsts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():
        totals[row["length"]] = row["pieces"]
    recipe = Recipe(totals, capacity)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([*map(pa.array, recipe.place(lengths.to_numpy(), numbers.to_numpy()))], ["sequence_id", "offset"])

    # Only the lengths and numbers go to Python; the ids stay where they are.
    kept = [name for name in pieces.columns if name not in ("part", "number")]
    numbered = pieces.join(firsts.drop("pieces"), ["length", "part"])
    placed = numbered.select(*kept, place("length", F.col("number") + F.col("first")).alias("placed"))
    return placed.select(*kept, "placed.*")


def pack_texts(docs: DataFrame, ranks: bpe.Ranks, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack all texts: doc_id, piece, start, length, ids_crc32, the ids if asked for, sequence_id, offset.

    Repeated rows and rows with null ids are packed like any other.
    """
    return pack(stored(cut_documents(docs, ranks, capacity, with_ids)), capacity)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of at most 1024 tokens under the 50k byte-level vocabulary."""
    ranks = bpe.read_ranks(spark, os.path.join(bpe.tokenizer_dir(), bpe.RANKS_FILE))
    return pack_texts(read_table(spark, tables_dir, "documents"), ranks)
