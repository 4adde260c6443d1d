"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word shingles. Each of several independent trees
branches the documents by minwise tokens: documents that agree on the tree's
first tokens share a node, a node that is still large branches by further
tokens, and the documents of a small node are all compared. Comparing uses
short signatures; documents that look similar, directly or through others, form
a family. Within each family the full shingle sets decide which documents are
linked. Documents with equal sets are one node throughout, so that exact
copies, however many, cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperlane.llm import bytescan, keyfilter
from paperlane.llm.components import connected, local_components
from paperlane.llm.texts import map_batches, read_table
from paperlane.llm.work import stored


@dataclass(frozen=True)
class Similarity:
    """What counts as near, and the size of the search.

    Two documents are linked if their shingle sets have at least `percent` per
    cent of their union in common. Signatures of `tokens` minwise tokens allow
    for an error of `slack` per cent.
    """

    words: int = 5
    percent: int = 80
    slack: int = 15
    tokens: int = 96
    trees: int = 12
    small_node: int = 64
    family_shingles: int = 8_000_000


def distinct_shingles(chunk: bytescan.Chunk, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct shingles in ascending order, and the firsts by row."""
    lowered = bytescan.Chunk(chunk.first_row, bytescan.LOWER_ASCII[chunk.data], chunk.offsets)
    starts, ends, first = bytescan.words(lowered)
    hashes, first = bytescan.shingles(bytescan.span_hash(bytescan.prefix_hash(lowered.data), starts, ends), first, words)
    parts = [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return np.concatenate([np.empty(0, np.uint64), *parts]), np.concatenate(([0], np.cumsum([len(x) for x in parts]))).astype(np.int64)


def signatures(hashes: np.ndarray, first: np.ndarray, tokens: int) -> np.ndarray:
    """One byte of each of `tokens` minwise tokens per row; rows without shingles are all zero."""
    out = np.zeros((len(first) - 1, tokens), dtype=np.uint8)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        random = np.random.default_rng(17)
        factors, shifts = random.integers(0, 1 << 31, (2, tokens), dtype=np.uint32)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        for token in range(tokens):
            lowest = np.minimum.reduceat(short * (factors[token] * np.uint32(2) + np.uint32(1)) + shifts[token], first[filled])
            out[filled, token] = (lowest * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


def _binary(matrix: np.ndarray) -> pa.Array:
    size = matrix.shape[1]
    offsets = pa.array(np.arange(len(matrix) + 1, dtype=np.int32) * size)
    return pa.Array.from_buffers(pa.binary(), len(matrix), [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(matrix))])


def _row_key():
    """Identifies a row by its id and text, also where ids are null or repeated."""
    return F.xxhash64("doc_id", "text")


def summarise(docs: DataFrame, near: Similarity) -> DataFrame:
    """Per row: doc_id, row_key, n_shingles, set_key (equal for equal sets) and signature."""
    rows = docs.select("doc_id", _row_key().alias("row_key"), "text")
    added = StructType.fromDDL("row_key long, n_shingles long, set_key long, signature binary")
    schema = StructType([rows.schema["doc_id"], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bytescan.chunks(batch.column(2)):
                hashes, first = distinct_shingles(chunk, near.words)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(bytescan.mix(hashes ^ np.uint64(0x5851F42D4C957F2D)))))
                sizes = np.diff(first)
                keys = bytescan.mix(total[first[1:]] - total[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                own = [column.slice(chunk.first_row, len(chunk)) for column in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(sizes), pa.array(keys), _binary(signatures(hashes, first, near.tokens))], names=schema.names
                )

    return map_batches(rows, run, schema)


def alike_in_tree(marks: np.ndarray, near: Similarity) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of similar rows among sorted signatures whose leading bytes are a tree's path.

    Large nodes branch by two more tokens at a time. A node that stays large
    after a quarter of the tokens holds close copies; there each row meets its
    neighbours in the order of the remaining tokens, and the node's first row.
    """
    needed = near.tokens * (near.percent - near.slack) / 100
    found = [np.empty((2, 0), dtype=np.int64)]

    def compare(left: np.ndarray, right: np.ndarray) -> None:
        for at in range(0, len(left), 1 << 16):
            a, b = left[at : at + (1 << 16)], right[at : at + (1 << 16)]
            alike = (marks[a] == marks[b]).sum(axis=1) >= needed
            found.append(np.stack((a[alike], b[alike])))

    rows, depth, last = np.arange(len(marks)), 2, near.tokens // 4
    while len(rows):
        node = np.concatenate(([0], np.cumsum((marks[rows[1:], :depth] != marks[rows[:-1], :depth]).any(axis=1))))
        sizes = np.bincount(node)
        small = (sizes <= near.small_node)[node]
        final = depth >= last
        members, nodes = (rows, node) if final else (rows[small], node[small])
        for apart in range(1, min(near.small_node, len(members))):
            same = np.flatnonzero(nodes[apart:] == nodes[:-apart])
            if not len(same):
                break
            compare(members[same], members[same + apart])
        if final:
            heads = rows[np.searchsorted(node, node)]
            compare(heads[heads != rows], rows[heads != rows])
            break
        rows, depth = rows[~small], depth + 2
    return tuple(np.concatenate(found, axis=1))


def family_edges(sets: DataFrame, near: Similarity) -> DataFrame:
    """Edges (a, b) that connect the set_keys of each tree's similar documents."""
    orders = [np.random.default_rng(100 + tree).permutation(near.tokens) for tree in range(near.trees)]

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = _marks(batch.column(1), near.tokens)
            for tree, order in enumerate(orders):
                paths = np.concatenate((np.full((len(marks), 1), tree, np.uint8), marks[:, order]), axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), _binary(paths)], names=["set_key", "path"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, marks = batch.column(0).to_numpy(), _marks(batch.column(1), near.tokens + 1)
            for tree in np.unique(marks[:, 0]):
                own = marks[:, 0] == tree
                roots = local_components(int(own.sum()), *alike_in_tree(marks[own, 1:], near))
                moved = np.flatnonzero(roots != np.arange(len(roots)))
                yield pa.RecordBatch.from_arrays([pa.array(keys[own][moved]), pa.array(keys[own][roots[moved]])], names=["a", "b"])

    paths = map_batches(sets.select("set_key", "signature"), branch, "set_key long, path binary")
    return map_batches(paths.repartitionByRange("path").sortWithinPartitions("path"), compare, "a long, b long")


def _marks(column: pa.Array, size: int) -> np.ndarray:
    if not len(column):
        return np.empty((0, size), dtype=np.uint8)
    _, offsets, data = column.buffers()
    start = np.frombuffer(offsets, dtype=np.int32)[column.offset]
    return np.frombuffer(data, dtype=np.uint8)[start : start + len(column) * size].reshape(-1, size)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one connected with it by links of at least `percent` per cent similarity.

    Goes from set to set and compares each only with those not reached yet, so
    that a family of close copies takes little more than one pass.
    """
    sizes = np.array([len(x) for x in sets])
    values, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    edges = np.concatenate(([0], np.cumsum(sizes)))
    roots, marked = np.full(len(sets), -1), np.zeros(len(values), dtype=np.int64)
    waiting = np.arange(len(sets))
    held, held_first = shingle, edges[:-1]

    def gather(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [shingle[edges[row] : edges[row + 1]] for row in rows]
        return np.concatenate([np.empty(0, np.int64), *parts]), np.cumsum(sizes[rows]) - sizes[rows]

    for seed in range(len(sets)):
        if roots[seed] >= 0:
            continue
        roots[seed], queue = seed, [seed]
        while queue:
            open_rows = roots[waiting] < 0
            if 2 * open_rows.sum() <= len(waiting):
                waiting = waiting[open_rows]
                held, held_first = gather(waiting)
            if not len(waiting):
                break
            row = queue.pop()
            own = shingle[edges[row] : edges[row + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[held], held_first)
            marked[own] = 0
            near = (100 * common >= percent * (sizes[row] + sizes[waiting] - common)) & (roots[waiting] < 0)
            roots[waiting[near]] = seed
            queue += waiting[near].tolist()
    return roots


def confirmed_edges(docs: DataFrame, rows: DataFrame, families: DataFrame, near: Similarity) -> DataFrame:
    """Edges (a, b) between set_keys that full shingle sets connect.

    One document of each distinct set goes to its family's task. A family with
    more shingles than fit one task is dealt into blocks, and every two blocks meet.
    """
    sets = rows.groupBy("set_key").agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n_shingles"))
    members = families.select(F.col("node").alias("set_key"), F.col("root").alias("family"))
    members = members.union(members.select("family", "family").distinct()).join(sets, "set_key")
    blocks = F.ceil(2 * F.sum("n_shingles") / near.family_shingles)
    sized = members.groupBy("family").agg(F.when(F.sum("n_shingles") <= near.family_shingles, 1).otherwise(blocks).cast("int").alias("blocks"))
    members = stored(members.join(sized, "family").select("row_key", "set_key", "family", "blocks"))

    wanted = keyfilter.build(members, "row_key")

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keyfilter.passes(wanted, batch.column(0).to_numpy().view(np.uint64))))

    texts = map_batches(docs.select(_row_key().alias("row_key"), "text"), pick, "row_key long, text string")
    texts = texts.join(members.hint("merge"), "row_key")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bytescan.chunks(batch.column(0)):
                hashes, first = distinct_shingles(chunk, near.words)
                held = pa.array([hashes[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
                own = [column.slice(chunk.first_row, len(chunk)) for column in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*own, held], names=["set_key", "family", "blocks", "shingles"])

    shingled = map_batches(texts.select("text", "set_key", "family", "blocks"), shingle, "set_key long, family long, blocks int, shingles binary")
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != F.col("block")) | (F.col("blocks") == 1))
    dealt = shingled.withColumn("block", block).withColumn("other", F.explode(others))
    dealt = dealt.select("set_key", "shingles", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def confirm(group: pa.Table) -> pa.Table:
        keys, at = np.unique(group["set_key"].to_numpy(), return_index=True)
        held = group["shingles"].take(pa.array(at)).to_pylist()
        roots = linked_sets([np.frombuffer(x, dtype=np.uint64) for x in held], near.percent)
        moved = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.table({"a": keys[moved], "b": keys[roots[moved]]})

    return dealt.groupBy("family", "low", "high").applyInArrow(confirm, "a long, b long")


def group_documents(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """Per row: doc_id, row_key, n_shingles, component_id, kept and root.

    root is equal for all rows of a component, also where ids are missing.

    component_id is the smallest doc_id that links lead to, and kept tells
    whether it is the row's own. A null, empty or wordless text has no shingles
    and no links. Rows without an id take part, but are kept only if their
    component has no id at all.
    """
    rows = stored(summarise(docs, near))
    sets = rows.where("n_shingles > 0").groupBy("set_key").agg(F.first("signature").alias("signature"))
    families = stored(connected(family_edges(sets, near)))
    roots = connected(confirmed_edges(docs, rows, families, near))

    firsts = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    rooted = stored(firsts.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key")))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("lowest"))
    named = stored(rooted.join(lowest, "root").select("set_key", "lowest", "root"))
    component = F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("doc_id"))
    joined = rows.drop("signature").join(named, "set_key", "left").withColumn("component_id", component)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return joined.select("doc_id", "row_key", "n_shingles", "component_id", kept, F.coalesce("root", "row_key").alias("root"))


def drop_near_duplicates(docs: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    That is the one with the smallest id. Where rows share that id, or none has
    one, a hash of id and text decides. Texts without words are their own groups.
    """
    grouped = group_documents(docs, near).where("kept")
    kept = stored(grouped.groupBy("root", F.col("n_shingles") > 0).agg(F.min("row_key").alias("row_key")).select("row_key"))
    rows = docs.select(_row_key().alias("row_key"), F.struct(*docs.columns).alias("own"))
    return rows.join(kept.hint("merge"), "row_key").dropDuplicates(["row_key"]).select("own.*")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 85 % alike."""
    grouped = group_documents(read_table(spark, tables_dir, "documents"), Similarity(words=3, percent=85))
    return grouped.drop("row_key", "root")
