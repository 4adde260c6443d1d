"""A prefix trie over conversations, with what sharing each prefix would save.

Conversations that begin with the same turns share nodes. Spark deals the
conversations out in ranges of their turn-id sequences, so that members of a
node lie next to each other. Within a range, padded matrices of turn ids are
put in order by numpy's lexsort; a node starts where a row differs from the one
before in this turn or an earlier one, and one reduceat per measure sums up the
nodes of all depths. Nodes at the ends of a range may go on in the next one:
their sums, and what depends on the neighbour across the border, are combined
afterwards. Turns are compared by 64-bit hashes of role and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.llm import bytescan
from paperlane.llm.work import stored

SHARD_TURNS = 1 << 18
"""A task holds about this many turns at a time, or one longer conversation."""

MATRIX_WIDTH = 16
_PAD = np.iinfo(np.int64).min

NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_LISTS = ("end_ids", "first_ids", "first_sizes", "last_ids")
_PART = pa.schema([
    *[(name, pa.int64()) for name in ("key", "parent", "depth", "conv_id", "parent_conv_id", *_SUMS, "shard")],
    ("ends_sha256", pa.string()),
    *[(name, pa.list_(pa.int64())) for name in _LISTS],
])
_PART_SQL = ", ".join(
    f"{name} {'string' if name == 'ends_sha256' else 'array<long>' if name in _LISTS else 'long'}" for name in _PART.names)


def digest(conv_ids: list[int]) -> str:
    """SHA-256 of ids in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, conv_ids)).encode()).hexdigest()


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, and the ids and lengths of its turns in order."""
    turn = F.struct(
        F.col("turn"),
        F.greatest(F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), F.lit(_PAD + 1)).alias("id"),
        F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("size"),
    )
    rows = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col("conv_id").isNotNull()).select(
            F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes"))


def sort_rows(convs: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Order of rows by their ids, shorter ones first, then by conversation.

    Columns are compared in blocks, each a padded matrix of the rows that reach
    it, so one very long row does not widen the matrix of all others.
    """
    first = np.cumsum(lengths) - lengths
    order = np.lexsort((convs, lengths > 0))
    group, depth = np.zeros(len(convs), dtype=np.int64), 0
    places = np.flatnonzero(lengths[order] > 0)
    while len(places):
        rows = order[places]
        at = depth + np.arange(MATRIX_WIDTH)
        inside = at < lengths[rows, None]
        matrix = np.where(inside, ids[np.where(inside, first[rows, None] + at, 0)], _PAD)
        depth += MATRIX_WIDTH
        longer = lengths[rows] > depth
        within = np.lexsort((convs[rows], longer, *matrix.T[::-1], group[places]))
        order[places], matrix, longer = rows[within], matrix[within], longer[within]
        changed = np.ones(len(places), dtype=np.int64)
        changed[1:] = (matrix[1:] != matrix[:-1]).any(axis=1) | (group[places[1:]] != group[places[:-1]])
        group[places] = np.cumsum(changed)
        places = places[longer]
    return order


def shared_turns(lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """How many leading turns each row has in common with the row before; -1 for the first."""
    first = np.cumsum(lengths) - lengths
    both = np.minimum(lengths[1:], lengths[:-1])
    row = np.repeat(np.arange(len(both)), both)
    at = np.arange(len(row)) - np.repeat(np.cumsum(both) - both, both)
    differs = ids[first[row + 1] + at] != ids[first[row] + at]
    common = both.copy()
    np.minimum.at(common, row[differs], at[differs])
    return np.concatenate(([-1], common))


def path_keys(lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Hashes of each row's prefixes, from the empty one to the whole row."""
    offsets = np.concatenate(([0], np.cumsum(lengths + 1)))
    depth = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths + 1)
    steps = np.zeros(offsets[-1], dtype=np.uint64)
    steps[depth > 0] = ids.view(np.uint64)
    steps = np.where(depth > 0, bytescan.mix(steps + depth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), np.uint64(0))
    total = np.cumsum(steps)
    return bytescan.mix(total - np.repeat(total[offsets[:-1]], lengths + 1)).view(np.int64)


def shard_nodes(convs: np.ndarray, lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> dict[str, object]:
    """The nodes of sorted rows, by column.

    A node that holds the first or last row may go on outside: it carries the
    ids of conversations that end in it instead of their digest, and lacks what
    the first row adds to its ancestors and whether the last row is a leaf.
    """
    count = len(convs)
    offsets = np.concatenate(([0], np.cumsum(lengths + 1)))
    row = np.repeat(np.arange(count), lengths + 1)
    depth = np.arange(offsets[-1]) - offsets[row]
    read = np.zeros(offsets[-1], dtype=np.int64)  # characters of the turns up to each depth
    read[depth > 0] = sizes
    read = np.cumsum(read)
    read -= read[offsets[row]]
    common = shared_turns(lengths, ids)
    leaf = np.append(common[1:] < lengths[:-1], False)

    by_depth = np.argsort(depth, kind="stable")
    row, depth = row[by_depth], depth[by_depth]
    starts = np.flatnonzero(depth > common[row])
    known = row > 0
    before = read[offsets[row] + np.maximum(depth - 1, 0)]
    saved = np.where(known & (depth <= common[row]), read[offsets[row] + np.maximum(common[row], 0)] - before, 0)
    children = known & (depth >= common[row]) & (depth < lengths[row])

    node = np.empty(offsets[-1], dtype=np.int64)  # of each row and depth
    node[by_depth] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(row))))
    top, level = row[starts], depth[starts]
    outer = np.zeros(len(starts), dtype=bool)
    outer[node[: offsets[1]]] = True
    outer[node[offsets[-2] :]] = True
    parent = node[offsets[top] + np.maximum(level - 1, 0)]
    keys = path_keys(lengths, ids)
    smallest = np.minimum.reduceat(convs[row], starts)

    same = np.append(np.zeros(1, dtype=bool), (common[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1]))
    run_starts = np.append(np.flatnonzero(~same), count)
    run_end = run_starts[np.searchsorted(run_starts, top, side="right")]
    ended = lengths[top] == level
    ends = [convs[a:b].tolist() if has else [] for a, b, has in zip(top.tolist(), run_end.tolist(), ended.tolist(), strict=True)]
    nothing = digest([])
    complete = [None if out else digest(found) if found else nothing for found, out in zip(ends, outer.tolist(), strict=True)]
    return {
        "key": keys[offsets[top] + level],
        "parent": pa.array(keys[offsets[top] + np.maximum(level - 1, 0)], mask=(level == 0) | ~outer[parent]),
        "depth": level,
        "conv_id": smallest,
        "parent_conv_id": pa.array(smallest[parent], mask=outer[parent]),
        "n_convs": np.diff(np.append(starts, len(row))),
        "n_children": np.add.reduceat(children.astype(np.int64), starts),
        "n_leaves": np.add.reduceat(leaf[row].astype(np.int64), starts),
        "saved_tokens": np.add.reduceat(saved, starts),
        "ends_sha256": pa.array(complete, pa.string()),
        "end_ids": pa.array([found if out else None for found, out in zip(ends, outer.tolist(), strict=True)], pa.list_(pa.int64())),
    }


def _batch(columns: dict[str, object], size: int) -> pa.RecordBatch:
    arrays = []
    for field in _PART:
        values = columns.get(field.name)
        arrays.append(pa.nulls(size, field.type) if values is None else pa.array(values).cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=_PART)


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of conversations, and a row with the range's first and last sequence."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    convs = table["conv_id"].to_numpy()
    lists = table["ids"].combine_chunks()
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    ids, sizes = lists.flatten().to_numpy(), table["sizes"].combine_chunks().flatten().to_numpy()
    order = sort_rows(convs, lengths, ids)
    first = np.cumsum(lengths) - lengths
    convs, lengths, first = convs[order], lengths[order], first[order]
    at = np.repeat(first - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    ids, sizes = ids[at], sizes[at]
    columns = shard_nodes(convs, lengths, ids, sizes)
    nodes = _batch(columns, len(columns["key"]))
    for start in range(0, nodes.num_rows, 1 << 16):
        yield nodes.slice(start, 1 << 16)
    head, tail = lengths[0], len(ids) - lengths[-1]
    border = {"shard": [TaskContext.get().partitionId()], "first_ids": [ids[:head]], "first_sizes": [sizes[:head]], "last_ids": [ids[tail:]]}
    yield _batch(border, 1)


def border_parts(before: np.ndarray | None, first: np.ndarray, sizes: np.ndarray, last: np.ndarray, after: np.ndarray | None) -> pa.RecordBatch:
    """What the neighbours across a range's borders add to the nodes that hold its first and last row."""

    def shared(a: np.ndarray, b: np.ndarray) -> int:
        size = min(len(a), len(b))
        differs = np.flatnonzero(a[:size] != b[:size])
        return int(differs[0]) if len(differs) else size

    common = 0 if before is None else shared(before, first)
    depth = np.arange(len(first) + 1)
    read = np.concatenate(([0], np.cumsum(sizes)))
    is_leaf = after is None or shared(last, after) < len(last)
    depths = np.concatenate((depth, np.arange(len(last) + 1) if is_leaf else depth[:0]))
    zeros = np.zeros(len(depths) - len(depth), dtype=np.int64)
    keys = [path_keys(np.array([len(ids)]), ids) for ids in (first, last)[: 1 + is_leaf]]
    return _batch({
        "key": np.concatenate(keys),
        "depth": depths,
        "n_convs": np.zeros(len(depths), dtype=np.int64),
        "n_children": np.append((depth >= common) & (depth < len(first)), zeros).astype(np.int64),
        "n_leaves": np.append(np.zeros(len(depth), dtype=np.int64), zeros + 1),
        "saved_tokens": np.append(np.where(depth <= common, read[common] - read[np.maximum(depth - 1, 0)], 0), zeros),
    }, len(depths))


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield border_parts(*(None if row[name] is None else np.array(row[name], dtype=np.int64)
                                 for name in ("before", "first_ids", "first_sizes", "last_ids", "after")))


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each node's ids from rows sorted by node and id, however many there are."""
    node, running = None, None

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [node[0]], "depth": [node[1]], "ends_sha256": [running.hexdigest()]})

    for batch in batches:
        for key, depth, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            text = ",".join(map(str, ids)).encode()
            if (key, depth) == node:
                running.update(b"," + text)
                continue
            if node:
                yield finished()
            node, running = (key, depth), hashlib.sha256(text)
    if node:
        yield finished()


def combine_borders(parts: DataFrame) -> DataFrame:
    """Whole nodes from the parts that lie at the ends of ranges."""
    in_order = Window.orderBy("shard")  # one row per range
    borders = parts.where("shard is not null").select(
        F.lag("last_ids").over(in_order).alias("before"), "first_ids", "first_sizes", "last_ids", F.lead("first_ids").over(in_order).alias("after"))
    open_nodes = parts.where("end_ids is not null")
    sums = open_nodes.unionByName(borders.mapInArrow(_borders, _PART_SQL)).groupBy("key", "depth").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), *[F.sum(name).alias(name) for name in _SUMS])
    ends = (
        open_nodes.where(F.size("end_ids") > 0)
        .select("key", "depth", "end_ids")
        .repartition("key", "depth")
        .sortWithinPartitions("key", "depth", F.get("end_ids", F.lit(0)))
        .mapInArrow(_end_digests, "key long, depth long, ends_sha256 string")
    )
    return sums.join(ends, ["key", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(digest([]))))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of `turns` (conv_id, turn, role, text), the root included.

    A node is named by its depth and its smallest conversation, whose turns up
    to that depth are the node's path. Columns: conv_id; depth; parent_conv_id
    (null for the root); n_convs; n_children; n_leaves of its subtree;
    saved_tokens, the characters that all but one conversation of each node in
    the subtree need not store again; ends_sha256 of the conversations that end
    in the node.

    Turns are ordered by `turn`, null first; turns of one number by a hash of
    their content. Null roles and texts count as empty, and turns without a
    conversation are left out. `conversations` may name more conversations,
    which have no turns. Without any conversation there is no node.
    """
    paths = stored(sequences(turns, conversations))
    size = paths.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    parts = stored(paths.repartitionByRange(size // SHARD_TURNS + 1, "ids", "conv_id").mapInArrow(_shard, _PART_SQL))
    borders = stored(combine_borders(parts))
    columns = ["key", "parent", *NODE_COLUMNS]
    nodes = parts.where("ends_sha256 is not null").select(*columns).unionByName(
        borders.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*columns))
    parents = borders.select(F.col("key").alias("parent"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("found"))
    return nodes.join(parents, ["parent", "depth"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "found")).select(*NODE_COLUMNS)
