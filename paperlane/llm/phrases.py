"""Phrases of two to four words that stand together more often than their parts suggest.

Every word starts a suffix: itself and up to three words after it in the same
piece of text. Suffixes are sent by their leading words to tasks, which sort
them by multikey three-way quicksort, one word after the other. Rows equal in a
word stay together, so the size of such a partition is the count of the phrase
it shares; partitions too small for any frequent phrase are abandoned. Words are
counted first, as no frequent phrase holds a rare one. They are compared by
64-bit hashes of language and word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.functions.ranking import top_k_per_group
from paperlane.llm import bytescan, keyfilter
from paperlane.llm.texts import read_table
from paperlane.llm.work import stored

LONGEST = 4
LEAST = 30
COVERED_PERCENT = 80
BEST = 2000

GROUP_WORDS = 1 << 18
"""A task sorts the suffixes of about this many words at a time."""

COMMON_SHARE = 1000
"""Words that make up more than one in this many are very common, so there are fewer of them than this."""

_SPACE = 0x20
_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True


def split_words(chunk: bytescan.Chunk, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of a chunk's words, their keys, and how many words follow from each to the end of its piece.

    `languages` holds a number for each row's language, which goes into the keys.
    """
    breaks = _BREAKS[chunk.data]
    spaced = np.where(breaks, np.uint8(_SPACE), bytescan.LOWER_ASCII[chunk.data])
    starts, ends, first = bytescan.words(bytescan.Chunk(chunk.first_row, spaced, chunk.offsets))
    row = bytescan.row_of(first)
    keys = bytescan.mix(bytescan.span_hash(bytescan.prefix_hash(spaced), starts, ends) ^ languages[row])
    seen = np.concatenate(([0], np.cumsum(breaks)))
    last = np.ones(len(starts), dtype=bool)
    last[:-1] = (seen[starts[1:]] != seen[ends[:-1]]) | (row[1:] != row[:-1])
    piece_ends = np.flatnonzero(last)
    at = np.arange(len(starts))
    return starts, ends, keys, piece_ends[np.searchsorted(piece_ends, at)] - at + 1


def _language_numbers(langs: pa.Array) -> np.ndarray:
    names = pc.dictionary_encode(langs)
    numbers = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names.dictionary.to_pylist()]
    return np.array(numbers, dtype=np.uint64)[names.indices.to_numpy()]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def count_words(docs: DataFrame) -> DataFrame:
    """Every word of each language with its key and count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = _language_numbers(batch.column(0))
            for chunk in bytescan.chunks(batch.column(1), 2 * bytescan.CHUNK_BYTES):
                starts, ends, keys, _ = split_words(chunk, numbers[chunk.first_row :])
                keys, where, counts = np.unique(keys, return_index=True, return_counts=True)
                raw = bytescan.LOWER_ASCII[chunk.data].tobytes()
                words = [raw[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist(), strict=True)]
                rows = np.searchsorted(chunk.offsets, starts[where], side="right") - 1 + chunk.first_row
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(rows)), pa.array(words, pa.binary()).cast(pa.string()),
                     pa.array(counts, pa.int64())],
                    names=["key", "lang", "word", "count"],
                )

    words = _texts(docs).mapInArrow(run, "key long, lang string, word string, count long")
    return words.groupBy("key", "lang", "word").agg(F.sum("count").alias("count"))


def _combine(suffixes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct suffix once, with its count; those that begin alike come side by side."""
    words = np.concatenate(suffixes, axis=1)
    rest = words[-1]
    for column in words[-2::-1]:
        rest = bytescan.mix(rest + column)
    lead = (words[0] >> np.uint64(48) << np.uint64(48)) | (words[1] >> np.uint64(48) << np.uint64(32))
    words = words[:, np.argsort(lead | rest >> np.uint64(32))]
    new = np.ones(words.shape[1], dtype=bool)
    new[1:] = (words[:, 1:] != words[:, :-1]).any(axis=0)
    starts = np.flatnonzero(new)
    return words[:, starts], np.diff(np.append(starts, len(new)))


def sorted_counts(columns: list[np.ndarray], counts: np.ndarray, least: int, common: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of two words or more that begin suffixes, with their counts, by multikey three-way quicksort.

    `columns` holds the suffixes' words by place, 0 past the end. A phrase found
    fewer than `least` times is left out, unless all its words are very common:
    its suffixes may be spread over tasks, so any count is given.
    """
    found, totals = [], []
    parts = [(np.arange(len(counts)), (), True)]
    while parts:
        rows, phrase, open_ended = parts.pop()
        if not len(rows) or not open_ended and counts[rows].sum() < least:
            continue
        column = columns[len(phrase)][rows]
        pivot = column[len(column) // 2]
        parts += [(rows[column < pivot], phrase, open_ended), (rows[column > pivot], phrase, open_ended)]
        if pivot:
            same, longer = rows[column == pivot], (*phrase, pivot)
            total, spread = int(counts[same].sum()), open_ended and int(pivot) in common
            if total < least and not spread:
                continue
            if len(longer) > 1:
                found.append(longer + (0,) * (len(columns) - len(longer)))
                totals.append(total)
            if len(longer) < len(columns):
                parts.append((same, longer, spread))
    return np.array(found, dtype=np.uint64).reshape(-1, len(columns)), np.array(totals, dtype=np.int64)


def count_phrases(docs: DataFrame, words: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """All phrases of 2 to `longest` words found `least` times or more: keys (of their words, in order) and count."""
    total = words.agg(F.sum("count")).first()[0] or 0
    known = keyfilter.build(words.where(F.col("count") >= least), "key")
    # Fewer than COMMON_SHARE rows, whatever the corpus.
    common = words.where(F.col("count") * COMMON_SHARE > total).select("key").toArrow()["key"].to_numpy()
    common = np.append(common.view(np.uint64), np.uint64(0))
    very_common = set(common.tolist())
    groups = total // GROUP_WORDS + 1
    names = [f"w{i}" for i in range(longest)]
    schema = ", ".join(f"{name} long" for name in [*names, "count"])

    def suffixes(keys: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The suffixes of two words or more, each cut before its first rare word."""
        often = keyfilter.passes(known, keys)
        joined = np.zeros(len(keys) + longest, dtype=bool)  # whether the next word goes on with this one
        joined[: max(len(keys) - 1, 0)] = (left[:-1] > 1) & often[:-1] & often[1:]
        at, padded = np.flatnonzero(joined), np.append(keys, np.zeros(longest, dtype=np.uint64))
        columns, going = [padded[at]], np.ones(len(at), dtype=bool)
        for place in range(1, longest):
            going &= joined[at + place - 1]
            columns.append(np.where(going, padded[at + place], np.uint64(0)))
        return np.stack(columns)

    def routed(parts: list[np.ndarray]) -> pa.RecordBatch:
        """Suffixes go by their first two words, and by more as long as all of them are very common."""
        columns, counts = _combine(parts)
        route, all_common = bytescan.mix(columns[0]), np.isin(columns[0], common)
        for place, column in enumerate(columns[1:]):
            route = np.where(all_common | (place == 0), bytescan.mix(route + column), route)
            all_common &= np.isin(column, common)
        group = (route % np.uint64(groups)).view(np.int64)
        return pa.RecordBatch.from_arrays([*map(pa.array, (group, *columns.view(np.int64), counts))], names=["group", *names, "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            numbers = _language_numbers(batch.column(0))
            for chunk in bytescan.chunks(batch.column(1)):
                _, _, keys, left = split_words(chunk, numbers[chunk.first_row :])
                parts.append(suffixes(keys, left))
                size += parts[-1].shape[1]
                if size >= GROUP_WORDS:
                    yield routed(parts)
                    parts, size = [], 0
        if size:
            yield routed(parts)

    def count(table: pa.Table) -> pa.Table:
        columns = [table[name].to_numpy().view(np.uint64) for name in names]
        found, totals = sorted_counts(columns, table["count"].to_numpy(), least, very_common)
        return pa.table([*map(pa.array, np.ascontiguousarray(found.T).view(np.int64)), pa.array(totals)], names=[*names, "count"])

    sent = _texts(docs).mapInArrow(run, f"group long, {schema}")
    counts = sent.groupBy("group").applyInArrow(count, schema)
    counts = counts.groupBy(*names).agg(F.sum("count").alias("count")).where(F.col("count") >= least)
    return counts.select(F.filter(F.array(*names), lambda key: key != 0).alias("keys"), "count")


def parts_of(keys: str, shortest: int) -> Column:
    """All contiguous parts of an array that have `shortest` items or more, without the whole."""
    size = F.size(keys)
    return F.flatten(F.transform(F.sequence(F.lit(shortest), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.slice(keys, start, length))))


def score_phrases(phrases: DataFrame, words: DataFrame, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """Score each phrase by its weakest cut and drop those that mostly stand within one longer phrase.

    Columns: keys, a (count of the phrase), l and r (counts of the two parts of
    the cut) and score.
    """
    counts = phrases.unionByName(words.select(F.array("key").alias("keys"), "count"))
    left = counts.select(F.col("keys").alias("left_keys"), F.col("count").alias("l"))
    right = counts.select(F.col("keys").alias("right_keys"), F.col("count").alias("r"))
    longer = phrases.where(F.size("keys") > 2).select(F.explode(parts_of("keys", 2)).alias("keys"), F.col("count").alias("around"))
    longer = longer.groupBy("keys").agg(F.max("around").alias("around"))
    alone = F.col("around").isNull() | (F.col("around").cast("decimal(20,0)") * 100 < F.col("count").cast("decimal(20,0)") * covered_percent)
    cuts = (
        phrases.join(longer, "keys", "left")
        .where(alone)
        .select("keys", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.size("keys") - 1)).alias("cut"))
        .withColumn("left_keys", F.slice("keys", 1, F.col("cut")))
        .withColumn("right_keys", F.slice("keys", F.col("cut") + 1, F.size("keys") - F.col("cut")))
    )
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    return cuts.join(left, "left_keys").join(right, "right_keys").groupBy("keys", "a").agg(weakest.alias("weakest")).select(
        "keys", "a", "weakest.l", "weakest.r", "weakest.score")


def spell(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Replace `keys` by lang and phrase, the words joined by spaces."""
    known = words.select("key", "lang", "word")
    spelled = phrases.select("*", F.posexplode("keys").alias("place", "key")).join(known, "key").groupBy(*phrases.columns).agg(
        F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    return spelled.select(*[name for name in phrases.columns if name != "keys"], "lang", F.array_join("words.word", " ").alias("phrase"))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The `best` phrases of each language: lang, rank, phrase, a, l, r, n (all words of the language), score.

    A null text counts as empty and a null language as `und`. Phrases never
    cross punctuation or line ends. Repeated rows count each time.
    """
    words = stored(count_words(docs))
    phrases = stored(count_phrases(docs, words, least, longest))
    often = stored(words.where(F.col("count") >= least))
    scored = spell(score_phrases(phrases, often), often)
    ranked = top_k_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mine_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
