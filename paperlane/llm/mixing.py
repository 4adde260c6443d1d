"""Mixing the sources of a corpus to target weights.

A training run reads the mix as a sequence of slots, each a block of equally
many words from one source. Slot i looks at the i-th van der Corput point (its
number with the binary digits reversed), and a source owns as many neighbouring
points as its target has blocks. So the sources alternate evenly from the first
slot to the last, and each gets exactly its share. A source's k-th slot holds
the k-th block of its shuffled documents, which start again when all are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlane.llm.texts import read_table
from paperlane.llm.work import stored

BLOCK_WORDS = 4096
WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2

GROUP_ROWS = 1 << 12
"""About how many rows of one source are put in order by one task at a time."""


def count_words(text: str = "text") -> Column:
    """Number of words of a text, 0 for null; words end at a space or a control character from tab to return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Number the sources in code point order, null last, and give them `weights` in turn.

    `sizes` has one row per source, all of which one task sorts.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*map(F.lit, weights))
    return sizes.withColumn("number", number).withColumn("weight", F.get(cycle, F.col("number") % len(weights)))


def fill_targets(sources: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Add each source's target: its part by weight of `share` times all words, at most `repeats` times its own.

    What a source cannot take is shared again among the others by weight. The
    driver sees two sums for each round of sharing, not the sources.
    """
    most = F.col("source_size") * repeats
    total, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = share * (total or 0) / (weight or 1)
    while True:
        full = most <= F.col("weight") * level
        taken, open_weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = (share * total - (taken or 0)) / open_weight if open_weight else level
        if raised <= level:
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(level)))
        level = raised


def running_total(rows: DataFrame, groups: str, order: list[str], amount: str, part: str) -> DataFrame:
    """Add `before`: the sum of `amount` over a group's earlier rows, by `part` and then by `order`.

    Tasks sort one part of a group each; the parts' sums give where each begins.
    """
    sums = rows.groupBy(groups, part).agg(F.sum(amount).alias("part_sum"))
    earlier = Window.partitionBy(groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(groups, part, F.coalesce(F.sum("part_sum").over(earlier), F.lit(0)).alias("part_before"))
    inside = Window.partitionBy(groups, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(amount).over(inside), F.lit(0))
    return rows.withColumn("before", before).join(sums, [groups, part]).withColumn(
        "before", F.col("before") + F.col("part_before")).drop("part_before", part)


def schedule(sources: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix in training order: slot, the source's number, and which of its blocks the slot holds."""
    blocks = F.ceil(F.round("target") / block).cast("long")
    first = F.sum("blocks").over(Window.orderBy("number")) - F.col("blocks")
    owners = sources.select("number", blocks.alias("blocks")).withColumn("first", first).where("blocks > 0")
    total = owners.agg(F.sum("blocks")).first()[0] or 0
    digits = max(1, (total - 1).bit_length())
    # Points and owners meet in cells of the line of points, as a join on equal keys.
    width = (total >> 12) + 1
    cells = F.sequence(F.expr(f"first div {width}"), F.expr(f"(first + blocks - 1) div {width}"))
    owners = owners.withColumn("cell", F.explode(cells))
    slots = (
        sources.sparkSession.range(1 << digits if total else 0)
        .select(F.col("id").alias("slot"), F.expr(f"cast(conv(reverse(lpad(bin(id), {digits}, '0')), 2, 10) as long)").alias("point"))
        .where(F.col("point") < total)
        .withColumn("cell", F.expr(f"point div {width}"))
        .join(owners, "cell")
        .where("point >= first and point < first + blocks")
        .select("slot", "number", F.expr(f"slot div {GROUP_ROWS}").alias("part"), F.lit(1).alias("one"))
    )
    return running_total(slots, "number", ["slot"], "one", "part").select("slot", "number", F.col("before").alias("block"))


def place_documents(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Shuffle each source's documents and add `before`, the words that stand ahead of each.

    The order follows a hash of id and size, so it is the same in every run.
    Rows that agree in both are interchangeable.
    """
    parts = sized.count() // GROUP_ROWS + 1
    known = sources.select(F.col("source").alias("known_source"), "number", "source_size", "target")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("known_source")
    rows = rows.withColumn("shuffled", F.xxhash64("doc_id", "size")).withColumn("part", F.pmod("shuffled", F.lit(parts)))
    return running_total(rows, "number", ["shuffled", "doc_id", "size"], "size", "part").drop("shuffled")


def fill_slots(placed: DataFrame, slots: DataFrame, block: int = BLOCK_WORDS, repeats: int = REPEATS) -> DataFrame:
    """The mix itself: which words of which document stand in each slot.

    Columns: slot, number, doc_id, before (both name the row of `placed`),
    first_word (from 0) and words.
    """
    start, end = F.greatest("at", F.col("block") * block), F.least("until", (F.col("block") + 1) * block)
    slices = (
        placed.where("size > 0")
        .withColumn("at", F.explode(F.sequence(F.col("before"), F.col("before") + (repeats - 1) * F.col("source_size"), F.col("source_size"))))
        .withColumn("until", F.least(F.col("at") + F.col("size"), F.round("target").cast("long")))
        .where("at < until")
        .withColumn("block", F.explode(F.sequence(F.expr(f"at div {block}"), F.expr(f"(until - 1) div {block}"))))
        .select("number", "block", "doc_id", "before", (start - F.col("at")).alias("first_word"), (end - start).alias("words"))
    )
    return slots.join(slices, ["number", "block"]).drop("block")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS,
        block: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Mix documents of several sources: (every document with its source's target, the slots' contents).

    A null text counts as empty; null is a source of its own. Documents without
    words are in no slot. Repeated rows are documents of their own; of rows that
    agree in id, size and source, any may be the one that is read again.
    """
    sized = stored(docs.select("doc_id", "source", count_words().alias("size")))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(fill_targets(stored(cycled_weights(sizes, weights)), share, repeats))
    placed = stored(place_documents(sized, sources))
    return placed, fill_slots(placed, schedule(sources, block), block, repeats)


def measure_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all documents takes from each: doc_id, size, source_size, target, taken."""
    placed, slots = mix(read_table(spark, tables_dir, "documents"))
    taken = slots.groupBy("number", F.col("before").alias("at")).agg(F.sum("words").alias("taken"))
    rows = placed.withColumn("at", F.when(F.col("size") > 0, F.col("before"))).join(taken, ["number", "at"], "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
