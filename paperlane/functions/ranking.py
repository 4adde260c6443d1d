"""Ranking, top-k and percentile building blocks that stay parallel at scale.

A window without ``partitionBy`` -- or one whose partition is a hot key --
sorts everything in one task.  These helpers split the work first and only
bring small, bounded pieces together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperlane.session import work_root

SPLITS = 64
"""Tasks that may share the values of one group."""


def descending_position(df: DataFrame, ts: str, tie: str, bucket_unit: str = "hour") -> DataFrame:
    """Add ``position`` = 1 + rows strictly newer (later ``ts``, or equal ``ts``
    and larger ``tie``) -- a global descending rank, ties sharing a position.

    Rows with one ``ts`` and ``tie`` share a position, so only their counts are
    ranked: first combined map-side, then cut into time buckets, each with an
    offset from the rows of later buckets.  The positions are joined back, where
    Spark may split a time that very many rows share over several tasks.
    """
    key = F.struct(F.col(ts).alias("ts"), F.col(tie).alias("tie"))
    counts = df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_bucket", F.struct(F.date_trunc(bucket_unit, F.col("_key.ts")).alias("start")))
    newer_first = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("_bucket").agg(F.sum("_n").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(newer_first), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy(F.col("_key").desc()).rowsBetween(Window.unboundedPreceding, -1)
    positions = counts.join(offsets, "_bucket").select(
        "_key", (1 + F.col("_before") + F.coalesce(F.sum("_n").over(within), F.lit(0))).cast("bigint").alias("position"))
    return df.withColumn("_key", key).join(positions, "_key").drop("_key")


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_buckets: int = 256, salt_of: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), ranked 1..k.

    Two levels: rows are first spread over ``salt_buckets`` sub-groups by a hash
    of ``salt_of`` and each keeps its own top ``k``; the global top ``k`` is
    among those survivors, so the final window sorts at most
    ``k * salt_buckets`` rows per group however large the group is.
    """
    salt_src = F.col(salt_of) if salt_of else F.hash(*df.columns)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_src), F.lit(salt_buckets)))
    first = salted.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy(*order))
    ).where(F.col("_r") <= k).drop("_r", "_salt")
    return first.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("int")
    ).where(F.col(rank_col) <= k)


def nearest_rank_percentiles(df: DataFrame, groups: list[str], value: str, quantiles: dict[str, float],
                             accuracy: int = 10_000, extra: dict[str, Column] | None = None) -> DataFrame:
    """Exact nearest-rank percentiles per group: the smallest value with at
    least ``q * n`` values at or below it (NULL values are ignored).

    An exact percentile needs the sorted values, which for a hot group means
    one task holding them all.  Instead a mergeable sketch
    (``percentile_approx``, rank error at most n/accuracy) brackets each
    answer in a narrow value band; only rows inside the bands are ranked, and
    the count of rows below each band supplies the offset.  Rows per band are
    about ``6 n / accuracy``, so the exact step stays small.

    ``extra`` aggregates (name -> aggregate Column over ``df``) are computed
    in the same first pass.  One row per group of ``df``; percentiles are
    NULL for a group without values.  The input is read three times: the
    sketch pass, the pass that counts rows below each band, and the ranking
    of band rows.
    """
    extra = extra or {}
    margin = 3.0 / accuracy
    names = list(quantiles)
    lo_q = [max(0.0, quantiles[n] - margin) for n in names]
    hi_q = [min(1.0, quantiles[n] + margin) for n in names]
    # Group keys travel as one struct so that a NULL group joins to itself.
    keyed = df.withColumn("_g", F.struct(*groups)).withColumn("_x", F.col(value))
    stats = keyed.groupBy("_g").agg(
        F.count("_x").alias("_n"),
        F.percentile_approx("_x", lo_q, accuracy).alias("_lo"),
        F.percentile_approx("_x", hi_q, accuracy).alias("_hi"),
        F.min("_x").alias("_min"),
        F.max("_x").alias("_max"),
        *[agg.alias(name) for name, agg in extra.items()],
    )
    rows = [
        F.struct(F.lit(i).alias("qi"), F.lit(quantiles[n]).cast("decimal(12,10)").alias("q"),
                 (F.col("_min") if lo_q[i] <= 0.0 else F.get(F.col("_lo"), i)).alias("lo"),
                 (F.col("_max") if hi_q[i] >= 1.0 else F.get(F.col("_hi"), i)).alias("hi"))
        for i, n in enumerate(names)
    ]
    # Bands: one row per group and quantile, bounded by the number of groups.
    bands = stats.where(F.col("_n") > 0).select("_g", "_n", F.explode(F.array(*rows)).alias("_b")).select(
        "_g", F.col("_b.qi").alias("_qi"), F.col("_b.lo").alias("_lo"), F.col("_b.hi").alias("_hi"),
        F.greatest(F.lit(1), F.ceil(F.col("_n").cast("decimal(38,0)") * F.col("_b.q"))).cast("bigint").alias("_target"),
    )
    # Equal values count as one row; a group's rows are dealt over SPLITS tasks
    # by value, each with its own copy of the group's bands.
    vals = keyed.where(F.col("_x").isNotNull()).groupBy("_g", "_x").agg(F.count(F.lit(1)).alias("_c")).withColumn(
        "_split", F.pmod(F.xxhash64("_x"), F.lit(SPLITS)).cast("int"))
    split_bands = bands.withColumn("_split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    joined = vals.join(split_bands, ["_g", "_split"])
    below = joined.groupBy("_g", "_qi").agg(
        F.sum(F.when(F.col("_x") < F.col("_lo"), F.col("_c")).otherwise(0)).alias("_below"))
    in_band = joined.where((F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi")))
    up_to = F.sum("_c").over(Window.partitionBy("_g", "_qi").orderBy("_x"))

    def reached(before: Column | int) -> Column:
        """Whether a value's places, after ``before`` smaller values outside the band, hold the wanted one."""
        last = F.col("_up_to") + before
        return (last >= F.col("_target")) & (last - F.col("_c") < F.col("_target"))

    ranked = in_band.withColumn("_up_to", up_to).join(below, ["_g", "_qi"])
    # One row per group and quantile, written once: the check below and the
    # result share it.
    work_root(df.sparkSession)
    picked = ranked.where(reached(F.col("_below"))).select("_g", "_qi", "_x").checkpoint()
    missed = bands.select("_g", "_qi", "_target").join(picked, ["_g", "_qi"], "left_anti")
    if missed.limit(1).count():
        # The sketch's rank guarantee puts every answer inside its band; should
        # one ever miss, its (group, quantile) is ranked in full so the result
        # stays exact.
        rescued = vals.join(missed, "_g").withColumn("_up_to", up_to).where(reached(0)).select("_g", "_qi", "_x")
        picked = picked.unionByName(rescued)
    values = picked.groupBy("_g").agg(
        *[F.max(F.when(F.col("_qi") == i, F.col("_x"))).alias(n) for i, n in enumerate(names)]
    )
    out = stats.select("_g", *extra).join(values, "_g", "left")
    return out.select(*[F.col(f"_g.{g}").alias(g) for g in groups], *extra, *names)
