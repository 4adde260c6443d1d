"""Credentials in texts: known forms, and strings that pass tests of randomness.

Assignments to secret-like names, cloud access keys and long hexadecimal
strings are reported as they stand. Other long mixed strings are reported if
they look random: their alphabet is inferred, and three tests ask whether its
characters are used evenly (chi-squared), alternate between its halves as often
as chance would (runs) and are unrelated to their neighbours (serial
correlation). How small a p-value counts against a string is decided per length
class over the whole corpus by the Benjamini-Hochberg procedure, so that short
and long strings are judged at the same rate of false discoveries.

Everything is expressed in Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlane.llm.texts import read_table

ASSIGN = (
    r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
    r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
MIXED = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
"""The first three are counted; `random` only adds spans."""

MIN_VALUE = 6
RUN_MATCHES = 256
FALSE_DISCOVERIES = 0.05
LENGTH_CLASSES = (24, 32, 48, 64, 128)
BINS_PER_UNIT, BINS = 8, 128  # of -ln(p)

# Alphabets in the order of their characters' values.
HEXADECIMAL = "0123456789abcdef"
BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as (start, end, value), start and end in code points.

    Positions are running sums. Appending to a list copies it, so matches are
    walked in runs, of which each has a short list of its own.
    """
    lit = F.lit(pattern)
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, lit, F.lit(0)).alias("value"))
    pairs = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def extend(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("at"), F.array_append(state["found"], F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))).alias("found"))

    def walk(found: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(found), F.lit(RUN_MATCHES)), lambda first: F.slice(found, first + 1, F.lit(RUN_MATCHES)))
        walked = F.aggregate(
            runs,
            F.array(F.struct(F.lit(0).alias("at"), empty.alias("found"))),
            lambda done, run: F.array_append(done, F.aggregate(run, F.struct(F.element_at(done, -1)["at"].alias("at"), empty.alias("found")), extend)),
        )
        return F.flatten(F.transform(walked, lambda run: run["found"]))

    # The list of matches is the only element of an array, so that it is found once and used for every run.
    return F.when(text.rlike(pattern), F.element_at(F.transform(F.array(pairs), walk), 1)).otherwise(empty)


def upper_tail(z: Column) -> Column:
    """Probability of a standard normal value above z, by a logistic approximation."""
    z = F.least(F.greatest(z, F.lit(-6.0)), F.lit(6.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def alphabet(value: Column) -> Column:
    """The smallest alphabet a string is written in; null unless it mixes letters and digits."""
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(
        mixed,
        F.when(value.rlike("^[0-9a-fA-F]+$"), F.lit(HEXADECIMAL)).when(value.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), F.lit(BASE36)).otherwise(F.lit(BASE64)),
    )


def randomness(value: Column) -> Column:
    """p-value of the string under the hypothesis that its characters are independent and uniform.

    The smallest of the three tests' p-values, times three. Null for strings without an alphabet.
    """
    letters = alphabet(value)
    base = F.length(letters)
    plain = F.when(base < 64, F.lower(value)).otherwise(F.translate(value, "-_", "+/"))
    # Each step is the only element of an array, so that later steps can use it more than once.
    start = F.array(F.struct(letters.alias("letters"), base.cast("double").alias("base"), plain.alias("plain"), F.length(plain).cast("double").alias("n")))

    def count(state: Column) -> Column:
        each = F.sequence(F.lit(1), F.length(state["letters"]))
        squares = F.aggregate(
            each, F.lit(0.0), lambda total, i: total + F.pow(state["n"] - F.length(F.replace(state["plain"], F.substring(state["letters"], i, F.lit(1)))), F.lit(2))
        )
        characters = F.filter(F.split(state["plain"], ""), lambda c: c != "")
        middle = (state["base"] + 1) / 2
        values = F.transform(characters, lambda c: F.instr(state["letters"], c) - middle)
        return F.struct(state["base"].alias("base"), state["n"].alias("n"), squares.alias("squares"), values.alias("values"))

    def pair_up(state: Column) -> Column:
        shifted = F.arrays_zip(F.slice(state["values"], F.lit(1), F.size(state["values"]) - 1).alias("a"), F.slice(state["values"], F.lit(2), F.size(state["values"]) - 1).alias("b"))
        above = F.size(F.filter(state["values"], lambda v: v > 0)).cast("double")
        runs = 1 + F.size(F.filter(shifted, lambda p: (p["a"] > 0) != (p["b"] > 0))).cast("double")
        products = F.aggregate(shifted, F.lit(0.0), lambda total, p: total + p["a"] * p["b"])
        return F.struct(
            state["base"].alias("base"), state["n"].alias("n"), state["squares"].alias("squares"), above.alias("above"), runs.alias("runs"), products.alias("products")
        )

    def test(state: Column) -> Column:
        n, freedom = state["n"], state["base"] - 1
        spread = 2 / (9 * freedom)
        uneven = (F.cbrt((state["squares"] * state["base"] / n - n) / freedom) - (1 - spread)) / F.sqrt(spread)
        both = 2 * state["above"] * (n - state["above"])
        expected = both / n + 1
        variance = F.greatest(both * (both - n) / (n * n * (n - 1)), F.lit(1e-9))
        runs = F.abs(state["runs"] - expected) / F.sqrt(variance)
        correlation = F.abs(state["products"]) / ((state["base"] * state["base"] - 1) / 12 * F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.least(upper_tail(uneven), 2 * upper_tail(runs), 2 * upper_tail(correlation)))

    return F.when(letters.isNotNull(), F.element_at(F.transform(F.transform(F.transform(start, count), pair_up), test), 1))


def length_class(value: Column) -> Column:
    return reduce(lambda total, bound: total + (F.length(value) >= bound).cast("int"), LENGTH_CLASSES, F.lit(0))


def strength(p: Column) -> Column:
    """-ln(p) as a bin number; larger bins speak more strongly against randomness."""
    return F.least(F.floor(-F.ln(F.greatest(p, F.lit(1e-12))) * BINS_PER_UNIT), F.lit(BINS)).cast("int")


def rejection_bins(docs: DataFrame) -> list[int]:
    """Per length class, the lowest bin whose strings are declared not random.

    Benjamini-Hochberg over all mixed strings of the corpus, on binned
    p-values: at most (classes x bins) counts reach the driver.
    """
    found = docs.where(F.col("text").rlike(MIXED)).select(F.explode(F.regexp_extract_all("text", F.lit(MIXED), F.lit(0))).alias("value"))
    tested = found.select(length_class(F.col("value")).alias("class"), strength(randomness(F.col("value"))).alias("bin")).where("bin is not null")
    counts: dict[int, dict[int, int]] = {}
    for row in tested.groupBy("class", "bin").count().collect():
        counts.setdefault(row["class"], {})[row["bin"]] = row["count"]
    lowest = []
    for kind in range(len(LENGTH_CLASSES) + 1):
        own = counts.get(kind, {})
        total, rejected, limit = sum(own.values()), 0, BINS + 1
        for bin_number in sorted(own, reverse=True):
            rejected += own[bin_number]
            if 2.718281828459045 ** (-bin_number / BINS_PER_UNIT) * total <= FALSE_DISCOVERIES * rejected:
                limit = bin_number
        lowest.append(limit)
    return lowest


def find_in_texts(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, counts per base kind, a digest of the base spans, and all spans.

    Spans are written kind:start:end in code points, end exclusive, joined by
    commas. A null or empty text has none.
    """
    limits = F.array(*map(F.lit, rejection_bins(docs)))
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = {
        "assign": (ASSIGN, lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 1)) >= MIN_VALUE),
        "access": (ACCESS, lambda m: F.lit(True)),
        "hex": (HEX, lambda m: F.lit(True)),
        "random": (MIXED, lambda m: strength(randomness(m["value"])) < F.element_at(limits, length_class(m["value"]) + 1)),
    }
    rows = docs.select("doc_id", *(F.filter(matches(text, pattern), valid).alias(kind) for kind, (pattern, valid) in kept.items()))

    def placed(kind: str) -> Column:
        place = F.lit(KINDS.index(kind))
        return F.transform(kind, lambda m: F.struct(m["start"].alias("start"), place.alias("kind"), m["end"].alias("end")))

    def joined(kinds: tuple[str, ...]) -> Column:
        names = F.array(*map(F.lit, KINDS))
        spans = F.array_sort(F.concat(*map(placed, kinds)))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")

    return rows.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(joined(KINDS[:3]), 256).alias("base_sha256"),
        joined(KINDS).alias("spans"),
    )


def find_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_in_texts(read_table(spark, tables_dir, "documents"))
