"""JSON helpers over Spark's VARIANT type.

Stored JSON columns are text.  They are parsed once with ``try_parse_json``
(invalid text gives NULL) and read through ``map<string, variant>`` so that
field names are matched as data, never as JSON paths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperlane.functions.text import col_

VMAP = "map<string,variant>"
VARRAY = "array<variant>"


def parse(text: Column | str) -> Column:
    """JSON text to VARIANT; NULL when the text is NULL or not valid JSON.

    ``try_parse_json`` alone accepts a valid prefix (``303 Main St`` reads
    as 303), so the text is first read as the first of two members of an
    object: unless exactly those two come back, it holds something else than
    one value.
    """
    t = col_(text)
    keys = F.json_object_keys(F.concat(F.lit('{"v":'), t, F.lit(',"end of value":0}')))
    return F.when(keys == F.array(F.lit("v"), F.lit("end of value")), F.try_parse_json(t))


def as_object(v: Column) -> Column:
    """A VARIANT object as ``map<string, variant>``; NULL for any other value."""
    return F.try_variant_get(v, "$", VMAP)


# Functions named ``*_of`` take an already parsed VARIANT.  Jobs parse a JSON
# column once into a column of its own and derive everything from it: a
# conditional expression repeats its input in each branch, and Spark would
# parse the text again for every repetition.

def payload_of(v: Column) -> Column:
    """Answers of a parsed extraction as ``map<string, variant>``.

    The payload is the value of key ``response`` when the object has one,
    else the object itself.  NULL when the value is not an object or its
    payload is not an object.
    """
    response = F.try_variant_get(v, "$.response", "variant")
    return F.when(response.isNotNull(), as_object(response)).otherwise(as_object(v))


def response_of(v: Column) -> Column:
    """The ``response`` object of a parsed extraction; NULL when there is none."""
    return as_object(F.try_variant_get(v, "$.response", "variant"))


def payload_object(text: Column | str) -> Column:
    """``payload_of`` for JSON text."""
    return payload_of(parse(text))


def response_object(text: Column | str) -> Column:
    """``response_of`` for JSON text."""
    return response_of(parse(text))


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def item_text(v: Column) -> Column:
    """Text of a JSON value: strings unquoted, other values in JSON form."""
    j = F.to_json(v)
    return F.when(F.startswith(j, F.lit('"')), v.cast("string")).otherwise(j)


def raw_members(text: Column | str) -> Column:
    """Top-level members of a JSON object as their JSON text (strings unquoted).

    VARIANT stores ``146481.0`` as the decimal 146481 and prints it so; the
    JSON reader keeps a number's written form (``146481.0``), which is the
    "JSON form" users see.  NULL when the text is not a JSON object.
    """
    return F.from_json(col_(text), "map<string,string>")


# Numbers whose written form VARIANT does not keep: a fraction ending in 0,
# an exponent, or a long run of digits.  Only texts with one need the reader.
_RESPELLED_NUMBER = r"[0-9]\.[0-9]*0(?![0-9])|[0-9][eE][-+]?[0-9]|[0-9][0-9.]{15,}"


def payload_raw(text: Column | str) -> Column:
    """``payload_object`` with each member as its JSON text (see ``raw_members``).

    NULL when no number in the text is spelled in a way VARIANT would
    change; the VARIANT spelling is then exact and the second parse is saved.
    """
    t = col_(text)
    top = raw_members(t)
    members = F.when(F.map_contains_key(top, F.lit("response")),
                     raw_members(F.element_at(top, F.lit("response")))).otherwise(top)
    return F.when(t.rlike(_RESPELLED_NUMBER), members)


def raw_of_text(text: Column) -> Column:
    """JSON text of a JSON value written as text, in the reader's spelling."""
    return F.element_at(raw_members(F.concat(F.lit('{"v":'), text, F.lit("}"))), F.lit("v"))


def value_text(v: Column, raw: Column | None = None) -> Column:
    """Display text of an answer.

    Strings as they are, arrays as their items' texts joined with ', ',
    other values in JSON form; JSON null and SQL NULL give NULL.  ``raw``,
    the member's JSON text from ``payload_raw``, keeps numbers as written.
    """
    j = F.to_json(v)
    items = F.try_variant_get(v, "$", VARRAY)
    joined = F.array_join(F.transform(items, item_text), ", ")
    other = j
    if raw is not None:
        raw_items = F.from_json(raw, "array<string>")
        joined = F.coalesce(F.array_join(F.transform(raw_items, lambda x: F.coalesce(x, F.lit("null"))), ", "),
                            joined)
        other = F.coalesce(raw, j)
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.startswith(j, F.lit('"')), v.cast("string"))
        .when(F.startswith(j, F.lit("[")), joined)
        .otherwise(other)
    )


def plain_number(text: Column) -> Column:
    """A JSON number in decimal notation, without exponent and needless zeros (5.0 gives 5)."""
    short = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    parts = r"^(-?)([0-9]+)\.?([0-9]*?)0*[eE]\+?(-?[0-9]+)$"
    sign, first, rest = (F.regexp_extract(text, parts, i) for i in (1, 2, 3))
    power = F.regexp_extract(text, parts, 4).try_cast("int")
    digits = F.concat(first, rest)
    places = F.length(rest) - power  # digits after the decimal point
    zeros = F.repeat(F.lit("0"), F.greatest(places - F.length(digits) + 1, F.lit(0)))
    padded = F.concat(zeros, digits)
    whole = F.length(padded) - places
    moved = F.when(places <= 0, F.concat(digits, F.repeat(F.lit("0"), -places))).otherwise(
        F.concat(F.substring(padded, F.lit(1), whole), F.lit("."), F.substring(padded, whole + 1, places)))
    return F.when(text.rlike("[eE]"), F.concat(sign, moved)).otherwise(short)


def plain_text(v: Column) -> Column:
    """An answer for tables: as ``value_text``, but with numbers as ``plain_number``."""

    def one(x: Column) -> Column:
        j = F.to_json(x)
        return F.when(F.startswith(j, F.lit('"')), x.cast("string")).when(j.rlike("^-?[0-9]"), plain_number(j)).otherwise(j)

    joined = F.array_join(F.transform(F.try_variant_get(v, "$", VARRAY), one), ", ")
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.when(F.startswith(F.to_json(v), F.lit("[")), joined).otherwise(one(v)))


def is_json_number(v: Column) -> Column:
    """True when the VARIANT holds a JSON number."""
    return F.to_json(v).rlike(r"^-?[0-9]")


def json_number(v: Column) -> Column:
    """The JSON number as a double; NULL for any other value."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def coerce_object(text: Column | str, parsed: Column | None = None) -> Column:
    """Coerce stored JSON text to an object, as the review screen does.

    NULL gives {}; an object stays; text that is not valid JSON gives
    {"raw": text}; any other JSON value v gives {"value": v}.  The result is
    ``map<string, variant>``.  ``parsed`` is the text already parsed.
    """
    t = col_(text)
    v = parse(t) if parsed is None else parsed
    obj = as_object(v)
    return (
        F.when(t.isNull(), F.create_map().cast(VMAP))
        .when(v.isNull(), F.create_map(F.lit("raw"), t.cast("variant")))
        .when(obj.isNotNull(), obj)
        .otherwise(F.create_map(F.lit("value"), v))
    )


def coerce_variant(v: Column) -> Column:
    """Coerce a VARIANT member to an object: a JSON string is parsed as above."""
    j = F.to_json(v)
    as_str = F.when(F.startswith(j, F.lit('"')), v.cast("string"))
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.create_map(F.lit("value"), v))
        .when(as_str.isNotNull(), coerce_object(as_str))
        .when(as_object(v).isNotNull(), as_object(v))
        .otherwise(F.create_map(F.lit("value"), v))
    )


def verdict_object(validation_text: Column | str, parsed: Column | None = None) -> Column:
    """The verdict object of a stored validation, unwrapping ``response``."""
    outer = coerce_object(validation_text, parsed)
    return F.when(
        F.map_contains_key(outer, F.lit("response")),
        coerce_variant(F.element_at(outer, F.lit("response"))),
    ).otherwise(outer)


def with_verdict(df, text: str, parsed: str, out: str = "_verdict"):
    """Add ``out``: the verdict object of JSON column ``text`` (parsed in
    column ``parsed``), built in two projections.

    Each step is a column of its own that the next one uses several times,
    so Spark keeps the steps apart instead of inlining one large expression
    (whose generated code would exceed the JVM method size and fall back to
    interpretation).
    """
    outer = coerce_object(text, F.col(parsed))
    step = df.withColumn("_outer", outer)
    unwrapped = F.when(
        F.map_contains_key(F.col("_outer"), F.lit("response")),
        coerce_variant(F.element_at(F.col("_outer"), F.lit("response"))),
    ).otherwise(F.col("_outer"))
    return step.withColumn(out, unwrapped).drop("_outer")


def verdict_is_valid(verdict: Column) -> Column:
    """True when ``valid``, as text and lower-cased, is 'true', 'yes' or '1'."""
    valid = F.element_at(verdict, F.lit("valid"))
    return F.coalesce(F.lower(item_text(valid)).isin("true", "yes", "1"), F.lit(False))


def first_text(verdict: Column, *keys: str) -> Column:
    """First non-empty text among the given keys of a verdict; '' when none."""
    texts = [F.nullif(item_text(F.element_at(verdict, F.lit(k))), F.lit("")) for k in keys]
    # JSON null renders as 'null' via item_text; treat it as missing.
    cleaned = [
        F.when(F.is_variant_null(F.element_at(verdict, F.lit(k))), F.lit(None)).otherwise(t)
        for k, t in zip(keys, texts)
    ]
    return F.coalesce(*cleaned, F.lit(""))
