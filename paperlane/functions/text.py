"""String and file-name helpers as Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FORM_FEED = "\f"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks).

    Spark's ``trim`` removes only spaces, so a regular expression is used.
    """
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or only white space."""
    c = col_(c)
    return c.isNull() | (trim_ws(c) == F.lit(""))


def file_kind(name: Column | str) -> Column:
    """Kind of a file from the last extension of its name, in any case.

    ``pdf`` for pdf; ``image`` for png, jpg and jpeg; ``unknown`` for anything
    else, including no dot, a trailing dot, an empty name or NULL.
    """
    ext = F.regexp_extract(F.lower(col_(name)), r"\.([^.]*)$", 1)
    return (
        F.when(ext == "pdf", F.lit("pdf"))
        .when(ext.isin("png", "jpg", "jpeg"), F.lit("image"))
        .otherwise(F.lit("unknown"))
    )


def stage_uri(root: str, name: Column | str) -> Column:
    """Stable, unsigned locator of a stage file: root, '/', then the name unchanged."""
    return F.concat(F.lit(root.rstrip("/") + "/"), col_(name))


def is_utf8(content: Column | str) -> Column:
    """True when the bytes are valid UTF-8."""
    return F.is_valid_utf8(col_(content).cast("string"))


def decode_utf8(content: Column | str) -> Column:
    """Text of UTF-8 bytes; NULL when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(col_(content).cast("string"))


def split_pages(text: Column | str) -> Column:
    """Pages of a text split at form feeds; the form feed belongs to no page."""
    return F.split(col_(text), FORM_FEED, -1)


def document_text(content: Column | str) -> Column:
    """Text fed to classification and extraction: pages joined in page order."""
    return F.array_join(split_pages(decode_utf8(content)), "\n")



def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp without time zone, as a date."""
    return F.trunc(F.to_date(col_(ts)), "month")


def hour_start(ts: Column | str) -> Column:
    """A timestamp without time zone truncated to the hour.

    Built from its fields, so the result never depends on the session's
    time zone (``date_trunc`` goes through a zoned timestamp).
    """
    c = col_(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
