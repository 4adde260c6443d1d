"""Where a document says what was extracted from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlane.functions import json as J
from paperlane.functions.text import is_blank
from paperlane.sources.stage import document_pages


def searchable(text: Column | str) -> Column:
    """Text in which case and the kind and number of spaces make no difference."""
    return F.lower(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def stands_alone(text: Column, value: Column) -> Column:
    """Whether `value` occurs in `text` without a letter or digit directly before or after it."""
    literal = F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])"), literal, F.lit(r"(?![\p{L}\p{Nd}])"))
    return F.contains(text, value) & F.rlike(text, pattern)


def answer_items(records: DataFrame) -> DataFrame:
    """Distinct (file_name, field_name, value) of each file's newest record.

    Values are texts that are not blank and numbers; a list gives each of its
    items. Records without readable answers, or with a warning instead, give none.
    """
    newest = records.groupBy("file_name").agg(F.max(F.struct("created_at", "batch_id", "record_id", "extract_json")).alias("_newest"))
    payload = newest.select("file_name", J.payload_object("_newest.extract_json").alias("_payload"))
    cells = payload.where(~F.map_contains_key("_payload", F.lit("warning"))).select("file_name", F.explode("_payload").alias("field_name", "v"))
    is_list = F.startswith(F.to_json("v"), F.lit("["))
    items = F.when(is_list, F.try_variant_get("v", "$", J.VARRAY)).otherwise(F.array("v"))
    values = cells.select("file_name", "field_name", F.explode(items).alias("v")).select(
        "file_name", "field_name", F.to_json("v").alias("_json"), J.plain_text(F.col("v")).alias("value"))
    return values.where(F.col("_json").rlike('^["0-9-]') & ~is_blank("value")).select("file_name", "field_name", "value").distinct()


def locate_answers(files: DataFrame, records: DataFrame) -> DataFrame:
    """The numbers of the pages on which each extracted answer stands.

    `pages` is empty where no page holds the answer, and NULL where the file is
    missing or has no readable pages. Every page is searched once for all
    answers of its file.
    """
    answers = answer_items(records).withColumn("_sought", F.trim(searchable("value")))
    sought = answers.groupBy("file_name").agg(F.collect_set("_sought").alias("_all"))
    pages = document_pages(files).where(F.col("error").isNull()).select("file_name", "page_no", searchable("text").alias("_text"))
    tried = F.transform("_all", lambda value: F.struct(
        value.alias("_sought"), F.when(stands_alone(F.col("_text"), value), F.col("page_no")).alias("page_no")))
    # The first page reports answers that it lacks, too: they were looked for.
    told = F.filter(tried, lambda x: x["page_no"].isNotNull() | (F.col("page_no") == 1))
    found = pages.join(sought, "file_name").select("file_name", F.inline(told)).groupBy("file_name", "_sought").agg(
        F.array_sort(F.collect_set("page_no")).alias("pages"))
    return answers.join(found, ["file_name", "_sought"], "left").select("file_name", "field_name", "value", "pages")
