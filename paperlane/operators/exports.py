"""Approved answers as tables: one per document type, a column per question."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.functions import json as J
from paperlane.operators.review import spec_fields

FIXED_COLUMNS = ("file_name", "approved_at")


def approved_answers(records: DataFrame, prompts: DataFrame) -> DataFrame:
    """Each approved file's newest answers per document type, in the order of the type's questions.

    Types without questions have no rows. A question that the record does not
    answer, and every question of a record whose JSON cannot be read, has a
    NULL value.
    """
    fields = spec_fields(prompts).select("spec_type", F.array_distinct("fields").alias("fields")).where(F.size("fields") > 0)
    approved = records.where(F.col("approved") & F.col("document_type").isNotNull()).join(
        fields.select("spec_type"), F.col("document_type") == F.col("spec_type"), "left_semi")
    newest = approved.groupBy("document_type", "file_name").agg(
        F.max(F.struct("created_at", "batch_id", "approved_at", "extract_json")).alias("_newest"))
    rows = newest.join(fields, F.col("document_type") == F.col("spec_type")).select(
        "document_type", "file_name", F.col("_newest.approved_at").alias("approved_at"), "fields",
        J.payload_object("_newest.extract_json").alias("_payload"))
    found = F.transform("fields", lambda name: F.struct(name.alias("field_name"), F.element_at("_payload", name).alias("v")))
    answers = F.transform(found, lambda x: F.struct(x["field_name"].alias("field_name"), J.plain_text(x["v"]).alias("value")))
    return rows.select("document_type", "file_name", "approved_at", answers.alias("answers"))


def column_names(fields: list[str]) -> list[str]:
    """A column name for each question; names that differ only by case, or repeat a fixed column, get a number."""
    used, names = set(FIXED_COLUMNS), []
    for field in fields:
        name, number = field.strip() or "field", 1
        while name.lower() in used:
            number += 1
            name = f"{field.strip() or 'field'}_{number}"
        used.add(name.lower())
        names.append(name)
    return names


def write_type_tables(answers: DataFrame, prompts: DataFrame, out_dir: str) -> dict[str, str]:
    """Write a table for every type with questions, and return their folders by type.

    A table has a row per file and a column per question, whatever questions
    the registry holds, so a new type needs no code.
    """
    folders = {}
    for row in spec_fields(prompts).select("spec_type", F.array_distinct("fields").alias("fields")).where(F.size("fields") > 0).collect():
        folders[row.spec_type] = f"{out_dir}/{quote('type=' + row.spec_type, safe='=')}"
        columns = [F.col("answers")[i]["value"].alias(name) for i, name in enumerate(column_names(row.fields))]
        answers.where(F.col("document_type") == row.spec_type).select(*FIXED_COLUMNS, *columns).write.mode("overwrite").parquet(folders[row.spec_type])
    return folders
