"""How well the configured backend agrees with what reviewers approved.

Reviewed records are the ground truth the intake process produces anyway:
an approved record carries the label and answers a person accepted.  These
jobs run the backend over the stage again and compare, so a team can see
which types and fields a backend (rules or a model) gets wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.functions import json as J
from paperlane.functions.records import newest_per_file
from paperlane.functions.text import trim_ws
from paperlane.plans.learn import reviewed_labels
from paperlane.plans.process import classify_documents, extract_fields


def classification_agreement(stage: DataFrame, records: DataFrame, doc_types: DataFrame, backend=None) -> DataFrame:
    """Confusion counts of reviewed label against the backend's label.

    One row per (reviewed_label, predicted_label) over readable stage files
    that have a reviewed label; ``share`` is the fraction of that reviewed
    label's files.
    """
    labels = reviewed_labels(records, doc_types)
    predicted = classify_documents(stage, doc_types, backend).where(F.col("error").isNull()).select(
        "file_name", F.upper(trim_ws("document_type")).alias("predicted_label"))
    pairs = labels.join(predicted, "file_name").groupBy(
        F.col("label").alias("reviewed_label"), "predicted_label").agg(F.count(F.lit(1)).alias("files"))
    # One row per label pair: a small table, so a label-wide window is cheap.
    total = F.sum("files").over(Window.partitionBy("reviewed_label"))
    return pairs.select("reviewed_label", "predicted_label", "files",
                        (F.col("files") / total).alias("share"),
                        (F.col("reviewed_label") == F.col("predicted_label")).alias("agrees"))


def extraction_agreement(stage: DataFrame, records: DataFrame, doc_types: DataFrame, prompts: DataFrame,
                         backend=None) -> DataFrame:
    """Per type and field, how often the backend's answer equals the approved one.

    A file counts for a field when its newest approved record has the same
    label (trimmed, upper case) as the backend's and both hold the field;
    answers compare by their display text (NULL equals only NULL).
    """
    approved = records.where(F.col("approved") == F.lit(True)).select(
        "file_name", "document_type", "extract_json", "created_at", "batch_id")
    truth = newest_per_file(approved).select(
        "file_name", F.upper(trim_ws("document_type")).alias("label"),
        J.payload_object("extract_json").alias("_t"), J.payload_raw("extract_json").alias("_tr"))
    got = extract_fields(stage, doc_types, prompts, backend).select(
        "file_name", F.col("document_type").alias("label"),
        J.payload_object("extract_json").alias("_g"), J.payload_raw("extract_json").alias("_gr"))
    both = truth.join(got, ["file_name", "label"])
    cells = both.select("label", "_t", "_tr", "_gr", F.explode("_g").alias("field_name", "_gv")).where(
        F.map_contains_key(F.col("_t"), F.col("field_name")))
    mine = J.value_text(F.col("_gv"), F.element_at(F.col("_gr"), F.col("field_name")))
    theirs = J.value_text(F.element_at(F.col("_t"), F.col("field_name")), F.element_at(F.col("_tr"), F.col("field_name")))
    return cells.groupBy(F.col("label").alias("document_type"), "field_name").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(mine.eqNullSafe(theirs)).alias("agreed"),
    ).withColumn("rate", F.col("agreed") / F.col("compared"))
