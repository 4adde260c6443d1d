"""Operational reports over the records table.

Every report aggregates before it joins, so registry joins see one row per
label and the records table is read once per report with only the columns
it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.functions import json as J
from paperlane.functions.ranking import nearest_rank_percentiles, top_k_per_group
from paperlane.functions.records import newest_per_file
from paperlane.functions.sql_fragments import NEWEST_RECORDS, PAYLOAD
from paperlane.functions.text import file_kind, month_start, trim_ws
from paperlane.operators.registry import NO_MATCH, with_question_versions


def _approved() -> F.Column:
    return F.col("approved") == F.lit(True)


def _pending() -> F.Column:
    """Not approved: false or NULL."""
    return F.coalesce(F.col("approved") != F.lit(True), F.lit(True))


def approval_backlog_by_type(records: DataFrame) -> DataFrame:
    """Files awaiting approval per type and the age of the oldest one."""
    newest = newest_per_file(records.select("file_name", "document_type", "approved", "created_at", "batch_id"))
    return newest.groupBy("document_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(_approved()).alias("approved_files"),
        F.count_if(_pending()).alias("pending_files"),
        F.min(F.when(_pending(), F.col("created_at"))).alias("oldest_pending"),
    )


def validation_outcome(validation_json: str = "validation_json", parsed: F.Column | None = None,
                       verdict: F.Column | None = None) -> F.Column:
    """'missing', 'skipped', 'valid' or 'review' for a stored validation
    (``parsed``: the text already parsed; ``verdict``: its verdict object)."""
    v = J.parse(validation_json) if parsed is None else parsed
    skipped = J.item_text(F.try_variant_get(v, "$.status", "variant")) == F.lit("skipped")
    verdict = J.verdict_object(validation_json, v) if verdict is None else verdict
    return (
        F.when(F.col(validation_json).isNull(), "missing")
        .when(F.coalesce(skipped, F.lit(False)), "skipped")
        .when(J.verdict_is_valid(verdict), "valid")
        .otherwise("review")
    )


def validation_outcome_counts(records: DataFrame) -> DataFrame:
    """Validation outcomes per type and day; the four counts add up to records."""
    parsed = records.select("document_type", "created_at", "validation_json",
                            J.parse("validation_json").alias("_vv"))
    parsed = J.with_verdict(parsed, "validation_json", "_vv")
    out = parsed.select("document_type", F.to_date("created_at").alias("day"),
                        validation_outcome(parsed=F.col("_vv"), verdict=F.col("_verdict")).alias("_o"))
    return out.groupBy("document_type", "day").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("_o") == k).alias(k) for k in ("valid", "review", "skipped", "missing")],
    )


def reprocessed_files(records: DataFrame) -> DataFrame:
    """Files with two or more runs, a run being a distinct (batch_id, created_at).

    ``collect_set`` of labels is bounded by the few distinct labels and merges
    map-side, so a file with a very long history does not gather it in one task.
    """
    per_file = records.groupBy("file_name").agg(
        F.count_distinct("batch_id", "created_at").alias("runs"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.array_sort(F.collect_set("document_type")).alias("labels"),
    )
    return per_file.where(F.col("runs") >= 2).select(
        "file_name", F.col("runs").cast("bigint"), "first_created_at", "last_created_at", "labels",
        (F.size("labels") > 1).alias("label_changed"),
    )


def unprocessed_stage_files(stage: DataFrame, records: DataFrame) -> DataFrame:
    """Stage files that no record mentions (exact names)."""
    seen = records.select("file_name").distinct()
    return stage.select("file_name", "length", "modification_time").join(seen, "file_name", "left_anti").select(
        "file_name", file_kind("file_name").alias("kind"), "length", "modification_time")


def orphan_records(records: DataFrame, stage: DataFrame) -> DataFrame:
    """Files with records that are no longer on the stage."""
    per_file = records.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("created_at").alias("last_created_at"),
        F.coalesce(F.bool_or(_approved()), F.lit(False)).alias("any_approved"),
    )
    return per_file.join(stage.select("file_name"), "file_name", "left_anti").where(
        F.col("file_name").isNotNull())


def type_fields(prompts: DataFrame) -> DataFrame:
    """Distinct non-NULL field names per exact label, as stored."""
    return (
        prompts.where(F.col("document_type").isNotNull() & F.col("field_name").isNotNull())
        .groupBy(F.col("document_type").alias("spec_type"))
        .agg(F.array_sort(F.collect_set("field_name")).alias("current_fields"))
    )


def is_filled(v: F.Column) -> F.Column:
    """Whether an answer says anything: not missing, JSON null, a blank text or an empty list."""
    j = F.to_json(v)
    return (
        v.isNotNull() & ~F.is_variant_null(v)
        & ~(F.startswith(j, F.lit('"')) & (trim_ws(v.cast("string")) == ""))
        & (j != F.lit("[]"))
    )


def field_fill_rates(records: DataFrame, prompts: DataFrame) -> DataFrame:
    """How often each requested field was filled by a file's newest extraction."""
    fields = type_fields(prompts)
    candidates = records.select("file_name", "document_type", "extract_json", "created_at", "batch_id").join(
        fields.select("spec_type"), F.col("document_type") == F.col("spec_type"), "left_semi")
    newest = newest_per_file(candidates).join(fields, F.col("document_type") == F.col("spec_type"))
    newest = newest.withColumn("_xv", J.parse("extract_json"))
    payload = F.coalesce(J.payload_of(F.col("_xv")), F.create_map().cast(J.VMAP))
    cells = newest.select("document_type", payload.alias("_p"), F.explode("current_fields").alias("field_name"))
    filled = is_filled(F.element_at(F.col("_p"), F.col("field_name")))
    return cells.groupBy("document_type", "field_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(filled).alias("filled")
    ).withColumn("fill_rate", F.col("filled") / F.col("records"))


def question_version_outcomes(records: DataFrame, saves: DataFrame) -> DataFrame:
    """Verdicts and filled answers under each saved version of a type's questions.

    A NULL ``save_id`` stands for the questions before the first save. Only
    extractions count in ``asked`` and ``filled``, not what reviewers approved.
    Each record is reduced to its counts before it meets the saves.
    """
    parsed = records.select("document_type", "created_at", "validation_json", J.parse("validation_json").alias("_vv"),
                            J.response_object("extract_json").alias("_answers"))
    parsed = J.with_verdict(parsed, "validation_json", "_vv")
    answers = F.map_values(F.coalesce("_answers", F.create_map().cast(J.VMAP)))
    counted = parsed.select(
        "document_type", "created_at", validation_outcome(parsed=F.col("_vv"), verdict=F.col("_verdict")).alias("_outcome"),
        F.size(answers).alias("_asked"), F.size(F.filter(answers, is_filled)).alias("_filled"))
    return with_question_versions(counted, saves).groupBy("document_type", "save_id", "saved_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_outcome") == "valid").alias("valid"),
        F.count_if(F.col("_outcome") == "review").alias("review"),
        F.sum("_asked").alias("asked"),
        F.sum("_filled").alias("filled"),
    ).withColumn("fill_rate", F.try_divide("filled", "asked"))


def payload_cells(df: DataFrame, keep: list[str]) -> DataFrame:
    """Explode each record's payload into (field_name, value variant, raw text) rows."""
    parsed = df.withColumn("_xv", J.parse("extract_json"))
    return parsed.select(*keep, J.payload_raw("extract_json").alias("_raw_map"),
                         F.explode(J.payload_of(F.col("_xv"))).alias("field_name", "_v")).select(
        *keep, "field_name", "_v", F.element_at(F.col("_raw_map"), F.col("field_name")).alias("_raw"))


def field_value_top_k(records: DataFrame, k: int = 5, salt_buckets: int = 256) -> DataFrame:
    """The ``k`` most frequent answers of each field of each type across files."""
    newest = newest_per_file(
        records.where(F.col("document_type").isNotNull())
        .select("file_name", "document_type", "extract_json", "created_at", "batch_id"))
    cells = payload_cells(newest, ["document_type"]).select(
        "document_type", "field_name", J.value_text(F.col("_v"), F.col("_raw")).alias("value")).where(
        F.col("value").isNotNull())
    counts = cells.groupBy("document_type", "field_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return top_k_per_group(counts, ["document_type", "field_name"], [F.col("count").desc(), F.col("value").asc()],
                           k, salt_buckets=salt_buckets, salt_of="value").select(
        "document_type", "field_name", "value", "count", "rank")


def review_turnaround(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Hours from processing to approval per type, with exact nearest-rank percentiles.

    Rows without an approval time or approved before processing are counted
    as ``bad_times`` and left out of the rest; counts, maximum and the
    percentile sketch come from one pass.
    """
    bad = F.col("approved_at").isNull() | (F.col("approved_at") < F.col("created_at"))
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("approved_at")) / F.lit(3.6e9)
    approved = records.where(_approved()).select(
        "document_type", bad.alias("_bad"), F.when(~bad, hours).alias("hours"))
    out = nearest_rank_percentiles(
        approved, ["document_type"], "hours", {"p50_hours": 0.5, "p90_hours": 0.9}, accuracy,
        extra={"approved": F.count_if(~F.col("_bad")), "max_hours": F.max("hours"),
               "bad_times": F.count_if(F.col("_bad"))})
    return out.select("document_type", "approved", "p50_hours", "p90_hours", "max_hours", "bad_times")


def processing_volume_daily(records: DataFrame) -> DataFrame:
    """Records, distinct files, failures and approvals per day and type."""
    return records.groupBy(F.to_date("created_at").alias("day"), "document_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("file_name").alias("files"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.count_if(_approved()).alias("approved"),
    )


def is_no_prompts_warning(extract_json: str = "extract_json") -> F.Column:
    obj = J.as_object(J.parse(extract_json))
    return F.coalesce(J.item_text(F.element_at(obj, F.lit("warning"))) == F.lit("NO_PROMPTS_CONFIGURED"),
                      F.lit(False))


def approval_throughput_daily(records: DataFrame) -> DataFrame:
    """Approvals per day of approval and type: approved records and files."""
    approved = records.where(_approved() & F.col("approved_at").isNotNull())
    return approved.groupBy(F.to_date("approved_at").alias("day"), "document_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("file_name").alias("files"),
    )


def batch_run_report(records: DataFrame) -> DataFrame:
    """Per processing run: rows, files, failures, routes, time span and approvals."""
    return records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("file_name").alias("files"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.count_if(F.col("document_type") == F.lit(NO_MATCH)).alias("no_match"),
        F.count_if(is_no_prompts_warning()).alias("no_prompts"),
        F.count_if(_approved()).alias("approved"),
        F.min("created_at").alias("started"),
        F.max("created_at").alias("finished"),
    )


def review_aging(records: DataFrame, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Pending files per type bucketed by how long they have waited."""
    newest = newest_per_file(records.select("file_name", "document_type", "approved", "created_at", "batch_id"))
    age = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.lit(as_of).cast("timestamp_ntz"))
    day = 86_400_000_000
    bucket = (
        F.when(age < day, "<1d").when(age < 7 * day, "1-7d").when(age < 30 * day, "7-30d").otherwise(">30d")
    )
    return newest.where(_pending()).groupBy("document_type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("files"))


def permit_cost_by_month(records: DataFrame, doc_type: str = "PERMIT") -> DataFrame:
    """Total and average estimated cost per month from each permit file's newest record."""
    newest = newest_per_file(
        records.where(F.col("document_type") == F.lit(doc_type))
        .select("file_name", "extract_json", "created_at", "batch_id"))
    newest = newest.withColumn("_cost", F.element_at(J.payload_object("extract_json"), F.lit("estimated_cost")))
    cost = J.json_number(F.col("_cost"))
    monthly = newest.select(month_start("created_at").alias("month"), cost.alias("cost"))
    return monthly.groupBy("month").agg(
        F.count(F.lit(1)).alias("permits"),
        F.count("cost").alias("with_cost"),
        F.sum("cost").alias("total_cost"),
    ).withColumn("avg_cost", F.col("total_cost") / F.col("with_cost"))


def stale_extractions(records: DataFrame, prompts: DataFrame) -> DataFrame:
    """Files whose newest extraction's keys differ from the type's current fields."""
    extracted = records.where(J.response_object("extract_json").isNotNull()).select(
        "file_name", "document_type", "extract_json", "created_at", "batch_id")
    # The newest record's answers are parsed again after the shuffle rather
    # than shuffling a parsed map for every record.
    newest = newest_per_file(extracted)
    fields = type_fields(prompts)
    joined = newest.join(fields, F.col("document_type") == F.col("spec_type"), "left")
    keys = F.map_keys(J.response_object("extract_json"))
    current = F.coalesce(F.col("current_fields"), F.array().cast("array<string>"))
    out = joined.select(
        "file_name", "document_type",
        F.array_sort(F.array_except(current, keys)).alias("missing_fields"),
        F.array_sort(F.array_except(keys, current)).alias("extra_fields"),
    )
    return out.where((F.size("missing_fields") > 0) | (F.size("extra_fields") > 0))


def _as_text(v: F.Column, raw: F.Column | None = None) -> F.Column:
    """Strings unquoted, other values in JSON form (as written, given ``raw``);
    missing or JSON null gives NULL."""
    text = J.item_text(v) if raw is None else F.when(F.startswith(F.to_json(v), F.lit('"')), v.cast("string")).otherwise(
        F.coalesce(raw, F.to_json(v)))
    return F.when(v.isNotNull() & ~F.is_variant_null(v), text)


def _as_list(v: F.Column, raw: F.Column | None = None) -> F.Column:
    """A JSON array as its items' texts (numbers as written, given ``raw``), or
    text split at commas (trimmed, empties dropped)."""
    items = F.try_variant_get(v, "$", J.VARRAY)
    j = F.to_json(v)
    split = F.filter(F.transform(F.split(v.cast("string"), ","), lambda x: trim_ws(x)), lambda x: x != "")
    texts = F.transform(items, J.item_text)
    if raw is not None:
        texts = F.coalesce(F.transform(F.from_json(raw, "array<string>"), lambda x: F.coalesce(x, F.lit("null"))),
                           texts)
    return F.when(items.isNotNull(), texts).when(F.startswith(j, F.lit('"')), split)


def _as_bool(v: F.Column) -> F.Column:
    j = F.to_json(v)
    text = F.lower(trim_ws(v.cast("string")))
    return (
        F.when(j == "true", F.lit(True)).when(j == "false", F.lit(False))
        .when(F.startswith(j, F.lit('"')) & (text == "true"), F.lit(True))
        .when(F.startswith(j, F.lit('"')) & (text == "false"), F.lit(False))
    )


def _as_double(v: F.Column) -> F.Column:
    j = F.to_json(v)
    text = trim_ws(v.cast("string"))
    return F.when(J.is_json_number(v), F.try_variant_get(v, "$", "double")).when(
        F.startswith(j, F.lit('"')) & text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), text.try_cast("double"))


def _as_bigint(v: F.Column) -> F.Column:
    j = F.to_json(v)
    text = trim_ws(v.cast("string"))
    return F.when(j.rlike(r"^-?[0-9]+$"), j.try_cast("bigint")).when(
        F.startswith(j, F.lit('"')) & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))


def _approved_newest(records: DataFrame, doc_type: str) -> DataFrame:
    rows = records.where((F.col("document_type") == F.lit(doc_type)) & _approved()).select(
        "file_name", "approved_at", "extract_json", "created_at", "batch_id")
    return newest_per_file(rows).withColumn("_xv", J.parse("extract_json")).withColumn(
        "_p", J.payload_of(F.col("_xv"))).withColumn("_raw", J.payload_raw("extract_json"))


def _field(name: str) -> F.Column:
    return F.element_at(F.col("_p"), F.lit(name))


def _raw(name: str) -> F.Column:
    return F.element_at(F.col("_raw"), F.lit(name))


def export_approved_permits(records: DataFrame) -> DataFrame:
    """Approved building permits as a typed table, one row per file."""
    newest = _approved_newest(records, "PERMIT")
    return newest.select(
        "file_name", "approved_at",
        *[_as_text(_field(c), _raw(c)).alias(c) for c in ("applicant_name", "email", "project_address", "parcel_number")],
        _as_double(_field("estimated_cost")).alias("estimated_cost"),
        _as_list(_field("permit_types"), _raw("permit_types")).alias("permit_types"),
        _as_bool(_field("has_signature")).alias("has_signature"),
    )


def export_approved_contractors(records: DataFrame) -> DataFrame:
    """Approved contractor licence applications as a typed table, one row per file."""
    newest = _approved_newest(records, "CONTRACTOR")
    return newest.select(
        "file_name", "approved_at",
        *[_as_text(_field(c), _raw(c)).alias(c)
          for c in ("business_name", "state", "zip", "insurance_provider", "policy_number")],
        _as_bigint(_field("years_experience")).alias("years_experience"),
        _as_bool(_field("bonded")).alias("bonded"),
        _as_list(_field("license_types"), _raw("license_types")).alias("license_types"),
    )


def applicant_directory(records: DataFrame, doc_types: tuple[str, ...] = ("PERMIT", "CONTRACTOR")) -> DataFrame:
    """Applicants of approved permits and contractor applications by normalised e-mail."""
    newest = newest_per_file(records.select("file_name", "document_type", "approved", "approved_at",
                                            "extract_json", "created_at", "batch_id"))
    kept = newest.where(_approved() & F.col("document_type").isin(*doc_types)).withColumn(
        "_p", J.payload_object("extract_json"))
    p = F.col("_p")
    email = F.lower(trim_ws(_as_text(F.element_at(p, F.lit("email")))))
    name_v = F.element_at(p, F.lit("applicant_name"))
    name = F.when(F.startswith(F.to_json(name_v), F.lit('"')), trim_ws(name_v.cast("string")))
    rows = kept.select(email.alias("email"), F.nullif(name, F.lit("")).alias("name"), "approved_at").where(
        F.contains(F.col("email"), F.lit("@")))
    return rows.groupBy("email").agg(
        F.array_sort(F.collect_set("name")).alias("names"),
        F.count(F.lit(1)).alias("files"),
        F.max("approved_at").alias("last_approved_at"),
    )


def approx_distinct_field_values(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct answers per (type, field), HyperLogLog++ merged map-side."""
    cells = payload_cells(records.where(F.col("document_type").isNotNull()), ["document_type"])
    texts = cells.where(~F.is_variant_null("_v")).select("document_type", "field_name",
                                                          J.value_text(F.col("_v"), F.col("_raw")).alias("t"))
    return texts.groupBy("document_type", "field_name").agg(
        F.approx_count_distinct("t", rsd).cast("double").alias("distinct_values"))


def approx_cost_quantiles(records: DataFrame, doc_type: str = "PERMIT", accuracy: int = 10_000) -> DataFrame:
    """Monthly p50, p90 and p99 of extracted costs from a mergeable quantile sketch."""
    cost = J.json_number(F.col("_cost"))
    rows = records.where(F.col("document_type") == F.lit(doc_type)).withColumn(
        "_cost", F.element_at(J.payload_object("extract_json"), F.lit("estimated_cost"))).select(
        month_start("created_at").alias("month"), cost.alias("cost")).where(
        F.col("cost").isNotNull())
    q = F.percentile_approx("cost", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "month", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_daily_distinct_files(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Exact records and estimated distinct files per day."""
    return records.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("file_name", rsd).cast("double").alias("distinct_files"),
    )


# Expected results stated as DuckDB SQL (tables as views) stating what the reports above return.
_NEWEST = NEWEST_RECORDS

APPROVAL_BACKLOG_BY_TYPE_SQL = f"""
WITH {_NEWEST}
SELECT document_type, count(*) AS files,
       count(*) FILTER (WHERE approved) AS approved_files,
       count(*) FILTER (WHERE approved IS NOT TRUE) AS pending_files,
       min(created_at) FILTER (WHERE approved IS NOT TRUE) AS oldest_pending
FROM newest GROUP BY document_type
"""

PROCESSING_VOLUME_DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS day, document_type, count(*) AS records,
       count(DISTINCT file_name) AS files, count(error) AS errors,
       count(*) FILTER (WHERE approved) AS approved
FROM raw_records GROUP BY ALL
"""

REPROCESSED_FILES_SQL = """
SELECT file_name, count(DISTINCT (batch_id, created_at)) AS runs,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       coalesce(list_sort(list(DISTINCT document_type) FILTER (WHERE document_type IS NOT NULL)), []) AS labels,
       coalesce(len(list(DISTINCT document_type) FILTER (WHERE document_type IS NOT NULL)), 0) > 1 AS label_changed
FROM raw_records GROUP BY file_name HAVING count(DISTINCT (batch_id, created_at)) >= 2
"""

UNPROCESSED_STAGE_FILES_SQL = """
SELECT s.file_name,
       CASE WHEN lower(regexp_extract(s.file_name, '\\.([^.]*)$', 1)) = 'pdf' THEN 'pdf'
            WHEN lower(regexp_extract(s.file_name, '\\.([^.]*)$', 1)) IN ('png', 'jpg', 'jpeg') THEN 'image'
            ELSE 'unknown' END AS kind,
       s.length, s.modification_time
FROM stage_files s WHERE NOT EXISTS (SELECT 1 FROM raw_records r WHERE r.file_name = s.file_name)
"""

ORPHAN_RECORDS_SQL = """
SELECT file_name, count(*) AS records, max(created_at) AS last_created_at,
       coalesce(bool_or(approved), false) AS any_approved
FROM raw_records r
WHERE NOT EXISTS (SELECT 1 FROM stage_files s WHERE s.file_name = r.file_name)
GROUP BY file_name
"""

APPROVAL_THROUGHPUT_DAILY_SQL = """
SELECT CAST(approved_at AS DATE) AS day, document_type, count(*) AS records, count(DISTINCT file_name) AS files
FROM raw_records WHERE approved AND approved_at IS NOT NULL GROUP BY ALL
"""

BATCH_RUN_REPORT_SQL = """
SELECT batch_id, count(*) AS records, count(DISTINCT file_name) AS files, count(error) AS errors,
       count(*) FILTER (WHERE document_type = 'NO_MATCH') AS no_match,
       count(*) FILTER (WHERE CASE WHEN json_valid(extract_json)
                                   THEN json_extract_string(extract_json, '$.warning') END = 'NO_PROMPTS_CONFIGURED') AS no_prompts,
       count(*) FILTER (WHERE approved) AS approved,
       min(created_at) AS started, max(created_at) AS finished
FROM raw_records GROUP BY batch_id
"""

REVIEW_AGING_SQL = f"""
WITH {_NEWEST},
p AS (SELECT document_type, epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(created_at) AS age
      FROM newest WHERE approved IS NOT TRUE)
SELECT document_type,
       CASE WHEN age < 86400000000 THEN '<1d' WHEN age < 7 * 86400000000 THEN '1-7d'
            WHEN age < 30 * 86400000000 THEN '7-30d' ELSE '>30d' END AS bucket,
       count(*) AS files
FROM p GROUP BY ALL
"""

REVIEW_TURNAROUND_SQL = """
WITH a AS (
  SELECT document_type, (epoch_us(approved_at) - epoch_us(created_at)) / 3.6e9 AS hours,
         approved_at IS NULL OR approved_at < created_at AS bad
  FROM raw_records WHERE approved),
g AS (
  SELECT document_type, hours,
         row_number() OVER (PARTITION BY document_type ORDER BY hours) AS rn,
         count(*) OVER (PARTITION BY document_type) AS n
  FROM a WHERE NOT bad),
q AS (
  SELECT document_type,
         min(hours) FILTER (WHERE rn >= ceil(CAST(0.5 AS DECIMAL(12, 10)) * n)) AS p50_hours,
         min(hours) FILTER (WHERE rn >= ceil(CAST(0.9 AS DECIMAL(12, 10)) * n)) AS p90_hours
  FROM g GROUP BY document_type),
s AS (
  SELECT document_type, count(*) FILTER (WHERE NOT bad) AS approved,
         max(hours) FILTER (WHERE NOT bad) AS max_hours, count(*) FILTER (WHERE bad) AS bad_times
  FROM a GROUP BY document_type)
SELECT s.document_type, s.approved, q.p50_hours, q.p90_hours, s.max_hours, s.bad_times
FROM s LEFT JOIN q ON q.document_type IS NOT DISTINCT FROM s.document_type
"""

_PAYLOAD = PAYLOAD.format("extract_json")

PERMIT_COST_BY_MONTH_SQL = f"""
WITH n AS (
  SELECT * FROM raw_records WHERE document_type = 'PERMIT'
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY created_at DESC, batch_id DESC) = 1),
p AS (SELECT created_at, {_PAYLOAD} AS payload FROM n),
c AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
         CASE WHEN json_type(payload) = 'OBJECT'
                   AND json_type(json_extract(payload, '$.estimated_cost')) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(payload, '$.estimated_cost') AS DOUBLE) END AS cost
  FROM p)
SELECT month, count(*) AS permits, count(cost) AS with_cost, sum(cost) AS total_cost,
       sum(cost) / count(cost) AS avg_cost
FROM c GROUP BY month
"""

# The outcome ``o`` of every record's validation.
_OUTCOMES = """v AS (
  SELECT document_type, created_at, extract_json, CAST(created_at AS DATE) AS day, validation_json AS t,
         CASE WHEN json_valid(validation_json) THEN CAST(validation_json AS JSON) END AS j
  FROM raw_records),
r AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' AND json_exists(j, '$.response') THEN
                   CASE WHEN json_type(json_extract(j, '$.response')) = 'VARCHAR'
                        THEN CASE WHEN json_valid(json_extract_string(j, '$.response'))
                                  THEN CAST(json_extract_string(j, '$.response') AS JSON) END
                        ELSE json_extract(j, '$.response') END
                 ELSE j END AS verdict
  FROM v),
o AS (
  SELECT document_type, created_at, extract_json, day,
         CASE WHEN t IS NULL THEN 'missing'
              WHEN json_type(j) = 'OBJECT' AND json_extract_string(j, '$.status') = 'skipped' THEN 'skipped'
              WHEN json_type(verdict) = 'OBJECT'
                   AND lower(json_extract_string(verdict, '$.valid')) IN ('true', 'yes', '1') THEN 'valid'
              ELSE 'review' END AS o
  FROM r)"""

VALIDATION_OUTCOME_COUNTS_SQL = f"""
WITH {_OUTCOMES}
SELECT document_type, day, count(*) AS records,
       count(*) FILTER (WHERE o = 'valid') AS valid, count(*) FILTER (WHERE o = 'review') AS review,
       count(*) FILTER (WHERE o = 'skipped') AS skipped, count(*) FILTER (WHERE o = 'missing') AS missing
FROM o GROUP BY ALL
"""

QUESTION_VERSION_OUTCOMES_SQL = f"""
WITH {_OUTCOMES},
c AS (
  SELECT *, CASE WHEN json_valid(extract_json) AND json_type(extract_json, '$.response') = 'OBJECT'
                 THEN json_extract(extract_json, '$.response.*') ELSE [] END AS answers
  FROM o),
n AS (
  SELECT document_type, created_at, o, len(answers) AS asked,
         len(list_filter(answers, lambda x: json_type(x) <> 'NULL' AND x <> '[]'
             AND NOT (json_type(x) = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$'), '\\s*')))) AS filled
  FROM c),
saves AS (
  SELECT document_type AS saved_type, saved_at, save_id FROM type_saves
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END),
d AS (SELECT DISTINCT document_type, created_at FROM raw_records),
m AS (
  SELECT document_type, created_at, max({{'saved_at': saved_at, 'save_id': save_id}}) AS s
  FROM d LEFT JOIN saves ON saved_type = document_type AND saved_at <= created_at GROUP BY ALL)
SELECT n.document_type, m.s.save_id AS save_id, m.s.saved_at AS saved_at, count(*) AS records,
       count(*) FILTER (WHERE o = 'valid') AS valid, count(*) FILTER (WHERE o = 'review') AS review,
       CAST(sum(asked) AS BIGINT) AS asked, CAST(sum(filled) AS BIGINT) AS filled,
       CASE WHEN sum(asked) > 0 THEN sum(filled) / sum(asked) END AS fill_rate
FROM n JOIN m ON n.created_at = m.created_at AND n.document_type IS NOT DISTINCT FROM m.document_type
GROUP BY ALL
"""

_PAYLOAD_OF_EXTRACT = PAYLOAD.format("extract_json")

FIELD_FILL_RATES_SQL = f"""
WITH f AS (SELECT DISTINCT document_type, field_name FROM type_prompts
           WHERE document_type IS NOT NULL AND field_name IS NOT NULL),
n AS (SELECT * FROM raw_records WHERE document_type IN (SELECT document_type FROM f)
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY created_at DESC, batch_id DESC) = 1),
p AS (SELECT document_type, {_PAYLOAD_OF_EXTRACT} AS payload FROM n),
c AS (SELECT p.document_type, f.field_name,
             list_contains(coalesce(json_keys(p.payload), []), f.field_name) AS has,
             json_extract(p.payload, '$."' || f.field_name || '"') AS v
      FROM p JOIN f ON f.document_type = p.document_type)
SELECT document_type, field_name, count(*) AS records,
       count(*) FILTER (WHERE has AND json_type(v) <> 'NULL'
                        AND NOT (json_type(v) = 'VARCHAR' AND regexp_replace(v ->> '$', '^\\s+|\\s+$', '', 'g') = '')
                        AND NOT (json_type(v) = 'ARRAY' AND json_array_length(v) = 0)) AS filled,
       count(*) FILTER (WHERE has AND json_type(v) <> 'NULL'
                        AND NOT (json_type(v) = 'VARCHAR' AND regexp_replace(v ->> '$', '^\\s+|\\s+$', '', 'g') = '')
                        AND NOT (json_type(v) = 'ARRAY' AND json_array_length(v) = 0)) / count(*) AS fill_rate
FROM c GROUP BY document_type, field_name
"""

STALE_EXTRACTIONS_SQL = """
WITH f AS (SELECT document_type, list(DISTINCT field_name) AS fields FROM type_prompts
           WHERE document_type IS NOT NULL AND field_name IS NOT NULL GROUP BY document_type),
r AS (SELECT * FROM raw_records
      WHERE CASE WHEN json_valid(extract_json) AND json_type(extract_json) = 'OBJECT'
                 THEN coalesce(json_type(json_extract(extract_json, '$.response')) = 'OBJECT', false) ELSE false END),
n AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY created_at DESC, batch_id DESC) = 1),
k AS (SELECT n.file_name, n.document_type, json_keys(json_extract(n.extract_json, '$.response')) AS keys,
             coalesce(f.fields, []) AS fields
      FROM n LEFT JOIN f ON f.document_type = n.document_type)
SELECT file_name, document_type,
       list_sort(list_filter(fields, lambda x: NOT list_contains(keys, x))) AS missing_fields,
       list_sort(list_filter(keys, lambda x: NOT list_contains(fields, x))) AS extra_fields
FROM k
WHERE len(list_filter(fields, lambda x: NOT list_contains(keys, x))) > 0
   OR len(list_filter(keys, lambda x: NOT list_contains(fields, x))) > 0
"""


def _sql_text(v: str) -> str:
    return (f"CASE WHEN {v} IS NULL OR json_type({v}) = 'NULL' THEN NULL "
            f"WHEN json_type({v}) = 'VARCHAR' THEN {v} ->> '$' ELSE CAST({v} AS VARCHAR) END")


def _sql_list(v: str) -> str:
    return (f"CASE WHEN json_type({v}) = 'ARRAY' THEN list_transform(CAST({v} AS JSON[]), lambda x: "
            f"CASE WHEN json_type(x) = 'VARCHAR' THEN x ->> '$' ELSE CAST(x AS VARCHAR) END) "
            f"WHEN json_type({v}) = 'VARCHAR' THEN list_filter(list_transform(string_split({v} ->> '$', ','), "
            f"lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '') END")


def _sql_bool(v: str) -> str:
    return (f"CASE WHEN json_type({v}) = 'BOOLEAN' THEN CAST({v} AS BOOLEAN) "
            f"WHEN json_type({v}) = 'VARCHAR' THEN CASE lower(regexp_replace({v} ->> '$', '^\\s+|\\s+$', '', 'g')) "
            f"WHEN 'true' THEN true WHEN 'false' THEN false END END")


def _export_sql(doc_type: str, columns: list[tuple[str, str]]) -> str:
    shapes = {"text": _sql_text, "list": _sql_list, "bool": _sql_bool}
    parts = []
    for name, shape in columns:
        v = f"json_extract(payload, '$.{name}')"
        if shape == "double":
            t = f"regexp_replace({v} ->> '$', '^\\s+|\\s+$', '', 'g')"
            expr = (f"CASE WHEN json_type({v}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST({v} AS DOUBLE) "
                    f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
                    f"THEN CAST({t} AS DOUBLE) END")
        elif shape == "bigint":
            t = f"regexp_replace({v} ->> '$', '^\\s+|\\s+$', '', 'g')"
            expr = (f"CASE WHEN json_type({v}) IN ('UBIGINT', 'BIGINT') THEN CAST({v} AS BIGINT) "
                    f"WHEN json_type({v}) = 'VARCHAR' AND regexp_full_match({t}, '[+-]?[0-9]+') "
                    f"THEN CAST({t} AS BIGINT) END")
        else:
            expr = shapes[shape](v)
        parts.append(f"{expr} AS {name}")
    return f"""
WITH n AS (SELECT * FROM raw_records WHERE document_type = '{doc_type}' AND approved
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY created_at DESC, batch_id DESC) = 1),
p AS (SELECT file_name, approved_at, {_PAYLOAD_OF_EXTRACT} AS payload FROM n)
SELECT file_name, approved_at, {", ".join(parts)} FROM p
"""


EXPORT_APPROVED_PERMITS_SQL = _export_sql("PERMIT", [
    ("applicant_name", "text"), ("email", "text"), ("project_address", "text"), ("parcel_number", "text"),
    ("estimated_cost", "double"), ("permit_types", "list"), ("has_signature", "bool")])

EXPORT_APPROVED_CONTRACTORS_SQL = _export_sql("CONTRACTOR", [
    ("business_name", "text"), ("state", "text"), ("zip", "text"), ("insurance_provider", "text"),
    ("policy_number", "text"), ("years_experience", "bigint"), ("bonded", "bool"), ("license_types", "list")])

APPLICANT_DIRECTORY_SQL = f"""
WITH n AS (SELECT * FROM raw_records
           QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY created_at DESC, batch_id DESC) = 1),
k AS (SELECT approved_at, {_PAYLOAD_OF_EXTRACT} AS payload FROM n
      WHERE approved AND document_type IN ('PERMIT', 'CONTRACTOR')),
e AS (SELECT approved_at,
             lower(regexp_replace({_sql_text("json_extract(payload, '$.email')")}, '^\\s+|\\s+$', '', 'g')) AS email,
             CASE WHEN json_type(json_extract(payload, '$.applicant_name')) = 'VARCHAR'
                  THEN nullif(regexp_replace(json_extract(payload, '$.applicant_name') ->> '$', '^\\s+|\\s+$', '', 'g'), '')
             END AS name
      FROM k)
SELECT email, coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []) AS names,
       count(*) AS files, max(approved_at) AS last_approved_at
FROM e WHERE contains(email, '@') GROUP BY email
"""
