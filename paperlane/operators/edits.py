"""Reviewer edits: grids become approved objects, approvals update records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paperlane.functions import json as J
from paperlane.functions.records import distinct_events
from paperlane.functions.text import trim_ws
from paperlane.session import work_root


def cell_value(text: F.Column) -> F.Column:
    """A grid cell as JSON: parsed when it is JSON, else the text as a JSON
    string; NULL becomes JSON null."""
    return F.when(text.isNull(), F.parse_json(F.lit("null"))).otherwise(
        F.coalesce(J.parse(text), text.cast("variant")))


def edit_sessions(edits: DataFrame) -> DataFrame:
    """One row per edit session with its rebuilt object.

    Two aggregations: first per (session, trimmed name) keeping the row with
    the largest ``row_no``; then per session, assembling the object.  Blank
    names are carried as a NULL key so a session whose names are all blank
    still yields its (empty) object.  Returns ``session_id, file_name,
    fields_map (map<string,variant>), edited_at``.
    """
    rows = distinct_events(edits, "edit_id")
    name = trim_ws("field_name")
    keyed = rows.select(
        "session_id", "edit_id", "file_name", "row_no", "value", "edited_at",
        F.when(F.col("field_name").isNotNull() & (name != ""), name).alias("name"),
    )
    cells = keyed.groupBy("session_id", "name").agg(
        F.max(F.struct("row_no", "edit_id", "value")).alias("_cell"),
        F.max(F.struct("edited_at", "edit_id", "file_name")).alias("_last"),
    )
    named = F.col("name").isNotNull()
    entry = F.when(named, F.struct(F.col("name").alias("k"), cell_value(F.col("_cell.value")).alias("v")))
    raw_entry = F.when(named, F.struct(F.col("name").alias("k"), J.raw_of_text(F.col("_cell.value")).alias("v")))
    sessions = cells.groupBy("session_id").agg(
        F.max("_last").alias("_last"),
        F.collect_list(entry).alias("_entries"),
        F.collect_list(raw_entry).alias("_raw_entries"),
    )
    return sessions.select(
        "session_id",
        F.col("_last.file_name").alias("file_name"),
        F.map_from_entries(_by_key("_entries")).alias("fields_map"),
        F.map_from_entries(_by_key("_raw_entries")).alias("raw_map"),
        F.col("_last.edited_at").alias("edited_at"),
    )


def _by_key(entries: str) -> F.Column:
    """Entries sorted by key, so the object's text does not depend on the
    order in which the shuffle delivered its rows."""
    return F.array_sort(entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))


def edit_sessions_to_approvals(edits: DataFrame) -> DataFrame:
    """Each session's grid as one flat approved JSON object."""
    return edit_sessions(edits).select(
        "session_id", "file_name",
        F.to_json("fields_map").alias("approved_json"),
        F.size("fields_map").cast("int").alias("fields"),
        "edited_at",
    )


def approve_records(records: DataFrame, approvals: DataFrame) -> DataFrame:
    """Apply approvals (``file_name, approved_json, approved_at``) to every
    record of each file: answers replaced, approved, stamped; verdict kept.

    One approval per file must be given; names without records change nothing.
    """
    a = approvals.select(F.col("file_name").alias("_af"), F.col("approved_json").alias("_aj"),
                         F.col("approved_at").alias("_at"))
    joined = records.join(a, records["file_name"] == a["_af"], "left")
    hit = F.col("_af").isNotNull()
    out = joined.select(
        *[
            (F.when(hit, F.col("_aj")).otherwise(F.col("extract_json")).alias(c) if c == "extract_json"
             else F.when(hit, F.lit(True)).otherwise(F.col("approved")).alias(c) if c == "approved"
             else F.when(hit, F.col("_at")).otherwise(F.col("approved_at")).alias(c) if c == "approved_at"
             else F.col(c))
            for c in records.columns
        ]
    )
    return out


def approve_files(records: DataFrame, approvals: DataFrame, now: str) -> DataFrame:
    """Approve files with given objects (``file_name, approved_json``) stamped
    ``now``; a name given twice keeps its largest object text."""
    one = approvals.groupBy("file_name").agg(F.max("approved_json").alias("approved_json"))
    return approve_records(records, one.withColumn("approved_at", F.lit(now).cast("timestamp_ntz")))


def last_approvals(edits: DataFrame) -> DataFrame:
    """Each file's approval by its last edit session: file_name, approved_json, approved_at.

    Sessions apply in order of their latest edit (ties by session id), so the
    last session of a file wins: that is a max per file, combined map-side.
    """
    return edit_sessions_to_approvals(edits).groupBy("file_name").agg(
        F.max(F.struct("edited_at", "session_id", "approved_json")).alias("_s")
    ).select("file_name", F.col("_s.approved_json").alias("approved_json"), F.col("_s.edited_at").alias("approved_at"))


def approve_edited_records(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Next state of the records table after applying all edit sessions."""
    return approve_records(records, last_approvals(edits))


def asof_latest(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                payload: str, bucket_unit: str = "day") -> DataFrame:
    """For each ``left`` row, the ``payload`` of the latest ``right`` row with the
    same ``key`` and ``right_ts`` strictly before ``left_ts`` (an as-of join).

    No pairs are formed.  Both sides are merged into one timeline cut into
    (key, time bucket) partitions; within a bucket a running ``last`` finds
    the preceding right row, and a left row with none in its bucket takes
    the latest right row of any earlier bucket from a per-(key, bucket)
    summary, whose windows are bounded by the number of buckets per key.
    A hot key is thereby split across its time buckets.
    """
    bucket = F.date_trunc(bucket_unit, F.col("_ts"))
    r = right.select(F.col(key).alias("_k"), F.col(right_ts).alias("_ts"), F.col(payload).alias("_pay")).withColumn(
        "_side", F.lit(1))
    left_cols = left.columns
    l = left.select(F.col(key).alias("_k"), F.col(left_ts).alias("_ts"), F.struct(*left_cols).alias("_row")).withColumn(
        "_side", F.lit(0))
    timeline = l.unionByName(r, allowMissingColumns=True).withColumn("_b", bucket)
    right_point = F.when(F.col("_side") == 1, F.struct("_ts", "_pay"))
    # Latest right row of each (key, bucket), carried forward to later buckets.
    summary = timeline.groupBy("_k", "_b").agg(F.max(right_point).alias("_best"))
    carry = summary.select(
        "_k", "_b",
        F.last("_best", ignorenulls=True).over(
            Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    # At equal times the left row sorts first, so only strictly earlier right
    # rows precede it; right rows at one time are ordered by their payload,
    # so the largest payload is the one taken.
    w = Window.partitionBy("_k", "_b").orderBy("_ts", "_side", "_pay").rowsBetween(Window.unboundedPreceding, -1)
    marked = timeline.withColumn("_in_bucket", F.last(right_point, ignorenulls=True).over(w))
    lefts = marked.where(F.col("_side") == 0).join(carry, ["_k", "_b"], "left")
    best = F.coalesce(F.col("_in_bucket"), F.col("_prior"))
    return lefts.select(*[F.col(f"_row.{c}").alias(c) for c in left_cols], best["_pay"].alias(payload))


def reviewer_correction_rates(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Per field, how often a reviewer's value differs from the extracted one.

    A session's base is the newest record of its file created before the
    session's last edit that holds a ``response`` object.
    """
    sessions = edit_sessions(edits)
    responses = records.where(J.response_object("extract_json").isNotNull())
    # At equal creation times the larger batch wins, as for "newest" everywhere.
    # Only the records' keys enter the timelines; they are written once, as the
    # timelines are read twice, and the answers are fetched for the found keys.
    work_root(records.sparkSession)
    base = F.struct("created_at", "batch_id").alias("base")
    keys = responses.select("file_name", "created_at", base).checkpoint()
    found = asof_latest(sessions, keys, "file_name", "edited_at", "created_at", "base")
    answers = responses.groupBy("file_name", base).agg(F.max("extract_json").alias("base_json"))
    matched = found.join(answers, ["file_name", "base"])
    base_map = J.response_object(F.col("base_json"))
    base_raw = J.raw_members(F.element_at(J.raw_members(F.col("base_json")), F.lit("response")))
    pairs = matched.select(base_map.alias("_b"), base_raw.alias("_br"), "raw_map",
                           F.explode("fields_map").alias("field_name", "_v")).where(
        F.map_contains_key(F.col("_b"), F.col("field_name")))
    mine = J.value_text(F.col("_v"), F.element_at(F.col("raw_map"), F.col("field_name")))
    theirs = J.value_text(F.element_at(F.col("_b"), F.col("field_name")), F.element_at(F.col("_br"), F.col("field_name")))
    return pairs.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(~mine.eqNullSafe(theirs)).alias("changed"),
    ).withColumn("rate", F.col("changed") / F.col("compared"))
