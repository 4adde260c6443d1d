"""The stage change feed: inserts to process, per-file history, listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.functions.records import distinct_events
from paperlane.functions.text import trim_ws


def normalized_action() -> F.Column:
    return F.upper(trim_ws("action"))


def document_changes(events: DataFrame) -> DataFrame:
    """Distinct INSERT events, each marked superseded when a later event of the
    same name follows it (later ``seen_at``, or equal and larger id).

    The latest event per name is a map-side combined max, joined back by name,
    so no window has to sort a churning name's history.
    """
    ev = distinct_events(events, "event_id").withColumn("_action", normalized_action())
    last = ev.groupBy("file_name").agg(F.max(F.struct("seen_at", "event_id")).alias("_last"))
    inserts = ev.where(F.col("_action") == "INSERT").join(last, "file_name", "left")
    superseded = F.struct("seen_at", "event_id") < F.col("_last")
    return inserts.select("event_id", "file_name", "length", "modification_time", "seen_at",
                          superseded.alias("superseded"))


LISTING_PARTS = 1 << 16
VERSION = ["file_name", "length", "modification_time"]


def _listing_part(parts: int) -> F.Column:
    return F.pmod(F.xxhash64("file_name"), F.lit(parts)).cast("int")


def changed_parts(before: DataFrame, after: DataFrame, parts: int = LISTING_PARTS) -> DataFrame:
    """Which of the ``parts`` that listings are dealt into by name differ between two listings.

    Each part is summed up in a count and 128 bits of hashes within the tasks
    that read it, so only these digests are shuffled, never the names.
    """
    def digests(listing: DataFrame, name: str) -> DataFrame:
        halves = (F.bit_xor(F.xxhash64(*VERSION)), F.bit_xor(F.xxhash64(F.lit("second half"), *VERSION)))
        return listing.groupBy(_listing_part(parts).alias("part")).agg(F.struct(F.count(F.lit(1)), *halves).alias(name))

    both = digests(before, "old").join(digests(after, "new"), "part", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("part")


def listing_changes(before: DataFrame, after: DataFrame, parts: int = LISTING_PARTS) -> DataFrame:
    """The change feed between two listings of the stage: ``file_name, action``.

    A file is identified by (file_name, length, modification_time); a new or
    rewritten file is an INSERT, a removed or rewritten one a DELETE, so an
    overwrite shows as DELETE plus INSERT.  Only the parts of the listings
    whose digests differ are compared file by file.
    """
    key = VERSION
    # At most ``parts`` small numbers, so they can go to every task.
    changed = F.broadcast(changed_parts(before, after, parts))
    b, a = (listing.select(*key, _listing_part(parts).alias("part")).join(changed, "part", "left_semi").drop("part")
            for listing in (before, after))
    inserts = a.join(b, key, "left_anti").select("file_name", F.lit("INSERT").alias("action"))
    deletes = b.join(a, key, "left_anti").select("file_name", F.lit("DELETE").alias("action"))
    return deletes.unionByName(inserts)


def stage_churn(events: DataFrame) -> DataFrame:
    """Per file: inserts, deletes, the last action and whether it is present now."""
    ev = distinct_events(events, "event_id").withColumn("_action", normalized_action())
    return ev.groupBy("file_name").agg(
        F.count_if(F.col("_action") == "INSERT").alias("inserts"),
        F.count_if(F.col("_action") == "DELETE").alias("deletes"),
        F.max(F.struct("seen_at", "event_id", "_action")).alias("_last"),
    ).select(
        "file_name", "inserts", "deletes",
        F.col("_last._action").alias("last_action"),
        F.col("_last.seen_at").alias("last_seen_at"),
        (F.col("_last._action") == "INSERT").alias("present"),
    )


def current_listing(events: DataFrame) -> DataFrame:
    """Files whose last event is an INSERT, with that event's size and time.

    ``max`` of the event struct is idempotent, so replayed copies change nothing.
    """
    last = events.groupBy("file_name").agg(
        F.max(F.struct("seen_at", "event_id", normalized_action().alias("action"), "length",
                       "modification_time")).alias("_last"))
    return last.where(F.col("_last.action") == "INSERT").select(
        "file_name", F.col("_last.length").alias("length"), F.col("_last.modification_time").alias("modification_time"))


def missing_events(events: DataFrame, stage: DataFrame, now: str) -> DataFrame:
    """The events that the feed lacks to tell what is on the stage.

    A file that the feed does not list is inserted, one that is gone deleted,
    and one of another length or time both.  The events come after all others
    of the feed by ``seen_at`` and ``event_id``, a file's DELETE before its
    INSERT.  Ids are given out anew whenever the result is computed: write it
    once, then use what was written.
    """
    last = events.agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("id"), F.max("seen_at").cast("string").alias("seen_at")).first()
    version = F.struct("length", "modification_time")
    listed = current_listing(events).select("file_name", version.alias("_listed"))
    both = listed.join(stage.select("file_name", version.alias("_staged")), "file_name", "full")
    steps = F.array(F.struct(F.lit("DELETE").alias("action"), F.col("_listed").alias("file")),
                    F.struct(F.lit("INSERT").alias("action"), F.col("_staged").alias("file")))
    differ = both.where(~F.col("_listed").eqNullSafe(F.col("_staged"))).select(
        "file_name", (F.monotonically_increasing_id() * 2 + last.id + 1).alias("_id"), steps.alias("_steps"))
    seen_at = F.greatest(F.lit(now).cast("timestamp_ntz"), F.lit(last.seen_at).cast("timestamp_ntz"))
    return differ.select("file_name", "_id", F.posexplode("_steps").alias("_at", "_step")).where(F.col("_step.file").isNotNull()).select(
        (F.col("_id") + F.col("_at")).alias("event_id"), "file_name", F.col("_step.action").alias("action"),
        F.col("_step.file.length").alias("length"), F.col("_step.file.modification_time").alias("modification_time"),
        seen_at.alias("seen_at"))


# Expected results stated as DuckDB SQL (tables as views).
_EVENTS = """ev AS (
  SELECT DISTINCT ON (event_id) event_id, file_name, length, modification_time, seen_at,
         upper(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS act
  FROM stage_events)"""

DOCUMENT_CHANGES_SQL = f"""
WITH {_EVENTS}
SELECT event_id, file_name, length, modification_time, seen_at,
       EXISTS (SELECT 1 FROM ev m WHERE m.file_name = ev.file_name
               AND (m.seen_at > ev.seen_at OR (m.seen_at = ev.seen_at AND m.event_id > ev.event_id))) AS superseded
FROM ev WHERE act = 'INSERT'
"""

STAGE_CHURN_SQL = f"""
WITH {_EVENTS},
l AS (SELECT file_name, act, seen_at FROM ev
      QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY seen_at DESC, event_id DESC) = 1),
c AS (SELECT file_name, count(*) FILTER (WHERE act = 'INSERT') AS inserts,
             count(*) FILTER (WHERE act = 'DELETE') AS deletes FROM ev GROUP BY file_name)
SELECT c.file_name, c.inserts, c.deletes, l.act AS last_action, l.seen_at AS last_seen_at,
       l.act = 'INSERT' AS present
FROM c JOIN l ON l.file_name = c.file_name
"""

STAGE_LISTING_SQL = f"""
WITH {_EVENTS},
l AS (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY seen_at DESC, event_id DESC) = 1)
SELECT file_name, length, modification_time FROM l WHERE act = 'INSERT'
"""
