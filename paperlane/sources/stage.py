"""The document stage: listing, kinds, pages and quarantine.

The stage is a table of files (``file_name, path, length,
modification_time, content``).  ``read_stage_folder`` builds the same table
from a real folder of files.  Listings
never carry ``content``, so Catalyst prunes the bytes from the scan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperlane.functions.sql_fragments import FILE_KIND
from paperlane.functions.text import decode_utf8, file_kind, is_utf8, split_pages, stage_uri
from paperlane.session import fresh_dir
from paperlane.sources.folder import list_folder, with_contents
from paperlane.sources.tables import SCHEMAS


def read_stage_folder(spark: SparkSession, root: str) -> DataFrame:
    """The stage table of a folder of files, names relative to ``root``.

    Every file counts: empty ones, and names starting with '_' or '.'.
    """
    return with_contents(list_folder(spark, root), root)


def fetch_documents(documents: DataFrame, names: DataFrame) -> DataFrame:
    """The stage rows (with bytes) of the files named in ``names.file_name``."""
    return documents.join(names.select("file_name").distinct(), "file_name", "left_semi")


def scan_stage(stage: DataFrame, root: str = "stage://docs") -> DataFrame:
    """The stage listing: name, kind, stable locator, size and time; no bytes."""
    return stage.select(
        "file_name",
        file_kind("file_name").alias("kind"),
        stage_uri(root, "file_name").alias("uri"),
        "length",
        "modification_time",
    )


def stage_kind_mix(stage: DataFrame) -> DataFrame:
    """Per file kind: files, bytes, empty files and the largest size."""
    return stage.groupBy(file_kind("file_name").alias("kind")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("total_bytes"),
        F.count_if(F.col("length") == 0).alias("empty_files"),
        F.max("length").alias("max_length"),
    )


def quarantine_reason(name: str = "file_name", content: str = "content") -> F.Column:
    """Why a file cannot feed text extraction; NULL when it can."""
    return (
        F.when(file_kind(name) == "unknown", "unsupported")
        .when(F.octet_length(content) == 0, "empty")
        .when(~is_utf8(content), "not_utf8")
    )


def document_quarantine(stage: DataFrame) -> DataFrame:
    """Stage files set aside with their reason; the others are not listed."""
    return stage.select("file_name", quarantine_reason().alias("reason"), "length").where(
        F.col("reason").isNotNull())


def split_quarantine(stage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, accepted) parts of the stage, to be written apart."""
    tagged = stage.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNotNull()), tagged.where(F.col("reason").isNull()).drop("reason")


def document_pages(stage: DataFrame) -> DataFrame:
    """Every stage file as numbered pages of text, split at form feeds.

    Unsupported, empty and unreadable files yield one row with the error;
    a trailing form feed gives an empty last page.
    """
    kind = file_kind("file_name")
    error = (
        F.when(kind == "unknown", "unsupported")
        .when(F.octet_length("content") == 0, "empty")
        .when(~is_utf8("content"), "unreadable")
    )
    pages = F.when(error.isNull(), split_pages(decode_utf8("content")))
    rows = stage.select("file_name", error.alias("error"), pages.alias("_pages"))
    return rows.select(
        "file_name", "error", F.size("_pages").alias("_n"),
        F.posexplode_outer("_pages").alias("_pos", "text"),
    ).select(
        "file_name",
        F.when(F.col("error").isNull(), F.col("_pos") + 1).cast("int").alias("page_no"),
        F.when(F.col("error").isNull(), F.col("_n")).cast("int").alias("page_count"),
        "text",
        "error",
    )


# Expected results stated as DuckDB SQL (tables as views).
_KIND = FILE_KIND.format("file_name")

SCAN_STAGE_SQL = f"""
SELECT file_name, {_KIND} AS kind, 'stage://docs/' || file_name AS uri, length, modification_time
FROM stage_files
"""

STAGE_KIND_MIX_SQL = f"""
SELECT {_KIND} AS kind, count(*) AS files, CAST(sum(length) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE length = 0) AS empty_files, max(length) AS max_length
FROM stage_files GROUP BY 1
"""

DOCUMENT_QUARANTINE_SQL = f"""
SELECT file_name, reason, length FROM (
  SELECT file_name, length,
         CASE WHEN {_KIND} = 'unknown' THEN 'unsupported'
              WHEN octet_length(content) = 0 THEN 'empty'
              WHEN try(decode(content)) IS NULL THEN 'not_utf8' END AS reason
  FROM stage_files)
WHERE reason IS NOT NULL
"""

DOCUMENT_PAGES_SQL = f"""
WITH f AS (
  SELECT file_name,
         CASE WHEN {_KIND} = 'unknown' THEN 'unsupported'
              WHEN octet_length(content) = 0 THEN 'empty'
              WHEN try(decode(content)) IS NULL THEN 'unreadable' END AS error,
         try(decode(content)) AS text
  FROM stage_files),
p AS (SELECT file_name, string_split(text, chr(12)) AS pages FROM f WHERE error IS NULL)
SELECT file_name, CAST(NULL AS INTEGER) AS page_no, CAST(NULL AS INTEGER) AS page_count,
       CAST(NULL AS VARCHAR) AS text, error FROM f WHERE error IS NOT NULL
UNION ALL
SELECT file_name, CAST(generate_subscripts(pages, 1) AS INTEGER) AS page_no, CAST(len(pages) AS INTEGER) AS page_count,
       unnest(pages) AS text, NULL AS error FROM p
"""


# Layout for large stages read by name: rows are partitioned by a hash of
# the file name, so fetching a few named files reads only their partitions.
NAME_BUCKET = "name_bucket"
DEFAULT_NAME_BUCKETS = 1024


def name_bucket(name: str | F.Column = "file_name", buckets: int = DEFAULT_NAME_BUCKETS) -> F.Column:
    col = F.col(name) if isinstance(name, str) else name
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def _bucketed(stage: DataFrame, buckets: int) -> DataFrame:
    """Stage rows with their name bucket."""
    return stage.withColumn(NAME_BUCKET, name_bucket("file_name", buckets))


def _write_buckets(rows: DataFrame, path: str, mode: str) -> None:
    """Write rows into the folders of their buckets: one file each, more only where a bucket is large.

    Overwriting replaces the buckets that occur in ``rows``, and no others.
    """
    rows.hint("rebalance", F.col(NAME_BUCKET)).write.mode(mode).option(
        "partitionOverwriteMode", "dynamic").partitionBy(NAME_BUCKET).parquet(path)


def write_bucketed_stage(stage: DataFrame, path: str, buckets: int = DEFAULT_NAME_BUCKETS) -> None:
    """Write the stage table partitioned by the hash bucket of its file names."""
    _write_buckets(_bucketed(stage, buckets), path, "errorifexists")


def read_bucketed_stage(spark: SparkSession, path: str) -> DataFrame:
    """A bucketed stage; an empty one where nothing has been written yet."""
    schema = f"{SCHEMAS['stage_files']}, {NAME_BUCKET} int"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def put_documents(spark: SparkSession, path: str, incoming: DataFrame, buckets: int = DEFAULT_NAME_BUCKETS) -> None:
    """Write files to a bucketed stage: they replace those of the same name, and all others stay.

    ``incoming`` has one row per name.  Only buckets in which a file is replaced
    are rewritten, each at once; files with new names are added to theirs.  A
    call that broke off can be repeated.
    """
    work = fresh_dir(spark, "incoming")
    columns = incoming.columns
    _bucketed(incoming, buckets).write.parquet(f"{work}/new")
    new, old = read_bucketed_stage(spark, f"{work}/new"), read_bucketed_stage(spark, path)
    replaced = old.select("file_name", NAME_BUCKET).join(new.select("file_name"), "file_name", "left_semi")
    ids = [row[0] for row in replaced.select(NAME_BUCKET).distinct().collect()]  # at most ``buckets`` numbers
    inside = F.col(NAME_BUCKET).isin(ids)
    if ids:
        kept = old.where(inside).join(new.select("file_name"), "file_name", "left_anti").select(*columns)
        _bucketed(kept.unionByName(new.where(inside).select(*columns)), buckets).write.parquet(f"{work}/merged")
        _write_buckets(read_bucketed_stage(spark, f"{work}/merged"), path, "overwrite")
    _write_buckets(new.where(~inside), path, "append")


def load_folder(spark: SparkSession, folder: str, path: str, buckets: int = DEFAULT_NAME_BUCKETS) -> None:
    """Copy all files below a folder to a bucketed stage under their relative names.

    Files that the stage has with the same length and time are not read again.
    """
    known = ["file_name", "length", "modification_time"]
    changed = list_folder(spark, folder).join(read_bucketed_stage(spark, path).select(*known), known, "left_anti")
    put_documents(spark, path, with_contents(changed, folder), buckets)


def fetch_from_bucketed(stage: DataFrame, names: DataFrame, buckets: int = DEFAULT_NAME_BUCKETS) -> DataFrame:
    """Rows of a bucketed stage for the named files, reading only their buckets.

    The bucket ids of the names -- at most ``buckets`` small integers -- become
    a partition filter, so the scan skips every other partition.
    """
    ids = sorted(r[0] for r in names.select(name_bucket("file_name", buckets)).distinct().collect())
    return stage.where(F.col(NAME_BUCKET).isin(ids)).drop(NAME_BUCKET).join(
        names.select("file_name").distinct(), "file_name", "left_semi")


PAGE_BATCH_CHARS = 4 << 20


def decoded_pages(stage: DataFrame, decoder) -> DataFrame:
    """Pages of every stage file through a caller-supplied decoder.

    ``decoder(content: bytes, kind: str) -> list[str]`` turns a file's bytes
    into page texts (a PDF text extractor, an OCR engine, ...).  It runs in
    Arrow-batched ``mapInPandas`` calls on the executors, only for files of a
    supported kind with bytes; a file it cannot read gets ``error``
    'unreadable' and the rest continue.  Returns ``file_name, pages, error``.
    """
    import pandas as pd

    kind = file_kind("file_name")
    rows = stage.select(
        "file_name", kind.alias("kind"),
        F.when(kind == "unknown", "unsupported").when(F.octet_length("content") == 0, "empty").alias("error"),
        "content",
    )

    def run(batches):
        for batch in batches:
            pages, errors = [], []
            for kind_, content, error in zip(batch["kind"], batch["content"], batch["error"]):
                if error is not None:
                    pages.append(None)
                    errors.append(error)
                    continue
                try:
                    pages.append([str(p) for p in decoder(bytes(content), kind_)])
                    errors.append(None)
                except Exception:  # a file the decoder cannot read is reported, not fatal
                    pages.append(None)
                    errors.append("unreadable")
            yield pd.DataFrame({"file_name": batch["file_name"], "pages": pages, "error": errors})

    return rows.mapInPandas(run, "file_name string, pages array<string>, error string")


def document_pages_decoded(stage: DataFrame, decoder) -> DataFrame:
    """``document_pages`` with page texts from ``decoder``, which may yield them one by one.

    Pages are passed on as they come, so that a file of any number of pages
    never stands in memory as a whole; Spark counts them afterwards.  If the
    decoder fails on a later page, the file is reported as unreadable and its
    earlier pages are dropped.
    """
    kind = file_kind("file_name")
    rows = stage.select(
        "file_name", kind.alias("kind"),
        F.when(kind == "unknown", "unsupported").when(F.octet_length("content") == 0, "empty").alias("error"), "content")
    schema = pa.schema([("file_name", pa.string()), ("page_no", pa.int32()), ("text", pa.string()), ("error", pa.string())])

    def pages_of(name: str, kind_: str, error: str | None, content: bytes) -> Iterator[tuple]:
        number = 0
        if error is None:
            try:
                for number, page in enumerate(decoder(content, kind_), 1):
                    yield name, number, str(page), None
            except Exception:  # a file the decoder cannot read is reported, not fatal
                error = "unreadable"
        if error or not number:
            yield name, None, None, error

    def together(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                for page in pages_of(*(value.as_py() for value in row)):
                    held.append(page)
                    size += 64 + len(page[2] or "")
                    if size >= PAGE_BATCH_CHARS:
                        yield together(held)
                        held, size = [], 0
        if held:
            yield together(held)

    file = Window.partitionBy("file_name")
    found = rows.mapInArrow(run, "file_name string, page_no int, text string, error string").select(
        "file_name", "page_no", F.count("page_no").over(file).cast("int").alias("_n"), "text", "error", F.max("error").over(file).alias("_failed"))
    return found.where(F.col("_failed").isNull() | F.col("error").isNotNull()).select(
        "file_name", "page_no", F.when(F.col("_failed").isNull(), F.col("_n")).alias("page_count"), "text", "error")
