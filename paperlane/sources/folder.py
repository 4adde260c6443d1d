"""Folders of files as tables, whatever the files are called.

Spark's own binary file source leaves out empty files and names that start with
'_' or '.'. An intake folder holds such files too, so this data source lists
folders itself: the upper levels give the partitions, and each task walks its
part of the tree. Contents are read afterwards, by tasks that share the files
evenly however they are spread over folders.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import BinaryType, StructType

FORMAT = "folder_listing"
BATCH_BYTES = 32 << 20
_LISTING = pa.schema([("file_name", pa.string()), ("length", pa.int64()), ("modified", pa.int64())])


def open_folder(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a local path or of a URI such as hdfs://, s3:// or gs://, and the path in it."""
    local = re.sub(r"^file:/+", "/", root)
    if "://" not in local:
        return fs.LocalFileSystem(), local.rstrip("/")
    found, path = fs.FileSystem.from_uri(local)
    return found, path.rstrip("/")


@dataclass
class Subtree(InputPartition):
    """One folder to list, with all that lies below it or only its own files."""

    folder: str
    deep: bool


class _Walk:
    """Listing shared by the batch and the stream reader."""

    def __init__(self, root: str, tasks: int) -> None:
        self.root, self.tasks = root, tasks

    def subtrees(self) -> list[Subtree]:
        """At least `tasks` folders to list apart from each other, if there are as many."""
        files, path = open_folder(self.root)
        level, done = [path], []
        while level and len(level) < self.tasks:
            below = [entry.path for folder in level for entry in files.get_file_info(fs.FileSelector(folder))
                     if entry.type == fs.FileType.Directory]
            done += [Subtree(folder, False) for folder in level]
            level = below
        return done + [Subtree(folder, True) for folder in level]

    def read(self, part: Subtree) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(self.root)
        entries = files.get_file_info(fs.FileSelector(part.folder, recursive=part.deep))
        found = [(entry.path[len(path) + 1 :], entry.size, entry.mtime_ns // 1000) for entry in entries if entry.type == fs.FileType.File]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found, strict=True)], schema=_LISTING)


class FolderReader(_Walk, DataSourceReader):
    def partitions(self) -> list[Subtree]:
        return self.subtrees()


class FolderStreamReader(_Walk, DataSourceStreamReader):
    """Every trigger lists the folder as it is; the query keeps what it has seen."""

    def initialOffset(self) -> dict:
        return {"listed": 0}

    def latestOffset(self) -> dict:
        return {"listed": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[Subtree]:
        return self.subtrees()


class FolderListing(DataSource):
    """Name relative to the folder, length and modification time (microseconds) of every file below it."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "file_name string, length bigint, modified bigint"

    def _walk(self, kind: type[_Walk]) -> _Walk:
        return kind(self.options["path"], int(self.options.get("tasks", 64)))

    def reader(self, schema) -> FolderReader:
        return self._walk(FolderReader)

    def streamReader(self, schema) -> FolderStreamReader:
        return self._walk(FolderStreamReader)


def _as_stage(listing: DataFrame, root: str) -> DataFrame:
    return listing.select(
        "file_name", F.concat(F.lit(root.rstrip("/") + "/"), F.col("file_name")).alias("path"), "length",
        F.timestamp_micros("modified").cast("timestamp_ntz").alias("modification_time"))


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """The stage listing of a folder: file_name, path, length, modification_time; no contents."""
    spark.dataSource.register(FolderListing)
    return _as_stage(spark.read.format(FORMAT).load(root), root)


def stream_listing(spark: SparkSession, root: str) -> DataFrame:
    """Files as they appear in a folder or are overwritten there, as a stream of listing rows.

    The stream's state holds one small row for each version of a file.
    """
    spark.dataSource.register(FolderListing)
    seen = ["file_name", "length", "modified"]
    return _as_stage(spark.readStream.format(FORMAT).load(root).dropDuplicates(seen), root)


def with_contents(listing: DataFrame, root: str) -> DataFrame:
    """Add `content` to the rows of a listing; a file removed since it was listed is left out."""
    spark = listing.sparkSession
    rows = listing.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_name")
    kept = listing.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(root)
        for batch in batches:
            at, contents, size = [], [], 0
            for i, name in enumerate(batch.column(kept.index("file_name")).to_pylist()):
                try:
                    with files.open_input_stream(f"{path}/{name}", compression=None) as stream:
                        contents.append(stream.read())
                except FileNotFoundError:
                    continue
                at.append(i)
                size += len(contents[-1])
                if size >= BATCH_BYTES:
                    yield finished(batch, at, contents)
                    at, contents, size = [], [], 0
            if at:
                yield finished(batch, at, contents)

    def finished(batch: pa.RecordBatch, at: list[int], contents: list[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.take(pa.array(at)).columns, pa.array(contents, pa.binary())], names=[*kept, "content"])

    return rows.mapInArrow(run, StructType(listing.schema.fields).add("content", BinaryType()))
