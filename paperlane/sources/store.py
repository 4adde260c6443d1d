"""Writing tables so readers never see a half-written state.

Plain Parquet folders cannot be replaced atomically.  A published table is
a folder of immutable versions plus a one-line ``_CURRENT`` file naming the
live version; a new version is written completely, then ``_CURRENT`` is
swapped with an atomic rename.  Readers resolve ``_CURRENT`` first, so they
see the old version or the new one, never a mix.  Old versions are left in
place for readers still using them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p


def publish_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and make it current; returns its path."""
    spark = df.sparkSession
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    version = f"v-{stamp}-{uuid.uuid4().hex[:8]}"
    target = f"{table_dir.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)

    jvm, conf, root = _fs(spark, table_dir)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(root.toUri(), conf)
    tmp = jvm.org.apache.hadoop.fs.Path(root, f"_pointer-{uuid.uuid4().hex}")
    out = root.getFileSystem(conf).create(tmp, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(tmp, jvm.org.apache.hadoop.fs.Path(root, POINTER), overwrite)
    return target


def current_version(spark: SparkSession, table_dir: str) -> str:
    """Path of the live version of a published table."""
    jvm, conf, root = _fs(spark, table_dir)
    fs = root.getFileSystem(conf)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(root, POINTER))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        version = reader.readLine().strip()
    finally:
        stream.close()
    return f"{table_dir.rstrip('/')}/{version}"


def read_published(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """Read the live version of a published table."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(current_version(spark, table_dir))
