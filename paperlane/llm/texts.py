"""Reading the corpus tables and mapping functions over their texts."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FOLDS = 5
"""Labelled rows are dealt into this many folds by the CRC-32 of their id; fold 0 is never trained on."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """Whether an id belongs to the fold kept for evaluation; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def release_memory() -> None:
    """Give memory that is no longer used back to the system: Arrow's, and that of numpy and Python."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):
        trim(0)  # the C library would keep it for later; not every one has this function


def map_batches(
    rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """Like `rows.mapInArrow`, but each task gives its memory back when it ends.

    A Python worker goes on to other tasks, and would keep as much as the largest of them took.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return rows.mapInArrow(task, schema)


def map_texts(docs: DataFrame, compute: Callable[[pa.Array], dict[str, object]], columns: str) -> DataFrame:
    """Keep doc_id and add what `compute` returns for each batch of texts.

    `columns` declares the added columns in SQL form. All rows are kept, also
    repeated ones and those with null ids; other columns of `docs` are ignored.
    """
    rows = docs.select("doc_id", "text")
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(columns).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = compute(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(x if isinstance(x, pa.Array) else pa.array(x) for x in added.values())],
                names=["doc_id", *added],
            )

    return map_batches(rows, run, schema)


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Smaller batches, for functions that return whole texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def filter_texts(docs: DataFrame, keep: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of `docs` for whose texts `keep` is true, with all their columns."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            yield part.filter(pa.array(keep(part.column(at))))

    return map_batches(docs, run, docs.schema)


def replace_texts(docs: DataFrame, rewrite: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """`docs` with each text rewritten and the other columns unchanged."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            columns = part.columns
            columns[at] = rewrite(columns[at])
            yield pa.RecordBatch.from_arrays(columns, schema=part.schema)

    return map_batches(docs, run, docs.schema)


def fit_sample[Model](
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, fit: Callable[[pa.Array, np.ndarray], Model]
) -> Model:
    """The model that `fit` makes of at most `max_rows` labelled texts from the training folds.

    Rows are chosen by a hash of their id, so the choice is repeatable and does
    not depend on how the tables are laid out. A label row without a label or
    id is ignored; an id that occurs more than once counts once. The model is
    fitted in a task, so only the model itself reaches the driver.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("chosen_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & F.col("chosen_id").isNotNull() & ~held_out("chosen_id"))
        .orderBy(F.xxhash64("chosen_id"), "chosen_id", "label")
        .limit(max_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.min("label").alias("label"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            table = pa.Table.from_batches(held).sort_by("doc_id")
            del held
            marks = table["label"].to_numpy().astype(np.int64)
            texts = pc.fill_null(table["text"].cast(pa.large_string()), "").combine_chunks()
            del table
            release_memory()
            if len(texts):
                yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(fit(texts, marks))], pa.binary())})

    models = map_batches(rows.coalesce(1), run, "model binary").collect()
    return pickle.loads(models[0]["model"]) if models else fit(pa.array([], pa.large_string()), np.empty(0, np.int64))
