"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Between
stages the documents are written as Parquet and read again, so a stage never
repeats the work of an earlier one. All stages but the last return the columns
of `documents`; the last returns each piece's place in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paperlane.llm import bpe, neardup, packing, personal, repeats, toxicity
from paperlane.llm.texts import read_table
from paperlane.llm.work import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the toxicity model rejects."""
    model = toxicity.fit_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return neardup.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that also stand elsewhere in the corpus out of the texts."""
    return repeats.cut_repeats(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace addresses and numbers of persons by their kind."""
    return personal.redact_texts(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the texts and place them in sequences of 1024 tokens."""
    ranks = bpe.read_ranks(spark, os.path.join(bpe.tokenizer_dir(), bpe.RANKS_FILE))
    return packing.pack_texts(docs, ranks, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
