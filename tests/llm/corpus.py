"""Small corpora for tests; all texts, names and numbers in them are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "two words",
    "a\tb\x0bc\x0cd\r\ne f",
    "Ünïcode ß 日本語 𝒳 👍🏽 don't 'street we'll x y",
    "<|endoftext|> is ordinary text here",
    "x" * 5000,
    "no break " * 900,
    "same line\nsame line\n\nsame line ",
]


def documents(spark: SparkSession, texts: list[str | None], clash: bool = True) -> DataFrame:
    """Texts with ids from 0 and, with `clash`, columns named like results and like the operators' own columns."""
    rows = [(i, text, "en", "made up", len(text or "")) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    if clash:
        extra = "cast(null as string) as score, 1 as length, 'x' as kept, 2 as part, 0 as component_id, 'y' as spans, 3 as row_key, 4 as places, 5 as own, 6 as root"
        frame = frame.selectExpr("*", *extra.split(", "))
    return frame


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Invented sentences in lines of a few sentences each."""
    pick = random.Random(seed)
    out = []
    for i in range(words):
        word = "".join(pick.choice(("ka", "lo", "mi", "ren", "tus", "ve", "do")) for _ in range(1 + pick.randrange(vocabulary) % 4))
        out.append(word + (pick.choice((".", ".\n")) if i % 9 == 8 else ""))
    return " ".join(out).replace("\n ", "\n")
