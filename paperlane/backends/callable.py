"""A backend around functions you supply, such as a model client.

Each function receives a pandas DataFrame of requests (one Arrow batch of a
partition) and returns one answer per row.  Calls run inside
``mapInPandas``: rows stay distributed, and a failure of one
batch is retried row by row so that one bad document only marks its own
row with an error.

* ``classify(df[file_name, content, labels]) -> Series[str]``
* ``extract(df[file_name, content, spec_json]) -> Series[str]`` (JSON object of answers)
* ``validate(df[file_name, request]) -> Series[str]`` (JSON with ``valid`` and ``notes``)
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.backends.rules import distinct_spec
from paperlane.functions import json as J
from paperlane.operators.review import validation_request


def _guarded(fn: Callable[[pd.DataFrame], pd.Series], retries: int,
             backoff: float = 0.0) -> Callable[[pd.DataFrame], tuple[list, list]]:
    def call(batch: pd.DataFrame) -> tuple[list, list]:
        for attempt in range(retries + 1):
            if attempt and backoff:
                time.sleep(backoff * 2 ** (attempt - 1))
            try:
                out = list(fn(batch))
                if len(out) != len(batch):
                    raise ValueError(f"backend returned {len(out)} answers for {len(batch)} rows")
                return out, [None] * len(batch)
            except Exception:  # the batch failed; fall through to row-by-row
                continue
        answers, errors = [], []
        for i in range(len(batch)):
            try:
                answers.append(list(fn(batch.iloc[i:i + 1]))[0])
                errors.append(None)
            except Exception as exc:
                answers.append(None)
                errors.append(f"{type(exc).__name__}: {exc}")
        return answers, errors
    return call


def _map_calls(df: DataFrame, inputs: list[str], fn, out_col: str, retries: int, mask: F.Column,
               backoff: float = 0.0, batch_rows: int | None = None, max_calls: int | None = None) -> DataFrame:
    """Run ``fn`` over the ``inputs`` of rows where ``mask`` holds; add
    ``out_col`` and ``<out_col>_error`` (NULL on rows not sent).

    File contents go to the function and no further: they are not among the
    columns returned.
    """
    call = _guarded(fn, retries, backoff)
    prepared = df.withColumn("_send", F.coalesce(mask, F.lit(False)))
    if max_calls:
        prepared = prepared.coalesce(max_calls)  # each task has one call open at a time
    kept = prepared.drop("content", "_send")
    schema = kept.schema.simpleString()[len("struct<"):-1]
    names = kept.columns
    out_schema = f"{schema},{out_col} string,{out_col}_error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = [None] * len(batch)
            errors = [None] * len(batch)
            send = batch["_send"].to_numpy().nonzero()[0]
            size = batch_rows or max(len(send), 1)
            for start in range(0, len(send), size):
                part = send[start:start + size]
                got, errs = call(batch.iloc[part][inputs].reset_index(drop=True))
                for j, i in enumerate(part):
                    answers[i], errors[i] = got[j], errs[j]
            out = batch[names].copy()
            out[out_col] = answers
            out[f"{out_col}_error"] = errors
            yield out

    return prepared.mapInPandas(run, out_schema)


class CallableBackend:
    """Backend over user functions; see the module docstring for contracts.

    Each step is one ``mapInPandas`` pass over the plan's rows; only the rows
    routed to a step reach the user's function, so documents that failed,
    matched no type or have no questions never cost a call.
    """

    needs_text = False  # the user's functions receive the file bytes
    expensive = True  # answers are checkpointed so no call is repeated

    def __init__(self, classify=None, extract=None, validate=None, retries: int = 1,
                 backoff_seconds: float = 0.0, batch_rows: int | None = None, max_calls: int | None = None):
        """``retries`` re-sends a failed batch after ``backoff_seconds``,
        doubling each time, before falling back to one row at a time.
        ``batch_rows`` bounds the rows per call, and ``max_calls`` the calls that
        are open at once across the cluster, for services that limit them.
        A function that needs a client (a connection, a model) should create
        it once per Python worker, for example in a module-level cache.
        """
        self._classify, self._extract, self._validate = classify, extract, validate
        self.retries = retries
        self.backoff = backoff_seconds
        self.batch_rows = batch_rows
        self.max_calls = max_calls

    def _calls(self, df: DataFrame, inputs, fn, out_col, mask) -> DataFrame:
        return _map_calls(df, inputs, fn, out_col, self.retries, mask, self.backoff, self.batch_rows, self.max_calls)

    @staticmethod
    def _merge_error(df: DataFrame, col: str) -> DataFrame:
        err = F.coalesce(F.col("error"), F.col(col)) if "error" in df.columns else F.col(col)
        return df.withColumn("error", err).drop(col)

    def classify(self, docs: DataFrame, doc_types: DataFrame) -> DataFrame:
        labels = doc_types.select(
            F.coalesce(F.array_join(F.array_sort(F.collect_list("document_type")), ", "), F.lit(""))).scalar()
        listed = docs.withColumn("labels", labels)
        out = self._calls(listed, ["file_name", "content", "labels"], self._classify, "answer",
                          F.col("error").isNull())
        return self._merge_error(out.drop("labels"), "answer_error")

    def extract(self, routed: DataFrame) -> DataFrame:
        prepared = routed.withColumn("spec_json", F.to_json(distinct_spec(F.col("spec"))))
        out = self._calls(prepared, ["file_name", "content", "spec_json"], self._extract, "_answers_json",
                          F.col("route") == "extract")
        payload = J.as_object(J.parse("_answers_json"))
        sent = F.col("route") == "extract"
        failed = F.when(sent, F.coalesce(F.col("_answers_json_error"),
                                          F.when(payload.isNull(), F.lit("extractor returned no JSON object"))))
        out = out.withColumn("answers", F.when(sent, payload)).withColumn("_x_error", failed)
        return self._merge_error(out.drop("spec_json", "_answers_json", "_answers_json_error"), "_x_error")

    def validate(self, ctx: DataFrame) -> DataFrame:
        # Arrow carries no VARIANT, so only the request text crosses to Python.
        prepared = ctx.withColumn("request", validation_request(ctx)).withColumn(
            "_sent", F.col("answers").isNotNull() & F.col("fields").isNotNull() & F.col("error").isNull()
        ).drop("answers")
        sent = F.col("_sent")
        out = self._calls(prepared, ["file_name", "request"], self._validate, "_verdict", sent)
        obj = J.as_object(J.parse("_verdict"))
        valid_v = F.try_variant_get(F.element_at(obj, F.lit("valid")), "$", "boolean")
        notes_v = F.element_at(obj, F.lit("notes"))
        ok = valid_v.isNotNull() & notes_v.isNotNull() & ~F.is_variant_null(notes_v)
        verdict = F.when(sent & ok, F.to_json(F.struct(valid_v.alias("valid"), J.item_text(notes_v).alias("notes"))))
        failed = F.when(sent, F.coalesce(F.col("_verdict_error"),
                                         F.when(~F.coalesce(ok, F.lit(False)), F.lit("validator returned no verdict"))))
        out = out.withColumn("verdict", verdict).withColumn("_v_error", failed)
        return self._merge_error(out.drop("request", "_verdict", "_verdict_error", "_sent"), "_v_error")
