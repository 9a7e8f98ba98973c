"""Enrichment through remote services, as partition-level Spark jobs.

* ``call_per_request`` asks a user-supplied callable once per distinct request,
  in a bounded number of concurrent tasks, and stores the answers once so later
  actions never call again.  A failed call gives a NULL answer and an error.
* ``enrich_in_rounds`` keeps an append-only result table and, round by round and
  chunk by chunk, asks only for pairs without a stored success, within a call
  budget per pair.  A restart reads the table and continues where it stopped.
* ``replay_service`` answers from a recorded call log, so a backfill or a test
  can run the same jobs without the remote service.

Credentials belong inside the callable, never in a column or a saved setting.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.positional import positions_within
from marquee.session import path_exists

ANSWER_SCHEMA = "request string, response string, error string"


def _caller(fn: Callable[[str], str], error_text: str | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses, errors = [], []
            for req in batch["request"]:
                try:
                    responses.append(fn(req))
                    errors.append(None)
                except Exception as exc:  # a failed call is data, not a job failure
                    responses.append(None)
                    errors.append(error_text or f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"request": batch["request"], "response": responses, "error": errors})

    return run


def call_per_request(
    requests: DataFrame,
    fn: Callable[[str], str],
    answers_path: str,
    concurrency: int = 8,
    error_text: str | None = None,
) -> DataFrame:
    """(request, response, error) for each distinct non-NULL request, stored at ``answers_path``.

    Requests are deduplicated first, then spread over ``concurrency`` partitions,
    which bounds the number of simultaneous calls.  The answers are written once
    and read back, so no later action re-runs the calls.
    """
    distinct = requests.select(F.col("request")).where(F.col("request").isNotNull()).distinct()
    answers = distinct.repartition(concurrency, "request").mapInPandas(_caller(fn, error_text), ANSWER_SCHEMA)
    answers.write.parquet(answers_path)
    return requests.sparkSession.read.parquet(answers_path)


def enrich_column(rows: DataFrame, request: F.Column, fn: Callable[[str], str], answers_path: str, concurrency: int = 8, error_text: str | None = None) -> DataFrame:
    """``rows`` with ``response`` and ``error`` of its request; equal requests share one call."""
    with_req = rows.withColumn("request", request)
    answers = call_per_request(with_req.select("request"), fn, answers_path, concurrency, error_text)
    return with_req.join(answers, "request", "left")


RESULT_SCHEMA = "tconst string, kind string, response string, error string, attempt int, round int, chunk int"


def enrich_in_rounds(
    spark: SparkSession,
    pairs: DataFrame,
    service: Callable[[DataFrame], DataFrame],
    result_path: str,
    max_calls: int = 3,
    chunks: int = 1,
    pause_seconds: float = 0.0,
) -> DataFrame:
    """Ask ``service`` for every (tconst, kind) pair until it succeeds or spends ``max_calls`` calls.

    ``service`` maps a DataFrame of (tconst, kind, attempt) to one answer row per
    input with ``response`` (NULL on failure) and ``error``.  Each chunk's answers
    are appended to the Parquet table at ``result_path`` before the next chunk
    starts, so a stopped run resumes from the table: answered pairs are never
    asked again and no pair exceeds its budget.  Returns the result table.
    """
    pairs = pairs.select("tconst", "kind").distinct()
    pairs = pairs.withColumn("chunk", (F.abs(F.xxhash64("tconst", "kind")) % F.lit(chunks)).cast("int"))
    for rnd in range(1, max_calls + 1):
        asked_any = False
        for chunk in range(chunks):
            done = _result(spark, result_path)
            state = done.groupBy("tconst", "kind").agg(
                F.max("attempt").alias("calls"), F.count("response").alias("successes")
            )
            pending = (
                pairs.where(F.col("chunk") == chunk)
                .join(state, ["tconst", "kind"], "left")
                .where((F.coalesce("successes", F.lit(0)) == 0) & (F.coalesce("calls", F.lit(0)) < max_calls))
                .select("tconst", "kind", (F.coalesce("calls", F.lit(0)) + 1).cast("int").alias("attempt"))
            )
            answers = service(pending).select(
                "tconst", "kind", "response", "error", "attempt", F.lit(rnd).alias("round"), F.lit(chunk).alias("chunk")
            )
            # The write is the action: an empty chunk writes an empty file and costs one small job.
            answers.write.mode("append").parquet(result_path)
            asked_any = True
        if asked_any and pause_seconds and rnd < max_calls:
            time.sleep(pause_seconds)
    return _result(spark, result_path)


def _result(spark: SparkSession, path: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(RESULT_SCHEMA).parquet(path)
    return spark.createDataFrame([], RESULT_SCHEMA)


def first_success(result: DataFrame, max_calls: int = 3) -> DataFrame:
    """Per pair: the first successful response and the number of calls made."""
    best = F.min(F.when(F.col("response").isNotNull(), F.struct("attempt", "response")))
    agg = result.groupBy("tconst", "kind").agg(best.alias("_b"), F.max("attempt").alias("_calls"))
    return agg.select(
        "tconst", "kind", F.col("_b")["response"].alias("response"),
        F.coalesce(F.col("_b")["attempt"], F.least(F.col("_calls"), F.lit(max_calls))).cast("int").alias("calls"),
    )


def replay_service(log: DataFrame, keys: list[str], order: list[str], response: str = "response", error: str = "error"):
    """A service that answers a key's k-th call with the k-th distinct logged row in ``order``.

    Remaining columns break ties.  A call beyond the logged rows fails.  The log
    is numbered per key with a distributed index, so a key with very many rows
    is not sorted in one task.
    """
    distinct = log.distinct()
    rest = [c for c in distinct.columns if c not in keys and c not in order]
    keyed = distinct.withColumn("_key", F.concat_ws("\u0001", *[F.col(k) for k in keys]))
    numbered = positions_within(keyed, "_key", order + rest, "_pos").withColumn("attempt", (F.col("_pos") + 1).cast("int"))
    numbered = numbered.select(*keys, "attempt", response, error)

    def service(pending: DataFrame) -> DataFrame:
        out = pending.join(numbered, keys + ["attempt"], "left")
        return out.select(
            *keys, "attempt", F.col(response).alias("response"),
            F.when(F.col(response).isNull(), F.coalesce(F.col(error), F.lit("no answer"))).alias("error"),
        )

    return service
