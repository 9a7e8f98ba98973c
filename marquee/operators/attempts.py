"""Ask a remote service through a callable, in rounds that can stop and resume.

Every call is one row of an append-only Parquet log: what was asked, which attempt it was, what came back, and
whether that counts as an answer.  What is still to be asked follows from the log alone, so a stopped run
goes on where it ended, and no request is repeated once it is answered or has used up its calls.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marquee.session import path_exists

MAX_CALLS = 3


def _ask(batches: Iterator[pa.RecordBatch], fn: Callable, keys: list[str], schema: StructType) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            try:
                answer = {**fn(row["request"], row["attempt"]), "error": None}
            except Exception as exc:  # a failed call is data, not a job failure
                answer = {"error": f"{type(exc).__name__}: {exc}"}
            rows.append({**answer, **{k: row[k] for k in keys}, "attempt": row["attempt"]})
        yield pa.RecordBatch.from_pylist(rows, schema=arrow)


def read_log(spark: SparkSession, log_path: str, schema: StructType) -> DataFrame:
    """The calls made so far; none if there is no log yet."""
    if path_exists(spark, log_path):
        return spark.read.schema(schema).parquet(log_path)
    return spark.createDataFrame([], schema)


def ask_in_rounds(
    requests: DataFrame,
    fn: Callable[[object, int], dict],
    answer: str,
    is_answer: Column,
    log_path: str,
    max_calls: int = MAX_CALLS,
    chunks: int = 1,
    concurrency: int = 8,
    pause_seconds: float = 0.0,
) -> DataFrame:
    """The log of calls after asking for every row of ``requests`` up to ``max_calls`` times.

    ``requests`` has the column ``request``, handed to ``fn`` with the number of the attempt, and key columns, all others, that tell requests
    apart; repeated keys are asked once.  ``fn`` returns a dict of the fields that the schema text ``answer`` names, or raises an exception,
    which is kept as ``error``.  ``is_answer`` tells from these fields whether a request is answered.

    Each round makes one call for every request without an answer, ``concurrency`` of them at a time.  Its requests are dealt
    to ``chunks`` by a hash of their keys, and the calls of a chunk are added to the log together.  Calls of a chunk that was not
    finished are unknown to the log and made again, so smaller chunks lose less when a run is stopped.
    """
    spark = requests.sparkSession
    keys = [c for c in requests.columns if c != "request"]
    called = StructType([*requests.select(*keys).schema, StructField("attempt", IntegerType()), *StructType.fromDDL(answer), StructField("error", StringType())])
    schema = StructType.fromDDL(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in called)}, answered boolean")
    requests = requests.dropDuplicates(keys).withColumn("_chunk", F.pmod(F.xxhash64(*keys), F.lit(chunks)))
    for call in range(1, max_calls + 1):
        for chunk in range(chunks):
            calls = read_log(spark, log_path, schema).groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
            state = calls.agg(F.max("attempt").alias("_calls"), F.bool_or("answered").alias("_answered"))
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            open_ = requests.where(F.col("_chunk") == chunk).join(state, same, "left")
            open_ = open_.where(~F.coalesce("_answered", F.lit(False)) & (F.coalesce("_calls", F.lit(0)) < call))
            open_ = open_.select(*keys, "request", (F.coalesce("_calls", F.lit(0)) + 1).cast("int").alias("attempt"))
            made = open_.repartition(concurrency, *keys).mapInArrow(partial(_ask, fn=fn, keys=keys, schema=called), called)
            made.withColumn("answered", F.col("error").isNull() & F.coalesce(is_answer, F.lit(False))).write.mode("append").parquet(log_path)
        if pause_seconds and call < max_calls:
            time.sleep(pause_seconds)
    return read_log(spark, log_path, schema)


def first_answers(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per request the fields of its first answer, null without one, and the number of ``calls`` made for it."""
    fields = [c for c in log.columns if c not in (*keys, "attempt", "answered", "error")]
    first = F.min(F.when(F.col("answered"), F.struct("attempt", F.struct(*fields).alias("answer")))).alias("_first")
    found = log.groupBy(*keys).agg(first, F.max("attempt").alias("calls"))
    return found.select(*keys, "calls", *[F.col("_first.answer")[c].alias(c) for c in fields])
