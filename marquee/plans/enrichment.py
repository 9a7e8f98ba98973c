"""Resumable enrichment jobs driven by the recorded text-service log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.enrich import enrich_in_rounds, first_success, replay_service
from marquee.session import scratch_path
from marquee.sources.tables import read_table

KINDS = ["plot", "awards"]


def enrich_resume(
    spark: SparkSession, data_dir: str, result_path: str | None = None, max_calls: int = 3, pause_seconds: float = 0.0
) -> DataFrame:
    """Each (title, kind) pair's first successful answer and the calls it took, at most three.

    The recorded log answers each pair's k-th call with its k-th logged row.  The
    rounds append to the result table at ``result_path``; rerunning with the same
    path resumes and never asks an answered pair again.
    """
    titles = read_table(spark, data_dir, "movies").select("tconst").distinct()
    pairs = titles.select("tconst", F.explode(F.array(*[F.lit(k) for k in KINDS])).alias("kind"))
    log = read_table(spark, data_dir, "generations")
    service = replay_service(log, ["tconst", "kind"], ["fetched_at", "response"])
    path = result_path or scratch_path(spark, "enrich-rounds")
    result = enrich_in_rounds(spark, pairs, service, path, max_calls=max_calls, pause_seconds=pause_seconds)
    return first_success(result, max_calls)
