"""The keyed enrichment table of metadata records, merged batch by batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.records import is_good_body, parse_body
from marquee.operators.keyed import latest_per_key
from marquee.operators.merge import merge_newer
from marquee.session import scratch_path
from marquee.sources.tables import read_table

TABLE_FIELDS = [("Genre", "genre"), ("Plot", "plot"), ("Awards", "awards"), ("BoxOffice", "boxoffice"), ("userRating", "rating")]
BATCH_CUTOFF = dt.datetime(2023, 4, 1, tzinfo=dt.timezone.utc)


def batch_updates(responses: DataFrame) -> DataFrame:
    """Per title, the batch's newest good response (ties by greatest body) with its parsed fields."""
    good = responses.where((F.col("status") == 200) & is_good_body("body"))
    newest = latest_per_key(good, ["tconst"], ["fetched_at", "body"], ["fetched_at", "body"])
    parsed = parse_body("body")
    return newest.select("tconst", "fetched_at", "body", *[parsed[f].alias(c) for f, c in TABLE_FIELDS])


def merge_batches(spark: SparkSession, batches: list[DataFrame], table: str) -> DataFrame:
    """Merge each batch into the keyed table, writing a new table version after each one."""
    current = None
    for i, batch in enumerate(batches, start=1):
        merged = merge_newer(current, batch_updates(batch), ["tconst"], ["fetched_at", "body"])
        path = f"{table}/version={i}"
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    return current


def upsert_record_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the metadata responses received before and from 1 April 2023 as two batches."""
    rr = read_table(spark, data_dir, "record_responses")
    cutoff = F.lit(BATCH_CUTOFF.strftime("%Y-%m-%d %H:%M:%S+00:00")).cast("timestamp")
    batches = [rr.where(F.col("fetched_at") < cutoff), rr.where(F.col("fetched_at") >= cutoff)]
    out = merge_batches(spark, batches, table or scratch_path(spark, "record-table"))
    return out.select("tconst", "fetched_at", *[c for _, c in TABLE_FIELDS])
