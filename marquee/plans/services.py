"""Jobs over the cached answers of the metadata service and the text-generation service.

``record_responses`` is the log of metadata calls and ``generations`` the log of
text-service calls.  These jobs pick the answer each title keeps, parse it and
report failures; every step is a keyed aggregate, so a title with many retries
costs no more than the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.records import RECORD_COLUMNS, body_keys, has_all_fields, is_good_body, parse_body, record_columns
from marquee.functions.text import flatten_newlines as flatten_text
from marquee.operators.keyed import latest_per_key
from marquee.operators.lines import split_of
from marquee.sources.tables import read_table


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies").select("tconst").distinct()


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metadata response with its twelve fields as top-level columns, each NULL on its own."""
    rr = read_table(spark, data_dir, "record_responses")
    parsed = rr.withColumn("_r", parse_body("body"))
    return parsed.select("tconst", "fetched_at", "status", *record_columns(F.col("_r"))).drop("_r")


def latest_good_status(record_responses: DataFrame) -> DataFrame:
    """Per title, the latest status-200 response (ties by greatest body)."""
    ok = record_responses.where(F.col("status") == 200)
    return latest_per_key(ok, ["tconst"], ["fetched_at", "body"], ["fetched_at", "body"])


def metadata_records(titles: DataFrame, record_responses: DataFrame, all_or_nothing: bool = True) -> DataFrame:
    """Per title, the twelve fields of its chosen response.

    The chosen response is the latest status-200 one.  It counts only when it is
    a complete JSON object whose Response is 'True'; with ``all_or_nothing`` it
    must also carry every field, else each missing field is NULL on its own.
    """
    chosen = latest_good_status(record_responses)
    joined = titles.join(chosen, "tconst", "left")
    keep = is_good_body("body")
    if all_or_nothing:
        keep = keep & has_all_fields("body")
    return joined.select("tconst", *record_columns(parse_body("body"), keep))


def win_flag(text) -> F.Column:
    """1 when the text contains 'win' or 'won' (case-sensitive), else 0; NULL gives 0."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce((t.contains("win") | t.contains("won")).cast("int"), F.lit(0))


def keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every title's awards text from the metadata service and its win flag."""
    records = metadata_records(_titles(spark, data_dir), read_table(spark, data_dir, "record_responses"))
    return records.select("tconst", F.col("awards").alias("awards_text"), win_flag("awards").alias("flag"))


def consolidate_generations(titles: DataFrame, generations: DataFrame) -> DataFrame:
    """Per title: latest stored plot (newlines flattened), awards flag, and failed-call count.

    The latest answer of each kind is a ``max`` over (fetched_at, response), so
    repeated rows and re-run chunks change nothing; ``failed`` counts distinct
    rows with a NULL response.
    """
    g = generations
    plot = F.max(F.when((F.col("kind") == "plot") & F.col("response").isNotNull(), F.struct("fetched_at", "response")))
    awards = F.max(F.when((F.col("kind") == "awards") & F.col("response").isNotNull(), F.struct("fetched_at", "response")))
    answers = g.groupBy("tconst").agg(plot["response"].alias("plot_raw"), awards["response"].alias("awards_raw"))
    failed = g.where(F.col("response").isNull()).distinct().groupBy("tconst").agg(F.count(F.lit(1)).alias("failed"))
    out = titles.join(answers, "tconst", "left").join(failed, "tconst", "left")
    return out.select(
        "tconst",
        flatten_text("plot_raw").alias("plot"),
        F.when(F.col("awards_raw").isNotNull(), F.col("awards_raw").contains("Yes").cast("int")).alias("awards"),
        F.coalesce(F.col("failed"), F.lit(0)).cast("bigint").alias("failed"),
    )


def filter_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles without any stored plot, with the number of distinct plot calls made for them."""
    plots = read_table(spark, data_dir, "generations").where(F.col("kind") == "plot").distinct()
    per = plots.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("plot_tries"), F.count("response").alias("_answered")
    )
    titles = _titles(spark, data_dir)
    joined = titles.join(per, "tconst", "left")
    return joined.where(F.coalesce(F.col("_answered"), F.lit(0)) == 0).select(
        "tconst", F.coalesce(F.col("plot_tries"), F.lit(0)).cast("bigint").alias("plot_tries")
    )


def flatten_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct answered text-service rows with every line feed turned into a space."""
    g = read_table(spark, data_dir, "generations").where(F.col("response").isNotNull()).distinct()
    return g.select("tconst", "kind", "fetched_at", flatten_text("response").alias("text"))


def service_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed calls per service and failure type, with the number of titles affected."""
    rr = read_table(spark, data_dir, "record_responses")
    record_failure = (
        F.when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
        .when(body_keys("body").isNull(), F.lit("malformed"))
        .when(~is_good_body("body"), F.lit("error"))
    )
    records = rr.select(F.lit("records").alias("service"), record_failure.alias("failure"), "tconst")
    g = read_table(spark, data_dir, "generations").where(F.col("response").isNull())
    text_failure = F.coalesce(F.substring_index(F.col("error"), ":", 1), F.lit("unknown"))
    texts = g.select(F.lit("text").alias("service"), text_failure.alias("failure"), "tconst")
    failures = reduce(DataFrame.unionByName, [records, texts]).where(F.col("failure").isNotNull())
    return failures.groupBy("service", "failure").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("tconst").alias("titles")
    )


__all__ = [
    "RECORD_COLUMNS",
    "flatten_struct",
    "keyword_flag",
    "filter_null_rows",
    "flatten_newlines",
    "service_error_report",
]


COVERAGE_SERVICES = ["plot", "awards", "record"]


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and service, how many distinct titles have a usable answer, and their share.

    A title counts in every split it has a line in.  'plot' and 'awards' count a
    title when the text service gave any answer of that kind, whatever the
    failed tries and re-run chunks around it; 'record' counts it when the
    metadata service's chosen response is a complete good record.  Run before modelling, it shows how
    much of each split would go to the models without enrichment.
    """
    pairs = read_table(spark, data_dir, "movies").select("tconst", split_of().alias("split")).distinct()
    answered = read_table(spark, data_dir, "generations").where(F.col("response").isNotNull())
    texts = answered.groupBy("tconst").agg(
        F.max((F.col("kind") == "plot").cast("int")).alias("has_plot"),
        F.max((F.col("kind") == "awards").cast("int")).alias("has_awards"),
    )
    chosen = latest_good_status(read_table(spark, data_dir, "record_responses"))
    records = chosen.select("tconst", F.coalesce(is_good_body("body") & has_all_fields("body"), F.lit(False)).alias("has_record"))
    per_title = pairs.join(texts, "tconst", "left").join(records, "tconst", "left")
    counts = per_title.groupBy("split").agg(
        F.count(F.lit(1)).alias("titles"),
        F.sum(F.coalesce("has_plot", F.lit(0))).cast("bigint").alias("plot"),
        F.sum(F.coalesce("has_awards", F.lit(0))).cast("bigint").alias("awards"),
        F.count_if(F.coalesce("has_record", F.lit(False))).alias("record"),
    )
    long = counts.unpivot(["split", "titles"], COVERAGE_SERVICES, "service", "covered")
    return long.select(
        "split",
        "service",
        F.col("titles").cast("bigint").alias("titles"),
        F.col("covered").cast("bigint").alias("covered"),
        (F.col("covered") / F.col("titles")).alias("share"),
    )
