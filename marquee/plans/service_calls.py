"""Enrich titles by calling the metadata service and the text service.

The services are callables that the user supplies; credentials stay inside them.  They run in the
tasks of a Spark job, and every call goes into a log, from which a stopped run resumes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.prompts import awards_prompt, plot_prompt
from marquee.functions.records import has_all_fields, is_good_body, parse_body, record_columns
from marquee.functions.text import flatten_newlines
from marquee.operators.attempts import MAX_CALLS, ask_in_rounds, first_answers
from marquee.operators.keyed import latest_per_key
from marquee.operators.lines import distinct_lines, split_of
from marquee.sources.tables import stored_by_split

RECORD_ANSWER = "fetched_at timestamp, status int, body string"
TEXT_ANSWER = "response string, failures long"


def fetch_records(requests: DataFrame, fetch: Callable[[object, int], dict], log_path: str, max_calls: int = MAX_CALLS, complete: bool = False, **rounds) -> DataFrame:
    """Per title of ``requests`` (tconst, request): the calls made, the time of its record, and the record's twelve fields.

    A call is answered by status 200 and a complete JSON object whose Response is 'True'.  A field that the object lacks is NULL; with
    ``complete`` an object that lacks any gives NULL in all.  ``rounds`` are settings of ``ask_in_rounds``.
    """
    good = (F.col("status") == 200) & is_good_body("body")
    log = ask_in_rounds(requests.select("tconst", "request"), fetch, RECORD_ANSWER, good, log_path, max_calls, **rounds)
    # The log may hold titles of earlier runs that are not asked for now.
    found = first_answers(log, ["tconst"]).join(requests.select("tconst"), "tconst", "left_semi")
    keep = has_all_fields("body") if complete else None
    return found.select("tconst", "calls", "fetched_at", *record_columns(parse_body("body"), keep))


def text_requests(movies: DataFrame) -> DataFrame:
    """One plot request and one awards request (tconst, kind, prompt) per title, from its line with the most votes."""
    line = latest_per_key(movies, ["tconst"], ["numVotes", "source_file", "_c0"], ["primaryTitle", "originalTitle", "startYear", "runtimeMinutes"])
    prompts = F.create_map(F.lit("plot"), plot_prompt(), F.lit("awards"), awards_prompt())
    return line.select("tconst", F.explode(prompts).alias("kind", "prompt"))


def generate_texts(requests: DataFrame, ask: Callable[[object, int], dict], log_path: str, max_calls: int = MAX_CALLS, **rounds) -> DataFrame:
    """Per title of ``requests`` (tconst, kind, request): its generated plot, its awards flag and the number of failed calls.

    ``ask`` returns the response, NULL if there was none, and how many calls have failed.  Newlines of a plot become spaces;
    the flag is 1 if the awards answer contains 'Yes'.
    """
    log = ask_in_rounds(requests.select("tconst", "kind", "request"), ask, TEXT_ANSWER, F.col("response").isNotNull(), log_path, max_calls, **rounds)
    of_kind = lambda kind: F.max(F.when((F.col("kind") == kind) & F.col("answered"), F.col("response")))
    last = log.groupBy("tconst", "kind").agg(F.max_by(F.struct("response", "failures", "answered"), "attempt").alias("last")).select("tconst", "kind", "last.*")
    found = last.groupBy("tconst").agg(of_kind("plot").alias("plot"), of_kind("awards").alias("awards"), F.coalesce(F.sum("failures"), F.lit(0)).alias("failed"))
    found = found.join(requests.select("tconst"), "tconst", "left_semi")
    return found.select("tconst", flatten_newlines("plot").alias("plot"), F.col("awards").contains("Yes").cast("int").alias("awards"), "failed")


def store_enriched(movies: DataFrame, found: DataFrame, path: str) -> DataFrame:
    """The distinct title lines with the columns ``found`` for their titles, written as a new table partitioned by split."""
    lines = distinct_lines(movies).withColumn("split", split_of())
    return stored_by_split(lines.join(found, "tconst", "left"), path)
