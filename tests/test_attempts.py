"""Calls to services: budgets, answers that are never asked for again, and runs that stop and resume."""

import pathlib
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators.attempts import ask_in_rounds, first_answers
from marquee.plans.service_calls import fetch_records, generate_texts, text_requests


def counting_service(folder):
    """A made-up service that notes each call as a file; request n fails n times."""

    def ask(request, attempt):
        pathlib.Path(folder, f"{request}.{attempt}.{uuid.uuid4().hex}").touch()
        if attempt <= request:
            raise TimeoutError("try later")
        return {"text": f"answer {request}"}

    return ask


def calls_made(folder):
    return Counter(tuple(map(int, p.name.split(".")[:2])) for p in pathlib.Path(folder).iterdir())


def run(spark, tmp_path, max_calls, chunks=3):
    requests = spark.createDataFrame([(f"k{n % 5}", n % 5) for n in range(8)] + [(None, 1)], "id string, request int")
    return ask_in_rounds(requests, counting_service(tmp_path / "calls"), "text string", F.col("text").isNotNull(), str(tmp_path / "log"), max_calls, chunks)


@pytest.mark.parametrize("stops", [[3], [1, 3], [1, 2, 3, 3]])
def test_stopping_and_resuming_repeats_no_call(spark, tmp_path, stops):
    (tmp_path / "calls").mkdir()
    for max_calls in stops:
        log = run(spark, tmp_path, max_calls)
    got = {r["id"]: (r["calls"], r["text"]) for r in first_answers(log, ["id"]).collect()}
    assert got == {"k0": (1, "answer 0"), "k1": (2, "answer 1"), "k2": (3, "answer 2"), "k3": (3, None), "k4": (3, None), None: (2, "answer 1")}
    made = calls_made(tmp_path / "calls")
    assert made == Counter({(0, 1): 1, (1, 1): 2, (1, 2): 2, (2, 1): 1, (2, 2): 1, (2, 3): 1, **{(n, k): 1 for n in (3, 4) for k in (1, 2, 3)}})
    assert {r["error"] for r in log.where("not answered").collect()} == {"TimeoutError: try later"}


def test_records_of_titles(spark, tmp_path):
    # Made-up responses, in the order in which the service gives them.
    good = '{"Genre": "Drama", "Year": "1999", "Response": "True"}'
    answers = {"tt1": [(200, good)], "tt2": [(500, None), (200, '{"Response": "False"}'), (200, good)], "tt3": [(200, good[:-1])] * 4, "tt4": []}

    def fetch(request, attempt):
        status, body = answers[request][attempt - 1]
        return {"status": status, "body": body}

    titles = spark.createDataFrame([(t, t) for t in answers], "tconst string, request string")
    got = {r["tconst"]: (r["calls"], r["genre"], r["release_year"], r["plot"]) for r in fetch_records(titles, fetch, str(tmp_path / "log")).collect()}
    assert got == {"tt1": (1, "Drama", "1999", None), "tt2": (3, "Drama", "1999", None), "tt3": (3, None, None, None), "tt4": (3, None, None, None)}
    complete = fetch_records(titles.where("tconst = 'tt1'"), fetch, str(tmp_path / "log"), complete=True).collect()
    assert [(r["tconst"], r["calls"], r["genre"]) for r in complete] == [("tt1", 1, None)]


def test_texts_of_titles(spark, tmp_path):
    movies = spark.createDataFrame(
        [("tt1", "train-0.csv", 1, "One", None, "2001", "90", 5.0), ("tt1", "train-1.csv", 1, "Uno", None, "2001", "90", 7.0), ("tt2", "test.csv", 1, None, "Due", None, "\\N", None)],
        "tconst string, source_file string, _c0 int, primaryTitle string, originalTitle string, startYear string, runtimeMinutes string, numVotes double",
    )
    requests = text_requests(movies).withColumnRenamed("prompt", "request")
    assert requests.count() == 4 and requests.where("tconst = 'tt1' and request like '%Uno%'").count() == 2

    def ask(request, attempt):  # made up: knows nothing about plots without a year
        if "None" in request and "plot" in request:
            return {"response": None, "failures": attempt}
        return {"response": "A\nplot" if "plot" in request else "Yes.", "failures": 0}

    got = {r["tconst"]: (r["plot"], r["awards"], r["failed"]) for r in generate_texts(requests, ask, str(tmp_path / "log")).collect()}
    assert got == {"tt1": ("A plot", 1, 0), "tt2": (None, 1, 3)}
