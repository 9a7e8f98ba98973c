"""Find passwords, access keys and other random strings in texts.

Plain patterns find what is written as a secret: an assignment to a telling name, a
cloud access key, a long hexadecimal number.  Everything else is found by how it looks:
a random string passes tests of randomness for the encoding it is written in (its
characters are used evenly, neighbours do not depend on each other), and is unlike written
language: letters follow each other that rarely do so in the words of the corpus, or capitals, small letters and digits
mix far more often.  The chance of either in written language gives the p-value; how small it must be follows from all candidates of the corpus together, so
that the share of false findings stays below a chosen rate.  Longer strings weigh more.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.shingles import chunks
from marquee.llm.slices import for_each_text, sliced
from marquee.llm.tables import table, written

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Encodings with their alphabets, narrowest first.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "small letters": "abcdefghijklmnopqrstuvwxyz",
    "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base36 small": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
}
SIGNS = ENCODINGS["base64"][:62]
_SIGN = np.full(256, len(SIGNS), dtype=np.int64)
_SIGN[np.frombuffer(SIGNS.encode(), dtype=np.uint8)] = np.arange(len(SIGNS))
LEAST_LENGTH = 20
# The share of letters in written language that follow no habit, as in names and abbreviations.
FREE = 0.1
NATURAL_CHANGES = 0.06
FALSE_RATE = 1e-3
LEAST_P = 1e-3
STEP = 0.05
MASK = "[secret]"


@lru_cache(maxsize=100_000)
def change_p(n: int, changes: int) -> float:
    """The chance of so many changes between capitals, small letters and digits in n neighbours, were this a name or words."""
    q = NATURAL_CHANGES
    terms = (math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(q) + (n - k) * math.log1p(-q) for k in range(changes, n + 1))
    return min(1.0, max(1e-300, sum(map(math.exp, terms))))


def normal_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def count_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each letter or digit follows another in words too short to be tested themselves."""
    size = len(SIGNS)
    counts = np.zeros(size * size, dtype=np.int64)
    for batch in batches:
        texts = batch["text"].tolist()
        for part in chunks(texts):
            sign = _SIGN[np.frombuffer("\n".join(t or "" for t in texts[part]).encode("utf-8", "surrogatepass") + b"\n", dtype=np.uint8)]
            ends = np.flatnonzero(sign == size)
            length = np.diff(ends, prepend=-1)
            short = np.repeat(length <= LEAST_LENGTH, length)
            both = (sign[:-1] < size) & (sign[1:] < size) & short[:-1]
            counts += np.bincount(sign[:-1][both] * size + sign[1:][both], minlength=size * size)
    pair = np.flatnonzero(counts)
    yield pd.DataFrame({"pair": pair, "n": counts[pair]})


def habits(documents: DataFrame) -> np.ndarray:
    """For each letter or digit, the shares of those that follow it in the corpus; rows of NaN for those never followed."""
    rows = documents.select("text").mapInArrow(sliced(count_neighbours), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(SIGNS) ** 2)
    counts[[r["pair"] for r in rows]] = [r["n"] for r in rows]
    counts = counts.reshape(len(SIGNS), -1)
    total = counts.sum(axis=1, keepdims=True)
    return np.where(total > 0, counts / np.maximum(total, 1), np.nan)


def neighbour_p(token: str, alphabet: str, follows: np.ndarray) -> float:
    """A bound on the chance that written language looks so much more like a random string than like itself.

    It is the likelihood of the string's neighbours in written language over that in a random string; in written
    language, that ratio is below p with a chance of at most p.
    """
    sign = _SIGN[np.frombuffer(token.encode(), dtype=np.uint8)]
    both = (sign[:-1] < len(SIGNS)) & (sign[1:] < len(SIGNS))
    even = 1 / sum(c.isalnum() for c in alphabet)
    share = follows[sign[:-1][both], sign[1:][both]]
    ratio = np.where(np.isnan(share), 1.0, (1 - FREE) * share / even + FREE)
    return float(min(1.0, max(1e-300, math.exp(max(-690.0, min(0.0, np.log(ratio).sum()))))))


def evidence(token: str, follows: np.ndarray) -> float:
    """How strongly a string looks random: minus the logarithm of its weighted p-value, or 0 if it fails a test."""
    kinds = [c.isdigit() + 2 * c.isupper() for c in token if c.isalnum()]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    n = len(token)
    alphabet = next(a for a in ENCODINGS.values() if set(token) <= set(a))
    p = min(1.0, 2 * min(change_p(max(0, len(kinds) - 1), changes), neighbour_p(token, alphabet, follows)))
    if p == 1:
        return 0.0
    code = np.array([alphabet.index(c) for c in token], dtype=float)
    # Even use of the alphabet, as the chi-squared statistic's distance from its mean.
    expected = n / len(alphabet)
    chi = ((np.bincount(code.astype(int), minlength=len(alphabet)) - expected) ** 2 / expected).sum()
    even = max(0.0, (chi - len(alphabet) + 1) / math.sqrt(2 * (len(alphabet) - 1)))
    # Runs above and below the middle, and correlation of neighbours.
    high = code >= len(alphabet) / 2
    a, b = int(high.sum()), n - int(high.sum())
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1)))
    runs = (int((high[1:] != high[:-1]).sum()) + 1 - mean) / spread if a and b else 99.0
    centred = code - code.mean()
    serial = math.sqrt(n) * (centred[1:] * centred[:-1]).sum() / max(1e-9, (centred**2).sum())
    if min(normal_p(even), normal_p(runs), normal_p(serial)) < LEAST_P:
        return 0.0
    return max(0.0, -math.log10(p) + math.log10(min(n, 64) / 32))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the plain patterns find; per kind leftmost first and without overlap."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def look(text: Column, follows: np.ndarray) -> Column:
    """A struct of the plain findings (base) and of all tested strings with their evidence."""

    def looked(text: str | None) -> dict:
        base = [{"start": s, "kind": k, "end": e} for s, k, e in base_spans(text or "")]
        tested = [{"start": m.start(), "end": m.end(), "evidence": evidence(m[0], follows)} for m in TOKEN.finditer(text or "")]
        return {"base": base, "tested": tested}

    return for_each_text(looked, "base array<struct<start: int, kind: int, end: int>>, tested array<struct<start: int, end: int, evidence: double>>")(text)


def least_evidence(tested: DataFrame, rate: float = FALSE_RATE) -> float:
    """The evidence from which on strings count as random, by the Benjamini-Hochberg rule over all ``tested``.

    Evidence is counted in small steps, so only a short histogram reaches the driver.
    """
    steps = tested.groupBy(F.floor(F.least(F.col("evidence"), F.lit(300.0)) / STEP).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    counts = sorted((r["step"], r["n"]) for r in steps.collect())
    total, above, least = sum(n for _, n in counts), 0, math.inf
    for step, n in reversed(counts):
        above += n
        if step > 0 and 10 ** (-step * STEP) * total <= rate * above:
            least = step * STEP
    return least


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, by start and then kind, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def scan_secrets(documents: DataFrame, keep: list[str], rate: float = FALSE_RATE) -> DataFrame:
    """Per row of ``documents``, a struct ``row`` of the ``keep`` columns, and two sorted lists of secrets.

    ``base`` holds what the plain patterns find, ``spans`` also the random strings: structs of start,
    kind (a place in ``KINDS``) and end, in characters, the end exclusive.  A random string that
    touches a plain finding is not reported again.  A null or empty text holds none.  Repeated rows get equal
    findings, and each counts for what is usual in the corpus.
    """
    looked = written(documents.select(F.struct(*keep).alias("row"), look(F.col("text"), habits(documents)).alias("found")), "secrets")
    least = least_evidence(looked.select(F.explode("found.tested").alias("t")).select("t.evidence"), rate)
    free = lambda t: ~F.exists("found.base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    chosen = F.filter("found.tested", lambda t: (t["evidence"] >= F.lit(least)) & free(t))
    added = F.transform(chosen, lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    return looked.select("row", F.col("found.base").alias("base"), F.array_sort(F.concat("found.base", added)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by a mask; spans that touch become one mask."""

    @F.pandas_udf("string")
    def mask(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([masked(*row) for row in zip(texts, starts, ends)], dtype=object)

    # Most texts hold no secret and stay out of Python.
    found = F.size(spans) > 0
    changed = mask(F.when(found, text), F.transform(spans, lambda s: s["start"]), F.transform(spans, lambda s: s["end"]))
    return F.when(found, changed).otherwise(text)


def masked(text: str | None, starts: list[int], ends: list[int]) -> str | None:
    """``text`` without the spans, which are ordered by start."""
    if text is None or not len(starts):
        return text
    parts, at = [], -1
    for start, end in zip(starts, ends):
        if start > at:
            parts += [text[max(at, 0) : start], MASK]
        at = max(at, end)
    return "".join(parts) + text[at:]


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of secrets by kind, and where they are."""
    found = scan_secrets(table(spark, data_dir, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")
    return found.select("row.doc_id", count(0), count(1), count(2), F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
