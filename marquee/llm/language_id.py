"""Tell the language of a text from averaged embeddings of hashed letter sequences.

Every run of three or four bytes of letters has an embedding; a text is the average of its
runs' embeddings, and a linear softmax on that average gives the language.  Embeddings and
weights are trained together by stochastic gradient descent on a bounded, hash-chosen sample
of labelled texts, equally many of each language.  A temperature fitted on texts held back from
training makes the scores usable as probabilities.  A prediction is rejected if its score is one that texts
in a language never learned would get, which is measured by leaving out known languages in turn; the
threshold is where the fewest errors of both kinds are to be expected.  Everything after the average is linear, so prediction
needs only one small table of the languages' weights for each run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.slices import for_each_text
from marquee.llm.tables import table

SAMPLE = 4000
BUCKETS = 1 << 15
DIM = 16
EPOCHS = 5
# Languages are left out in so many groups.
GROUPS = 5
# The share of texts taken to be in an unknown language when errors are weighed.
STRANGE = 0.01
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], dtype=np.uint32)


def runs(text: str) -> np.ndarray:
    """Buckets of all runs of three and four bytes of a text's letters, with word ends as blanks."""
    b = _FOLD[np.frombuffer(b" " + text.encode("utf-8", "surrogatepass") + b" ", dtype=np.uint8)]
    b = b[np.concatenate(([True], (b[1:] != 32) | (b[:-1] != 32)))]
    three = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
    four = (three[:-1] << 8) | b[3:]
    mixed = np.concatenate((three * np.uint32(0x9E3779B1), (four ^ (four >> 15)) * np.uint32(0x85EBCA6B)))
    return mixed >> np.uint32(17)


@dataclass
class LanguageModel:
    """``weights``: for each bucket the pull towards each of ``languages``, temperature included."""

    languages: list[str]
    weights: np.ndarray
    threshold: float

    def score(self, text: str | None) -> tuple[str, float]:
        """The most likely language with its probability; unknown, with 0, for a text without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        p = softmax(average(text) @ self.weights)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def average(text: str) -> np.ndarray:
    found = runs(text)
    return np.bincount(found, minlength=BUCKETS).astype(np.float32) / max(1, len(found))


class Example(NamedTuple):
    """The shares of a text's runs by bucket, its language's number, and whether it is a whole text and held back from training."""

    bucket: np.ndarray
    share: np.ndarray
    language: int
    whole: bool
    held: bool


def descend(examples: list[Example], languages: int, rng: np.random.Generator) -> np.ndarray:
    """Train embeddings and softmax by stochastic gradient descent; the pull of each bucket towards each language."""
    embedding = rng.normal(0, 0.1, (BUCKETS, DIM)).astype(np.float32)
    out = np.zeros((DIM, languages), dtype=np.float32)
    for epoch in range(EPOCHS):
        rate = 2.0 * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(examples)):
            bucket, share, target, *_ = examples[i]
            hidden = share @ embedding[bucket]
            error = softmax(hidden @ out)
            error[target] -= 1
            back = out @ error
            out -= rate * np.outer(hidden, error)
            embedding[bucket] -= (rate * 10) * np.outer(share, back)
    return embedding @ out


def pulls(weights: np.ndarray, examples: list[Example]) -> np.ndarray:
    return np.stack([e.share @ weights[e.bucket] for e in examples])


def train(texts: list[str], languages: list[str], seed: int = 11) -> LanguageModel:
    """Fit a model; every fifth text is held back for the temperature and the threshold.

    Each text counts twice, whole and as a random short passage, so that short texts are known too.
    With fewer than three languages none can be left out, and the threshold follows from known texts alone.
    """
    rng, names = np.random.default_rng(seed), sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 0.0)
    examples = []
    for text, language in zip(texts, languages):
        found = runs(text)
        at, n = rng.integers(0, max(1, len(found) // 2)), int(rng.integers(8, 200))
        short = np.concatenate((found[at : at + n], found[at + len(found) // 2 :][:n]))
        for part in (found, short):
            if len(part):
                bucket, count = np.unique(part, return_counts=True)
                examples.append(Example(bucket, (count / len(part)).astype(np.float32), names.index(language), part is found, len(examples) % 10 < 2))
    learned = [e for e in examples if not e.held] or examples
    held = [e for e in examples if e.held] or examples
    weights = descend(learned, len(names), rng)
    logits, target = pulls(weights, held), np.array([e.language for e in held])
    loss = {t: -np.log(softmax(logits * t)[np.arange(len(held)), target] + 1e-12).mean() for t in 2.0 ** np.arange(-3, 4, 0.5)}
    scale = min(loss, key=loss.get)
    unknown = []
    for group in range(GROUPS if len(names) > 2 else 0):
        left_out = lambda e: e.language % GROUPS == group
        strangers, others = [e for e in held if e.whole and left_out(e)], [i for i in range(len(names)) if i % GROUPS != group]
        rest = [e for e in learned if not left_out(e)]
        if strangers and rest:
            unknown.append(softmax(pulls(descend(rest, len(names), rng)[:, others], strangers) * scale).max(axis=1))
    # All texts count as known ones, so that a few bad labels or texts among them do not move the threshold.
    known = np.sort(softmax(pulls(weights, [e for e in examples if e.whole] or examples) * scale).max(axis=1))
    threshold = float(np.quantile(known, STRANGE / 4))
    if unknown:
        strange = np.sort(np.concatenate(unknown))
        lost, accepted = np.arange(len(known)) / len(known), 1 - np.searchsorted(strange, known) / len(strange)
        threshold = float(known[np.argmin((1 - STRANGE) * lost + STRANGE * accepted)])
    return LanguageModel(names, weights * np.float32(scale), threshold)


def fit(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Train on about ``sample`` rows of ``labelled`` (doc_id, text, lang), the same share for each language."""
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (place < sample / len(counts) / n))
    rows = sorted((r["doc_id"] or 0, r["lang"], r["text"]) for r in labelled.where(chosen).select("doc_id", "lang", "text").collect())
    return train([r[2] for r in rows], [r[1] for r in rows])


def predict(model: LanguageModel, text: Column) -> Column:
    """A struct of lang_pred, score and accepted for each text."""

    def identify(text: str | None) -> dict:
        language, score = model.score(text)
        return {"lang_pred": language, "score": score, "accepted": language != UNKNOWN and score >= model.threshold}

    # Spark repeats a deterministic function for a filter on its result.
    return for_each_text(identify, "lang_pred string, score double, accepted boolean").asNondeterministic()(text)


def remainder(doc_id: str, of: int) -> Column:
    """The remainder of the CRC-32 of an id's digits, for splits that any tool can repeat."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % of


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a third of the documents is never learned from.

    A null or letterless text is ``und`` with score 0.  Rows with a null doc_id are predicted and count as not held out, but not learned from.
    Repeated rows each get the same prediction.
    """
    documents = table(spark, data_dir, "documents")
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    model = fit(documents.where(~held_out & F.col("doc_id").isNotNull()))
    found = documents.select("doc_id", held_out.alias("held_out"), predict(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
