"""Score texts by language models learned from the corpus itself.

Two models are counted in one pass over the texts: a byte model with context-tree
weighting, and word frequencies as a plain baseline.  Every count stays in a table.  The context
tree is built there family by family (see ``context_tree``), and gives the cost of every byte in context that occurs
in any text.  The most frequent words and contexts travel to every task; texts get the many rare ones by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.context_tree import DEPTH, SHARED, Level, Prices, costs, grams, levels, longest, text_bytes, weigh
from marquee.llm.language_id import remainder
from marquee.llm.shingles import chunks, word_hashes
from marquee.llm.tables import table, written

WORDS = DEPTH + 1
END = 0
GATHERED = 16
FREQUENT = 1 << 18
FAMILY_ROWS = 1 << 17


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key)
    key, n = key[order], n[order]
    first = np.flatnonzero(np.concatenate((key[:1] == key[:1], key[1:] != key[:-1])))
    return key[first], np.add.reduceat(n, first) if len(first) else n


def count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts (kind, key, n) of words and of bytes with their contexts, summed over some million characters.

    Texts that are not learned from add their bytes in context with a count of 0, so that these get a cost too.
    """
    held: dict[int, list] = {WORDS: [], DEPTH: []}

    def out() -> Iterator[pd.DataFrame]:
        for kind, parts in held.items():
            if parts:
                key, n = _summed(*zip(*parts))
                yield pd.DataFrame({"kind": np.int32(kind), "key": key.view(np.int64), "n": n})
                parts.clear()

    for batch in batches:
        learned = batch["learned"].to_numpy(dtype=bool)
        for learn in (True, False):
            texts = batch["text"][learned == learn].tolist()
            for part in chunks(texts):
                if learn:
                    words, _ = word_hashes(texts[part])
                    held[WORDS] += [np.unique(words, return_counts=True), (np.array([END], dtype=np.uint64), np.array([len(texts[part])]))]
                data, begin, end = text_bytes(texts[part])
                keys, n = np.unique(grams(data)[coded(len(data), begin, end)], return_counts=True)
                held[DEPTH].append((keys, n * learn))
                if len(held[DEPTH]) >= GATHERED:
                    yield from out()
    yield from out()


def coded(size: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes, from place ``DEPTH`` on, belong to a text or end it."""
    turns = np.zeros(size + 1, dtype=np.int8)
    np.add.at(turns, begin, 1)
    np.add.at(turns, end, -1)
    return np.cumsum(turns[:-1])[DEPTH:] > 0


def families(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys and counts of whole families, many small ones or a single large one at a time; rows arrive sorted by family.

    A family has at most 2 ** 24 different keys, as all but three of their bytes are common to it.
    """
    held, size, enough = [], 0, FAMILY_ROWS
    family = lambda rows: (rows["key"].to_numpy() >> 8) & ((1 << 8 * SHARED) - 1)

    def whole(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.sort_values("key")
        return rows["key"].to_numpy().view(np.uint64), rows["n"].to_numpy()

    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= enough:
            rows = pd.concat(held)
            own = family(rows)
            if (own != own[-1]).any():
                yield whole(rows[own != own[-1]])
            held, size = [rows[own == own[-1]]], int((own == own[-1]).sum())
            enough = max(FAMILY_ROWS, 2 * size)
    if size:
        yield whole(pd.concat(held))


def family_tops(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The level of contexts of ``SHARED`` bytes: what the shorter contexts need to know of each family."""
    for keys, n in families(batches):
        top = levels(longest(keys[n > 0], n[n > 0]), DEPTH, SHARED)[0]
        yield pd.DataFrame({"node": top.node.view(np.int64), "ones": top.ones, "total": top.total, "weighted": top.weighted})


def family_costs(batches: Iterator[pd.DataFrame], above: Broadcast) -> Iterator[pd.DataFrame]:
    """The cost of every byte in context, given the levels of contexts shorter than a family's."""
    for keys, n in families(batches):
        tree = above.value + levels(longest(keys[n > 0], n[n > 0]), DEPTH, SHARED)
        yield pd.DataFrame({"key": keys.view(np.int64), "n": n, "cost": costs(tree, keys)})


def context_costs(contexts: DataFrame) -> DataFrame:
    """``contexts`` (key, n) with cost, the log10 probability of the key's last byte after the others."""
    family = F.shiftright("key", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    sorted_families = contexts.select("key", "n").repartition(family).sortWithinPartitions(family)
    tops = sorted_families.mapInPandas(family_tops, "node long, ones double, total double, weighted double")
    # Contexts of one byte: at most 65,536 rows, whatever the corpus.
    node = F.col("node").bitwiseAND((1 << 8 * SHARED) - 1).alias("node")
    one = tops.groupBy(node).agg(*[F.sum(c).alias(c) for c in ("ones", "total", "weighted")]).orderBy("node").toPandas()
    level = weigh(one["node"].to_numpy(dtype=np.int64).view(np.uint64), *[one[c].to_numpy(dtype=float) for c in ("ones", "total", "weighted")])
    above: list[Level] = levels(level, SHARED - 1, 0)
    sent = contexts.sparkSession.sparkContext.broadcast(above)
    return sorted_families.mapInPandas(partial(family_costs, above=sent), "key long, n long, cost double")


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` seen at least so often that at most ``most`` are left.

    The bound is found on a histogram of counts in small steps.
    """
    step = F.floor(F.log2("n") * 16)
    steps = {r["step"]: r["rows"] for r in counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    total, least = 0, None
    for s in sorted(steps, reverse=True):
        total += steps[s]
        if total > most:
            break
        least = s
    return counts.where(step >= least) if least is not None else counts.limit(0)


def _arrays(values: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    rows = values.select("key", value).toPandas()
    key = rows["key"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(key)
    return key[order], rows[value].to_numpy(dtype=float)[order]


def read_texts(text: Column, contexts: Broadcast, words: Broadcast) -> Column:
    """Per text: n_tokens, the summed values of frequent contexts and words, and the rare ones with their numbers."""

    @F.pandas_udf(
        "score double, n_tokens long, n_frequent long, frequent double, rare array<long>, times array<long>, contexts array<long>, context_times array<long>"
    )
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        prices, (keys, logs) = contexts.value, words.value
        for batch in batches:
            texts, rows = batch.tolist(), []
            for part in chunks(texts):
                data, first, end = text_bytes(texts[part])
                gram = grams(data)
                cost, missed = prices.find(gram)
                cost = np.concatenate(([0.0], np.cumsum(cost)))
                first, end = first - DEPTH, end - DEPTH
                lost = np.searchsorted(missed, np.stack((first, end)))
                own, begins = word_hashes(texts[part])
                at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
                found = keys[at] == own if len(keys) else np.zeros(len(own), dtype=bool)
                log = np.concatenate(([0.0], np.cumsum(np.where(found, logs[at], 0.0) if len(keys) else np.zeros(len(own)))))
                n_found = np.concatenate(([0], np.cumsum(found)))
                for i, (a, b) in enumerate(zip(begins[:-1], begins[1:])):
                    rare = np.unique(own[a:b][~found[a:b]].view(np.int64), return_counts=True)
                    context = np.unique(gram[missed[lost[0, i] : lost[1, i]]].view(np.int64), return_counts=True)
                    rows.append((cost[end[i]] - cost[first[i]], b - a + 1, n_found[b] - n_found[a], log[b] - log[a], *rare, *context))
            yield pd.DataFrame(rows, columns=["score", "n_tokens", "n_frequent", "frequent", "rare", "times", "contexts", "context_times"])

    return scored(text)


def score_texts(documents: DataFrame, training: Column, keep: list[str | Column], frequent: int = FREQUENT) -> DataFrame:
    """Per row of ``documents``, a struct ``row`` of the ``keep`` columns and its scores; rows where ``training`` holds are learned from.

    score is the byte model's log10 probability of the lower-cased text and its end.  base_score is that of its
    words and its end by their smoothed frequencies; n_tokens counts them, n_known those seen in training, and
    train_tokens all of training.  A null or empty text is its end alone.  Without training texts every word is unknown.
    Repeated rows count, and are scored, once each.  ``frequent`` bounds how many words and twice as many contexts are sent to every task; it changes no result.
    """
    spark = documents.sparkSession
    learned = F.coalesce(training, F.lit(False)).alias("learned")
    counts = documents.select("text", learned).mapInPandas(count_texts, "kind int, key long, n long")
    counts = written(counts.groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    contexts = written(context_costs(counts.where(F.col("kind") == DEPTH)), "context-costs")
    prices = Prices(*_arrays(most_frequent(contexts.where("n > 0"), 2 * frequent), "cost"))

    words = counts.where(F.col("kind") == WORDS)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v"), F.coalesce(F.sum(F.when(F.col("key") == END, F.col("n"))), F.lit(0)).alias("end")).first()
    key, n = _arrays(most_frequent(words, frequent), "n")
    sent, head = spark.sparkContext.broadcast(prices), spark.sparkContext.broadcast((key, np.log10(n + 0.5)))

    read = written(documents.select(F.struct(*keep).alias("row"), F.monotonically_increasing_id().alias("at"), read_texts(F.col("text"), sent, head).alias("t")), "text-scores")

    def rare(kind: int, keys: str, times: str) -> DataFrame:
        each = read.select("at", F.explode(F.arrays_zip(F.col(keys).alias("key"), F.col(times).alias("times"))).alias("r"))
        return each.select("at", F.lit(kind).alias("kind"), "r.key", "r.times")

    values = words.select("kind", "key", F.log10(F.col("n") + 0.5).alias("value")).unionByName(contexts.select(F.lit(DEPTH).alias("kind"), "key", F.col("cost").alias("value")))
    each = rare(WORDS, "t.rare", "t.times").unionByName(rare(DEPTH, "t.contexts", "t.context_times")).join(values, ["kind", "key"], "left")
    of = lambda kind, value: F.sum(F.when(F.col("kind") == kind, F.col("times") * value).otherwise(0))
    each = each.groupBy("at").agg(
        of(WORDS, F.coalesce("value", F.log10(F.lit(0.5)))).alias("rare"), of(WORDS, F.col("value").isNotNull().cast("long")).alias("n_rare"), of(DEPTH, F.col("value")).alias("rest")
    )
    end = float(np.log10(total["end"] + 0.5))
    each_token = float(np.log10(total["n"] + 0.5 * (total["v"] + 1)))
    known = F.col("t.n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(total["end"] > 0)
    base = F.col("t.frequent") + F.coalesce("rare", F.lit(0.0)) + end - F.col("t.n_tokens") * each_token
    score = F.col("t.score") + F.coalesce("rest", F.lit(0.0))
    return read.join(each, "at", "left").select(
        "row", "t.n_tokens", known.alias("n_known"), F.lit(total["n"]).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score")
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under both models; a fifth of the documents is never learned from."""
    held_out = F.coalesce(remainder("doc_id", 5) == 1, F.lit(False))
    scored = score_texts(table(spark, data_dir, "documents"), ~held_out, ["doc_id", held_out.alias("held_out")])
    return scored.select("row.*", *scored.columns[1:])
