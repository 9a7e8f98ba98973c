"""Word vocabulary and fixed-width token encoding, as shuffles and joins rather than per-row Python."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.frequent import join_per_key
from marquee.operators.keyed import dense_index

PAD, START, END, UNKNOWN = 0, 1, 2, 3
FIRST_WORD_ID = 4
# The most frequent words are joined by broadcast: at most this many, each at most HEAD_TOKEN_CHARS long,
# so the broadcast table stays a few megabytes however large the corpus grows.
HEAD_TOKENS = 50_000
HEAD_TOKEN_CHARS = 40


def fit_vocabulary(docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """(token, id) ranked by occurrences, most frequent first, ties by token; ids start at 4.

    Counting is a grouped aggregate with map-side combining; the ranking is a
    distributed dense index, so the vocabulary never passes through one task.
    """
    counts = docs.select(F.explode(tokens).alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = dense_index(counts, [F.col("n").desc(), F.col("token").asc()], "rank")
    return ranked.select("token", (F.col("rank") + F.lit(FIRST_WORD_ID)).cast("int").alias("id"))


def token_ids(exploded: DataFrame, vocabulary: DataFrame, head_tokens: int = HEAD_TOKENS) -> DataFrame:
    """``exploded`` with ``id``: the token's vocabulary id, or the unknown id for unseen tokens.

    Word frequencies are heavily skewed: a few words make up a large share of
    all token rows, so a plain shuffle join on the token would send each of
    them to a single task.  Ids rank words by frequency, so the frequent words
    are exactly the lowest ids.  That head, bounded in rows and token length,
    is joined by broadcast; only the remaining words shuffle.  Those can be frequent too, if they are
    long or were never seen when the vocabulary was fitted, so they are joined by frequency.
    """
    in_head = (F.col("id") < F.lit(FIRST_WORD_ID + head_tokens)) & (F.length("token") <= F.lit(HEAD_TOKEN_CHARS))
    head = vocabulary.where(in_head).select("token", F.col("id").alias("_head_id"))
    tail = vocabulary.where(~in_head).select("token", "id")
    probed = exploded.join(F.broadcast(head), "token", "left")
    found = probed.where(F.col("_head_id").isNotNull()).withColumnRenamed("_head_id", "id")
    rest = probed.where(F.col("_head_id").isNull()).drop("_head_id")
    known = rest.select("token").distinct().join(tail, "token", "left").withColumn("id", F.coalesce("id", F.lit(UNKNOWN)))
    missing = rest.where("token is null").withColumn("id", F.lit(UNKNOWN))
    rest = join_per_key(rest.where("token is not null"), known, "token").unionByName(missing)
    return found.unionByName(rest)


def encode(docs: DataFrame, vocabulary: DataFrame, key: str, tokens: str = "tokens", width: int = 128) -> DataFrame:
    """Per document: ``ids`` = start, the first width-2 token ids (unknown for unseen words), end, padding;
    ``mask`` = 1 on non-padding positions.  Both arrays have length ``width``.
    """
    keep = width - 2
    exploded = docs.select(key, F.posexplode(F.slice(tokens, 1, keep)).alias("p", "token"))
    ids = token_ids(exploded, vocabulary).select(key, "p", "id")
    core = ids.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("p", "id"))).alias("_e"))
    core = core.select(key, F.transform("_e", lambda e: e["id"]).alias("_core"))
    full = docs.select(key).join(core, key, "left").withColumn("_core", F.coalesce("_core", F.array().cast("array<int>")))
    n = F.size("_core")
    pad = F.lit(keep) - n
    return full.select(
        key,
        F.concat(F.array(F.lit(START)), "_core", F.array(F.lit(END)), F.array_repeat(F.lit(PAD), pad)).alias("ids"),
        F.concat(F.array_repeat(F.lit(1), n + 2), F.array_repeat(F.lit(0), pad)).alias("mask"),
    )
