"""Group documents whose word shingles mostly agree.

MinHash signatures are cut into bands; documents sharing a band are candidates.
Candidates are compared signature batch by signature batch and dropped as soon as
the posterior probability that they are similar enough falls below a chosen miss
probability.  Survivors are confirmed on their full shingle sets.

All pairs within a large group of near copies would be far too many, and are not needed
for finding its component.  First, each candidate is compared only with the most
central document of each band it shares: the one with most company in all its bands,
which in a family of edited copies is the original.  That links nearly the whole
family.  Then only documents of different components that share a band are
compared, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.shingles import shingle_sets, signature, similar
from marquee.llm.slices import sliced
from marquee.llm.tables import rows_with_keys, table, written

PERCENT = 75
MISS = 1e-4
ROWS, BANDS = 5, 32
SIGNATURE, WIDE = 256, 1024
BATCH = 64
BLOCK = 1024


@lru_cache(maxsize=8)
def least_matches(size: int, percent: int, miss: float) -> tuple[int, ...]:
    """For each number of compared batches, the fewest matching bytes with which a pair stays.

    With a uniform prior, the chance that a pair with k matches in m has at least the
    wanted similarity t is the chance of at most k successes in m + 1 trials of probability t.
    """
    t, out = percent / 100, []
    for m in range(BATCH, size + 1, BATCH):
        total, k = 0.0, -1
        while total < miss * BATCH / size:
            k += 1
            total += comb(m + 1, k) * t**k * (1 - t) ** (m + 1 - k)
        out.append(k)
    return tuple(out)


def plausible(left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int, miss: float) -> np.ndarray:
    """Which of the pairs (left[i], right[j]) of signatures may be similar enough, comparing batch by batch."""
    kept, matches = np.arange(len(i)), np.zeros(len(i), dtype=np.int32)
    for b, least in enumerate(least_matches(left.shape[1], percent, miss)):
        part = slice(b * BATCH, (b + 1) * BATCH)
        matches = matches[: len(kept)] + (left[i[kept], part] == right[j[kept], part]).sum(axis=1, dtype=np.int32)
        on = matches >= least
        kept, matches = kept[on], matches[on]
    return kept


def _matrix(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(len(signatures), -1)


def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), signature(s, SIGNATURE)) for s in shingle_sets(batch["text"].tolist())]
        out = pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])
        out.insert(0, "doc_id", batch["doc_id"].astype("Int64").values)
        yield out


def widen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        wide = [signature(s, WIDE) for s in shingle_sets(batch["text"].tolist())]
        yield pd.DataFrame({"node": batch["node"], "component": batch["component"], "signature": wide})


def prune(batches: Iterator[pd.DataFrame], percent: int, miss: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        at = np.arange(len(batch))
        if len(batch):
            yield batch.iloc[plausible(_matrix(batch["s"]), _matrix(batch["t"]), at, at, percent, miss)][["a", "b"]]


def confirm(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        one = dict(zip(batch["a"], batch["text_a"]))
        sets = dict(zip(one, shingle_sets(list(one.values()))))
        right = shingle_sets(batch["text_b"].tolist())
        yield batch.loc[[similar(sets[a], b, percent) for a, b in zip(batch["a"], right)], ["a", "b"]]


def compare_blocks(group: pd.DataFrame, percent: int, miss: float) -> pd.DataFrame:
    """Plausible pairs of different components in one pair of blocks of a band's documents.

    A pair that also shares an earlier band is left to that one.
    """
    band, first, second = group["band"].iat[0], group["i"].iat[0], group["j"].iat[0]
    node, component, s = group["node"].to_numpy(), group["component"].to_numpy(), _matrix(group["signature"])
    left = np.flatnonzero(group["own"] == first)
    right = np.flatnonzero(group["own"] == second)
    earlier = s[:, : band * ROWS].reshape(len(s), band, ROWS)
    found = []
    for k in left:
        others = right[(component[right] != component[k]) & ((right > k) if first == second else True)]
        others = others[plausible(s[k : k + 1], s, np.zeros(len(others), dtype=np.int64), others, percent, miss)]
        others = others[~(earlier[others] == earlier[k]).all(axis=2).any(axis=1)]
        found += [(node[k], node[o]) for o in others]
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    with_a = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(sliced(partial(confirm, percent=percent)), "a long, b long")


def near_duplicates(documents: DataFrame, percent: int = PERCENT, miss: float = MISS) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): n_shingles, component_id and kept.

    Documents are linked if 100 * intersection >= ``percent`` * union of their sets of
    five-word shingles of lower-cased words; component_id is the smallest doc_id reachable over
    links, and kept marks the document that has it.  A text without words, or a null one, is linked with
    nothing.  Rows sharing a doc_id count as one document.  A null doc_id takes part in exact copies only.
    """
    sketches = written(documents.select("doc_id", "text").mapInArrow(sliced(sketch), "doc_id long, n_shingles long, digest binary, signature binary"), "sketches")
    # Equal sets are one node of the graph, named by their smallest doc_id.
    sets = sketches.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"))
    sets = written(sets, "shingle-sets")
    nodes = sets.where("node is not null").groupBy("node").agg(F.first("signature").alias("signature"))

    bands = F.expr(f"transform(sequence(0, {BANDS - 1}), k -> struct(k as band, xxhash64(k, substring(signature, k * {ROWS} + 1, {ROWS})) as bucket))")
    banded = nodes.select("node", F.explode(bands).alias("at")).select("node", "at.band", "at.bucket")
    company = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = written(banded.join(company, "bucket"), "shared-bands")

    # Every candidate against the most central document of each of its bands.
    central = shared.groupBy("node").agg(F.sum("n").alias("company"))
    centres = shared.join(central, "node").groupBy("bucket").agg(F.max(F.struct("company", "node"))["node"].alias("a"))
    stars = shared.join(centres, "bucket").select("a", F.col("node").alias("b")).where("a != b").distinct()
    signed = stars.join(nodes.select(F.col("node").alias("a"), F.col("signature").alias("s")), "a").join(nodes.select(F.col("node").alias("b"), F.col("signature").alias("t")), "b")
    stars = signed.select("a", "b", "s", "t").mapInPandas(partial(prune, percent=percent, miss=miss), "a long, b long")
    texts = written(rows_with_keys(documents.select(F.col("doc_id").alias("node"), "text"), central.select("node"), "node"), "candidate-texts")
    links = written(_confirmed(stars, texts, percent), "star-links")
    component = connected_components(links)

    # What shares a band but is still apart.
    labelled = shared.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("c"), F.max("component").alias("d")).where("c != d").select("bucket")
    apart = written(labelled.join(mixed, "bucket"), "bands-apart")
    wide = texts.join(apart.select("node", "component").distinct(), "node").mapInArrow(sliced(widen), "node long, component long, signature binary")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    paired = apart.withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    paired = paired.select("node", "band", "bucket", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    compared = paired.join(written(wide, "wide-signatures"), "node").groupBy("bucket", "i", "j").applyInPandas(partial(compare_blocks, percent=percent, miss=miss), "a long, b long")
    more = written(_confirmed(written(compared, "pairs-apart"), texts, percent), "cross-links")
    component = connected_components(links.unionByName(more))

    of_set = sets.join(component, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    out = sketches.select("doc_id", "n_shingles", "digest").join(of_set, "digest", "left")
    out = out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies; one document of each group is kept."""
    return near_duplicates(table(spark, data_dir, "documents"))
