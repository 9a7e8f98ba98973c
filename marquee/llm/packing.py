"""Pack documents into as few fixed-length token sequences as possible.

How pieces fit together depends on their lengths only, and there are at most
``capacity`` different lengths.  So the packing is planned on the histogram of lengths,
the same small piece of work for any corpus, and pieces then find their place by
their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.encoder import read_vocabulary, token_ids
from marquee.llm.slices import sliced
from marquee.llm.tables import table, written

CAPACITY = 1024
END = 2
RANK_BUCKETS = 1024
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts`` pieces of each length: rows (length, rank, per_bin, bin, offset).

    Pieces of a length with ranks from ``rank`` on fill bins from ``bin`` on,
    ``per_bin`` to a bin, beginning at ``offset``.  At most two pieces
    longer than a third of the capacity fit together: each, longest first, is
    matched with the longest other that fits.  Shorter pieces, longest first, go where
    the least room that is enough is left.  Equal pieces are placed together, so the work depends on the
    number of different lengths and not on the number of pieces.
    """
    left, rank = dict(counts), defaultdict(int)
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    places, bins = [], 0

    def place(length: int, n: int, per_bin: int, first: int, offset: int) -> None:
        places.append((length, rank[length], per_bin, first, offset))
        rank[length] += n
        left[length] -= n

    large = [n for n in range(capacity, capacity // 3, -1) if left.get(n)]
    for a in large:
        for b in (b for b in large if b <= min(a, capacity - a)):
            if not left[a]:
                break
            n = min(left[a], left[b]) if a != b else left[a] // 2
            if n:
                place(a, n, 1, bins, 0)
                place(b, n, 1, bins, a)
                room[capacity - a - b].append((bins, n))
                bins += n
        if n := left[a]:
            place(a, n, 1, bins, 0)
            room[capacity - a].append((bins, n))
            bins += n
    for length in range(capacity // 3, 0, -1):
        while n := left.get(length, 0):
            gap = min((g for g in room if g >= length and room[g]), default=None)
            if gap is None:
                gap = capacity
                room[gap].append((bins, -(-n // (capacity // length))))
                bins += room[gap][-1][1]
            first, free = room[gap].pop()
            per_bin = gap // length
            used = min(free, max(1, n // per_bin))
            per_bin = min(per_bin, n)
            place(length, used * per_bin, per_bin, first, capacity - gap)
            room[gap - per_bin * length].append((first, used))
            if free > used:
                room[gap].append((first + used, free - used))
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 5)


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(start, ids) of the pieces of one document: all of full length but the first."""
    first = len(ids) % capacity or capacity
    starts = [0, *range(first, len(ids), capacity)]
    return [(a, ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)])]


def encode_pieces(batches: Iterator[pd.DataFrame], vocabulary: bytes, capacity: int, with_ids: bool) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = np.append(token_ids(text or "", vocabulary), END).astype("<u4")
            for i, (start, part) in enumerate(cut(ids, capacity)):
                rows.append((doc_id, i, start, len(part), zlib.crc32(part.tobytes())) + ((part.astype(np.int32),) if with_ids else ()))
        out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + with_ids])
        yield out.astype({"doc_id": "Int64", "piece": "int32"})


def find_places(batches: Iterator[pd.DataFrame], places: np.ndarray) -> Iterator[pd.DataFrame]:
    span = np.int64(1) << 48
    starts = places[:, 0] * span + places[:, 1]
    for batch in batches:
        length, turn = batch["length"].to_numpy(), batch.pop("turn").to_numpy()
        at = places[np.searchsorted(starts, length * span + turn, side="right") - 1]
        turn = turn - at[:, 1]
        batch["sequence_id"] = at[:, 3] + turn // at[:, 2]
        batch["offset"] = at[:, 4] + turn % at[:, 2] * length
        yield batch


def pack_documents(documents: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    A document is its text's token ids and an end id; a null text counts as empty, so it is the end id
    alone.  Only longer documents are cut.  Columns: doc_id, piece, start, length,
    ids_crc32, with ``with_ids`` also the ids themselves, sequence_id and offset.  Repeated rows are packed
    each for itself; an empty table gives no rows.  Only the histogram of lengths reaches the driver.
    """
    schema = PIECE + (", ids array<int>" if with_ids else "")
    encode = partial(encode_pieces, vocabulary=vocabulary, capacity=capacity, with_ids=with_ids)
    pieces = written(documents.select("doc_id", "text").mapInArrow(sliced(encode), schema), "pieces")

    # Rank among equal lengths in two steps, so that no task holds all pieces of a common length.
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)))
    counts = written(keyed.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = keyed.withColumn("turn", F.row_number().over(within) - 1).join(firsts, ["length", "bucket"])
    ranked = ranked.select(*pieces.columns, (F.col("first") + F.col("turn")).alias("turn"))

    places = plan_bins({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    return ranked.mapInPandas(partial(find_places, places=places), f"{schema}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in sequences of 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), read_vocabulary())
