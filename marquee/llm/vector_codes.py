"""Compress vectors to short codes by k-means on their parts, with the same whole numbers on every machine.

Each vector is cut into equal parts, and each part is replaced by the number of the nearest entry of a codebook.
The codebooks come from Lloyd's method: assign all parts, move each entry to the mean of its parts, repeat.
Assigning goes through two trees at once, one over a batch of parts and one over the entries.  The boxes around two
nodes tell the least and the greatest distance between what they hold.  Entries that are farther from a node at best than
others are at worst are dropped for the whole node.  Once a single entry is left, the node goes to
it whole, with the sum and number of its parts.  Only parts in leaves where several entries are left are compared with these one by one.

A task gets the codebooks and returns one sum for each entry, so nothing that grows with the data reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.llm.tables import table, written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LEAF = 32
FREQUENT = 1000


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """The components times ``scale``, rounded down; null if the vector is null or empty or a component is null or not finite."""
    v = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (F.size(v) > 0), F.transform(v, lambda x: F.floor(x * scale)))


def cuts(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level of a tree begin and end: ``n`` rows in 2**level equal stretches."""
    return n * np.arange((1 << level) + 1) >> level


class Tree:
    """A balanced tree over rows of whole numbers, each node halved at the median of its longest side.

    ``order`` lists the rows as they lie in the tree, where a node is a stretch of rows.  For every level there are
    the boxes (``low``, ``high``) and the sums of its nodes.
    """

    def __init__(self, rows: np.ndarray, leaf: int):
        self.depth = max(0, (len(rows) // leaf).bit_length() - 1)
        self.order = np.arange(len(rows))
        for level in range(1, self.depth + 1):
            bounds = cuts(len(rows), level)
            for first, middle, last in zip(bounds[:-2:2], bounds[1:-1:2], bounds[2::2]):
                own = self.order[first:last]
                longest = np.ptp(rows[own], axis=0).argmax()
                self.order[first:last] = own[np.argpartition(rows[own, longest], middle - first)]
        self.given, self.rows = rows, rows[self.order]
        starts = [cuts(len(rows), level)[:-1] for level in range(self.depth + 1)]
        self.low = [np.minimum.reduceat(self.rows, s) for s in starts]
        self.high = [np.maximum.reduceat(self.rows, s) for s in starts]
        self.total = [np.add.reduceat(self.rows, s) for s in starts]


def halved(nodes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of nodes twice, with the two halves of the first."""
    return np.concatenate((2 * nodes, 2 * nodes + 1)), np.concatenate((others, others))


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; doubles hold whole numbers below 2**53 exactly and multiply faster than integers."""
    largest = 4 * rows.shape[1] * max(int(np.abs(rows).max()), int(np.abs(entries).max())) ** 2
    if largest >= 1 << 63:
        raise ValueError("components are too large for exact distances")
    kind = np.float64 if largest < 1 << 53 else np.int64
    a, b = rows.astype(kind), entries.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def assign(parts: Tree, entries: Tree) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The nearest entry of all parts, ties to the lower number: nodes of a level with the entry each goes to whole.

    Level -1 stands for single parts, by their place in the tree.
    """
    node = against = np.zeros(1, dtype=np.int64)
    level = depth = 0
    while True:
        low, high = parts.low[level][node], parts.high[level][node]
        entry_low, entry_high = entries.low[depth][against], entries.high[depth][against]
        gap = np.maximum(np.maximum(low - entry_high, entry_low - high), 0)
        reach = np.maximum(high - entry_low, entry_high - low)
        bound = np.full(1 << level, np.iinfo(np.int64).max)
        np.minimum.at(bound, node, (reach * reach).sum(axis=1))
        near = (gap * gap).sum(axis=1) <= bound[node]
        node, against = node[near], against[near]
        first = cuts(len(entries.order), depth)
        alone = (np.bincount(node, minlength=1 << level)[node] == 1) & (np.diff(first)[against] == 1)
        yield level, node[alone], entries.order[first[against[alone]]]
        node, against = node[~alone], against[~alone]
        if level == parts.depth and depth == entries.depth:
            break
        if level < parts.depth:
            node, against = halved(node, against)
            level += 1
        if depth < entries.depth:
            against, node = halved(against, node)
            depth += 1
    leaf_of = np.empty(len(entries.order), dtype=np.int64)
    leaf_of[entries.order] = np.repeat(np.arange(1 << depth), np.diff(first))
    left = np.zeros((1 << level, 1 << depth), dtype=bool)
    left[node, against] = True
    bounds = cuts(len(parts.order), level)
    for leaf in np.unique(node):
        numbers = np.flatnonzero(left[leaf][leaf_of])
        rows = slice(bounds[leaf], bounds[leaf + 1])
        nearest = squared_distances(parts.rows[rows], entries.given[numbers]).argmin(axis=1)
        yield -1, np.arange(rows.start, rows.stop), numbers[nearest]


def parts_of(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    """The vectors of a batch as an array of part, vector and component."""
    flat = batch.column("whole").flatten().to_numpy()
    return flat.reshape(batch.num_rows, len(books), -1).swapaxes(0, 1)


def entry_sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The number and the sum of the parts nearest to each entry, over all batches."""
    trees = [Tree(book, 1) for book in books]
    n, total = np.zeros(books.shape[:2], dtype=np.int64), np.zeros_like(books)
    for batch in batches:
        if batch.num_rows:
            for k, rows in enumerate(parts_of(batch, books)):
                tree = Tree(rows, LEAF)
                for level, nodes, entry in assign(tree, trees[k]):
                    sizes, sums = (np.ones(len(nodes), dtype=np.int64), tree.rows) if level < 0 else (np.diff(cuts(len(rows), level))[nodes], tree.total[level])
                    np.add.at(n[k], entry, sizes)
                    np.add.at(total[k], entry, sums[nodes])
    part, entry = np.nonzero(n)
    sums = pa.array(list(total[part, entry]), type=pa.list_(pa.int64()))
    yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(n[part, entry]), sums], ["part", "entry", "n", "total"])


def nearest_codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each row with the entries nearest to its parts, two hex digits each, and the sum of their squared distances."""
    trees = [Tree(book, 1) for book in books]
    digits = np.array([f"{i:02x}" for i in range(books.shape[1])], dtype=object)
    for batch in batches:
        code, error = np.full(batch.num_rows, "", dtype=object), np.zeros(batch.num_rows, dtype=np.int64)
        for k, rows in enumerate(parts_of(batch, books) if batch.num_rows else ()):
            tree, chosen = Tree(rows, LEAF), np.empty(len(rows), dtype=np.int64)
            for level, nodes, entry in assign(tree, trees[k]):
                bounds = np.arange(len(rows) + 1) if level < 0 else cuts(len(rows), level)
                sizes = bounds[nodes + 1] - bounds[nodes]
                places = np.repeat(bounds[nodes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                chosen[tree.order[places]] = np.repeat(entry, sizes)
            code += digits[chosen]
            away = rows - books[k][chosen]
            error += (away * away).sum(axis=1)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(code, type=pa.string()), pa.array(error)], ["row", "code", "error"])


def fit_codebooks(rows: DataFrame, first: np.ndarray, parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for ``rows`` (whole), starting from the vectors ``first``.

    In each round an entry becomes the mean of its parts, rounded down; an entry that no part is nearest to stays.
    """
    books = first.reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    sums = [F.sum(F.col("total")[i]).alias(f"total_{i}") for i in range(books.shape[2])]
    for _ in range(rounds):
        found = rows.select("whole").mapInArrow(partial(entry_sums, books=books), "part long, entry long, n long, total array<long>")
        # At most one row for each entry of the codebooks.
        for part, entry, n, *total in found.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
            books[part, entry] = np.array(total) // n
    return books


def compress_vectors(vectors: DataFrame, keep: list[str], parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of ``vectors`` (vec_id, embedding) and the codebooks (part, entry, component) to read them with.

    The codes are a table of ``row``, a struct of the ``keep`` columns, ``code`` and ``error``, the squared distance between the vector and
    what its code stands for, in whole numbers.  The codebooks start as the vectors with the smallest ids (null last, ties
    by value), so with fewer than ``entries`` vectors they are shorter.
    Vectors that are null or empty or hold a null or non-finite component are left out.  Those of another length
    than the first have no code.  Repeated rows all count.
    """
    rows = vectors.select(F.struct(*keep).alias("row"), "vec_id", whole_numbers(F.col("embedding")).alias("whole")).where("whole is not null")
    rows = written(rows, "whole-vectors")
    first = [r["whole"] for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "whole").select("whole").limit(entries).collect()]
    uncoded = lambda of: of.select("row", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if not first:
        return uncoded(rows), np.empty((parts, 0, 0), dtype=np.int64)
    size = len(first[0])
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    fitting = rows.where(F.size("whole") == size)
    books = fit_codebooks(fitting, np.array([v for v in first if len(v) == size], dtype=np.int64), parts, rounds)
    schema = StructType([rows.schema["row"], StructField("code", StringType()), StructField("error", LongType())])
    coded = fitting.select("row", "whole").mapInArrow(partial(nearest_codes, books=books), schema)
    return coded.unionByName(uncoded(rows.where(F.size("whole") != size))), books


def decompress(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for, in whole numbers."""
    return np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(code))])


def with_group_sum(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``group``, null being a group like any other.

    Groups that hold at least a thousandth of the rows are at most a thousand, so these are broadcast; the others
    are joined by a shuffle that brings no large group into one task.
    """
    sums = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name), F.count(F.lit(1)).alias("_n"))
    large = F.col("_n") * FREQUENT >= rows.count()
    same = F.col(group).eqNullSafe(F.col("_group"))
    frequent = F.broadcast(sums.where(large))
    return rows.join(frequent, same).unionByName(rows.join(frequent, same, "left_anti").join(sums.where(~large), same)).drop("_group", "_n")


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code with its error, the error of all embeddings of its label, and a digest of the codebooks."""
    codes, books = compress_vectors(table(spark, data_dir, "embeddings"), ["vec_id", "label"])
    codes = with_group_sum(written(codes.select("row.*", "code", "error"), "vector-codes"), "label", "error", "label_error")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
