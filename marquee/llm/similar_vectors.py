"""Find all pairs of vectors with a high cosine, and the groups they form.

Equal vectors are one node of the graph, weighted by their number.
A neighbour graph is built and refined as in NN-descent.  It starts from vectors that come next to each other when
sorted by several random hashes, and then, round by round, neighbours of one vector
are compared with each other.  Lists are short, so in a dense region they are
saturated with close neighbours while many more exist.  So groups are not built from the lists alone: of all links
ever seen, those that connect what was still apart are kept beside them.  Links are then counted in the whole connected group:
vectors within half the allowed angle of the group's centre are all linked with each
other, which needs no comparison, and only the others are compared with the group, in blocks.
A sample of vectors is then compared with everything.  As long as too few of a vector's
links were found, more hashes are added.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.llm.tables import table, written

THRESHOLD = 0.9
TABLES = 16
PARTS = 4
WINDOW = 12
LIST = 16
ROUNDS = 2
BLOCK = 2048
AUDITED = 256
RECALL = 0.99
# Products of the same vectors differ by less than this, whatever the order of their sums.
ROUNDING = 1e-9
EDGES = "a long, b long, cosine double, bond boolean"


def unit(vector: Column) -> Column:
    """The vector in double precision with length one; null if it is null, zero or not finite."""
    v = F.transform(vector, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad & (norm > 0), F.transform(v, lambda x: x / norm))


@lru_cache(maxsize=64)
def rotation(size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(size, size))


def hashed(batches: Iterator[pd.DataFrame], first: int, tables: int) -> Iterator[pd.DataFrame]:
    """Each vector once per table, with the axes it is nearest to after random rotations as its place."""
    for batch in batches:
        for size, part in batch.groupby(batch["unit"].map(len)):
            v = np.stack(part["unit"])
            for t in range(first, first + tables):
                place = np.full(len(v), size, dtype=np.int64)
                for k in range(PARTS):
                    turned = v @ rotation(size, t * PARTS + k)
                    axis = np.abs(turned).argmax(axis=1)
                    place = place * 8191 + 2 * axis + (turned[np.arange(len(v)), axis] > 0)
                yield part.assign(table=t, place=place)


def spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Marks pairs (a, b) that connect everything all the pairs connect, without a circle."""
    _, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j, root = ends[: len(a)], ends[len(a) :], np.arange(ends.max(initial=-1) + 1)
    chosen = np.zeros(len(a), dtype=bool)
    while len(apart := np.flatnonzero(root[i] != root[j])):
        one, other = root[i[apart]], root[j[apart]]
        high, first = np.unique(np.maximum(one, other), return_index=True)
        chosen[apart[first]] = True
        root[high] = np.minimum(one, other)[first]
        while (root != root[root]).any():
            root = root[root]
    return chosen


def edge_table(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], threshold: float) -> pd.DataFrame:
    """The pairs as edges; bond marks enough links, of at least ``threshold``, to connect all that they connect."""
    a, b, cosine = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    bond = cosine >= threshold
    bond[bond] = spanning(a[bond], b[bond])
    return pd.DataFrame({"a": a, "b": b, "cosine": cosine, "bond": bond})


def compare_sorted(batches: Iterator[pd.DataFrame], near: float, threshold: float) -> Iterator[pd.DataFrame]:
    """Pairs of vectors at most ``WINDOW`` rows apart whose cosine is at least ``near``."""
    last = None
    for batch in batches:
        fresh = 0 if last is None else len(last)
        batch = batch if last is None else pd.concat([last, batch], ignore_index=True)
        last = batch.tail(WINDOW)
        sizes, found = batch["unit"].map(len).to_numpy(), []
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            ids, v, new = batch["vec_id"].to_numpy()[rows], np.stack(batch["unit"].iloc[rows]), rows >= fresh
            for step in range(1, min(WINDOW, len(rows) - 1) + 1):
                cosine = np.einsum("ij,ij->i", v[:-step], v[step:])
                on = (cosine >= near) & new[step:]
                found.append((ids[:-step][on], ids[step:][on], cosine[on]))
        yield edge_table(found, threshold)


def compare_lists(batches: Iterator[pd.DataFrame], near: float, threshold: float) -> Iterator[pd.DataFrame]:
    """Pairs within each list of neighbours whose cosine is at least ``near``."""
    for batch in batches:
        found = []
        for ids, units in zip(batch["ids"], batch["units"]):
            v, ids = np.stack(units), np.asarray(ids)
            cosine = v @ v.T
            i, j = np.nonzero(np.triu(cosine >= near, 1))
            found.append((ids[i], ids[j], cosine[i, j]))
        yield edge_table(found, threshold)


def nearest(edges: DataFrame) -> DataFrame:
    """The ``LIST`` closest known neighbours b of every vector a, marked as listed, and all bonds."""
    both = edges.select("a", "b", "cosine", "bond").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "bond")).where("a != b")
    both = both.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.bool_or("bond").alias("bond"))
    turn = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return both.withColumn("listed", turn <= LIST).where("listed or (bond and a < b)")


def neighbour_graph(vectors: DataFrame, near: float, threshold: float, first: int, tables: int) -> DataFrame:
    """Edges (a, b, cosine) between close vectors: by sorted hashes, then through common neighbours.

    Vectors with the same hash come in an order that differs by table, so any two of them can meet.
    """
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vectors = vectors.select("vec_id", "unit")
    placed = vectors.mapInPandas(partial(hashed, first=first, tables=tables), "vec_id long, unit array<double>, table int, place long")
    order = ["table", "place", F.xxhash64("table", "vec_id"), "vec_id"]
    ordered = placed.repartitionByRange(n, *order).sortWithinPartitions(*order)
    edges = written(nearest(ordered.mapInPandas(partial(compare_sorted, near=near, threshold=threshold), EDGES)), "neighbours")
    for _ in range(ROUNDS):
        member = edges.where("listed").join(vectors.withColumnRenamed("vec_id", "b"), "b")
        lists = member.groupBy("a").agg(F.collect_list("b").alias("ids"), F.collect_list("unit").alias("units")).where(F.size("ids") > 1)
        found = lists.select("ids", "units").mapInPandas(partial(compare_lists, near=near, threshold=threshold), EDGES)
        edges = written(nearest(edges.drop("listed").unionByName(found)), "neighbours")
    return edges


def count_in_blocks(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the outer vectors and the other members of one pair of blocks, counted at both ends with all copies."""
    outer, every = group[group["asks"]], group[~group["asks"]]
    linked = np.stack(outer["unit"]) @ np.stack(every["unit"]).T >= threshold if len(outer) and len(every) else np.zeros((len(outer), len(every)), dtype=bool)
    linked &= outer["vec_id"].to_numpy()[:, None] != every["vec_id"].to_numpy()[None, :]
    inner = ~every["outer"].to_numpy()
    n = np.concatenate((linked @ every["copies"].to_numpy(), (outer["copies"].to_numpy() @ linked)[inner]))
    return pd.DataFrame({"vec_id": np.concatenate((outer["vec_id"], every["vec_id"][inner])), "n": n})


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """(vec_id, component, n_links) of ``members`` (component, vec_id, unit, copies), counting links within components and to equal vectors."""
    centre = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"), Summarizer.mean(array_to_vector("unit")).alias("mean"))
    centre = centre.select("component", "size", unit(vector_to_array("mean")).alias("centre"))
    cosine = F.aggregate(F.zip_with("unit", "centre", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    outer = F.coalesce(cosine < math.cos(math.acos(threshold) / 2) + 1e-9, F.lit(True))
    members = written(members.join(centre, "component").select("component", "vec_id", "unit", "copies", "size", outer.alias("outer")), "members")

    outside = written(members.groupBy("component").agg(F.sum(F.col("outer").cast("long")).alias("n_outer"), F.sum(F.when(F.col("outer"), 0).otherwise(F.col("copies"))).alias("n_inner")), "outside")
    loose = members.join(outside.where("n_outer > 0"), "component")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    part = lambda n: F.pmod(F.xxhash64("vec_id"), blocks(n)).cast("int")
    others = lambda n: F.explode(F.sequence(F.lit(0), blocks(n) - 1))
    columns = ["component", "vec_id", "unit", "copies", "outer"]
    asking = loose.where("outer").select(*columns, F.lit(True).alias("asks"), part("n_outer").alias("i"), others("size").alias("j"))
    asked = loose.select(*columns, F.lit(False).alias("asks"), part("size").alias("j"), others("n_outer").alias("i"))
    counted = asking.unionByName(asked).groupBy("component", "i", "j").applyInPandas(partial(count_in_blocks, threshold=threshold), "vec_id long, n long")
    counted = counted.groupBy("vec_id").agg(F.sum("n").alias("n"))
    close = F.when(F.col("outer"), F.col("copies")).otherwise(F.col("n_inner")) - 1
    return members.join(outside, "component").join(counted, "vec_id", "left").select("vec_id", "component", (close + F.coalesce("n", F.lit(0))).alias("n_links"))


def count_all(batches: Iterator[pd.DataFrame], asked: dict[int, np.ndarray], threshold: float) -> Iterator[pd.DataFrame]:
    """How many vectors of each batch, with all copies, are linked with each of the ``asked``, themselves aside."""
    for batch in batches:
        for size, part in batch.groupby(batch["unit"].map(len)):
            own = {i: v for i, v in asked.items() if len(v) == size}
            if own:
                linked = np.stack(part["unit"]) @ np.stack(list(own.values())).T >= threshold
                linked &= part["vec_id"].to_numpy()[:, None] != np.array(list(own))[None, :]
                yield pd.DataFrame({"vec_id": list(own), "n": part["copies"].to_numpy() @ linked})


def audited_recall(vectors: DataFrame, counted: DataFrame, threshold: float, seed: int) -> float:
    """The share of its links that was found for a vector on average, from comparing a sample with all vectors.

    Every vector with links counts the same, however many it has.  The sample is hash-chosen and bounded; half of it is
    taken among vectors without a link so far, where links would be missed, and each half stands for all vectors of its kind.
    """
    known = vectors.join(counted, "vec_id", "left").select("vec_id", "unit", F.coalesce(F.col("n_links") - F.col("copies") + 1, F.lit(0)).alias("found"))
    kinds = {r["linked"]: r["n"] for r in known.groupBy((F.col("found") > 0).alias("linked")).agg(F.count(F.lit(1)).alias("n")).collect()}
    asked, found, weight = {}, {}, {}
    for linked, n in kinds.items():
        rows = known.where((F.col("found") > 0) == linked).orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(AUDITED // 2).collect()
        for r in rows:
            asked[r["vec_id"]], found[r["vec_id"]], weight[r["vec_id"]] = np.array(r["unit"]), r["found"], n / len(rows)
    counts = vectors.mapInPandas(partial(count_all, asked=asked, threshold=threshold + ROUNDING), "vec_id long, n long")
    true = {r["vec_id"]: r["n"] for r in counts.groupBy("vec_id").agg(F.sum("n").alias("n")).where("n > 0").collect()}
    total = sum(weight[i] for i in true)
    return sum(weight[i] * min(n, found[i]) / n for i, n in true.items()) / total if total else 1.0


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): n_links, component_id and kept.

    Vectors are linked if their cosine is at least ``threshold``; component_id is the smallest
    vec_id reachable, and kept marks the vector that has it.  A vector that is null, zero or not finite in
    some component is linked with nothing, as are vectors of different lengths or with a null vec_id.  Rows sharing a
    vec_id count as one vector, the first by value.
    """
    good = vectors.select("vec_id", unit(F.col("embedding")).alias("unit")).where("vec_id is not null and unit is not null")
    good = written(good.groupBy("vec_id").agg(F.min("unit").alias("unit")), "unit-vectors")
    nodes = written(good.groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    # A common neighbour of two linked vectors is within twice the allowed angle of both.
    near, edges, first = 2 * threshold**2 - 1, None, 0
    while True:
        more = neighbour_graph(nodes, near, threshold, first, TABLES)
        edges = more if edges is None else edges.unionByName(more)
        component = written(connected_components(edges.where(F.col("cosine") >= threshold).select("a", "b")), "components")
        counted = written(count_links(nodes.join(component.withColumnRenamed("node", "vec_id"), "vec_id"), threshold), "link-counts")
        first += TABLES
        if audited_recall(nodes, counted, threshold, first) >= RECALL:
            break
    of_node = nodes.join(counted, "vec_id", "left")
    of_node = of_node.select("unit", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component"))
    found = good.join(of_node, "unit").select("vec_id", "n_links", "component")
    out = vectors.select("vec_id").join(found, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near copies and its group; one vector of each group is kept."""
    return link_vectors(table(spark, data_dir, "embeddings"))
