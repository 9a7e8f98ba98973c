"""Deal documents to shards by a weighted hash tree of regions, racks and shards.

A document's key goes down the tree.  At each level every branch draws a number from a hash of the key and the
branch, divided by its weight, and the least one wins, so a branch gets keys in proportion to its weight.  A draw depends on nothing but
the key, the branch and its weight.  If weights change somewhere, keys move only between those branches and the others
beside them: none moves between two branches that stayed as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import table, written
from marquee.operators.keyed import dense_index

LEVELS = ("region", "rack", "shard")
SHARDS = 8


@dataclass(frozen=True)
class Shard:
    """A place for documents; ``weight`` is its share relative to the other shards."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def cluster(shards: int, added: int = 0) -> list[Shard]:
    """``shards`` equal shards, four in a region and two in a rack, and ``added`` later ones, each in a region of its own.

    So each added shard changes no weight but that of its own region, and takes keys only into itself.
    """
    built = [Shard(region=i // 4, rack=i // 2, shard=i) for i in range(shards)]
    return built + [Shard(region=i, rack=i, shard=i) for i in range(shards, shards + added)]


def _branches(shards: list[Shard], levels: tuple[str, ...]) -> Column:
    """The tree of ``shards`` as nested constant arrays (id, weight, below); below a shard stands its number."""
    level, rest = levels[0], levels[1:]
    branches = []
    for i in sorted({getattr(s, level) for s in shards}):
        own = [s for s in shards if getattr(s, level) == i]
        below = _branches(own, rest) if rest else F.lit(i)
        branches.append(F.struct(F.lit(i).alias("id"), F.lit(float(sum(s.weight for s in own))).alias("weight"), below.alias("below")))
    return F.array(*branches)


def _drawn(key: Column, level: str, branches: Column) -> Column:
    """What is below the branch that wins the key."""

    def draw(branch: Column) -> Column:
        # The highest 53 bits of the hash as a number above 0, at most 1.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), branch["id"]), 11) + 1) / float(1 << 53)
        return F.struct((-F.log(uniform) / branch["weight"]).alias("drawn"), branch["below"].alias("below"))

    return F.array_min(F.transform(branches, draw))["below"]


def place(key: Column, shards: list[Shard]) -> Column:
    """The shard a key belongs to; shards without weight get nothing.  Null keys share one shard."""
    shards = [s for s in shards if s.weight > 0]
    if not shards:
        raise ValueError("no shard has a weight above 0")
    found = _branches(shards, LEVELS)
    for level in LEVELS:
        found = _drawn(key, level, found)
    return found


def write_shards(documents: DataFrame, path: str, shards: list[Shard]) -> None:
    """Write whole documents to a new folder ``path``, a subfolder for each shard; a column ``shard`` of theirs is replaced."""
    documents.withColumn("shard", place(F.col("doc_id"), shards)).write.partitionBy("shard").parquet(path)


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): its size, checksum, shard and place there, and its shard if there were one more.

    ``size`` is the text's length in UTF-8 bytes plus one, and ``slot`` numbers a shard's documents from 0 in the order of
    their ids.  A null text counts as empty.  Rows with equal ids go to the same shard, in slots of their own, and so do rows without an id.
    """
    key, text = F.col("doc_id"), F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(key, cluster(shards)).alias("shard"),
        place(key, cluster(shards, added=1)).alias("grown_shard"),
    )
    # Written once without texts: the order is sampled first and then made.
    numbered = dense_index(written(rows, "placed-documents"), [F.col(c) for c in ("shard", "doc_id", "size", "text_crc32")], "position")
    # One row per shard.
    first = F.broadcast(numbered.groupBy("shard").agg(F.min("position").alias("first")))
    return numbered.join(first, "shard").select("doc_id", "size", "text_crc32", "law", "shard", (F.col("position") - F.col("first")).alias("slot"), "grown_shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards by their ids."""
    return shard_documents(table(spark, data_dir, "documents"))
