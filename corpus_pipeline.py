"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes (spark, docs, data folder) and returns what the next one works on, with the
columns of ``documents``; the last returns the packed pieces.  ``run`` applies them in order.  A stage's result is to be
written before the next one starts, which deletes the working tables behind it.
"""

from __future__ import annotations

import math
from contextvars import copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import language_id, mixing, near_duplicates, packing, secrets
from marquee.llm.encoder import read_vocabulary
from marquee.llm.tables import rows_with_keys, settled, stage, table, written


@stage
def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the learned languages, now their ``lang``; texts the identifier rejects go."""
    model = language_id.fit(docs.where("doc_id is not null"))
    found = docs.withColumn("_found", language_id.predict(model, F.col("text")))
    return found.where("_found.accepted").withColumn("lang", F.col("_found.lang_pred")).select(docs.columns)


@stage
def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Every row counts as a document of its own, also if its id is null or used for another text too.
    """
    keyed = written(docs.withColumn("_key", F.monotonically_increasing_id()), "keyed-documents")

    def first_of_groups() -> DataFrame:
        groups = near_duplicates.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id")
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key"))
        return groups.join(keyed.select("_key", "doc_id"), "_key").groupBy("component_id").agg(first.alias("first")).select("first._key")

    return rows_with_keys(keyed, settled(first_of_groups, "first-of-groups"), "_key").select(docs.columns)


@stage
def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every secret in their texts masked and n_chars counted anew."""
    found = secrets.scan_secrets(docs, docs.columns)
    clean = found.select("row.*", secrets.redacted(F.col("row.text"), F.col("spans")).alias("_clean"))
    return clean.withColumn("text", F.col("_clean")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@stage
def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents the mix takes, repeated as often as it takes them, dealt to output shards and shuffled there.

    The plan of the mix comes to the texts, which move only once, to their shards.
    """
    mix = mixing.mix_sources(docs, docs.columns)
    copies = mix.select("row.*", F.posexplode("shards").alias("_copy", "_shard"))
    order = F.xxhash64("_shard", "_copy", "doc_id")
    # Four parts of a shard for each partition it may fill keep the partitions even.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = 4 * math.ceil(partitions / mixing.SHARDS)
    return copies.repartition(partitions, "_shard", F.pmod(order, F.lit(parts))).sortWithinPartitions("_shard", order).select(docs.columns)


@stage
def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their place in sequences of 1024 tokens."""
    return packing.pack_documents(docs, read_vocabulary())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", weighted_mix),
    ("pack", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents in ``data_dir``."""
    # Stages note their working tables in the context; in one of its own, a run never deletes those of another.
    return copy_context().run(_in_order, spark, data_dir)


def _in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = table(spark, data_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = written(step(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
