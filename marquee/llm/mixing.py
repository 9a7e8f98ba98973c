"""Mix sources of a corpus to target weights, spread over output shards.

Every source gets a word target.  Its documents fall into blocks by a seeded hash,
which is a random permutation of the source; the mix takes whole passes over the
source, then blocks in permuted order until the target is met.  How many blocks of
each source an output shard receives is drawn by a splitting tree: the shards are
halved again and again, and at each split the exact block quotas of all sources are
divided by a multivariate hypergeometric draw, as if all blocks had been shuffled
together and cut.  All planning happens on tables of sources and blocks, whose size
does not depend on the number of documents in a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import table, written
from marquee.llm.words import word_count

BLOCKS = 4096
SHARDS = 16
# A plan of so many blocks at most, those of 64 sources, is broadcast; a larger one is joined as Spark sees fit.
BROADCAST_BLOCKS = 64 * BLOCKS


def source_targets(sizes: DataFrame, most: int = 3) -> DataFrame:
    """Word targets of ``sizes`` (source, source_size), with columns source_no, weight and target added.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating.  They share the
    words of all sources by weight.  No target exceeds ``most`` times the source's
    size; the excess goes to the others by weight.  That is one common level for
    all uncapped sources, found with running sums over sources ordered by the
    level at which each reaches its cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
    weighed = numbered.withColumn("weight", (F.col("source_no") % 3 + 1).cast("double"))
    capped = weighed.withColumn("cap", most * F.col("source_size").cast("double"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)

    def left(total: Column, used: str) -> Column:
        return total - F.coalesce(F.sum(used).over(before), F.lit(0.0))

    level = left(F.sum("source_size").over(everything), "cap") / left(F.sum("weight").over(everything), "weight")
    leveled = capped.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return leveled.withColumn("target", F.least("cap", F.col("level") * F.col("weight"))).drop("cap", "level")


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide block quotas (source_no, quota) among ``shards``: rows (source_no, shard, n_blocks).

    Shards get equally many blocks, up to one, and each source's parts add up to its quota.
    One row per tree node holds the quotas of all sources.  A draw goes
    through the blocks one by one and sends each to the left half with the probability
    that a shuffled deck would.
    """
    packed = F.array_sort(F.collect_list(F.struct("source_no", "quota")))
    nodes = quotas.agg(packed.alias("quotas")).select(F.lit(0).alias("first"), F.lit(shards).alias("n"), "quotas")
    draw = f"""
        aggregate(if(s.quota > 0, sequence(1L, s.quota), cast(array() as array<bigint>)), 0L, (k, i) ->
          k + if(pmod(xxhash64({seed}, first, n, s.source_no, i), 1073741824L) / 1073741824D * (a.total - i + 1) < a.room - k, 1L, 0L))
    """
    halves = f"""
        aggregate(quotas,
          named_struct('total', total, 'room', total * (n div 2) div n, 'taken', cast(array() as array<bigint>)),
          (a, s) -> transform(array({draw}), x ->
            named_struct('total', a.total - s.quota, 'room', a.room - x, 'taken', array_append(a.taken, x)))[0],
          a -> a.taken)
    """
    side = "transform(quotas, (s, i) -> named_struct('source_no', s.source_no, 'quota', {}))"
    while shards > 1:
        drawn = nodes.withColumn("total", F.expr("aggregate(quotas, 0L, (t, s) -> t + s.quota)")).withColumn("taken", F.expr(halves))
        parts = F.expr(f"""
            if(n = 1, array(named_struct('first', first, 'n', n, 'quotas', quotas)), array(
              named_struct('first', first, 'n', cast(n div 2 as int), 'quotas', {side.format("taken[i]")}),
              named_struct('first', cast(first + n div 2 as int), 'n', cast(n - n div 2 as int), 'quotas', {side.format("s.quota - taken[i]")})))
        """)
        nodes = drawn.select(F.explode(parts).alias("part")).select("part.*")
        shards = (shards + 1) // 2
    parts = nodes.select(F.col("first").alias("shard"), F.explode("quotas").alias("q"))
    return parts.select("q.source_no", "shard", F.col("q.quota").alias("n_blocks"))


def mix_sources(documents: DataFrame, keep: list[str], most: int = 3, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """One row per row of ``documents``: a struct ``row`` of the ``keep`` columns, and its part in the mix.

    Columns: size (words), source_size, target (words of its source), taken (words
    the mix takes, repeats counted, at most ``most`` times the size) and shards (the output
    shard of each copy, the last copy possibly a partial one).  Where a source's
    target falls inside a document, that document is taken in part, so a source's taken words
    are its target rounded to a word.  A document without words is never taken.  Equal rows share their
    block and are taken one after the other.  The result depends on ``seed`` and the rows alone.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = documents.select(F.struct(*keep).alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    rows = rows.withColumn("block", F.pmod(key, F.lit(BLOCKS)).cast("int")).withColumn("at", F.monotonically_increasing_id())
    rows = written(rows, "mix-rows")

    blocks = written(rows.groupBy("source", "block").agg(F.sum("size").alias("words")), "mix-blocks")
    sources = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("passes", passes.cast("int"))
    sources = written(sources.withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long")), "mix-sources")

    before = F.coalesce(F.sum("words").over(Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    planned = blocks.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    planned = planned.withColumn("extra", F.least("words", F.greatest(F.lit(0), F.col("rest") - before)))
    planned = planned.withColumn("copies", F.when(F.col("words") > 0, F.col("passes") + (F.col("extra") > 0).cast("int")).otherwise(0))

    units = planned.where("copies > 0").select("source_no", "block", F.explode(F.expr("sequence(1, copies)")).alias("copy"))
    shuffled = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed + 1), "block", "copy"), "block", "copy")
    units = units.withColumn("turn", F.row_number().over(shuffled))
    quotas = planned.groupBy("source_no").agg(F.sum("copies").cast("long").alias("quota"))
    dealt = split_quotas(quotas, shards, seed).where("n_blocks > 0")
    last = F.sum("n_blocks").over(Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0))
    turns = dealt.withColumn("last", last).select("source_no", "shard", F.explode(F.expr("sequence(last - n_blocks + 1, last)")).alias("turn"))
    placed = units.join(turns, ["source_no", "turn"]).groupBy("source_no", "block").agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("placed"))

    plan = planned.join(placed, ["source_no", "block"], "left").select(
        F.col("source").alias("_source"), F.col("block").alias("_block"), "source_size", "target", "passes", "words", "extra",
        F.coalesce(F.col("placed.shard"), F.array().cast("array<int>")).alias("_shards"),
    )
    plan = written(plan, "mix-plan")
    # The plan comes to the rows, which may hold long texts.
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_BLOCKS else plan
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))

    # Only in the one block per source where the target ends does it matter which documents come first.
    ends = (F.col("extra") > 0) & (F.col("extra") < F.col("words"))
    in_block = Window.partitionBy("_source", "_block").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    part = F.least("size", F.greatest(F.lit(0), F.col("extra") - F.coalesce(F.sum("size").over(in_block), F.lit(0))))
    whole = F.when(F.col("extra") > 0, F.col("size")).otherwise(0)
    parts = rows.where(ends).select("at", part.alias("more"))
    rows = rows.where(ends).join(parts, "at").unionByName(rows.where(~ends).withColumn("more", whole))
    n_copies = F.when(F.col("size") > 0, F.col("passes") + (F.col("more") > 0).cast("int")).otherwise(0)
    return rows.select(
        "row", "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("more")).alias("taken"),
        F.slice("_shards", F.lit(1), n_copies).alias("shards"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words a weighted mix takes of it."""
    mix = mix_sources(table(spark, data_dir, "documents"), ["doc_id"])
    return mix.select("row.doc_id", "size", "source_size", "target", "taken", "shards")
