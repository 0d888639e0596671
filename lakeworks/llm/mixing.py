"""Mix the sources of a corpus toward target weights.

Every source is cut into blocks of documents by an id hash.  A source's target says how often all its
blocks are taken and which part of them once more.  How many block copies of each source go to each
output shard is drawn without replacement: a tree halves the shards and splits the block counts of all
sources at each node with a multivariate hypergeometric draw, so shards are alike and block counts exact.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeworks.operators.staging import staged
from lakeworks.sources.tables import read_table

#: A word: anything between spaces, tabs and line ends.
WORD = r"[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.expr(f"regexp_count({text}, '{WORD}')"), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], most_repeats: float) -> list[float]:
    """Share the total size by weight; what exceeds ``most_repeats`` times a source is shared again."""
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(most_repeats * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def split_quotas(counts: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard (sources x shards): rows sum to ``counts``, shards are equally full."""
    rng = np.random.default_rng(seed)
    quotas = np.zeros((len(counts), shards), dtype=np.int64)

    def split(left: np.ndarray, first: int, last: int) -> None:
        if last - first == 1:
            quotas[:, first] = left
            return
        middle = (first + last) // 2
        total = int(left.sum())
        part = total * (middle - first) // (last - first)
        drawn = rng.multivariate_hypergeometric(left, part, method="marginals") if total else left
        split(drawn, first, middle)
        split(left - drawn, middle, last)

    split(np.asarray(counts, dtype=np.int64), 0, shards)
    return quotas


def plan_mix(df: DataFrame, source: str, size: Column, key: Column, weights: tuple[float, ...] = (5, 2, 1),
             most_repeats: int = 3, shards: int = 8, blocks: int = 1024, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``shards`` (one output shard per copy) to every row.

    Sources in code-point order, null last, have the ``weights`` in turn and share the size of the whole
    table; a source never gives more than ``most_repeats`` times itself.  A source's blocks are taken in a
    seeded random order until the next would pass the target, then the block that brings it nearest.
    Equal keys (repeated rows) share a block and have equal copies.  Sources of size zero have target 0.
    Columns of these names are replaced.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    names = ("source_size", "target", "copies", "shards")
    rows = df.drop(*names).withColumns({"_size": size, "_block": F.pmod(F.xxhash64(F.lit(seed), key), F.lit(blocks)).cast("int")})
    parts = staged(rows.groupBy(F.col(source).alias("_source"), "_block").agg(F.sum("_size").alias("part")), "mix_blocks")
    # one row a source reaches the driver
    sources = sorted(parts.groupBy("_source").agg(F.sum("part").alias("size")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r["size"] for r in sources]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], most_repeats)
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes)]
    goals = spark.createDataFrame(
        [(r[0], s, t, p, float(t - p * s)) for r, s, t, p in zip(sources, sizes, targets, passes)],
        "_source string, source_size long, target double, passes int, rest double")

    own = Window.partitionBy("_source")
    order = own.orderBy(F.xxhash64(F.lit(seed + 1), "_block"), "_block")
    drawn = parts.join(F.broadcast(goals), parts["_source"].eqNullSafe(goals["_source"])).drop(goals["_source"])
    drawn = drawn.withColumn("_fits", F.sum("part").over(order) <= F.col("rest"))
    left = F.col("rest") - F.coalesce(F.sum(F.when(F.col("_fits"), F.col("part"))).over(own), F.lit(0))
    drawn = drawn.withColumn("_left", left).withColumn(
        "_miss", F.when(~F.col("_fits"), F.struct(F.abs(F.col("part") - F.col("_left")).alias("miss"), "_block")))
    nearest = F.min("_miss").over(own)
    last = (F.col("_miss") == nearest) & (nearest["miss"] < F.col("_left"))
    drawn = drawn.withColumn("copies", F.least(F.lit(most_repeats), F.col("passes") + F.when(F.col("_fits") | F.coalesce(last, F.lit(False)), 1).otherwise(0)))

    # block copies are dealt in order, first copies first, to the shards by their quotas
    counts = {r[0]: r[1] for r in drawn.groupBy("_source").agg(F.sum("copies")).collect()}
    ends = split_quotas([int(counts[r[0]]) for r in sources], shards, seed).cumsum(axis=1).tolist()
    quotas = spark.createDataFrame([(r[0], e) for r, e in zip(sources, ends)], "_source string, _ends array<long>")
    copies = drawn.select("_source", "_block", "source_size", "target", "copies",
                          F.posexplode_outer(F.expr("array_repeat(1, copies)")).alias("_copy", "_one"))
    copies = copies.join(F.broadcast(quotas), copies["_source"].eqNullSafe(quotas["_source"])).drop(quotas["_source"])
    place = F.row_number().over(own.orderBy(F.col("_one").isNull(), "_copy", F.xxhash64(F.lit(seed + 2), "_block"), "_block"))
    dealt = copies.withColumn("_place", place).withColumn(
        "_shard", F.when(F.col("_one").isNotNull(), F.size(F.filter("_ends", lambda e: e < F.col("_place")))))
    plan = dealt.groupBy("_source", "_block").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.first("copies").alias("copies"), F.sort_array(F.collect_list("_shard")).alias("shards"))
    return rows.join(plan, rows[source].eqNullSafe(plan["_source"]) & (rows["_block"] == plan["_block"])).select(
        *[rows[c] for c in df.columns if c not in names], *names)


def draw_mix(planned: DataFrame, key: Column, seed: int = 17) -> DataFrame:
    """One row per copy with its ``shard``, shuffled within each shard's partitions by a seeded key.

    Takes what ``plan_mix`` returns; a column named ``shard`` is replaced.
    """
    copies = planned.drop("shard").withColumn("shard", F.explode("shards"))
    return copies.sortWithinPartitions("shard", F.xxhash64(F.lit(seed), key, "shard"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by the weights 5, 2 and 1 takes."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size"))
    mixed = plan_mix(docs, "source", F.col("size"), F.col("doc_id"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards")
