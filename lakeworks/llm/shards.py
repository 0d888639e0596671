"""Sharding of a corpus by best-fit-decreasing bin packing.

Groups of rows that belong together (equal texts, pages of a site) are items that a shard takes
whole.  The packer sees a bounded number of items: every large group by itself, and the many small
groups in bundles, so its input depends on the number of shards and not on the size of the corpus.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeworks.sources.tables import read_table

ITEMS_PER_SHARD = 128


class RoomTree:
    """A balanced search tree (a treap) of (free room, bin) pairs."""

    def __init__(self) -> None:
        self.root = None
        self.draw = random.Random(0).random

    def _split(self, node, key):
        """Two trees: pairs below ``key``, and the rest."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _join(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._join(a[3], b)
            return a
        b[2] = self._join(a, b[2])
        return b

    def add(self, room: int, number: int) -> None:
        left, right = self._split(self.root, (room, number))
        self.root = self._join(self._join(left, [(room, number), self.draw(), None, None]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least room that is at least ``size``."""
        left, right = self._split(self.root, (size, -1))
        if right is None:
            self.root = left
            return None
        node = right
        while node[2] is not None:
            node = node[2]
        _, rest = self._split(right, (node[0][0], node[0][1] + 1))
        self.root = self._join(left, rest)
        return node[0]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item: largest items first, each into the fullest bin that still holds it.

    An item above ``capacity`` gets a bin of its own.
    """
    rooms, bins, result = RoomTree(), 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, number = rooms.take_tightest(sizes[i]) or (max(capacity, sizes[i]), bins)
        bins = max(bins, number + 1)
        result[i] = number
        rooms.add(room - sizes[i], number)
    return result


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """Pack into at most ``shards`` bins with the smallest capacity at which best fit needs no more."""
    low = max(-(-sum(sizes) // shards), max(sizes, default=0))
    high = 2 * low + 1  # best fit never needs a bin more than this allows
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle), default=0) < shards:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, low)


def shard_groups(df: DataFrame, group: Column, size: Column, spread_by: Column, shards: int,
                 rows_per_block: int = 50_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Rows with equal ``group`` go to one shard, null being a group too; shards get nearly equal sums
    of ``size``.  A group above a shard's fair share cannot stay whole in balanced shards: it is cut
    into pieces by ``spread_by``.  Equal ``spread_by`` values in such a group stay together.  Columns
    named ``shard`` and ``slot`` are replaced.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    rows = df.withColumns({"_group": F.xxhash64(group), "_size": size, "_spread": F.xxhash64(spread_by)})
    groups = rows.groupBy("_group").agg(F.sum("_size").alias("size"), F.count("*").alias("n"))
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    large_from, fair = max(1, total // (shards * ITEMS_PER_SHARD)), total // shards + 1

    # at most shards x ITEMS_PER_SHARD groups are large, and fewer than shards are above the fair share
    large = [(r["_group"], r["size"]) for r in groups.where(F.col("size") >= large_from).select("_group", "size").collect()]
    pieces = {g: -(-s // large_from) for g, s in large if s > fair}
    table = spark.createDataFrame([(g, pieces.get(g, 1)) for g, _ in large], "_group long, _pieces int")
    bundle = F.pmod(F.xxhash64("_group"), F.lit(shards * ITEMS_PER_SHARD))
    rows = rows.join(F.broadcast(table), "_group", "left").withColumns({
        "_item": F.when(F.col("_pieces").isNull(), bundle).otherwise(F.col("_group")),
        "_piece": F.coalesce(F.pmod("_spread", "_pieces"), F.lit(-1)).cast("int")})
    items = rows.groupBy("_item", "_piece").agg(F.sum("_size").alias("size")).collect()
    items.sort(key=lambda r: (r["_piece"], r["_item"]))
    bins = pack_into([r["size"] for r in items], shards)
    placed = spark.createDataFrame([(r["_item"], r["_piece"], b) for r, b in zip(items, bins)],
                                   "_item long, _piece int, shard int")
    rows = rows.drop("shard", "slot").join(F.broadcast(placed), ["_item", "_piece"])

    # a row's slot is its place in a small block of the shard plus the rows of the blocks before it
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("_group", "_spread"), F.lit(max(16, count // (shards * rows_per_block)))))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "_block").agg(F.count("*").alias("n")).select(
        "shard", "_block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_spread", "_group"))
    return rows.withColumn("_place", place).join(F.broadcast(starts), ["shard", "_block"]).withColumn(
        "slot", F.col("_start") + F.col("_place") - 1).select(*[c for c in df.columns if c not in ("shard", "slot")], "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into eight shards of nearly equal bytes, equal texts together."""
    text = F.col("text").cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"), F.xxhash64("text").alias("same"),
        F.col("text").isNull().alias("no_text"))
    sharded = shard_groups(docs, F.struct("no_text", "same"), F.col("size"), F.col("doc_id"), 8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
