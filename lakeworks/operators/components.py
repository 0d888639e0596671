"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.operators.staging import staged


def _by_hash(column: str) -> Column:
    return F.struct(F.xxhash64(column).alias("hash"), F.col(column).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``edges`` (long columns ``a`` and ``b``).

    Each round joins every node to its neighbour of least hash, follows that pointer once more, and
    contracts the edges; chains and stars both shrink by a constant factor.  All tables stay distributed.
    """
    edges = staged(edges.where("a <> b").select("a", "b").distinct(), "edges")
    roots = None
    while roots is None or not edges.isEmpty():
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = staged(near.groupBy(F.col("a").alias("node")).agg(F.min(_by_hash("b")).alias("least")).select(
            "node", F.least("least", _by_hash("node"))["node"].alias("up")), "pointers")
        twice = staged(up.join(up.select(F.col("node").alias("up"), F.col("up").alias("root")), "up").select("node", "root"), "pointers")
        if roots is None:
            roots = twice
        else:
            step = twice.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = staged(roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots")
        a, b = (twice.select(F.col("node").alias(x), F.col("root").alias(f"r{x}")) for x in "ab")
        edges = staged(edges.join(a, "a").join(b, "b").where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "edges")
    return roots
