"""Exact k-means clustering that measures few distances.

Every vector keeps an upper bound of the distance to its own centroid and a lower bound of the distance to all
others.  While the upper one is smaller, the vector stays where it is and no distance is measured.  When a centroid
moves, the lower bounds must fall, but seldom by its full way: the vectors of a cluster lie in a sphere, and seen from
the middle of the way that sphere fills an angle.  Only the part of the move towards that angle can bring the centroid
closer.  Vectors are integers, so assignments, sums and centroids are exact.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.operators.staging import staged
from lakeworks.session import work_dir
from lakeworks.sources.tables import read_table

ship_with_tasks(__name__)

#: Vectors in one row of the block table.
BLOCK = 256
#: Components may lie this far from zero, so that squared distances of 64 components fit a long.
LARGEST = 1 << 27
#: Widens bounds by more than floating-point numbers can err.
SLACK = 1e-6


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, components: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: every component as the integer ``floor(scale * x)``.

    Vectors with another number of components, or with a null or non-finite one, are left out.
    """
    x = F.col("vector")
    usable = (F.size(x) == components) & F.forall(x, lambda v: F.coalesce(F.abs(v) < math.inf, F.lit(False)))
    doubles = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return doubles.where(usable).select("id", F.transform("vector", lambda v: F.floor(v * scale)).alias("vector"))


def start_vectors(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest SHA-256 with ``seed``; ties by vector."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    return np.array([r.vector for r in vectors.orderBy(order, "vector").limit(count).collect()], dtype=np.int64)


def write_blocks(vectors: DataFrame) -> DataFrame:
    """The vectors in rows of up to ``BLOCK``, in a table with one bucket of blocks per task."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, batch.num_rows, BLOCK):
                part = batch.slice(i, BLOCK)
                values = part["vector"].flatten().to_numpy(zero_copy_only=False)
                if np.abs(values).max(initial=0) > LARGEST:
                    raise ValueError(f"components must lie within {LARGEST} of zero")
                ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part["id"])
                yield pa.RecordBatch.from_arrays([pa.array([block]), ids, pa.array([values.astype("<i4").tobytes()], pa.binary())], names=["block", "ids", "data"])
                block += 1

    return in_buckets(vectors.mapInArrow(pack, f"block long, ids array<{id_type}>, data binary"), "vector_blocks", shuffle=True)


def in_buckets(df: DataFrame, name: str, shuffle: bool = False) -> DataFrame:
    """Write ``df`` as a table bucketed by ``block``, so that joins of such tables need no shuffle."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{name}_{uuid.uuid4().hex[:10]}"
    rows = df.repartition(buckets, "block") if shuffle else df
    rows.write.bucketBy(buckets, "block").option("path", work_dir(spark, name)).format("parquet").saveAsTable(table)
    return spark.table(table)


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    out = np.empty((len(x), len(centroids)), np.int64)
    for j, c in enumerate(centroids):
        apart = x - c
        np.einsum("ij,ij->i", apart, apart, out=out[:, j])
    return out


def drops(before: np.ndarray, after: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """How much closer each moved centroid (column) can have come to a vector of each cluster (row).

    For a vector ``y``, the middle ``m`` of the way from ``a`` to ``b`` and the unit vector ``u`` along it,
    ``|y - a| - |y - b| <= |b - a| * max(0, cos(y - m, u))``.  The sphere around the cluster's centroid fills the angle
    ``asin(reach / distance)`` seen from ``m``; the largest cosine in it lies in the plane of ``m``, ``u`` and the centre.
    """
    way = (after - before).astype(np.float64)
    length = np.sqrt((way * way).sum(axis=1))
    to_centre = before[:, None, :] - (before + after)[None, :, :] / 2
    distance = np.sqrt((to_centre * to_centre).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        cos = np.einsum("ijk,jk->ij", to_centre, way) / (distance * length)
        sin_half = reach[:, None] / distance
    outside = (sin_half < 1) & (length > 0)
    cos, sin_half = np.where(outside, np.clip(cos, -1, 1), 1), np.where(outside, sin_half, 0)
    cos_half = np.sqrt(1 - sin_half ** 2)
    widest = np.where(cos >= cos_half, 1, cos * cos_half + np.sqrt(1 - cos ** 2) * sin_half)
    return length * np.clip(widest + SLACK, 0, 1)


def assign(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Update clusters and bounds in place; returns which vectors were compared with all centroids.

    Of equally near centroids the smaller number wins.
    """
    doubtful = np.flatnonzero(upper * (1 + SLACK) + SLACK >= lower)
    own = x[doubtful] - centroids[cluster[doubtful]]
    upper[doubtful] = np.sqrt(np.einsum("ij,ij->i", own, own))
    doubtful = doubtful[upper[doubtful] * (1 + SLACK) + SLACK >= lower[doubtful]]
    squared = squared_distances(x[doubtful], centroids)
    nearest = squared.argmin(axis=1)
    rows = np.arange(len(doubtful))
    cluster[doubtful], upper[doubtful] = nearest, np.sqrt(squared[rows, nearest])
    squared[rows, nearest] = np.iinfo(np.int64).max
    lower[doubtful] = np.sqrt(squared.min(axis=1)) if len(centroids) > 1 else math.inf
    return doubtful


STATE = "block long, cluster binary, upper binary, lower binary, scanned long, moved array<struct<cluster:int,sums:array<long>>>, reach array<double>"


def assigned(blocks: DataFrame, state: DataFrame | None, centroids: np.ndarray, shift: np.ndarray, loosen: np.ndarray) -> DataFrame:
    """One round: the new state of every block, and by cluster what joined it and how far its vectors reach."""
    k, width = centroids.shape
    rows = blocks.select("block", "data")
    if state is not None:
        rows = rows.join(state.select("block", "cluster", "upper", "lower"), "block")

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int64()), ("cluster", pa.binary()), ("upper", pa.binary()), ("lower", pa.binary()), ("scanned", pa.int64()),
                            ("moved", pa.list_(pa.struct([("cluster", pa.int32()), ("sums", pa.list_(pa.int64()))]))), ("reach", pa.list_(pa.float64()))])
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                x = np.frombuffer(row["data"], "<i4").reshape(-1, width).astype(np.int64)
                if "cluster" in row:
                    old, upper, lower = (np.frombuffer(row[c], t).copy() for c, t in (("cluster", "<i4"), ("upper", "<f8"), ("lower", "<f8")))
                    upper += shift[old]
                    lower -= loosen[old]
                    cluster = old.copy()
                else:
                    old, cluster = np.full(len(x), -1, np.int32), np.zeros(len(x), np.int32)
                    upper, lower = np.full(len(x), math.inf), np.zeros(len(x))
                scanned = assign(x, centroids, cluster, upper, lower)
                changed = np.flatnonzero(cluster != old)
                moved = []
                for j in np.unique(np.concatenate((cluster[changed], old[changed]))).tolist():
                    came, went = x[changed[cluster[changed] == j]], x[changed[old[changed] == j]]
                    if j >= 0:
                        moved.append({"cluster": j, "sums": [len(came) - len(went), *(came.sum(axis=0) - went.sum(axis=0)).tolist()]})
                reach = np.zeros(k)
                np.maximum.at(reach, cluster, upper)
                out.append({"block": row["block"], "cluster": cluster.astype("<i4").tobytes(), "upper": upper.tobytes(), "lower": lower.tobytes(),
                            "scanned": len(scanned), "moved": moved, "reach": reach.tolist()})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return in_buckets(rows.mapInArrow(step, STATE), "vector_bounds")


def add_moves(state: DataFrame, sums: np.ndarray) -> None:
    """Add to every cluster's row count and component sums what moved into and out of it."""
    moved = state.select(F.inline("moved")).select("cluster", F.posexplode("sums").alias("at", "part"))
    for r in moved.groupBy("cluster", "at").agg(F.sum("part").alias("part")).collect():  # a row per cluster and component
        sums[r.cluster, r.at] += r.part


def longest_reach(state: DataFrame, k: int) -> np.ndarray:
    found = state.select(F.posexplode("reach").alias("cluster", "reach")).groupBy("cluster").agg(F.max("reach").alias("reach")).collect()
    reach = np.zeros(k)
    for r in found:
        reach[r.cluster] = r.reach
    return reach


def cluster_vectors(vectors: DataFrame, centroids: np.ndarray, rounds: int = 10) -> DataFrame:
    """Columns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    ``vectors`` has ``id`` and ``vector`` (array of integers within ``LARGEST``).  Each round gives every vector its
    nearest centroid, ties to the smaller number, and moves each centroid to the rounded-down mean of its vectors; one
    without vectors stays.  Then vectors are assigned once more.  Repeated rows all count; without vectors or
    centroids there are no rows.  ``centroid_sha256`` is the digest of the final centroid's components, joined by commas.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema["id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    blocks = write_blocks(vectors)
    k, width = centroids.shape
    sums = np.zeros((k, 1 + width), np.int64)
    shift, loosen, state = np.zeros(k), np.zeros(k), None
    for _ in range(rounds):
        state = assigned(blocks, state, centroids, shift, loosen)
        add_moves(state, sums)
        after = np.where(sums[:, :1] > 0, sums[:, 1:] // np.maximum(sums[:, :1], 1), centroids)
        closer = drops(centroids, after, longest_reach(state, k))
        np.fill_diagonal(closer, 0)
        loosen = closer.max(axis=1)
        shift = np.sqrt(((after - centroids).astype(np.float64) ** 2).sum(axis=1))
        centroids = after
    state = assigned(blocks, state, centroids, shift, loosen)
    measured = staged(own_distances(blocks, state, centroids, id_type), "clustered_vectors")
    inertias = measured.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    whole = sum(r.cluster_inertia for r in inertias)
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(r.cluster, r.cluster_inertia, whole, digests[r.cluster]) for r in inertias],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return measured.join(facts, "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def own_distances(blocks: DataFrame, state: DataFrame, centroids: np.ndarray, id_type: str) -> DataFrame:
    """``id``, ``cluster`` and the exact squared ``distance`` to its centroid for every vector."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                cluster = np.frombuffer(batch["cluster"][i].as_py(), "<i4")
                apart = np.frombuffer(batch["data"][i].as_py(), "<i4").reshape(len(cluster), -1) - centroids[cluster]
                yield pa.RecordBatch.from_arrays([batch["ids"][i].values, pa.array(cluster), pa.array(np.einsum("ij,ij->i", apart, apart))], names=["id", "cluster", "distance"])

    return blocks.join(state.select("block", "cluster"), "block").select("ids", "data", "cluster").mapInArrow(measure, f"id {id_type}, cluster int, distance long")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the 64-component vectors of ``embeddings``, in steps of 1/1024, after ten rounds."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", components=64, scale=1024)
    return cluster_vectors(vectors, start_vectors(vectors, 8, seed=3), rounds=10).withColumnRenamed("id", "vec_id")
