"""Exact clustering against the plain algorithm, on small made-up vectors."""

import hashlib
import math
import random

import numpy as np
import pytest

from lakeworks.llm import clusters


def plain_clusters(vectors, centroids, rounds):
    """Every vector against every centroid in every round."""
    centroids = [list(c) for c in centroids]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        own = [nearest(v)[1] for v in vectors]
        for j in range(len(centroids)):
            members = [v for v, o in zip(vectors, own) if o == j]
            if members:
                centroids[j] = [sum(part) // len(members) for part in zip(*members)]
    return [nearest(v) for v in vectors], centroids


@pytest.mark.parametrize("kind", ["clouds", "ties"])
def test_equals_the_plain_algorithm(spark, kind):
    rng = random.Random(kind)
    if kind == "clouds":
        middles = [[rng.randint(-900, 900) for _ in range(6)] for _ in range(9)]
        vectors = [[round(rng.gauss(m, 120)) for m in rng.choice(middles)] for _ in range(1500)]
    else:
        vectors = [[rng.randint(-2, 2) for _ in range(3)] for _ in range(700)] + [[7, 7, 7]] * 600
    df = spark.createDataFrame(list(enumerate(vectors)), "id long, vector array<long>").repartition(5)
    start = vectors[:7] + [vectors[0]]  # the last one never wins a vector
    found = {r.id: r for r in clusters.cluster_vectors(df, np.array(start), rounds=6).collect()}
    expected, centroids = plain_clusters(vectors, start, 6)
    assert [(found[i].distance, found[i].cluster) for i in range(len(vectors))] == expected
    total = sum(d for d, _ in expected)
    for i, (_, own) in enumerate(expected):
        assert found[i].inertia == total and found[i].cluster_inertia == sum(d for d, o in expected if o == own)
        assert found[i].centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[own])).encode()).hexdigest()


def test_lower_bounds_hold_and_fall_less_than_the_full_way():
    rng = np.random.default_rng(1)
    saved = []
    for _ in range(300):
        before = rng.integers(-100, 100, (4, 3))
        after = before + rng.integers(-20, 20, (4, 3))
        reach = rng.uniform(0, 120, 4)
        bound = clusters.drops(before, after, reach)
        way = np.sqrt(((after - before) ** 2).sum(axis=1))
        points = rng.normal(size=(200, 3))
        points *= rng.uniform(0, 1, (200, 1)) ** 0.3 / np.linalg.norm(points, axis=1, keepdims=True)
        for i in range(4):
            y = before[i] + reach[i] * points
            closer = np.linalg.norm(y[:, None] - before, axis=2) - np.linalg.norm(y[:, None] - after, axis=2)
            assert (closer.max(axis=0) <= bound[i] + 1e-9).all()
        assert (bound <= way + 1e-9).all()
        saved.append(1 - bound.sum() / (4 * way.sum()))
    assert np.mean(saved) > 0.15


def test_odd_vectors(spark):
    nan, inf = math.nan, math.inf
    rows = [(1, [0.5, -0.001]), (2, [0.5, nan]), (3, [0.5, -inf]), (4, [0.5, None]), (5, [0.5]), (6, None), (7, []), (None, [1.0, 1.0]), (1, [0.5, -0.001])]
    df = spark.createDataFrame([(*r, "old") for r in rows], "key long, v array<double>, cluster string")
    whole = clusters.whole_vectors(df, "key", "v", components=2, scale=10)
    assert sorted(map(tuple, whole.collect()), key=str) == [(1, [5, -1]), (1, [5, -1]), (None, [10, 10])]
    start = clusters.start_vectors(whole, 8, seed=3)
    assert len(start) == 3
    found = clusters.cluster_vectors(whole, start, rounds=2).collect()
    assert len(found) == 3 and all(r.distance == 0 and r.inertia == 0 for r in found)
    nothing = whole.where("false")
    assert clusters.cluster_vectors(nothing, clusters.start_vectors(nothing, 8, seed=3)).collect() == []
    assert clusters.cluster_vectors(nothing, start).collect() == []
    with pytest.raises(Exception, match="within"):
        clusters.cluster_vectors(spark.createDataFrame([(1, [1 << 40])], "id long, vector array<long>"), np.array([[0]]))


def test_rounds_join_without_a_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "array(id, id % 7) AS vector")
    blocks = clusters.write_blocks(df)
    centroids = np.array([[0, 0], [900, 3]])
    state = clusters.assigned(blocks, None, centroids, np.zeros(2), np.zeros(2))
    joined = blocks.join(state.hint("merge"), "block")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    again = clusters.assigned(blocks, state, centroids, np.zeros(2), np.zeros(2))
    assert again.groupBy().sum("scanned").first()[0] < 300
