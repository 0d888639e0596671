"""Connected components of made-up graphs."""

from lakeworks.operators.components import connected_components


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(200, 201), (201, 200), (300, 300)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(50)), list(range(100, 161)), [200, 201]]
