"""Recommendations follow a user's own taste and leave out what the user rated."""

import random

import numpy as np

from lakeworks.operators import recommend
from lakeworks.operators.recommend import best_columns
from lakeworks.plans import film


def _made_up_ratings(groups=3, users=40, films=40, own=8, others=6):
    """Ratings made up for the test: each group rates its own films high and all others low."""
    rng = random.Random(3)
    rows = []
    for user in range(groups * users):
        mine = [f for f in range(groups * films) if f % groups == user % groups]
        rest = [f for f in range(groups * films) if f % groups != user % groups]
        rows += [(user, f, rng.choice([4.5, 5.0])) for f in rng.sample(mine, own)]
        rows += [(user, f, rng.choice([0.5, 1.0])) for f in rng.sample(rest, others)]
    return rows


def test_recommends_films_of_the_users_own_group(spark, monkeypatch):
    monkeypatch.setattr(recommend, "USERS_A_BLOCK", 50)
    monkeypatch.setattr(recommend, "ITEMS_A_BLOCK", 50)
    rows = _made_up_ratings()
    ratings = spark.createDataFrame(rows, "user long, item long, rating double")
    items = spark.range(500).withColumnRenamed("id", "item").where("item <> 7")
    found = recommend.recommend_unrated(ratings, items).collect()
    rated = {(u, f) for u, f, _ in rows}
    assert len(found) == 120 * 10
    assert all((r.user, r.item) not in rated and r.item != 7 and r.item < 120 for r in found)
    assert sum(r.user % 3 == r.item % 3 for r in found) >= 0.95 * len(found)


def test_few_candidates_and_no_ratings(spark):
    ratings = spark.createDataFrame([(1, 1, 5.0), (1, 2, 1.0), (2, 1, 4.0)], "user long, item long, rating double")
    items = spark.createDataFrame([(1,), (2,), (2,), (3,)], "item long")
    assert [(r.user, r["rank"], r.item) for r in recommend.recommend_unrated(ratings, items).collect()] == [(2, 1, 2)]
    assert recommend.recommend_unrated(ratings.limit(0), items).count() == 0


def test_every_user_gets_ten_films_or_all_that_are_left(spark, sf01):
    found = film.film_recommendations(spark, sf01).toPandas()
    ratings = spark.read.parquet(f"{sf01}/film_ratings_raw.parquet").select("userId", "movieId").distinct().toPandas()
    films = {int(r.id) for r in spark.read.parquet(f"{sf01}/film_meta_raw.parquet").select("id").collect() if (r.id or "").strip().isdigit()}
    films &= set(ratings["movieId"])
    left = {user: films - set(rated) for user, rated in ratings.groupby("userId")["movieId"]}
    assert set(found["userId"]) == {user for user, open_ in left.items() if open_}
    for user, rows in found.sort_values("rank").groupby("userId"):
        assert set(rows["movieId"]) <= left[user]
        assert rows["movieId"].nunique() == len(rows) == min(10, len(left[user]))
        assert rows["rank"].tolist() == list(range(1, len(rows) + 1))
        assert rows["score"].notna().all() and rows["score"].is_monotonic_decreasing


def test_best_columns_are_those_of_a_full_sort_without_its_time():
    rng = np.random.default_rng(2)
    for shape in ((50, 300), (20, 10), (5, 3)):
        scores = rng.integers(0, 40, shape).astype(np.float32)
        scores[rng.random(shape) < 0.3] = -np.inf
        scores[0] = -np.inf
        assert (best_columns(scores, 10) == np.argsort(-scores, axis=1, kind="stable")[:, :10]).all()
