"""Recommendations learned from ratings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.operators.staging import staged

ship_with_tasks(__name__)

#: Users and items that one task compares at a time.
USERS_A_BLOCK = 2048
ITEMS_A_BLOCK = 4096


def _blocks(column: str, rows: int, size: int) -> tuple[Column, int]:
    """The block number of a row and the number of blocks."""
    count = max(1, -(-rows // size))
    return F.pmod(F.xxhash64(column), F.lit(count)).cast("int"), count


def _every(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def best_columns(scores: np.ndarray, best: int) -> np.ndarray:
    """The columns of each row's ``best`` highest scores, highest first; of equal scores the first columns."""
    best = min(best, scores.shape[1])
    least = np.partition(scores, -best, axis=1)[:, -best, None]
    row, column = np.nonzero(scores >= least)
    order = np.lexsort((column, -scores[row, column], row))
    starts = np.searchsorted(row, np.arange(len(scores)))
    return column[order][starts[:, None] + np.arange(best)]


def recommend_unrated(ratings: DataFrame, items: DataFrame, best: int = 10, rank: int = 12, regularisation: float = 0.05,
                      rounds: int = 10, seed: int = 7) -> DataFrame:
    """The ``best`` items with the highest predicted rating for every user: ``user``, ``rank``, ``item``, ``score``.

    ``ratings`` (user, item, rating) hold one rating per user and item, with ids in the range of an int;
    all of them are learned from.  Recommended are those of ``items`` (item) that somebody rated and the user
    did not.  Ratings are centred on the middle of their scale: likes and dislikes get opposite signs, and an
    item with few ratings is not put forward.

    Users and items meet in blocks, with the ratings between them, and a block gives ``best`` items per user.
    """
    spark = ratings.sparkSession
    ratings = staged(ratings.select("user", "item", "rating"), "ratings")
    middle = ratings.agg((F.min("rating") + F.max("rating")) / 2).first()[0]
    if middle is None:
        return spark.createDataFrame([], "user long, rank int, item long, score double")
    model = ALS(userCol="user", itemCol="item", ratingCol="centred", rank=rank, regParam=regularisation, maxIter=rounds, seed=seed).fit(
        ratings.select("user", "item", (F.col("rating") - middle).alias("centred")))

    users = staged(model.userFactors.select(F.col("id").cast("long").alias("user"), "features"), "user_factors")
    known = model.itemFactors.select(F.col("id").cast("long").alias("item"), "features")
    known = staged(known.join(items.select(F.col("item").cast("long")).distinct(), "item"), "item_factors")
    user_block, user_blocks = _blocks("user", users.count(), USERS_A_BLOCK)
    item_block, item_blocks = _blocks("item", known.count(), ITEMS_A_BLOCK)
    rated = ratings.select(F.col("user").cast("long"), F.col("item").cast("long"))
    rows = users.select(user_block.alias("ub"), _every(item_blocks).alias("ib"), "user", "features").unionByName(
        known.select(_every(user_blocks).alias("ub"), item_block.alias("ib"), "item", "features"), allowMissingColumns=True).unionByName(
        rated.select(user_block.alias("ub"), item_block.alias("ib"), "user", "item"), allowMissingColumns=True)

    def best_of_block(block: pd.DataFrame) -> pd.DataFrame:
        people = block[block["item"].isna()].sort_values("user")
        things = block[block["user"].isna()].sort_values("item")
        if people.empty or things.empty:
            return pd.DataFrame({"user": [], "item": [], "score": []})
        scores = np.stack(people["features"].to_list()) @ np.stack(things["features"].to_list()).T
        user, item = people["user"].to_numpy(np.int64), things["item"].to_numpy(np.int64)
        pairs = block[block["features"].isna()]
        pairs = pairs[pairs["item"].isin(item)]
        scores[np.searchsorted(user, pairs["user"]), np.searchsorted(item, pairs["item"])] = -np.inf
        top = best_columns(scores, best)
        found = pd.DataFrame({"user": np.repeat(user, top.shape[1]), "item": item[top].ravel(),
                              "score": np.take_along_axis(scores, top, axis=1).ravel().astype(float) + middle})
        return found[np.isfinite(found["score"])]

    found = rows.groupBy("ub", "ib").applyInPandas(best_of_block, "user long, item long, score double")
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return found.withColumn("rank", place).where(F.col("rank") <= best).select("user", "rank", "item", "score")
