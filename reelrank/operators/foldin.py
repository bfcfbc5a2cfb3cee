"""Fold-in: vectors for users and movies with ratings since the model was trained, without training it again.

With the movies' factors fixed, a user's best vector follows from a small linear system, which is
also what a training iteration solves.  A user's ratings are added up as they stream by, so
their number doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.recommend import movie_vectors, user_vectors
from reelrank.session import ship_package

DEFAULT_REG = 0.1
CELLS_AT_ONCE = 1 << 21


def _solver(reg_param: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def solved(uids: np.ndarray, squares: np.ndarray, sums: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        rank = sums.shape[1]
        vectors = np.linalg.solve(squares + reg_param * counts[:, None, None] * np.eye(rank), sums[:, :, None])
        offsets = np.arange(len(uids) + 1, dtype=np.int32) * rank
        return pa.record_batch({
            "uid": pa.array(uids, pa.int32()),
            "features": pa.ListArray.from_arrays(offsets, pa.array(vectors.ravel(), pa.float64())),
        })

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the sums of a user whose ratings may go on in the next slice
        for batch in batches:
            if not len(batch):
                continue
            uids, ratings = batch["uid"].to_numpy(), batch["rating"].to_numpy()
            features = batch["features"].flatten().to_numpy().reshape(len(uids), -1)
            step = max(1, CELLS_AT_ONCE // features.shape[1] ** 2)
            for start in range(0, len(uids), step):
                own, x, r = (part[start : start + step] for part in (uids, features, ratings))
                starts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
                found = [
                    own[starts],
                    np.add.reduceat(x[:, :, None] * x[:, None, :], starts),
                    np.add.reduceat(x * r[:, None], starts),
                    np.diff(np.r_[starts, len(own)]).astype(float),
                ]
                if last is not None and last[0][0] == own[0]:
                    for total, before in zip(found[1:], last[1:], strict=True):
                        total[0] += before[0]
                elif last is not None:
                    yield solved(*last)
                if len(starts) > 1:
                    yield solved(*[part[:-1] for part in found])
                last = [part[-1:] for part in found]
        if last is not None:
            yield solved(*last)

    return solve


def fold_in_users(ratings: DataFrame, movie_factors: DataFrame, reg_param: float = DEFAULT_REG) -> DataFrame:
    """``uid, features`` for each user in ``ratings`` (``uid, mid, rating``, one row per movie).

    The vector x minimises the sum of ``(rating - x . y)^2`` over the user's N movies with factors
    y, plus ``reg_param * N * |x|^2``.  Users without such movies are left out.
    """
    ship_package(ratings.sparkSession)
    rated = ratings.select("uid", "mid", F.col("rating").cast("double").alias("rating")).join(movie_vectors(movie_factors), "mid")
    ordered = rated.repartition("uid").sortWithinPartitions("uid", "mid").select("uid", "rating", "features")
    return ordered.mapInArrow(_solver(reg_param), "uid int, features array<double>")


def fold_in_movies(ratings: DataFrame, user_factors: DataFrame, reg_param: float = DEFAULT_REG) -> DataFrame:
    """``mid, features`` for each movie in ``ratings`` (``uid, mid, rating``, one row per user).

    As ``fold_in_users`` with the sides exchanged.  A new movie can draw a large part of all
    ratings, so the sums of its linear system are added up by Spark, in each task first.
    """
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = []
            for sums in batch["sums"]:
                size = int(len(sums) ** 0.5)
                products, rank = np.asarray(sums, float).reshape(size, size), size - 2
                squares = products[:rank, :rank] + reg_param * products[-1, -1] * np.eye(rank)
                vectors.append(np.linalg.solve(squares, products[:rank, rank]))
            yield pd.DataFrame({"mid": batch["mid"], "features": vectors})

    # The products of (x, rating, 1) with itself hold the squares, the right side and the count.
    row = F.concat("features", F.array(F.col("rating").cast("double"), F.lit(1.0)))
    products = ratings.select("uid", "mid", "rating").join(user_vectors(user_factors), "uid").select("mid", row.alias("row")).select(
        "mid", F.posexplode(F.flatten(F.transform("row", lambda a: F.transform("row", lambda b: a * b)))).alias("place", "product")
    )
    sums = products.groupBy("mid", "place").agg(F.sum("product").alias("sum")).groupBy("mid").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "sum"))), lambda entry: entry["sum"]).alias("sums")
    )
    return sums.mapInPandas(solve, "mid int, features array<double>")
