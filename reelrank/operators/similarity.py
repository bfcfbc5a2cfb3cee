"""Item-to-item similarity over the model's movie factors, and item-based collaborative filtering.

Cosine similarity of factor vectors is -1 when either vector is all zero (so a zero vector is
-1 even to itself).  All-pairs work runs in the NumPy block kernel; only the rows asked for
leave a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.blocks import blocked_all_pairs, blocked_top_k
from reelrank.functions.cooccurrence import cosine_neighbours


def movie_vectors(movie_factors: DataFrame) -> DataFrame:
    """``mid int, features array<double>`` from a movie factor table."""
    return movie_factors.select(F.col("mid").cast("int").alias("mid"),
                                F.col("features").cast("array<double>").alias("features"))


def item_pair_similarity(movie_factors: DataFrame, **blocks) -> DataFrame:
    """Cosine of every ordered pair of movies, self pairs included: ``mid, sim_id, similarity``."""
    mf = movie_vectors(movie_factors)
    return blocked_all_pairs(mf, "mid", mf, "mid", kind="cosine", out_left="mid", out_right="sim_id",
                             out_score="similarity", **blocks)


def similar_items(movie_factors: DataFrame, k: int = 10, include_self: bool = False, **blocks) -> DataFrame:
    """The ``k`` most similar movies per movie: ``mid, sim_id, similarity, rank``.

    Self is excluded by id unless ``include_self``; ties go to the smaller ``sim_id``.
    """
    mf = movie_vectors(movie_factors)
    return blocked_top_k(mf, "mid", mf, "mid", k, kind="cosine", exclude_self=not include_self,
                         out_left="mid", out_right="sim_id", out_score="similarity", **blocks)


def similar_to_item(movie_factors: DataFrame, movies: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` movies most similar to each movie in ``movies`` (a one-column ``mid`` frame)."""
    mf = movie_vectors(movie_factors)
    query = mf.join(movies.select(F.col("mid").cast("int").alias("mid")).distinct(), "mid", "left_semi")
    return blocked_top_k(query, "mid", mf, "mid", k, kind="cosine", exclude_self=True,
                         out_left="mid", out_right="sim_id", out_score="similarity", left_blocks=1)


def nearest_items(similar: DataFrame) -> DataFrame:
    """Rows of each movie's similarity list at the list's maximum, ties kept."""
    w = Window.partitionBy("mid")
    return (
        similar.withColumn("_max", F.max("similarity").over(w))
        .where(F.col("similarity") == F.col("_max"))
        .select("mid", "sim_id", "similarity")
    )


def max_similarity_per_item(movie_factors: DataFrame, **blocks) -> DataFrame:
    """Each movie's highest cosine to any other movie (the rank-1 row of its list)."""
    return similar_items(movie_factors, k=1, **blocks).select("mid", "similarity")


def distinct_items(movie_factors: DataFrame) -> DataFrame:
    """The movie ids the model knows."""
    return movie_factors.select(F.col("mid").cast("int").alias("mid")).distinct()


def item_cf_neighbours(ratings: DataFrame, k: int = 10, user_blocks: int | None = None,
                       item_blocks: int | None = None) -> DataFrame:
    """Item-based CF: the ``k`` most similar movies per movie by cosine over users' ratings.

    ``similarity(a, b) = sum_u r(u,a) r(u,b) / (|r(., a)| |r(., b)|)`` over users who rated
    both, with norms over all raters; ``n_common`` counts those users.  The co-rating sums are
    a sparse matrix product ``R^T R`` computed blockwise (``reelrank.functions.cooccurrence``):
    no per-user pair list is built, and a blockbuster movie or a heavy user is split across
    tasks by the user blocks.
    """
    r = ratings.select(F.col("uid").cast("int").alias("uid"), F.col("mid").cast("int").alias("mid"),
                       F.col("rating").cast("double").alias("rating"))
    return cosine_neighbours(r, k, user_blocks=user_blocks, item_blocks=item_blocks)
