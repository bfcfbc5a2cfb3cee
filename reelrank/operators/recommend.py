"""Scoring and recommendation from factor tables.

A prediction is the plain dot product of a user's and a movie's factors (no bias terms, not
clipped).  Top-n over all users x all movies runs in the block kernel, which never
materialises the pairs; ties go to the smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.blocks import blocked_top_k
from reelrank.functions.cooccurrence import TIE_DECIMALS
from reelrank.session import ship_package
from reelrank.operators.events import best_rated_items
from reelrank.operators.ratings import union_all
from reelrank.functions.vectors import dot


def user_vectors(user_factors: DataFrame) -> DataFrame:
    """``uid int, features array<double>`` from a user factor table."""
    return user_factors.select(F.col("uid").cast("int").alias("uid"),
                               F.col("features").cast("array<double>").alias("features"))


def movie_vectors(movie_factors: DataFrame) -> DataFrame:
    """``mid int, features array<double>`` from a movie factor table."""
    return movie_factors.select(F.col("mid").cast("int").alias("mid"),
                                F.col("features").cast("array<double>").alias("features"))


def attach_predictions(pairs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame,
                       how: str = "inner", out: str = "prediction") -> DataFrame:
    """``pairs`` plus the dot-product prediction of each (uid, mid).

    ``how="inner"`` drops pairs lacking a factor; ``how="left"`` keeps them with a NULL
    prediction (for error metrics that count unscored rows).  The movie factor table is
    small and broadcast by adaptive execution at run time; the user join is a shuffle join
    on ``uid``, which spreads a blockbuster movie's rows over its users.
    """
    uf = user_vectors(user_factors).withColumnRenamed("features", "_uf")
    mf = movie_vectors(movie_factors).withColumnRenamed("features", "_mf")
    joined = pairs.join(uf, "uid", how).join(mf, "mid", how)
    return joined.withColumn(out, dot("_uf", "_mf")).drop("_uf", "_mf")


def predict_ratings(pairs: DataFrame, user_factors: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """``uid, mid, prediction`` for each distinct pair whose user and movie both have factors."""
    distinct_pairs = pairs.where(F.col("uid").isNotNull() & F.col("mid").isNotNull()).select(
        F.col("uid").cast("int").alias("uid"), F.col("mid").cast("int").alias("mid")
    ).distinct()
    return attach_predictions(distinct_pairs, user_factors, movie_factors).select("uid", "mid", "prediction")


def recommend_for_all_users(user_factors: DataFrame, movie_factors: DataFrame, n: int = 5,
                            exclude: DataFrame | None = None, **blocks) -> DataFrame:
    """Top ``n`` movies per user by predicted score: ``uid, mid, rating, rank``.

    Already-rated movies are included unless ``exclude`` (``uid, mid`` pairs) is given; these are
    left out before the cut, each by the block of scores that it lies in.
    """
    if exclude is not None:
        exclude = exclude.where(F.col("uid").isNotNull() & F.col("mid").isNotNull()).select("uid", "mid").distinct()
    return blocked_top_k(user_vectors(user_factors), "uid", movie_vectors(movie_factors), "mid", n, kind="dot",
                         out_left="uid", out_right="mid", out_score="rating", exclude=exclude, **blocks)


def recommend_for_users(user_factors: DataFrame, movie_factors: DataFrame, users: DataFrame,
                        n: int = 5) -> DataFrame:
    """``recommend_for_all_users`` restricted to the users listed in ``users`` (column ``uid``)."""
    wanted = users.select(F.col("uid").cast("int").alias("uid")).distinct()
    subset = user_vectors(user_factors).join(wanted, "uid", "left_semi")
    return recommend_for_all_users(subset, movie_factors, n)


def recommend_users_for_items(user_factors: DataFrame, movie_factors: DataFrame, n: int = 5,
                              items: DataFrame | None = None, **blocks) -> DataFrame:
    """Top ``n`` users per movie by predicted score: ``mid, uid, rating, rank``.

    ``items`` (column ``mid``) restricts the movies; ties go to the smaller uid.
    """
    mf = movie_vectors(movie_factors)
    if items is not None:
        mf = mf.join(items.select(F.col("mid").cast("int").alias("mid")).distinct(), "mid", "left_semi")
        blocks.setdefault("left_blocks", 1)
    uf = user_vectors(user_factors)
    out = blocked_top_k(mf, "mid", uf, "uid", n, kind="dot", out_left="mid", out_right="uid",
                        out_score="rating", **blocks)
    return out.select("mid", "uid", "rating", "rank")


def nest_recommendations(recs: DataFrame) -> DataFrame:
    """Per-user nested list ``uid, recommendations array<struct<mid, rating>>`` in rank order."""
    return recs.groupBy("uid").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "mid", "rating"))),
                    lambda e: F.struct(e["mid"].alias("mid"), e["rating"].alias("rating"))).alias("recommendations")
    )


def flatten_recommendations(nested: DataFrame, constant_score: float | None = 0.0) -> DataFrame:
    """One row per list element: ``uid, mid, rating, position`` (1-based).

    ``constant_score`` replaces the score (the offline table stores 0.0); ``None`` keeps it.
    """
    flat = nested.select("uid", F.posexplode("recommendations").alias("_pos", "_rec"))
    rating = F.col("_rec.rating") if constant_score is None else F.lit(float(constant_score))
    return flat.select("uid", F.col("_rec.mid").alias("mid"), rating.cast("double").alias("rating"),
                       (F.col("_pos") + 1).cast("int").alias("position"))


def merge_recommendations(offline: DataFrame, realtime: DataFrame) -> DataFrame:
    """Bag union of offline and real-time rows, ordered per user into ``position`` 1, 2, ...

    Real-time rows come first, then higher rating, then smaller mid.
    """
    rows = offline.select("uid", "mid", "rating", F.lit("offline").alias("source")).unionByName(
        realtime.select("uid", "mid", "rating", F.lit("realtime").alias("source"))
    )
    w = Window.partitionBy("uid").orderBy(
        F.when(F.col("source") == "realtime", 0).otherwise(1), F.desc("rating"), F.asc("mid")
    )
    return rows.withColumn("position", F.row_number().over(w).cast("int"))


def recommend_from_recent(best: DataFrame, nearest: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Replace each best-rated movie by its nearest neighbours: ``uid, mid, rating``.

    The rating is the user's, not the similarity.  Repeats fan out (m best rows x t tied
    neighbours).  ``keep_unmatched`` keeps a row with a NULL mid for movies without
    neighbours.  The neighbour table is small (ties aside, one row per movie), so adaptive
    execution broadcasts it and the blockbuster movie's rows never shuffle to one task.
    """
    nb = nearest.select("mid", F.col("sim_id").alias("_nbr"))
    joined = best.join(nb, "mid", "left" if keep_unmatched else "inner")
    return joined.select("uid", F.col("_nbr").cast("int").alias("mid"), F.col("rating").cast("double"))


def recommend_from_best_rated(ratings: DataFrame, nearest: DataFrame) -> DataFrame:
    """For each user, the nearest neighbours of every movie rated at the user's maximum.

    ``uid, from_mid, mid, rating`` with rating the user's maximum rating.
    """
    best = best_rated_items(ratings.select("uid", "mid", "rating"))
    nb = nearest.select("mid", F.col("sim_id").alias("_nbr"))
    return best.join(nb, "mid").select(
        "uid", F.col("mid").alias("from_mid"), F.col("_nbr").cast("int").alias("mid"), F.col("rating")
    )


def item_cf_recommend(ratings: DataFrame, neighbours: DataFrame, n: int = 5,
                      broadcast_edges: int = 2_000_000) -> DataFrame:
    """Item-based CF scores: top ``n`` unrated movies per user.

    For candidate movie i and user u, J = movies u rated among i's neighbours;
    score = sum_J s(i,j) r(u,j) / sum_J s(i,j).

    Each rating (u, j) meets every edge i -> j, so a hub movie that sits in many neighbour
    lists multiplies its ratings.  The edge table (k rows per movie) is counted and broadcast
    in slices of about ``broadcast_edges`` rows, so the expansion happens map-side.  A slice has all
    edges of its movies, so their scores are complete and only each slice's n best per user
    are compared.  Normally users are hashed into buckets sized from the exact expansion and each
    bucket is scored in one task with NumPy (expansion, sums, "already rated" filter and top n),
    so only n rows per user leave it.  With ``broadcast_edges=0``, the same runs as Spark joins and
    aggregations on the user partitioning, the user's own ratings entering the aggregation as a flag.  When
    one user holds more than a task's fair share of the ratings, that user's ratings are
    salted across tasks by movie and the expansion is pre-aggregated per (user, candidate)
    before a single shuffle.
    """
    r = ratings.select(F.col("uid").cast("int").alias("uid"), F.col("mid").cast("int").alias("j"),
                       F.col("rating").cast("double").alias("r"))
    edges = neighbours.select(F.col("mid").cast("int").alias("mid"), F.col("sim_id").cast("int").alias("j"),
                              F.col("similarity").alias("s"))
    partitions = _expansion_partitions(r, edges)
    n_edges = edges.count()
    small_edges = n_edges <= broadcast_edges
    heavy = _heavy_users(r)
    if heavy is None and broadcast_edges:
        slices = max(1, -(-n_edges // broadcast_edges))
        if slices == 1:
            return _item_cf_by_bucket(r, edges, n, partitions)
        number = F.pmod(F.xxhash64("mid"), F.lit(slices))
        best = [_item_cf_by_bucket(r, edges.where(number == i), n, partitions) for i in range(slices)]
        return _first_n(union_all(*best).drop("rank"), n)
    if small_edges:
        edges = F.broadcast(edges)
    if heavy is None:
        r = r.repartition(partitions, "uid")
    else:
        salt = F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
            F.pmod(F.xxhash64("j"), F.col("_salts")).cast("int"))
        r = (r.join(F.broadcast(heavy), "uid", "left").withColumn("_salt", salt)
             .repartition(partitions, "uid", "_salt").drop("_salts", "_salt"))
    cand = r.join(edges, "j").select("uid", "mid", (F.col("s") * F.col("r")).alias("num"), F.col("s").alias("den"),
                                     F.lit(False).alias("rated"))
    own = r.select("uid", F.col("j").alias("mid"), F.lit(0.0).alias("num"), F.lit(0.0).alias("den"),
                   F.lit(True).alias("rated"))
    scores = cand.unionByName(own).groupBy("uid", "mid").agg(
        F.sum("num").alias("num"), F.sum("den").alias("den"), F.max("rated").alias("rated"))
    unrated = scores.where(~F.col("rated") & (F.col("den") > 0)).select(
        "uid", "mid", (F.col("num") / F.col("den")).alias("rating"))
    return _first_n(unrated, n)


def _first_n(scores: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("uid").orderBy(F.round("rating", TIE_DECIMALS).desc(), F.asc("mid"))
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("uid", "mid", "rating", F.col("rank").cast("int").alias("rank"))
    )


def _item_cf_by_bucket(ratings: DataFrame, edges: DataFrame, n: int, buckets: int) -> DataFrame:
    """Score users bucket by bucket in NumPy (``reelrank.functions.itemcf``).

    The edge table is size-checked by the caller and shipped once per executor as a
    broadcast variable; ratings are hash-partitioned into ``buckets`` groups of users, one
    task each, so the expansion is summed in-task and only the top n rows leave it.
    """
    from reelrank.functions import itemcf

    spark = ratings.sparkSession
    ship_package(spark)
    table = edges.select("mid", "j", "s").toPandas().sort_values("j", kind="stable", ignore_index=True)
    shared = spark.sparkContext.broadcast(table)

    def kernel(pdf):
        return itemcf.score_bucket(pdf, shared.value, n)

    bucket = F.pmod(F.xxhash64(F.col("uid").cast("long")), F.lit(buckets)).cast("int")
    return ratings.withColumn("_b", bucket).groupBy("_b").applyInPandas(kernel, itemcf.SCHEMA)


def _expansion_partitions(ratings: DataFrame, edges: DataFrame, rows_per_task: int = 500_000) -> int:
    """Partitions for the user-partitioned scoring: the exact number of expanded rows
    (sum over movies of ratings x in-degree, from two movie-level aggregates) divided by
    ``rows_per_task``, and at least the session's shuffle partitions, so that the in-task
    aggregation state stays small."""
    spark = ratings.sparkSession
    per_movie = ratings.groupBy("j").agg(F.count(F.lit(1)).alias("_n"))
    in_degree = edges.groupBy("j").agg(F.count(F.lit(1)).alias("_d"))
    expanded = per_movie.join(in_degree, "j").agg(F.sum(F.col("_n") * F.col("_d"))).first()[0] or 0
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return int(max(floor, -(-int(expanded) // rows_per_task)))


def _heavy_users(ratings: DataFrame, tasks_per_core: int = 4) -> DataFrame | None:
    """Users holding more than one task's fair share of the ratings, with a salt count each.

    A task's share is ``total / (tasks_per_core x cores)``; at most that many users can exceed
    it, so the result is small by construction and safe to broadcast.  None when no user does.
    """
    spark = ratings.sparkSession
    tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    per_user = ratings.groupBy("uid").count()
    stats = per_user.agg(F.sum("count").alias("total"), F.max("count").alias("top")).first()
    if not stats["total"]:
        return None
    share = max(1, -(-int(stats["total"]) // tasks))
    if int(stats["top"]) <= share:
        return None
    return per_user.where(F.col("count") > share).select(
        "uid", F.ceil(F.col("count") / F.lit(share)).cast("int").alias("_salts"))
