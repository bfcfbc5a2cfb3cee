"""The movie catalogue: films entered more than once.

A film entered twice gets two movie ids with the same external (IMDb) id; its titles then
differ at most in letter case and white space.  Ratings and factors of such a film are split
between the ids until they are mapped onto one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators import ratings as R
from reelrank.session import materialize


def normalised_title(title: Column) -> Column:
    """Lower case, trimmed, inner runs of white space collapsed to one space."""
    return F.lower(F.trim(F.regexp_replace(title, r"[ \t\n\r]+", " ")))


def catalogue_duplicates(movies: DataFrame) -> DataFrame:
    """Every catalogue entry whose external id is shared with another entry.

    ``mid, imdb_id, canonical_mid`` (the smallest mid of the group), ``n_entries`` and
    ``same_title`` (whether its normalised title equals the canonical entry's).  The group
    sizes are one partially aggregated ``groupBy`` joined back, so a very large group is
    never sorted in one task.
    """
    m = movies.where(F.col("imdb_id").isNotNull()).select(
        F.col("mid").cast("int").alias("mid"), "imdb_id", normalised_title(F.col("title")).alias("_t"))
    groups = m.groupBy("imdb_id").agg(F.min("mid").alias("canonical_mid"), F.count(F.lit(1)).alias("n_entries"))
    dup = m.join(groups.where(F.col("n_entries") > 1), "imdb_id")
    canonical = m.select(F.col("mid").alias("canonical_mid"), F.col("_t").alias("_ct"))
    return dup.join(canonical, "canonical_mid").select(
        "mid", "imdb_id", "canonical_mid", "n_entries", (F.col("_t") == F.col("_ct")).alias("same_title"))


def film_ids(movies: DataFrame) -> DataFrame:
    """``mid`` and ``film`` (the smallest mid with the same external id) of every repeated entry.

    External ids are compared exactly; missing and blank ones match nothing.
    """
    known = movies.where(F.col("imdb_id").rlike(r"\S")).select(F.col("mid").cast("int").alias("mid"), "imdb_id")
    films = known.groupBy("imdb_id").agg(F.min("mid").alias("film"))
    return known.join(films, "imdb_id").where(F.col("mid") != F.col("film")).select("mid", "film")


def unify_ratings(movie_ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Cleaned ratings with each film's entries under one id.

    One row per (uid, film): ``uid, mid`` (the film's id), ``rating, rated_at, id, from_mid`` of the
    user's latest usable rating of any of its entries.
    """
    ratings = R.to_ratings(movie_ratings).where(R.valid_rating(F.col("rating"))).join(films, "mid", "left")
    latest = F.struct(F.col("rated_at").isNotNull(), F.col("rated_at"), F.col("id"))
    return (
        ratings.groupBy("uid", F.coalesce("film", "mid").alias("film"))
        .agg(F.max_by(F.struct("rating", "rated_at", "id", "mid"), latest).alias("kept"))
        .select("uid", F.col("film").alias("mid"), "kept.rating", "kept.rated_at", "kept.id", F.col("kept.mid").alias("from_mid"))
    )


def top_movies(unified: DataFrame, movies: DataFrame, n: int = 250, prior: int = 100) -> DataFrame:
    """The ``n`` films of the catalogue with the best mean rating, drawn towards the mean of all ratings.

    A film's score is its mean with ``prior`` more ratings at the overall mean, so a few high
    ratings don't suffice.  ``unified`` has one rating per user and film.  Only the sums per film
    are kept, and only ``n`` rows are ranked.  Equal scores go to the smaller mid.
    """
    films = materialize(unified.groupBy("mid").agg(F.sum("rating").alias("total"), F.count("*").alias("n_ratings")), "film-ratings")
    total, count = films.agg(F.sum("total"), F.sum("n_ratings")).first()
    mean = total / count if count else 0.0
    best = (
        films.join(movies.select(F.col("mid").cast("int").alias("mid"), "title"), "mid")
        .withColumn("score", (F.col("total") + prior * mean) / (F.col("n_ratings") + prior))
        .orderBy(F.desc("score"), "mid").limit(n)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "mid"))
    return best.select(rank.alias("rank"), "mid", "title", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"), "score")


def with_titles(recommendations: DataFrame, movies: DataFrame) -> DataFrame:
    """Recommendation rows with the catalogue's title, release year and poster.

    A left join on ``mid``: movies missing from the catalogue keep their rows with NULL
    details.  The catalogue has one row per movie, so no row is repeated; adaptive execution
    broadcasts it when small, and a movie recommended to many users is spread by the skew
    handling of the sort-merge join otherwise.
    """
    details = movies.select(F.col("mid").cast("int").alias("mid"), "title", "release_year", "poster")
    return recommendations.join(details, "mid", "left").select(
        *recommendations.columns, "title", "release_year", "poster")
