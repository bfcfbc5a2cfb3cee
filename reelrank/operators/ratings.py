"""Preparing the rating table: typed projection, cleaning, splits and counts.

All operators are DataFrame -> DataFrame and declarative, so Catalyst prunes the columns
the Parquet scan reads and pushes the NULL filters into it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import lines as L

RATING_COLUMNS = ["uid", "mid", "rating", "rated_at", "id"]
MIN_RATING = 0.5
MAX_RATING = 5.0


def to_ratings(movie_ratings: DataFrame) -> DataFrame:
    """Typed rating rows ``id, uid int, mid int, rating, rated_at``; rows lacking a user,
    movie or rating are skipped.  Repeated rows, NaN and out-of-range ratings are kept."""
    return movie_ratings.where(
        F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("rating").isNotNull()
    ).select(
        F.col("id").cast("long").alias("id"),
        F.col("uid").cast("int").alias("uid"),
        F.col("mid").cast("int").alias("mid"),
        F.col("rating").cast("double").alias("rating"),
        F.col("rated_at"),
    )


def valid_rating(rating: Column) -> Column:
    """A usable rating: not NULL, not NaN and within 0.5 to 5 stars."""
    return rating.isNotNull() & ~F.isnan(rating) & (rating >= MIN_RATING) & (rating <= MAX_RATING)


def clean_ratings(movie_ratings: DataFrame) -> DataFrame:
    """One row per (uid, mid): the user's latest valid rating of the movie.

    Drops rows with a NULL key or rating and NaN or out-of-range ratings.  Among the rest the
    latest ``rated_at`` wins (NULL counts as earliest), then the larger ``id``.  This is one
    aggregation on (uid, mid) with map-side partial ``max``, so a blockbuster movie's
    rows are spread over its many users and never meet in one task.
    """
    ratings = to_ratings(movie_ratings).where(valid_rating(F.col("rating")))
    # A NULL is less than any time; the rating comes last, so each value travels once.
    latest = ratings.groupBy("uid", "mid").agg(F.max(F.struct("rated_at", "id", "rating")).alias("_row"))
    return latest.select("uid", "mid", "_row.rating", "_row.rated_at", "_row.id")


def _uniform(seed: int) -> Column:
    """A value in [0, 1) that depends only on (seed, uid, mid): 53 bits of a 64-bit hash."""
    h = F.xxhash64(F.lit(seed).cast("long"), F.col("uid").cast("long"), F.col("mid").cast("long"))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def assign_split(df: DataFrame, weights: Sequence[float], names: Sequence[str], seed: int = 0) -> DataFrame:
    """Label every row with one of ``names``, drawn with the given ``weights``.

    The draw hashes (seed, uid, mid), so a row's side does not depend on partitioning, row
    order or cluster size (unlike ``DataFrame.randomSplit``), and no shuffle is needed.
    """
    if len(weights) != len(names):
        raise ValueError("weights and names differ in length")
    total = float(sum(weights))
    u = _uniform(seed)
    label = None
    upper = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        upper += w / total
        label = F.when(u < upper, F.lit(name)) if label is None else label.when(u < upper, F.lit(name))
    label = F.lit(names[-1]) if label is None else label.otherwise(F.lit(names[-1]))
    return df.withColumn("split", label)


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 0) -> DataFrame:
    """80/20 train/validation split with seed 0, reproducible whatever the partitioning."""
    return assign_split(df, weights, ["train", "validation"], seed)


def three_way_split(df: DataFrame, weights: Sequence[float] = (0.6, 0.2, 0.2), seed: int = 0) -> DataFrame:
    """60/20/20 train/validation/test split, reproducible whatever the partitioning."""
    return assign_split(df, weights, ["train", "validation", "test"], seed)


DEFAULT_CUTOFF_MICROS = 1730419200 * 1_000_000  # 2024-11-01 00:00:00 UTC


def time_split(df: DataFrame, cutoff_micros: int = DEFAULT_CUTOFF_MICROS) -> DataFrame:
    """Earlier ratings train, later ratings test: 'train' when ``rated_at`` is before the
    cutoff (microseconds since the epoch, UTC) or NULL, else 'test'."""
    cutoff = F.timestamp_micros(F.lit(cutoff_micros))
    is_train = F.col("rated_at").isNull() | (F.col("rated_at") < cutoff)
    return df.withColumn("split", F.when(is_train, F.lit("train")).otherwise(F.lit("test")))


def side(split_df: DataFrame, name: str) -> DataFrame:
    """Rows of one side of a split, without the label."""
    return split_df.where(F.col("split") == name).drop("split")


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name: duplicates kept, no shuffle."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def count_rows(datasets: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Row count and distinct non-NULL key count of each named dataset.

    ``datasets`` maps a name to (frame, key column).  Each count is one aggregation; the
    per-dataset rows are unioned, never collected.
    """
    rows = [
        df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(key)).alias("n_keys"))
        .select(F.lit(name).alias("dataset"), "n_rows", "n_keys")
        for name, (df, key) in datasets.items()
    ]
    return union_all(*rows)


def rating_drift(movie_ratings: DataFrame, rating_inserts: DataFrame) -> DataFrame:
    """Per UTC month of ``rated_at``: ``month, n_ratings, mean_rating, late_share``.

    All usable ratings count, repeated rows of one id once.  ``late_share`` is the share stored
    more than an hour after ``rated_at``, among those whose storage time is known (NULL when none
    is).  Both tables are aggregated and joined on the row id; only one row a month is left after
    the partial aggregation.
    """
    ratings = to_ratings(movie_ratings).where(valid_rating(F.col("rating")) & F.col("rated_at").isNotNull())
    ratings = ratings.groupBy("id").agg(F.min("rated_at").alias("rated_at"), F.min("rating").alias("rating"))
    stored = rating_inserts.groupBy("id").agg(F.min("stored_at").alias("stored_at"))
    late = F.unix_micros("stored_at") - F.unix_micros("rated_at") > 3_600_000_000
    return (
        ratings.join(stored, "id", "left")
        .groupBy(F.trunc(L.utc_date(F.col("rated_at")), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"), F.avg(late.cast("int")).alias("late_share"))
    )
