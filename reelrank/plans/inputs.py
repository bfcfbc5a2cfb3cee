"""Shared inputs of the jobs: the engine's tables read from one folder, and derived frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import events as E
from reelrank.operators import ratings as R
from reelrank.sources.tables import read_named


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_named(spark, folder, name)


def clean(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned rating table of ``folder``."""
    return R.clean_ratings(table(spark, folder, "movie_ratings"))


def rating_lines(spark: SparkSession, folder: str, topics: str = E.RATING_TOPICS) -> DataFrame:
    """Messages of the rating topics that look like rating lines (batch form)."""
    msgs = table(spark, folder, "rating_events")
    return E.filter_event_lines(msgs.where(F.col("topic").isin(E.topic_list(topics))))


def accepted_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rating messages of the rating topics, taken as one batch."""
    return E.parse_event_lines(rating_lines(spark, folder))[0]


def most_rated_movie(spark: SparkSession, folder: str) -> DataFrame:
    """One-row ``mid`` frame: the movie with the most rating rows, ties to the smaller id."""
    counts = table(spark, folder, "movie_ratings").where(F.col("mid").isNotNull()).groupBy("mid").count()
    return counts.orderBy(F.desc("count"), F.asc("mid")).limit(1).select(F.col("mid").cast("int").alias("mid"))


def smallest_user(spark: SparkSession, folder: str) -> DataFrame:
    """One-row ``uid`` frame: the smallest uid with factors."""
    return table(spark, folder, "user_factors").agg(F.min("uid").cast("int").alias("uid"))
