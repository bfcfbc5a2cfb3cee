"""Rating messages: topic selection, line filtering, parsing with quarantine, per-user maxima.

These operators take a batch DataFrame or a streaming one alike (except the window-based
``best_rated_items``, which streaming jobs run inside ``foreachBatch``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import lines as L

RATING_TOPICS = "user-ratings,user-ratings-app"


def topic_list(topics: str) -> list[str]:
    """Comma-separated topics, each trimmed of spaces; empty items are ignored."""
    return [t.strip() for t in topics.split(",") if t.strip()]


def read_kafka_lines(messages: DataFrame, topics: str = RATING_TOPICS) -> DataFrame:
    """Messages of the listed topics (exact, case-sensitive match): ``msg_id, topic, value``.

    NULL and empty values and repeated deliveries are kept.
    """
    return messages.where(F.col("topic").isin(topic_list(topics))).select("msg_id", "topic", "value")


def filter_event_lines(messages: DataFrame) -> DataFrame:
    """Messages whose value contains '::'; NULLs, heartbeats and other text are dropped."""
    return messages.where(F.col("value").contains(L.SEPARATOR))


def judge_lines(lines: DataFrame) -> DataFrame:
    """The lines with their split fields (``_parts``) and reject reason (``_reason``, NULL when
    the line parses).  Persist it when both sides of the parse are written."""
    return lines.withColumn("_parts", L.fields(F.col("value"))).withColumn(
        "_reason", L.reject_reason(F.col("value"), F.col("_parts")))


def accepted_lines(judged: DataFrame) -> DataFrame:
    """Parsed rows of judged lines: the input columns plus ``uid, mid, rating, event_time``."""
    keep = [c for c in judged.columns if c not in ("_parts", "_reason")]
    received = F.col("received_at") if "received_at" in judged.columns else F.lit(None).cast("timestamp")
    return judged.where(F.col("_reason").isNull()).select(
        *keep,
        L.field(F.col("_parts"), 1).try_cast("int").alias("uid"),
        L.field(F.col("_parts"), 2).try_cast("int").alias("mid"),
        L.field(F.col("_parts"), 3).try_cast("double").alias("rating"),
        L.event_time(F.col("_parts"), received).alias("event_time"),
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Judged lines that do not parse: the input columns plus ``reason``."""
    keep = [c for c in judged.columns if c not in ("_parts", "_reason")]
    return judged.where(F.col("_reason").isNotNull()).select(*keep, F.col("_reason").alias("reason"))


def parse_event_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse filtered lines into (accepted, rejects).

    ``accepted``: the input columns plus ``uid int, mid int, rating double, event_time``.
    Decimal ratings are accepted and fields after the third are ignored (the fourth, when an
    integer, gives the event time).  ``rejects``: the input columns plus ``reason``.  The two
    frames partition the input.
    """
    judged = judge_lines(lines)
    return accepted_lines(judged), rejected_lines(judged)


def parse_with_quarantine(lines: DataFrame, quarantine: str, mode: str = "append") -> DataFrame:
    """Parse lines, writing the rejected ones (``msg_id, value, reason``) to the quarantine
    table at ``quarantine``; returns the accepted rows."""
    accepted, rejects = parse_event_lines(lines)
    rejects.select("msg_id", "value", "reason").write.mode(mode).parquet(quarantine)
    return accepted


def reject_event_lines(lines: DataFrame) -> DataFrame:
    """The quarantine side of ``parse_event_lines``: ``msg_id, value, reason``."""
    return parse_event_lines(lines)[1].select("msg_id", "value", "reason")


def max_rating_per_user(ratings: DataFrame) -> DataFrame:
    """Highest rating per user (one partial + final hash aggregation)."""
    return ratings.groupBy("uid").agg(F.max("rating").alias("rating"))


def best_rated_items(ratings: DataFrame, keys: tuple[str, ...] = ("uid",)) -> DataFrame:
    """Every row at its user's maximum rating, ties and repeats kept.

    The per-user maximum is a partially aggregated ``groupBy`` (one row per user, combined
    map-side), joined back on (keys, rating).  A user holding a large share of the rows only
    makes one side of that join skewed, which adaptive execution splits, instead of one
    window partition that a single task must sort.
    """
    top = ratings.groupBy(*keys).agg(F.max("rating").alias("_max"))
    return ratings.join(top, list(keys)).where(F.col("rating") == F.col("_max")).drop("_max")
