"""Event-time windowed recommendations with a watermark.

Per user and 5-minute event-time window (tumbling, aligned to the epoch): the user's maximum
rating there and every row at it, duplicates kept, each joined to every nearest neighbour of
its movie.  Event time is the message's fourth field as Unix seconds when it is an integer,
else ``received_at``.

Lateness follows Structured Streaming's watermark rule at the granularity of the 60-second
``received_at`` batches: the watermark at batch b is the latest event time in all earlier
batches minus the delay (10 minutes); an event whose window ends at or before its batch's
watermark is dropped; a window is emitted once, when the watermark passes its end.

The job keeps its state in tables under its base folder, written idempotently from
``foreachBatch``: kept rows staged by (day of window, micro-batch id), and per micro-batch the
latest received-at interval, its latest event time and that of all intervals before it.  A
micro-batch may end within an interval, so only intervals before the latest one close windows
for good: those are written once, under the micro-batch that closed them.  Windows that the
latest interval closes are worked out when the result is read.  The result is thus the same
however micro-batches cut the messages, as long as those arrive in the order of ``received_at``.
Replaying a micro-batch reads the same prior state and overwrites the same partitions, so no
window is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators import events as E
from reelrank.streaming.common import (
    DRAIN_TRIGGER,
    spread,
    minute_id,
    overwrite_partitions,
    path_exists,
    read_partition_range,
    read_partitions,
    run_to_end,
    start_foreach_batch,
)

WINDOW_SECONDS = 300
DELAY_SECONDS = 600
BATCH_SECONDS = 60
_US = 1_000_000
WINDOWS_PER_DAY = 86400 // WINDOW_SECONDS
PROGRESS_BUCKET = 1000


class WindowedRecommender:
    def __init__(self, spark: SparkSession, base: str, load_nearest: Callable[[], DataFrame],
                 topics: str = E.RATING_TOPICS, window_seconds: int = WINDOW_SECONDS,
                 delay_seconds: int = DELAY_SECONDS):
        self.spark = spark
        self.output = f"{base}/recommendations"
        self.staging = f"{base}/staging"
        self.progress = f"{base}/progress"
        self.quarantine = f"{base}/quarantine"
        self.load_nearest = load_nearest
        self.topics = topics
        self.window_us = window_seconds * _US
        self.delay_us = delay_seconds * _US

    def _previous(self, epoch: int) -> Row | None:
        """Progress after the previous micro-batch; rows are bucketed by id, so one bucket is read."""
        if epoch == 0:
            return None
        prev = epoch - 1
        df = read_partitions(self.spark, self.progress, "bucket", [prev // PROGRESS_BUCKET])
        return None if df is None else df.where(F.col("epoch") == prev).first()

    def process(self, batch: DataFrame, epoch: int) -> None:
        batch = spread(batch).persist()
        try:
            self._process(batch, epoch)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, epoch: int) -> None:
        msgs = batch.where(F.col("topic").isin(E.topic_list(self.topics)))
        judged = E.judge_lines(E.filter_event_lines(msgs))
        overwrite_partitions(E.rejected_lines(judged).select("msg_id", "value", "reason", F.lit(epoch).alias("epoch")),
                             self.quarantine, ["epoch"])
        rows = E.accepted_lines(judged).select(
            "msg_id", "uid", "mid", "rating",
            F.unix_micros("event_time").alias("event_us"),
            minute_id(F.col("received_at"), BATCH_SECONDS).alias("batch_id"),
        ).persist()
        try:
            prev = self._previous(epoch)
            # Watermark of each received-at interval: the latest event time of the intervals
            # before it (earlier micro-batches included) minus the delay.  One row per interval.
            intervals = rows.select("batch_id", "event_us")
            if prev is not None:
                latest = self.spark.createDataFrame([(prev["batch_id"], prev["latest_us"])], "batch_id long, event_us long")
                intervals = intervals.union(latest)
            before = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
            earlier = F.max("latest_us").over(before)
            if prev is not None:
                earlier = F.greatest(earlier, F.lit(prev["earlier_us"]).cast("long"))
            intervals = intervals.groupBy("batch_id").agg(F.max("event_us").alias("latest_us")).withColumn("earlier_us", earlier)
            wm = intervals.select("batch_id", (F.col("earlier_us") - F.lit(self.delay_us)).alias("_wm_us"))
            window_id = F.floor(F.col("event_us") / F.lit(self.window_us)).cast("long")
            with_wm = rows.join(wm, "batch_id").withColumn("window_id", window_id)
            window_end = (F.col("window_id") + 1) * F.lit(self.window_us)
            kept = with_wm.where(F.col("_wm_us").isNull() | (window_end > F.col("_wm_us")))
            overwrite_partitions(
                kept.select("msg_id", "uid", "mid", "rating", "event_us", "window_id",
                            F.floor(F.col("window_id") / F.lit(WINDOWS_PER_DAY)).alias("wday"),
                            F.lit(epoch).alias("epoch")),
                self.staging, ["wday", "epoch"],
            )
            now = intervals.orderBy(F.desc("batch_id")).first()
            if now is not None:
                self._record(epoch, now)
                closed = self._closed(prev and prev["earlier_us"], now["earlier_us"])
                if closed is not None:
                    overwrite_partitions(closed.withColumn("epoch", F.lit(epoch)), self.output, ["epoch"])
        finally:
            rows.unpersist()

    def _record(self, epoch: int, now: Row) -> None:
        """Store the latest interval and the event times up to it (idempotent per micro-batch)."""
        row = self.spark.createDataFrame(
            [(epoch, now["batch_id"], now["latest_us"], now["earlier_us"], epoch // PROGRESS_BUCKET)],
            "epoch long, batch_id long, latest_us long, earlier_us long, bucket long")
        overwrite_partitions(row.coalesce(1), self.progress, ["bucket", "epoch"])

    def _closed(self, old_us: int | None, new_us: int | None) -> DataFrame | None:
        """Rows of the windows that close when the latest event time goes from ``old_us`` to ``new_us``."""
        if new_us is None:
            return None
        first = None if old_us is None else (old_us - self.delay_us) // self.window_us  # first still open
        last = (new_us - self.delay_us) // self.window_us - 1
        if first is not None and first > last:
            return None
        staged = read_partition_range(self.spark, self.staging, "wday",
                                      None if first is None else first // WINDOWS_PER_DAY, last // WINDOWS_PER_DAY)
        if staged is None:
            return None
        staged = staged.where(F.col("window_id") <= last)
        if first is not None:
            staged = staged.where(F.col("window_id") >= first)
        best = E.best_rated_items(staged, keys=("window_id", "uid"))
        nb = self.load_nearest().select("mid", F.col("sim_id").alias("_nbr"))
        return best.join(nb, "mid").select(
            F.timestamp_micros(F.col("window_id") * F.lit(self.window_us)).alias("window_start"),
            F.timestamp_micros((F.col("window_id") + 1) * F.lit(self.window_us)).alias("window_end"),
            "uid",
            F.col("_nbr").cast("int").alias("mid"),
            F.col("rating").cast("double").alias("rating"),
        )

    def result(self) -> DataFrame:
        """All windows closed so far: ``window_start, window_end, uid, mid, rating``."""
        found = self.spark.createDataFrame(
            [], "window_start timestamp, window_end timestamp, uid int, mid int, rating double")
        if path_exists(self.spark, self.output):
            found = self.spark.read.parquet(self.output).select(*found.columns)
        if path_exists(self.spark, self.progress):
            now = self.spark.read.parquet(self.progress).orderBy(F.desc("epoch")).first()
            times = [us for us in (now["earlier_us"], now["latest_us"]) if us is not None]
            closed = self._closed(now["earlier_us"], max(times))
            if closed is not None:
                found = found.union(closed)
        return found


def run_windowed(spark: SparkSession, stream: DataFrame, base: str, load_nearest: Callable[[], DataFrame],
                 trigger: dict | None = None) -> WindowedRecommender:
    job = WindowedRecommender(spark, base, load_nearest)
    trig = trigger or DRAIN_TRIGGER
    query = start_foreach_batch(stream, job.process, f"{base}/checkpoint", trig)
    if trig.get("availableNow"):
        run_to_end(query)
    return job
