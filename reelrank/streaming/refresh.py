"""Recommendations that keep up with new ratings between two trainings of the model.

Each micro-batch stores its ratings, solves the vectors of the users who sent them against the
model's fixed movie factors, and replaces those users' recommendations.  A vector depends on
nothing but the user's ratings so far, so batches may be cut, repeated or reordered at will.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.operators.foldin import DEFAULT_REG, fold_in_users
from reelrank.operators.recommend import recommend_for_all_users
from reelrank.sources.releases import Releases
from reelrank.streaming.archive import RatingUpserts, rating_history
from reelrank.streaming.common import BatchLog, path_exists, start_foreach_batch

USER_BUCKETS = 64
HISTORY = "uid int, mid int, rating double, rated_at timestamp, id long"


def _bucket(uid: Column) -> Column:
    return F.pmod(F.xxhash64(uid), F.lit(USER_BUCKETS)).cast("int")


class RecommendationRefresh:
    """Streaming job: new ratings -> their users' vectors -> those users' top ``n`` movies.

    ``ratings`` is the cleaned history that the model was trained on.  It is stored once, in order
    of users, so that a micro-batch reads only the parts with its own.  Start the job
    under a new ``base`` after each training; the ratings since then are all it adds.
    """

    def __init__(self, spark: SparkSession, base: str, ratings: DataFrame, movie_factors: DataFrame,
                 n: int = 5, reg_param: float = DEFAULT_REG):
        self.spark = spark
        self.base = base
        self.movie_factors = movie_factors
        self.n = n
        self.reg_param = reg_param
        self.upserts = RatingUpserts(spark, base)
        self._vectors = BatchLog(spark, f"{base}/vectors", "uid", "uid int, features array<double>")
        self._recommendations = BatchLog(spark, f"{base}/recommendations", "uid", "uid int, mid int, rating double, rank int")
        stored = Releases(spark, f"{base}/history")
        if stored.latest() is None:
            order = ["bucket", "uid"]
            rows = ratings.select(*[c.split()[0] for c in HISTORY.split(", ")], _bucket(F.col("uid")).alias("bucket"))
            stored.publish(ratings=rows.repartitionByRange(*order).sortWithinPartitions(*order))
        self._history = stored.latest().table("ratings", f"{HISTORY}, bucket int")

    def process(self, batch: DataFrame, epoch: int) -> None:
        self.upserts.process(batch, epoch)
        if not path_exists(self.spark, self.upserts.updates):
            return
        updates = self.spark.read.schema(f"{HISTORY}, epoch long").parquet(self.upserts.updates)
        users = updates.where(F.col("epoch") == epoch).select("uid").distinct().persist()
        buckets = [row[0] for row in users.select(_bucket(F.col("uid"))).distinct().collect()]  # at most USER_BUCKETS
        before = self._history.where(F.col("bucket").isin(buckets)).drop("bucket").join(users, "uid", "left_semi")
        history = rating_history(before, updates.drop("epoch").join(users, "uid", "left_semi"))
        vectors = fold_in_users(history, self.movie_factors, self.reg_param).persist()
        try:
            self._vectors.write(vectors, users, epoch)
            self._recommendations.write(recommend_for_all_users(vectors, self.movie_factors, self.n), users, epoch)
        finally:
            vectors.unpersist()
            users.unpersist()

    def start(self, stream: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return start_foreach_batch(stream, self.process, f"{self.base}/checkpoint", trigger)

    def vectors(self) -> DataFrame:
        """The refitted users: ``uid, features``."""
        return self._vectors.read().select("uid", "features")

    def recommendations(self) -> DataFrame:
        """The replaced recommendations: ``uid, mid, rating, rank``."""
        return self._recommendations.read().select("uid", "mid", "rating", "rank")
