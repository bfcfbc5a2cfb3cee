"""Batch jobs over a folder of the engine's tables.

Each job is a function of ``(spark, folder)`` that reads ``<folder>/<table>.parquet`` and
returns the result DataFrame, unevaluated unless the job has to write a table.  Next to
each job sits, where the result can be stated in SQL, a SQL statement of the result over the same tables
(registered as views under their names) that tests compare the job with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalogue as K
from reelrank.operators import evaluation as V
from reelrank.operators import events as E
from reelrank.operators import foldin as N
from reelrank.operators import ratings as R
from reelrank.operators import recommend as C
from reelrank.operators import relations as U
from reelrank.operators import similarity as S
from reelrank.plans import inputs as I
from reelrank.session import materialize, run_folder
from reelrank.sources import tables as TB

# ---------------------------------------------------------------- shared SQL fragments

CLEAN_RATINGS_CTE = """
valid AS (
    SELECT CAST(uid AS INTEGER) AS uid, CAST(mid AS INTEGER) AS mid, rating, rated_at, id
    FROM movie_ratings
    WHERE uid IS NOT NULL AND mid IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5
),
clean AS (
    SELECT uid, mid, rating, rated_at, id FROM (
        SELECT *, row_number() OVER (PARTITION BY uid, mid ORDER BY rated_at DESC NULLS LAST, id DESC) AS rn
        FROM valid
    ) WHERE rn = 1
)"""

TIME_SPLIT_CTE = CLEAN_RATINGS_CTE + """,
labelled AS (
    SELECT *, CASE WHEN rated_at IS NULL OR rated_at < TIMESTAMPTZ '2024-11-01 00:00:00+00'
                   THEN 'train' ELSE 'test' END AS split
    FROM clean
)"""

FACTORS_CTE = """
uf AS (SELECT CAST(uid AS INTEGER) AS uid, features FROM user_factors),
mf AS (SELECT CAST(mid AS INTEGER) AS mid, features FROM movie_factors)"""

PARSED_CTE = """
msgs AS (
    SELECT msg_id, value, received_at FROM rating_events
    WHERE topic IN ('user-ratings', 'user-ratings-app') AND contains(value, '::')
),
split_lines AS (
    SELECT msg_id, value, received_at, string_split(value, '::') AS f FROM msgs
),
fields AS (
    SELECT msg_id, value, received_at, len(f) AS nf, f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4 FROM split_lines
),
judged AS (
    SELECT *,
        CASE
            WHEN nf < 3 OR f1 = '' OR f2 = '' OR f3 = '' THEN 'missing_field'
            WHEN NOT regexp_full_match(f1, '[+-]?[0-9]+') OR TRY_CAST(f1 AS INTEGER) IS NULL THEN 'bad_uid'
            WHEN NOT regexp_full_match(f2, '[+-]?[0-9]+') OR TRY_CAST(f2 AS INTEGER) IS NULL THEN 'bad_mid'
            WHEN NOT regexp_full_match(f3, '[+-]?[0-9]+([.][0-9]+)?') THEN 'bad_rating'
        END AS reason
    FROM fields
),
parsed AS (
    SELECT msg_id, CAST(f1 AS INTEGER) AS uid, CAST(f2 AS INTEGER) AS mid, CAST(f3 AS DOUBLE) AS rating,
           received_at
    FROM judged WHERE reason IS NULL
)"""

COSINE_CTE = """
mv AS (SELECT CAST(mid AS INTEGER) AS mid, features, sqrt(list_dot_product(features, features)) AS n
       FROM movie_factors),
pairs AS (
    SELECT a.mid, b.mid AS sim_id,
           CASE WHEN a.n * b.n <> 0 THEN list_dot_product(a.features, b.features) / (a.n * b.n) ELSE -1.0 END
               AS similarity
    FROM mv a, mv b
)"""

SIMILAR_ITEMS_CTE = COSINE_CTE + """,
ranked AS (
    SELECT mid, sim_id, similarity,
           row_number() OVER (PARTITION BY mid ORDER BY similarity DESC, sim_id) AS rank
    FROM pairs WHERE mid <> sim_id
),
top_similar AS (SELECT mid, sim_id, similarity, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10),
nearest AS (
    SELECT mid, sim_id, similarity FROM (
        SELECT *, max(similarity) OVER (PARTITION BY mid) AS mx FROM top_similar) WHERE similarity = mx
)"""

TOP5_CTE = FACTORS_CTE + """,
scores AS (SELECT uf.uid, mf.mid, list_dot_product(uf.features, mf.features) AS rating FROM uf, mf),
top5 AS (
    SELECT uid, mid, rating, CAST(rank AS INTEGER) AS rank FROM (
        SELECT *, row_number() OVER (PARTITION BY uid ORDER BY rating DESC, mid) AS rank FROM scores
    ) WHERE rank <= 5
)"""

MOST_RATED_CTE = """
most_rated AS (
    SELECT CAST(mid AS INTEGER) AS mid FROM movie_ratings WHERE mid IS NOT NULL
    GROUP BY mid ORDER BY count(*) DESC, mid LIMIT 1
)"""

# ---------------------------------------------------------------- rating preparation


def to_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating rows; rows lacking user, movie or rating skipped, repeats kept."""
    return R.to_ratings(I.table(spark, folder, "movie_ratings"))


TO_RATINGS_SQL = """
SELECT id, CAST(uid AS INTEGER) AS uid, CAST(mid AS INTEGER) AS mid, rating, rated_at
FROM movie_ratings WHERE uid IS NOT NULL AND mid IS NOT NULL AND rating IS NOT NULL"""


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest valid rating per (uid, mid)."""
    return I.clean(spark, folder)


CLEAN_RATINGS_SQL = "WITH " + CLEAN_RATINGS_CTE + "\nSELECT uid, mid, rating, rated_at, id FROM clean"


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct first-column keys of the input tables and of the cleaned ratings."""
    datasets = {
        "movie_ratings": (I.table(spark, folder, "movie_ratings"), "id"),
        "rating_events": (I.table(spark, folder, "rating_events"), "msg_id"),
        "movies": (I.table(spark, folder, "movies"), "mid"),
        "movie_factors": (I.table(spark, folder, "movie_factors"), "mid"),
        "user_factors": (I.table(spark, folder, "user_factors"), "uid"),
        "clean_ratings": (I.clean(spark, folder), "uid"),
    }
    return R.count_rows(datasets)


COUNT_ROWS_SQL = "WITH " + CLEAN_RATINGS_CTE + """
SELECT 'movie_ratings' AS dataset, count(*) AS n_rows, count(DISTINCT id) AS n_keys FROM movie_ratings
UNION ALL SELECT 'rating_events', count(*), count(DISTINCT msg_id) FROM rating_events
UNION ALL SELECT 'movies', count(*), count(DISTINCT mid) FROM movies
UNION ALL SELECT 'movie_factors', count(*), count(DISTINCT mid) FROM movie_factors
UNION ALL SELECT 'user_factors', count(*), count(DISTINCT uid) FROM user_factors
UNION ALL SELECT 'clean_ratings', count(*), count(DISTINCT uid) FROM clean"""


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ratings labelled 'train' (80%) or 'validation' (20%), seed 0."""
    return R.random_split(I.clean(spark, folder))


def three_way_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ratings labelled 'train', 'validation', 'test' (60/20/20), seed 0."""
    return R.three_way_split(I.clean(spark, folder))


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned ratings labelled by time: before 2024-11-01 UTC (or no time) train, else test."""
    return R.time_split(I.clean(spark, folder))


TIME_SPLIT_SQL = "WITH " + TIME_SPLIT_CTE + "\nSELECT uid, mid, rating, rated_at, id, split FROM labelled"


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Train and validation sides of the random split put back together as one bag."""
    labelled = R.random_split(I.clean(spark, folder))
    return R.union_all(R.side(labelled, "train"), R.side(labelled, "validation")).select(*R.RATING_COLUMNS)


UNION_ALL_SQL = CLEAN_RATINGS_SQL

# ---------------------------------------------------------------- rating messages


def filter_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-topic messages that contain '::'."""
    return I.rating_lines(spark, folder).select("msg_id", "value")


FILTER_EVENT_LINES_SQL = """
SELECT msg_id, value FROM rating_events
WHERE topic IN ('user-ratings', 'user-ratings-app') AND contains(value, '::')"""


def parse_event_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Typed ratings from the accepted lines: ``msg_id, uid, mid, rating, received_at``;
    rejected lines are written to the quarantine table."""
    target = quarantine or run_folder(spark, "quarantine")
    accepted = E.parse_with_quarantine(I.rating_lines(spark, folder), target)
    return accepted.select("msg_id", "uid", "mid", "rating", "received_at")


PARSE_EVENT_LINES_SQL = "WITH " + PARSED_CTE + "\nSELECT msg_id, uid, mid, rating, received_at FROM parsed"


def reject_event_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Lines that cannot be parsed, each with its reason, written as the quarantine table."""
    target = quarantine or run_folder(spark, "quarantine")
    TB.write_table(E.reject_event_lines(I.rating_lines(spark, folder)), target)
    return spark.read.schema("msg_id long, value string, reason string").parquet(target)


REJECT_EVENT_LINES_SQL = "WITH " + PARSED_CTE + "\nSELECT msg_id, value, reason FROM judged WHERE reason IS NOT NULL"


def max_rating_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Highest accepted rating per user over the message table taken as one batch."""
    return E.max_rating_per_user(I.accepted_events(spark, folder))


MAX_RATING_PER_USER_SQL = "WITH " + PARSED_CTE + "\nSELECT uid, max(rating) AS rating FROM parsed GROUP BY uid"


def best_rated_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted row at its user's maximum rating, ties and repeats kept."""
    return E.best_rated_items(I.accepted_events(spark, folder)).select("uid", "mid", "rating")


BEST_RATED_ITEMS_CTE = PARSED_CTE + """,
best AS (
    SELECT uid, mid, rating FROM (
        SELECT *, max(rating) OVER (PARTITION BY uid) AS mx FROM parsed) WHERE rating = mx
)"""

BEST_RATED_ITEMS_SQL = "WITH " + BEST_RATED_ITEMS_CTE + "\nSELECT uid, mid, rating FROM best"

# ---------------------------------------------------------------- item similarity


def item_pair_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of every ordered pair of movies with factors, self pairs included."""
    return S.item_pair_similarity(I.table(spark, folder, "movie_factors"))


ITEM_PAIR_SIMILARITY_SQL = "WITH " + COSINE_CTE + "\nSELECT mid, sim_id, similarity FROM pairs"


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 other movies per movie by cosine of the factors."""
    return S.similar_items(I.table(spark, folder, "movie_factors"), k=10)


SIMILAR_ITEMS_SQL = "WITH " + SIMILAR_ITEMS_CTE + "\nSELECT mid, sim_id, similarity, rank FROM top_similar"


def similar_items_with_self(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 movies per movie by cosine, the movie itself competing like any other."""
    return S.similar_items(I.table(spark, folder, "movie_factors"), k=10, include_self=True)


SIMILAR_ITEMS_WITH_SELF_SQL = "WITH " + COSINE_CTE + """
SELECT mid, sim_id, similarity, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY similarity DESC, sim_id) AS rank FROM pairs
) WHERE rank <= 10"""


def similar_to_item(spark: SparkSession, folder: str) -> DataFrame:
    """The most similar other movie to the most-rated movie."""
    return S.similar_to_item(I.table(spark, folder, "movie_factors"), I.most_rated_movie(spark, folder), k=1)


SIMILAR_TO_ITEM_SQL = "WITH " + SIMILAR_ITEMS_CTE + ",\n" + MOST_RATED_CTE + """
SELECT s.mid, s.sim_id, s.similarity, s.rank FROM top_similar s JOIN most_rated m ON s.mid = m.mid WHERE s.rank <= 1"""


def nearest_items(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's neighbours at its list's maximum similarity, ties kept."""
    return S.nearest_items(S.similar_items(I.table(spark, folder, "movie_factors"), k=10))


NEAREST_ITEMS_SQL = "WITH " + SIMILAR_ITEMS_CTE + "\nSELECT mid, sim_id, similarity FROM nearest"


def max_similarity_per_item(spark: SparkSession, folder: str) -> DataFrame:
    """Each movie's highest cosine to any other movie."""
    return S.max_similarity_per_item(I.table(spark, folder, "movie_factors"))


MAX_SIMILARITY_PER_ITEM_SQL = "WITH " + COSINE_CTE + """
SELECT mid, max(similarity) AS similarity FROM pairs WHERE mid <> sim_id GROUP BY mid"""


def distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """The movie ids the model knows."""
    return S.distinct_items(I.table(spark, folder, "movie_factors"))


DISTINCT_ITEMS_SQL = "SELECT DISTINCT CAST(mid AS INTEGER) AS mid FROM movie_factors"

# ---------------------------------------------------------------- scoring and error


def predict_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Dot-product predictions for the distinct rated (uid, mid) pairs that have factors."""
    return C.predict_ratings(I.table(spark, folder, "movie_ratings"), I.table(spark, folder, "user_factors"),
                             I.table(spark, folder, "movie_factors"))


PREDICT_RATINGS_SQL = "WITH " + FACTORS_CTE + """,
pairs AS (SELECT DISTINCT CAST(uid AS INTEGER) AS uid, CAST(mid AS INTEGER) AS mid FROM movie_ratings
          WHERE uid IS NOT NULL AND mid IS NOT NULL)
SELECT p.uid, p.mid, list_dot_product(uf.features, mf.features) AS prediction
FROM pairs p JOIN uf ON p.uid = uf.uid JOIN mf ON p.mid = mf.mid"""


def _time_split(spark: SparkSession, folder: str) -> DataFrame:
    return R.time_split(I.clean(spark, folder))


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Per-row error of the published model on the time-split test side."""
    test = R.side(_time_split(spark, folder), "test")
    return V.prediction_errors(test, I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"))


PREDICTION_ERRORS_CTE = TIME_SPLIT_CTE + ",\n" + FACTORS_CTE + """,
errors AS (
    SELECT t.uid, t.mid, t.rating, list_dot_product(uf.features, mf.features) AS prediction
    FROM labelled t JOIN uf ON t.uid = uf.uid JOIN mf ON t.mid = mf.mid WHERE t.split = 'test'
)"""

PREDICTION_ERRORS_SQL = "WITH " + PREDICTION_ERRORS_CTE + """
SELECT uid, mid, rating, prediction, prediction - rating AS error,
       (prediction - rating) * (prediction - rating) AS squared_error FROM errors"""


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the published model on the test side, scored-rows and all-rows divisors."""
    test = R.side(_time_split(spark, folder), "test")
    return V.rmse(test, I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"))


RMSE_CTE = PREDICTION_ERRORS_CTE + """,
metric AS (
    SELECT (SELECT count(*) FROM labelled WHERE split = 'test') AS n_test,
           (SELECT count(*) FROM errors) AS n_scored,
           (SELECT sum((prediction - rating) * (prediction - rating)) FROM errors) AS sse
)"""

RMSE_SQL = "WITH " + RMSE_CTE + """
SELECT n_test, n_scored,
       CASE WHEN n_scored > 0 THEN sqrt(sse / n_scored) END AS rmse,
       CASE WHEN n_scored > 0 AND n_test > 0 THEN sqrt(sse / n_test) END AS rmse_all
FROM metric"""


def mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE of predicting the mean training rating, on the time split."""
    return V.mean_baseline_rmse(_time_split(spark, folder))


BASELINE_PARTS = """
base AS (
    SELECT (SELECT avg(rating) FROM labelled WHERE split = 'train') AS train_mean,
           (SELECT count(*) FROM labelled WHERE split = 'test') AS n_test
),
baseline AS (
    SELECT train_mean, n_test,
           (SELECT sqrt(avg((l.rating - b.train_mean) * (l.rating - b.train_mean)))
            FROM labelled l WHERE l.split = 'test') AS baseline_rmse
    FROM base b
)"""

BASELINE_CTE = TIME_SPLIT_CTE + ",\n" + BASELINE_PARTS

MEAN_BASELINE_RMSE_SQL = "WITH " + BASELINE_CTE + "\nSELECT train_mean, n_test, baseline_rmse FROM baseline"


def baseline_improvement(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage by which the published model's test RMSE beats the mean baseline."""
    return V.baseline_improvement(_time_split(spark, folder), I.table(spark, folder, "user_factors"),
                                  I.table(spark, folder, "movie_factors"))


BASELINE_IMPROVEMENT_SQL = "WITH " + RMSE_CTE + ",\n" + BASELINE_PARTS + """
SELECT CASE WHEN m.n_scored > 0 THEN sqrt(m.sse / m.n_scored) END AS model_rmse,
       b.baseline_rmse,
       CASE WHEN m.n_scored > 0 AND b.baseline_rmse IS NOT NULL AND b.baseline_rmse <> 0
            THEN (b.baseline_rmse - sqrt(m.sse / m.n_scored)) / b.baseline_rmse * 100 END AS improvement_pct
FROM metric m, baseline b"""

# ---------------------------------------------------------------- recommendations


def recommend_for_all_users(spark: SparkSession, folder: str, mode: str = "errorifexists",
                            location: str | None = None) -> DataFrame:
    """Top 5 movies per user by predicted score, written as the recommendation table and read back."""
    recs = C.recommend_for_all_users(I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"), n=5)
    target = location or run_folder(spark, "recommendations")
    TB.write_table(recs, target, mode=mode)
    return spark.read.parquet(target)


RECOMMEND_FOR_ALL_USERS_SQL = "WITH " + TOP5_CTE + "\nSELECT uid, mid, rating, rank FROM top5"


def recommend_for_user(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 movies for the smallest user id with factors."""
    return C.recommend_for_users(I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"),
                                 I.smallest_user(spark, folder), n=5)


RECOMMEND_FOR_USER_SQL = "WITH " + TOP5_CTE + """
SELECT uid, mid, rating, rank FROM top5 WHERE uid = (SELECT min(uid) FROM user_factors)"""


def user_relations(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The 10 users of most similar taste for every user, as published."""
    location = location or f"{run_folder(spark, 'user-relations')}/user_relations"
    relations = U.user_relations(I.table(spark, folder, "user_factors"))
    TB.write_table(relations, location)
    return TB.read_table(spark, location, relations.schema)


def recommend_users_for_item(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 users for the most-rated movie."""
    return C.recommend_users_for_items(I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"),
                                       n=5, items=I.most_rated_movie(spark, folder))


USERS_FOR_ITEMS_CTE = FACTORS_CTE + """,
scores AS (SELECT mf.mid, uf.uid, list_dot_product(uf.features, mf.features) AS rating FROM uf, mf),
top_users AS (
    SELECT mid, uid, rating, CAST(rank AS INTEGER) AS rank FROM (
        SELECT *, row_number() OVER (PARTITION BY mid ORDER BY rating DESC, uid) AS rank FROM scores
    ) WHERE rank <= 5
)"""

RECOMMEND_USERS_FOR_ITEM_SQL = "WITH " + USERS_FOR_ITEMS_CTE + ",\n" + MOST_RATED_CTE + """
SELECT t.mid, t.uid, t.rating, t.rank FROM top_users t JOIN most_rated m ON t.mid = m.mid"""


def recommend_users_for_all_items(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 users for every movie with factors."""
    return C.recommend_users_for_items(I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"), n=5)


RECOMMEND_USERS_FOR_ALL_ITEMS_SQL = "WITH " + USERS_FOR_ITEMS_CTE + "\nSELECT mid, uid, rating, rank FROM top_users"


def recommend_excluding_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 movies per user, leaving out every movie the user appears with in the rating table."""
    return C.recommend_for_all_users(I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"),
                                     n=5, exclude=I.table(spark, folder, "movie_ratings"))


RECOMMEND_EXCLUDING_RATED_SQL = "WITH " + FACTORS_CTE + """,
rated AS (SELECT DISTINCT CAST(uid AS INTEGER) AS uid, CAST(mid AS INTEGER) AS mid FROM movie_ratings
          WHERE uid IS NOT NULL AND mid IS NOT NULL),
scores AS (
    SELECT uf.uid, mf.mid, list_dot_product(uf.features, mf.features) AS rating FROM uf, mf
    WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.uid = uf.uid AND r.mid = mf.mid)
)
SELECT uid, mid, rating, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY rating DESC, mid) AS rank FROM scores
) WHERE rank <= 5"""


def flatten_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's nested top-5 list flattened to rows with the constant score 0.0."""
    recs = C.recommend_for_all_users(I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"), n=5)
    return C.flatten_recommendations(C.nest_recommendations(recs), constant_score=0.0)


FLATTEN_RECOMMENDATIONS_SQL = "WITH " + TOP5_CTE + "\nSELECT uid, mid, 0.0 AS rating, rank AS position FROM top5"


def recommend_from_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's best-rated streamed movies replaced by their nearest neighbours."""
    best = E.best_rated_items(I.accepted_events(spark, folder))
    nearest = S.nearest_items(S.similar_items(I.table(spark, folder, "movie_factors"), k=10))
    return C.recommend_from_recent(best, nearest)


RECOMMEND_FROM_RECENT_SQL = "WITH " + BEST_RATED_ITEMS_CTE + ",\n" + SIMILAR_ITEMS_CTE + """
SELECT b.uid, n.sim_id AS mid, b.rating FROM best b JOIN nearest n ON b.mid = n.mid"""


def recommend_from_recent_with_self(spark: SparkSession, folder: str) -> DataFrame:
    """The same with self-including neighbour lists and a NULL row for unmatched movies."""
    best = E.best_rated_items(I.accepted_events(spark, folder))
    nearest = S.nearest_items(S.similar_items(I.table(spark, folder, "movie_factors"), k=10, include_self=True))
    return C.recommend_from_recent(best, nearest, keep_unmatched=True)


RECOMMEND_FROM_RECENT_WITH_SELF_SQL = "WITH " + BEST_RATED_ITEMS_CTE + ",\n" + COSINE_CTE + """,
with_self AS (
    SELECT mid, sim_id, similarity FROM (
        SELECT *, row_number() OVER (PARTITION BY mid ORDER BY similarity DESC, sim_id) AS rank FROM pairs
    ) WHERE rank <= 10
),
nearest_self AS (
    SELECT mid, sim_id FROM (SELECT *, max(similarity) OVER (PARTITION BY mid) AS mx FROM with_self)
    WHERE similarity = mx
)
SELECT b.uid, n.sim_id AS mid, b.rating FROM best b LEFT JOIN nearest_self n ON b.mid = n.mid"""


def recommend_from_best_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every movie each user rated at their maximum, over the whole history."""
    nearest = S.nearest_items(S.similar_items(I.table(spark, folder, "movie_factors"), k=10))
    return C.recommend_from_best_rated(I.clean(spark, folder), nearest)


RECOMMEND_FROM_BEST_RATED_SQL = "WITH " + CLEAN_RATINGS_CTE + ",\n" + SIMILAR_ITEMS_CTE + """,
top_rated AS (
    SELECT uid, mid, rating FROM (SELECT *, max(rating) OVER (PARTITION BY uid) AS mx FROM clean) WHERE rating = mx
)
SELECT t.uid, t.mid AS from_mid, n.sim_id AS mid, t.rating FROM top_rated t JOIN nearest n ON t.mid = n.mid"""


def merge_recommendations(spark: SparkSession, folder: str, mode: str = "errorifexists",
                          location: str | None = None) -> DataFrame:
    """Offline top 5 and real-time rows merged per user, real-time first; written and read back."""
    offline = C.recommend_for_all_users(I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"), n=5)
    realtime = recommend_from_recent(spark, folder)
    merged = C.merge_recommendations(offline, realtime)
    target = location or run_folder(spark, "merged-recommendations")
    TB.write_table(merged, target, mode=mode)
    return spark.read.parquet(target)


MERGE_RECOMMENDATIONS_SQL = "WITH " + TOP5_CTE + ",\n" + BEST_RATED_ITEMS_CTE + ",\n" + SIMILAR_ITEMS_CTE + """,
realtime AS (SELECT b.uid, n.sim_id AS mid, b.rating FROM best b JOIN nearest n ON b.mid = n.mid),
rows_ AS (
    SELECT uid, mid, rating, 'offline' AS source FROM top5
    UNION ALL SELECT uid, mid, rating, 'realtime' AS source FROM realtime
)
SELECT uid, mid, rating, source,
       CAST(row_number() OVER (PARTITION BY uid ORDER BY CASE WHEN source = 'realtime' THEN 0 ELSE 1 END,
                                                     rating DESC, mid) AS INTEGER) AS position
FROM rows_"""

# ---------------------------------------------------------------- item-based collaborative filtering


def _clean_checkpointed(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned ratings written once to the shared checkpoint folder (read several times)."""
    return materialize(I.clean(spark, folder).select("uid", "mid", "rating"), "clean-ratings")


def item_cf_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 movies per movie by cosine over users' cleaned ratings."""
    return S.item_cf_neighbours(_clean_checkpointed(spark, folder), k=10)


ITEM_CF_CTE = CLEAN_RATINGS_CTE + """,
norms AS (SELECT mid, sqrt(sum(rating * rating)) AS n FROM clean GROUP BY mid),
co AS (
    SELECT a.mid, b.mid AS sim_id, sum(a.rating * b.rating) AS dot, count(*) AS n_common
    FROM clean a JOIN clean b ON a.uid = b.uid AND a.mid <> b.mid GROUP BY a.mid, b.mid
),
cf AS (
    SELECT co.mid, co.sim_id, co.dot / (na.n * nb.n) AS similarity, co.n_common
    FROM co JOIN norms na ON co.mid = na.mid JOIN norms nb ON co.sim_id = nb.mid
),
neighbours AS (
    SELECT mid, sim_id, similarity, CAST(rank AS INTEGER) AS rank, n_common FROM (
        SELECT *, row_number() OVER (PARTITION BY mid ORDER BY round(similarity, 9) DESC, sim_id) AS rank FROM cf
    ) WHERE rank <= 10
)"""

ITEM_CF_NEIGHBOURS_SQL = "WITH " + ITEM_CF_CTE + "\nSELECT mid, sim_id, similarity, rank, n_common FROM neighbours"


def item_cf_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Top 5 unrated movies per user by similarity-weighted ratings of neighbouring movies."""
    ratings = _clean_checkpointed(spark, folder)
    neighbours = materialize(S.item_cf_neighbours(ratings, k=10), "neighbours")
    return C.item_cf_recommend(ratings, neighbours, n=5)


ITEM_CF_RECOMMEND_SQL = "WITH " + ITEM_CF_CTE + """,
cand AS (
    SELECT c.uid, n.mid, sum(n.similarity * c.rating) / sum(n.similarity) AS rating
    FROM clean c JOIN neighbours n ON c.mid = n.sim_id GROUP BY c.uid, n.mid
),
unrated AS (
    SELECT * FROM cand WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.uid = cand.uid AND c.mid = cand.mid)
)
SELECT uid, mid, rating, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY round(rating, 9) DESC, mid) AS rank FROM unrated
) WHERE rank <= 5"""

# ---------------------------------------------------------------- model tables


def factor_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Factors of the smallest user id and of the most-rated movie."""
    from reelrank.operators.training import factor_lookup as lookup

    return lookup(I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"),
                  I.smallest_user(spark, folder), I.most_rated_movie(spark, folder))


FACTOR_LOOKUP_SQL = "WITH " + MOST_RATED_CTE + """
SELECT 'user' AS side, CAST(uid AS INTEGER) AS id, features FROM user_factors
WHERE uid = (SELECT min(uid) FROM user_factors)
UNION ALL
SELECT 'movie' AS side, CAST(f.mid AS INTEGER) AS id, f.features FROM movie_factors f JOIN most_rated m ON f.mid = m.mid"""


def publish_similar_items(spark: SparkSession, folder: str, location: str | None = None,
                          mode: str = "errorifexists") -> DataFrame:
    """Write the similar-movies table the real-time job reads (refusing to overwrite) and read it back."""
    target = location or run_folder(spark, "similar-items")
    sims = S.similar_items(I.table(spark, folder, "movie_factors"), k=10)
    TB.write_table(sims, target, mode=mode)
    return TB.read_table(spark, target, TB.SIMILAR_ITEMS_SCHEMA)


PUBLISH_SIMILAR_ITEMS_SQL = SIMILAR_ITEMS_SQL


def export_similar_csv(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Export the similar-movies table as CSV files with a header and read them back."""
    target = location or run_folder(spark, "similar-items-csv")
    TB.export_csv(S.similar_items(I.table(spark, folder, "movie_factors"), k=10), target)
    return TB.read_csv(spark, target, TB.SIMILAR_ITEMS_SCHEMA)


EXPORT_SIMILAR_CSV_SQL = SIMILAR_ITEMS_SQL


# ---------------------------------------------------------------- catalogue


def catalogue_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue entries sharing an external id with another entry, mapped to one canonical id."""
    return K.catalogue_duplicates(I.table(spark, folder, "movies"))


CATALOGUE_DUPLICATES_SQL = r"""
WITH m AS (
    SELECT CAST(mid AS INTEGER) AS mid, imdb_id,
           lower(trim(regexp_replace(title, '[ \t\n\r]+', ' ', 'g'))) AS t
    FROM movies WHERE imdb_id IS NOT NULL
),
g AS (SELECT imdb_id, min(mid) AS canonical_mid, count(*) AS n_entries FROM m GROUP BY imdb_id HAVING count(*) > 1)
SELECT m.mid, m.imdb_id, g.canonical_mid, g.n_entries, m.t = c.t AS same_title
FROM m JOIN g ON m.imdb_id = g.imdb_id JOIN m c ON c.mid = g.canonical_mid"""


def recommendations_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The top 5 movies per user with their catalogue title, release year and poster."""
    recs = C.recommend_for_all_users(I.table(spark, folder, "user_factors"), I.table(spark, folder, "movie_factors"), n=5)
    return K.with_titles(recs, I.table(spark, folder, "movies"))


RECOMMENDATIONS_WITH_TITLES_SQL = "WITH " + TOP5_CTE + """
SELECT t.uid, t.mid, t.rating, t.rank, m.title, m.release_year, m.poster
FROM top5 t LEFT JOIN movies m ON t.mid = m.mid"""


def unify_movie_ids(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Ratings of films that were entered twice, brought together under one movie id.

    Writes ``ratings`` and ``movies`` (the catalogue with one row per film) under ``location`` and
    returns the ratings.
    """
    target = location or run_folder(spark, "unified")
    movies = I.table(spark, folder, "movies")
    films = K.film_ids(movies)
    TB.write_table(movies.join(films, "mid", "left_anti"), f"{target}/movies")
    TB.write_table(K.unify_ratings(I.table(spark, folder, "movie_ratings"), films), f"{target}/ratings")
    return spark.read.parquet(f"{target}/ratings")


UNIFY_MOVIE_IDS_SQL = r"""
WITH films AS (
    SELECT mid, min(mid) OVER (PARTITION BY imdb_id) AS film FROM movies WHERE regexp_matches(imdb_id, '\S')
),
placed AS (
    SELECT r.uid, coalesce(f.film, r.mid) AS film, r.rating, r.rated_at, r.id, r.mid
    FROM movie_ratings r LEFT JOIN films f ON r.mid = f.mid
    WHERE r.uid IS NOT NULL AND r.mid IS NOT NULL AND NOT isnan(r.rating) AND r.rating BETWEEN 0.5 AND 5
)
SELECT CAST(uid AS INTEGER) AS uid, CAST(film AS INTEGER) AS mid, rating, rated_at, id, CAST(mid AS INTEGER) AS from_mid
FROM (SELECT *, row_number() OVER (PARTITION BY uid, film ORDER BY rated_at DESC NULLS LAST, id DESC) AS place FROM placed)
WHERE place = 1"""


def top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The chart of the 250 best-rated films; a film entered twice stands in it once."""
    movies = I.table(spark, folder, "movies")
    return K.top_movies(K.unify_ratings(I.table(spark, folder, "movie_ratings"), K.film_ids(movies)), movies)


TOP_MOVIES_SQL = "WITH unified AS (" + UNIFY_MOVIE_IDS_SQL + """),
films AS (SELECT mid, sum(rating) AS total, count(*) AS n_ratings FROM unified GROUP BY mid),
scored AS (
    SELECT f.mid, m.title, n_ratings, total / n_ratings AS mean_rating,
           (total + 100 * (SELECT avg(rating) FROM unified)) / (n_ratings + 100) AS score
    FROM films f JOIN movies m ON f.mid = m.mid
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 12) DESC, mid) AS INTEGER) AS rank, * FROM scored ORDER BY rank LIMIT 250"""


def recommend_new_movies(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """For each user, the five most promising movies that are newer than the model.

    Their vectors follow from their first ratings.  Writes ``movie_factors`` and
    ``recommendations`` under ``location`` and returns the recommendations.
    """
    target = location or run_folder(spark, "new-movies")
    users, known = I.table(spark, folder, "user_factors"), C.movie_vectors(I.table(spark, folder, "movie_factors"))
    newer = I.clean(spark, folder).join(known, "mid", "left_anti")
    TB.write_table(N.fold_in_movies(newer, users), f"{target}/movie_factors")
    TB.write_table(C.recommend_for_all_users(users, spark.read.parquet(f"{target}/movie_factors"), 5), f"{target}/recommendations")
    return spark.read.parquet(f"{target}/recommendations")


def rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings, their mean and the share stored late for each month, to decide when to retrain."""
    return R.rating_drift(I.table(spark, folder, "movie_ratings"), I.table(spark, folder, "rating_inserts"))


RATING_DRIFT_SQL = """
WITH r AS (
    SELECT DISTINCT id, rated_at, rating FROM movie_ratings
    WHERE uid IS NOT NULL AND mid IS NOT NULL AND rated_at IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5
)
SELECT CAST(date_trunc('month', timezone('UTC', r.rated_at)) AS DATE) AS month, count(*) AS n_ratings,
       avg(r.rating) AS mean_rating, avg(CAST(i.stored_at > r.rated_at + INTERVAL 1 HOUR AS INTEGER)) AS late_share
FROM r LEFT JOIN rating_inserts i ON r.id = i.id GROUP BY 1"""
