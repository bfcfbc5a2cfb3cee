"""Small hand-made cases with worked-out answers: similarity, one real-time batch,
malformed lines, scoring and error."""

import datetime
import math

import pytest

from reelrank.operators import catalogue as K
from reelrank.operators import events as E
from reelrank.operators import ratings as R
from reelrank.operators import recommend as C
from reelrank.operators import similarity as S

ITEMS = [(1, [1.0, 0.0]), (2, [4.0, 3.0]), (3, [0.0, 2.0]), (4, [-1.0, 0.0]), (5, [0.0, 0.0])]
COSINE = {
    1: {1: 1, 2: 0.8, 3: 0, 4: -1, 5: -1},
    2: {1: 0.8, 2: 1, 3: 0.6, 4: -0.8, 5: -1},
    3: {1: 0, 2: 0.6, 3: 1, 4: 0, 5: -1},
    4: {1: -1, 2: -0.8, 3: 0, 4: 1, 5: -1},
    5: {1: -1, 2: -1, 3: -1, 4: -1, 5: -1},
}


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "mid int, features array<double>")


@pytest.mark.parametrize("blocks", [{}, {"left_blocks": 2, "right_blocks": 3}])
def test_pair_similarity(spark, items, blocks):
    rows = S.item_pair_similarity(items, **blocks).collect()
    assert len(rows) == 25
    for r in rows:
        assert r.similarity == pytest.approx(COSINE[r.mid][r.sim_id], abs=1e-12)


@pytest.mark.parametrize("blocks", [{}, {"left_blocks": 3, "right_blocks": 2}])
def test_top_one_neighbour_breaks_ties_by_smaller_id(spark, items, blocks):
    got = {r.mid: r.sim_id for r in S.similar_items(items, k=1, **blocks).collect()}
    assert got == {1: 2, 2: 1, 3: 2, 4: 3, 5: 1}


def test_nearest_items_keeps_ties(spark, items):
    nearest = S.nearest_items(S.similar_items(items, k=10)).collect()
    got = sorted((r.mid, r.sim_id) for r in nearest)
    assert got == [(1, 2), (2, 1), (3, 2), (4, 3), (5, 1), (5, 2), (5, 3), (5, 4)]
    with_self = S.nearest_items(S.similar_items(items, k=10, include_self=True)).collect()
    got = sorted((r.mid, r.sim_id) for r in with_self)
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 1), (5, 2), (5, 3), (5, 4), (5, 5)]


# Made-up rating messages for the test, including a heartbeat and an unknown movie.
LINES = ["1::1::5", "1::3::3", "2::2::4", "2::3::4", "3::99::5", "4::1::2::978300760", "heartbeat"]


def _batch(spark, lines):
    msgs = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "msg_id long, value string")
    return E.parse_event_lines(E.filter_event_lines(msgs))


def test_one_realtime_batch(spark, items):
    accepted, rejects = _batch(spark, LINES)
    assert rejects.count() == 0
    best = E.best_rated_items(accepted)
    nearest = S.nearest_items(S.similar_items(items, k=10))
    got = sorted(tuple(r) for r in C.recommend_from_recent(best, nearest).collect())
    assert got == [(1, 2, 5.0), (2, 1, 4.0), (2, 2, 4.0), (4, 2, 2.0)]
    nearest_self = S.nearest_items(S.similar_items(items, k=10, include_self=True))
    got = sorted(C.recommend_from_recent(best, nearest_self, keep_unmatched=True).collect(),
                 key=lambda r: (r.uid, r.mid if r.mid is not None else -1))
    assert [tuple(r) for r in got] == [(1, 1, 5.0), (2, 2, 4.0), (2, 3, 4.0), (3, None, 5.0), (4, 1, 2.0)]


def test_malformed_lines_are_quarantined(spark):
    # Deliberately malformed lines, made up for the test.
    accepted, rejects = _batch(spark, ["5::1::4.5", "6::x::3", "7::1", "7::1::", "8::1::NaN", "3000000000::1::3",
                                       "+9::-2::+3", " 9::1::3", "9::1::4.", "9::1::1e3", "9::1::３"])
    assert sorted((r.uid, r.mid, r.rating) for r in accepted.collect()) == [(5, 1, 4.5), (9, -2, 3.0)]
    reasons = {r.value: r.reason for r in rejects.collect()}
    assert reasons == {
        "6::x::3": "bad_mid", "7::1": "missing_field", "7::1::": "missing_field", "8::1::NaN": "bad_rating",
        "3000000000::1::3": "bad_uid", " 9::1::3": "bad_uid", "9::1::4.": "bad_rating", "9::1::1e3": "bad_rating",
        "9::1::３": "bad_rating",
    }


def test_event_time_from_fourth_field(spark):
    accepted, _ = _batch(spark, ["1::2::3::978300760", "1::2::3::x", "1::2::3::99999999999999999999"])
    times = sorted((r.msg_id, r.event_time) for r in accepted.collect())
    assert times[0][1] == datetime.datetime(2000, 12, 31, 22, 12, 40)
    assert times[1][1] is None and times[2][1] is None


def test_monthly_drift_and_unified_films(spark):
    """Made-up ratings: a repeated row, a late one, one without a storage time, and a film entered twice."""
    ratings = spark.sql("""
        SELECT * FROM VALUES (1L, 1L, 10L, 4D, timestamp'2024-01-31 23:30:00Z'), (1L, 1L, 10L, 4D, timestamp'2024-01-31 23:30:00Z'),
        (2L, 1L, 11L, 2D, timestamp'2024-01-05 00:00:00Z'), (3L, 2L, 11L, 5D, timestamp'2024-02-01 00:00:00Z'),
        (4L, 2L, 12L, 9D, timestamp'2024-02-01 00:00:00Z') AS t(id, uid, mid, rating, rated_at)""")
    stored = spark.sql("SELECT * FROM VALUES (1L, timestamp'2024-02-01 00:30:01Z'), (2L, timestamp'2024-01-05 01:00:00Z') AS t(id, stored_at)")
    months = {(r.month.isoformat(), r.n_ratings, r.mean_rating, r.late_share) for r in R.rating_drift(ratings, stored).collect()}
    assert months == {("2024-01-01", 2, 3.0, 0.5), ("2024-02-01", 1, 5.0, None)}
    movies = spark.createDataFrame([(10, "tt1"), (11, "tt1"), (12, " "), (13, " "), (14, None)], "mid long, imdb_id string")
    films = K.film_ids(movies)
    assert [tuple(r) for r in films.collect()] == [(11, 10)]
    kept = K.unify_ratings(ratings, films).select("uid", "mid", "rating", "from_mid").collect()
    assert sorted(tuple(r) for r in kept) == [(1, 10, 4.0, 10), (2, 10, 5.0, 11)]
