"""Properties of the splits and of cleaning on the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import folder
from reelrank.operators import ratings as R
from reelrank.plans import inputs as I


@pytest.fixture(scope="module")
def clean(spark):
    return I.clean(spark, folder("sf0.01")).persist()


def _labels(df):
    return {(r.uid, r.mid): r.split for r in df.select("uid", "mid", "split").collect()}


def test_random_split_is_complete_and_within_tolerance(clean):
    labelled = R.random_split(clean)
    n = clean.count()
    assert labelled.count() == n
    assert labelled.select("uid", "mid").distinct().count() == n
    train = labelled.where(F.col("split") == "train").count()
    assert abs(train / n - 0.8) <= 4 * math.sqrt(0.16 / n)
    assert set(_labels(labelled).values()) == {"train", "validation"}


def test_split_ignores_partitioning_and_order(clean):
    a = _labels(R.random_split(clean))
    b = _labels(R.random_split(clean.repartition(7, "rating").orderBy(F.rand(5))))
    assert a == b
    assert a != _labels(R.random_split(clean, seed=1))


def test_three_way_split_shares(clean):
    labelled = R.three_way_split(clean)
    n = clean.count()
    counts = {r.split: r["count"] for r in labelled.groupBy("split").count().collect()}
    for name, p in [("train", 0.6), ("validation", 0.2), ("test", 0.2)]:
        assert abs(counts[name] / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_union_of_sides_is_the_input(clean):
    labelled = R.random_split(clean)
    back = R.union_all(R.side(labelled, "train"), R.side(labelled, "validation"))
    assert back.exceptAll(clean.select(*back.columns)).count() == 0
    assert clean.select(*back.columns).exceptAll(back).count() == 0


def test_time_split_puts_missing_times_in_train(spark):
    rows = spark.createDataFrame(
        [(1, 1, 3.0, None, 1), (1, 2, 3.0, "2024-10-31 23:59:59", 2), (1, 3, 3.0, "2024-11-01 00:00:00", 3)],
        "uid int, mid int, rating double, rated_at string, id long",
    ).withColumn("rated_at", F.to_timestamp("rated_at"))
    assert [r.split for r in R.time_split(rows).orderBy("id").collect()] == ["train", "train", "test"]


def test_clean_ratings_keeps_latest_valid_row(spark):
    rows = spark.createDataFrame(
        [
            (1, 1, 1, 4.0, "2024-01-01 00:00:00"),
            (2, 1, 1, 2.0, "2024-01-02 00:00:00"),
            (2, 1, 1, 2.0, "2024-01-02 00:00:00"),
            (3, 1, 1, float("nan"), "2024-01-03 00:00:00"),
            (4, 1, 1, 6.0, "2024-01-04 00:00:00"),
            (5, 1, 2, 3.0, None),
            (6, 1, 2, 1.0, None),
            (7, 1, 2, 5.0, "2023-01-01 00:00:00"),
            (8, None, 2, 5.0, "2025-01-01 00:00:00"),
            (9, 2, 3, 0.5, "2024-01-01 00:00:00"),
            (10, 2, 3, 0.5, "2024-01-01 00:00:00"),
        ],
        "id long, uid long, mid long, rating double, rated_at string",
    ).withColumn("rated_at", F.to_timestamp("rated_at"))
    got = sorted((r.uid, r.mid, r.rating, r.id) for r in R.clean_ratings(rows).collect())
    assert got == [(1, 1, 2.0, 2), (1, 2, 5.0, 7), (2, 3, 0.5, 10)]
