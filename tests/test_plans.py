"""Physical plans: pushdown into the scans, no row-at-a-time Python, and the shuffles
each job is meant to have."""

import pytest

from conftest import folder
from reelrank.operators import recommend as C
from reelrank.plans import batch


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clean_ratings", "parse_event_lines", "similar_items", "recommend_for_all_users",
                                  "recommend_excluding_rated", "recommend_from_recent", "item_cf_recommend",
                                  "predict_ratings", "rmse"])
def test_no_row_at_a_time_python(spark, name):
    text = plan(getattr(batch, name)(spark, folder("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark):
    text = plan(batch.parse_event_lines(spark, folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(value), In(topic, [user-ratings,user-ratings-app]), StringContains(value,::)]" in text
    assert "ReadSchema: struct<msg_id:bigint,topic:string,value:string,received_at:timestamp>" in text
    text = plan(batch.to_ratings(spark, folder("sf0.001")))
    assert "IsNotNull(uid), IsNotNull(mid), IsNotNull(rating)" in text


def test_blocked_top_k_merges_with_a_group_limit(spark):
    users = spark.read.parquet(folder("sf0.001") + "/user_factors.parquet")
    movies = spark.read.parquet(folder("sf0.001") + "/movie_factors.parquet")
    text = plan(C.recommend_for_all_users(users, movies, n=5, left_blocks=2, right_blocks=3))
    assert "FlatMapCoGroupsInPandas" in text and "WindowGroupLimit" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_item_cf_scoring_shuffles_only_the_ratings(spark):
    text = plan(batch.item_cf_recommend(spark, folder("sf0.001")))
    assert "FlatMapGroupsInPandas" in text
    assert text.count("Exchange") == 1 and "Exchange hashpartitioning(_b#" in text
