"""Every job stated in SQL returns the same rows as that SQL run by DuckDB."""

import pytest

from conftest import duck, folder
from helpers import assert_same_rows, assert_top_k
from reelrank.plans import batch

BATCH_JOBS = [
    "to_ratings", "clean_ratings", "count_rows", "time_split", "union_all",
    "filter_event_lines", "parse_event_lines", "reject_event_lines", "max_rating_per_user", "best_rated_items",
    "item_pair_similarity", "similar_items", "similar_items_with_self", "similar_to_item", "nearest_items",
    "max_similarity_per_item", "distinct_items", "publish_similar_items", "export_similar_csv",
    "predict_ratings", "prediction_errors", "rmse", "mean_baseline_rmse", "baseline_improvement",
    "recommend_for_all_users", "recommend_for_user", "recommend_users_for_item", "recommend_users_for_all_items",
    "recommend_excluding_rated", "flatten_recommendations", "merge_recommendations",
    "recommend_from_recent", "recommend_from_recent_with_self", "recommend_from_best_rated",
    "item_cf_neighbours", "item_cf_recommend", "factor_lookup", "catalogue_duplicates",
    "recommendations_with_titles", "unify_movie_ids", "rating_drift", "top_movies",
]

TOP_K = {
    "similar_items": ("mid", "sim_id", "similarity"),
    "similar_items_with_self": ("mid", "sim_id", "similarity"),
    "publish_similar_items": ("mid", "sim_id", "similarity"),
    "export_similar_csv": ("mid", "sim_id", "similarity"),
    "similar_to_item": ("mid", "sim_id", "similarity"),
    "recommend_for_all_users": ("uid", "mid", "rating"),
    "recommend_for_user": ("uid", "mid", "rating"),
    "recommend_excluding_rated": ("uid", "mid", "rating"),
    "recommend_users_for_item": ("mid", "uid", "rating"),
    "recommend_users_for_all_items": ("mid", "uid", "rating"),
    "item_cf_neighbours": ("mid", "sim_id", "similarity"),
    "item_cf_recommend": ("uid", "mid", "rating"),
    "recommendations_with_titles": ("uid", "mid", "rating"),
}


def _check(spark, module, name, data):
    path = folder(data)
    got = getattr(module, name)(spark, path).toPandas()
    exp = duck(path).execute(getattr(module, name.upper() + "_SQL")).df()
    if name in TOP_K:
        group, item, score = TOP_K[name]
        assert sorted(got.columns) == sorted(exp.columns)
        assert_top_k(got, exp, group, item, score)
    else:
        assert_same_rows(got, exp)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_job_matches_its_sql(spark, name, data):
    _check(spark, batch, name, data)
