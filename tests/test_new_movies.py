"""Movies newer than the model: their vectors against a direct solution, and the lists made from them."""

import numpy as np
import pytest

from conftest import folder
from reelrank.operators.foldin import fold_in_movies
from reelrank.plans import batch, inputs as I


def test_vectors_solve_the_least_squares(spark):
    rng = np.random.default_rng(1)
    users = rng.normal(size=(30, 3))
    ratings = [(u, m, float(rng.integers(1, 11)) / 2) for m in (7, 8) for u in range(m * 3)] + [(99, 9, 4.0)]
    factors = spark.createDataFrame([(u, x.tolist()) for u, x in enumerate(users)], "uid int, features array<double>")
    found = {r["mid"]: r["features"] for r in fold_in_movies(spark.createDataFrame(ratings, "uid int, mid int, rating double"), factors).collect()}
    assert set(found) == {7, 8}  # user 99 has no factors
    for mid, vector in found.items():
        x = users[: mid * 3]
        r = np.array([rating for _, m, rating in ratings if m == mid])
        assert vector == pytest.approx(np.linalg.solve(x.T @ x + 0.1 * len(x) * np.eye(3), x.T @ r))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_only_movies_without_factors_are_listed(spark, data, tmp_path):
    listed = batch.recommend_new_movies(spark, folder(data), str(tmp_path / "new"))
    new = spark.read.parquet(str(tmp_path / "new/movie_factors"))
    assert listed.join(I.table(spark, folder(data), "movie_factors"), "mid", "left_semi").count() == 0
    users = I.table(spark, folder(data), "user_factors").select("uid").distinct().count()
    assert listed.count() == users * min(5, new.count())
