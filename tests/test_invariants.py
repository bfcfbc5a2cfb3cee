"""Results that must not depend on rounding, block layout or the size of the cluster."""

import numpy as np
import pytest

from reelrank.operators import similarity


@pytest.mark.parametrize("blocks", [(1, 1), (3, 2), (2, 5)])
def test_equal_vectors_tie_in_any_layout(spark, blocks):
    rng = np.random.default_rng(1)
    vectors = [rng.normal(size=10).tolist() for _ in range(60)]
    movies = spark.createDataFrame([(i, vectors[i % 60]) for i in range(180)], "mid int, features array<double>")
    nearest = similarity.nearest_items(similarity.similar_items(movies, left_blocks=blocks[0], right_blocks=blocks[1]))
    counts = {r["mid"]: r["count"] for r in nearest.groupBy("mid").count().collect()}
    assert counts == dict.fromkeys(range(180), 2)
