"""Tables published while jobs read them, fold-in of new ratings, and retraining on the stream."""

import os
import time

import numpy as np
import pyarrow as pa
import pytest

from reelrank.operators import foldin


def solved_directly(ratings, factors, reg=0.1):
    """The vector of one user's ``{mid: rating}``."""
    known = sorted(mid for mid in ratings if mid in factors)
    y = np.array([factors[mid] for mid in known])
    return np.linalg.solve(y.T @ y + reg * len(known) * np.eye(y.shape[1]), y.T @ np.array([ratings[mid] for mid in known]))


@pytest.mark.parametrize("cells", [1, 40, 1 << 21])
def test_vectors_equal_a_direct_solution_however_rows_are_cut(monkeypatch, cells):
    monkeypatch.setattr(foldin, "CELLS_AT_ONCE", cells)
    rng = np.random.default_rng(1)
    factors = {mid: rng.normal(size=3) for mid in range(30)}
    rated = {uid: {int(mid): float(rng.integers(1, 6)) for mid in rng.choice(30, uid * 5 + 1, replace=False)} for uid in range(5)}
    rows = [(uid, rating, factors[mid].tolist()) for uid, own in rated.items() for mid, rating in own.items()]
    table = pa.table({"uid": pa.array([r[0] for r in rows], pa.int32()), "rating": [r[1] for r in rows], "features": [r[2] for r in rows]})
    found = [row for batch in foldin._solver(0.1)(iter(table.to_batches(max_chunksize=7))) for row in batch.to_pylist()]
    assert [row["uid"] for row in found] == list(rated)
    for row in found:
        assert row["features"] == pytest.approx(solved_directly(rated[row["uid"]], factors))
