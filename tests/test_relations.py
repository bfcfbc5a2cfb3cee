"""Users of like taste, compared with a full product."""

import numpy as np
import pytest

from reelrank.operators import relations


def related(spark, vectors, **options):
    frame = spark.createDataFrame([(uid, [float(x) for x in v]) for uid, v in vectors.items()], "uid long, features array<double>")
    found = {uid: [] for uid in vectors}
    for row in relations.user_relations(frame, **options).orderBy("uid", "rank").collect():
        found[row["uid"]].append((row["sim_uid"], row["similarity"]))
        assert row["rank"] == len(found[row["uid"]])
    return found


def cosine(a, b):
    norms = np.linalg.norm(a) * np.linalg.norm(b)
    return float(np.dot(a, b) / norms) if norms else -1.0


def by_hand(vectors, k):
    return {
        uid: sorted(((other, cosine(v, w)) for other, w in vectors.items() if other != uid), key=lambda r: (-round(r[1], 12), r[0]))[:k]
        for uid, v in vectors.items()
    }


@pytest.mark.parametrize("size", [0, 1, 3, 60])
def test_small_tables_with_copies_and_zero_vectors(spark, size):
    """Made-up users: a third of them alike, some without any taste."""
    rng = np.random.default_rng(size)
    vectors = {100 - i: [1.0, 2.0, 2.0] if i % 3 == 0 else [0.0] * 3 if i % 10 == 1 else rng.normal(size=3) for i in range(size)}
    found, expected = related(spark, vectors, k=4), by_hand(vectors, 4)
    for uid in vectors:
        assert [other for other, _ in found[uid]] == [other for other, _ in expected[uid]]
        assert [s for _, s in found[uid]] == pytest.approx([s for _, s in expected[uid]])


def test_the_index_finds_nine_of_ten(spark, monkeypatch):
    """Small cells and blocks, so that most users are never compared."""
    monkeypatch.setattr(relations, "CELL_ROWS", 40)
    monkeypatch.setattr(relations, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(8)
    tastes = rng.normal(size=(30, 6))
    vectors = {uid: tastes[uid % 30] + rng.normal(size=6) * 0.4 for uid in range(1500)}
    found, expected = related(spark, vectors, k=5), by_hand(vectors, 5)
    good = [s >= expected[uid][-1][1] - 1e-9 for uid in vectors for _, s in found[uid]]
    assert len(good) == 7500 and np.mean(good) > 0.9


def test_found_directions_are_named_by_a_user(spark):
    """Long keys in the lists of candidates are most of what the search moves."""
    rows = [(bytes([i]) * 16, i, [1.0, float(i)]) for i in range(5)]
    found = relations._closest_directions(spark.createDataFrame(rows, "id binary, uid int, features array<double>"), 2, 2)
    assert dict(found.dtypes) == {"id": "binary", "other": "int", "similarity": "double"}
    assert {row["other"] for row in found.collect()} <= set(range(5))
