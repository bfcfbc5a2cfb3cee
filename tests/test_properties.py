"""Property-based checks on generated inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelrank.operators import events as E
from reelrank.operators import similarity as S

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

vectors = st.lists(st.lists(st.integers(-3, 3).map(float), min_size=3, max_size=3), min_size=2, max_size=8)


@SETTINGS
@given(vecs=vectors)
def test_cosine_is_symmetric_and_bounded(spark, vecs):
    items = spark.createDataFrame([(i, v) for i, v in enumerate(vecs)], "mid int, features array<double>")
    sims = {(r.mid, r.sim_id): r.similarity for r in S.item_pair_similarity(items, left_blocks=2, right_blocks=2).collect()}
    assert len(sims) == len(vecs) ** 2
    for (a, b), s in sims.items():
        assert math.isclose(s, sims[(b, a)], abs_tol=1e-12)
        assert -1 - 1e-12 <= s <= 1 + 1e-12


ratings = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 6), st.sampled_from([1.0, 2.5, 3.0, 5.0, 9.0])),
                   min_size=1, max_size=25)


@SETTINGS
@given(rows=ratings)
def test_best_rated_rows_are_the_rows_at_each_users_maximum(spark, rows):
    df = spark.createDataFrame(rows, "uid int, mid int, rating double")
    got = sorted(tuple(r) for r in E.best_rated_items(df).select("uid", "mid", "rating").collect())
    top = {}
    for u, _, r in rows:
        top[u] = max(top.get(u, r), r)
    assert got == sorted(r for r in rows if r[2] == top[r[0]])


fields = st.sampled_from(["1", "+2", "-3", "4.5", "", "x", " 5", "NaN", "99999999999", "7.", "３", "0007"])


@SETTINGS
@given(parts=st.lists(fields, min_size=1, max_size=5))
def test_every_line_is_accepted_or_quarantined_once(spark, parts):
    # Made-up rating lines assembled from valid and invalid fields for the test.
    line = "::".join(parts)
    msgs = spark.createDataFrame([(1, line)], "msg_id long, value string")
    accepted, rejects = E.parse_event_lines(E.filter_event_lines(msgs))
    n_ok, n_bad = accepted.count(), rejects.count()
    if "::" not in line:
        assert n_ok == n_bad == 0
    else:
        assert n_ok + n_bad == 1
        ok = len(parts) >= 3 and all(p in {"1", "+2", "-3", "0007"} for p in parts[:2]) and parts[2] in {
            "1", "+2", "-3", "4.5", "0007", "99999999999"}
        assert (n_ok == 1) == ok
