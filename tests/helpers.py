"""Comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if str(s.dtype).startswith("datetime"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.notna().any():
            first = s.dropna().iloc[0]
            if isinstance(first, (list, np.ndarray)):
                out[c] = s.map(lambda v: None if v is None else tuple(float(x) for x in v))
            elif isinstance(first, datetime.date):
                out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Equal as bags of rows, floats within tolerance."""
    got, exp = normalise(got), normalise(exp)
    assert sorted(got.columns) == sorted(exp.columns), (list(got.columns), list(exp.columns))
    cols = list(exp.columns)
    got = got[cols]
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    floats = [c for c in cols if got[c].dtype.kind == "f" or exp[c].dtype.kind == "f"]
    keys = [c for c in cols if c not in floats]
    # Sort by the exact columns first, then by rounded floats so near-equal values line up.
    g = got.assign(**{f"_r_{c}": got[c].astype(float).round(6) for c in floats})
    e = exp.assign(**{f"_r_{c}": exp[c].astype(float).round(6) for c in floats})
    order = keys + [f"_r_{c}" for c in floats]
    g = g.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    e = e.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in keys:
        gv, ev = g[c].tolist(), e[c].tolist()
        bad = [i for i, (a, b) in enumerate(zip(gv, ev)) if not (a == b or (_isnull(a) and _isnull(b)))]
        assert not bad, f"column {c} differs at {len(bad)} rows, first {gv[bad[0]]!r} vs {ev[bad[0]]!r}"
    for c in floats:
        gv = g[c].astype(float).to_numpy()
        ev = e[c].astype(float).to_numpy()
        both_nan = np.isnan(gv) & np.isnan(ev)
        close = np.isclose(gv, ev, rtol=rel, atol=abs_) | both_nan
        assert close.all(), f"column {c} differs at {int((~close).sum())} rows"


def _isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def assert_top_k(got: pd.DataFrame, exp: pd.DataFrame, group: str, item: str, score: str,
                 rel: float = 1e-9) -> None:
    """Equal top-k lists up to the order of items whose scores tie within ``rel``.

    Per group and rank the scores must agree; an item may differ from the expected one only
    when the expected list holds an item of the same score at that rank's tie level.
    """
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    g = got.sort_values([group, "rank"]).reset_index(drop=True)
    e = exp.sort_values([group, "rank"]).reset_index(drop=True)
    assert (g[group].to_numpy() == e[group].to_numpy()).all()
    assert (g["rank"].to_numpy() == e["rank"].to_numpy()).all()
    assert np.allclose(g[score].astype(float), e[score].astype(float), rtol=rel, atol=1e-12)
    mismatch = g[item].to_numpy() != e[item].to_numpy()
    for i in np.flatnonzero(mismatch):
        key, s = e.at[i, group], float(e.at[i, score])
        tied = e[(e[group] == key) & np.isclose(e[score].astype(float), s, rtol=rel, atol=1e-12)]
        boundary = tied["rank"].max() == e[e[group] == key]["rank"].max()
        assert boundary or g.at[i, item] in set(tied[item]), f"{group}={key} rank {g.at[i, 'rank']}"
