"""Blocked all-pairs kernels over factor tables.

Scoring every (left, right) pair of two factor tables -- users x movies for
recommendations, movies x movies for similarity -- is quadratic.  Instead of a cross
join, both sides are hashed into blocks; block pair (i, j) is one cogroup task that
multiplies the two blocks with NumPy and emits only what the caller needs (the exact
top k per left row, or every pair when the full matrix is the result).  Each left row
is copied to every right block and vice versa, so the shuffle carries
``n_left * right_blocks + n_right * left_blocks`` vectors, never ``n_left * n_right``.

When ``right_blocks`` is 1 every task sees the whole right side and its top k is final;
otherwise the per-block top k lists are merged with one ``row_number`` window, which
Spark runs as a ``WindowGroupLimit`` plus a sort per left key.

Ties are broken exactly: by score descending, then by right id ascending.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.session import ship_package

_CHUNK = 1024
_COLUMNS = 8192


def _matrix(features: pd.Series) -> np.ndarray:
    if len(features) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in features.values])


def _scores(a: np.ndarray, b: np.ndarray, kind: str) -> np.ndarray:
    d = a @ b.T
    if kind == "dot":
        return d
    na = np.sqrt(np.einsum("ij,ij->i", a, a))
    nb = np.sqrt(np.einsum("ij,ij->i", b, b))
    den = np.outer(na, nb)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(den != 0, d / den, -1.0)


def _ordered_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise dot products summed in a fixed order: equal rows give equal results anywhere."""
    total = np.zeros(len(a))
    for column in range(a.shape[1]):
        total += a[:, column] * b[:, column]
    return total


def _pair_scores(a: np.ndarray, b: np.ndarray, kind: str) -> np.ndarray:
    """The scores of ``_scores`` for rows in pairs, without its dependence on the block layout."""
    d = _ordered_dot(a, b)
    if kind == "dot":
        return d
    den = np.sqrt(_ordered_dot(a, a)) * np.sqrt(_ordered_dot(b, b))
    return np.divide(d, den, out=np.full(len(d), -1.0), where=den != 0)


def _top_k_rows(s: np.ndarray, right_ids: np.ndarray, k: int,
                rescore: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, ...]:
    """Exact top k per row of ``s`` (entries that are -inf are not candidates).

    With ``rescore`` (row and column indexes to scores), ``s`` only picks the candidates, with a
    margin for its rounding.
    """
    n_right = s.shape[1]
    if n_right > k:
        kth = np.partition(s, n_right - k, axis=1)[:, n_right - k]
        if rescore is not None:
            kth = kth - 1e-9 * np.maximum(1.0, np.abs(np.where(np.isfinite(kth), kth, 0.0)))
        mask = (s >= kth[:, None]) & np.isfinite(s)
    else:
        mask = np.isfinite(s)
    r, c = np.nonzero(mask)
    sc = s[r, c] if rescore is None else rescore(r, c)
    ids = right_ids[c]
    order = np.lexsort((ids, -sc, r))
    r, sc, ids = r[order], sc[order], ids[order]
    if len(r) == 0:
        return r, ids, sc, r
    start = np.r_[0, np.flatnonzero(np.diff(r)) + 1]
    counts = np.diff(np.r_[start, len(r)])
    rank = np.arange(len(r)) - np.repeat(start, counts) + 1
    keep = rank <= k
    return r[keep], ids[keep], sc[keep], rank[keep]


def _merged(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The top k per row over several lists of (row, right id, score, rank), and their new ranks."""
    r, ids, sc = (np.concatenate([part[i] for part in found]) for i in range(3))
    order = np.lexsort((ids, -sc, r))
    r, ids, sc = r[order], ids[order], sc[order]
    start = np.flatnonzero(np.r_[True, r[1:] != r[:-1]][:len(r)])
    rank = np.arange(len(r)) - np.repeat(start, np.diff(np.r_[start, len(r)])) + 1
    keep = rank <= k
    return r[keep], ids[keep], sc[keep], rank[keep]


def choose_blocks(n_left: int, n_right: int, parallelism: int,
                  left_rows: int = 131072, right_rows: int = 131072) -> tuple[int, int]:
    """Block counts: as few as fit in a task's memory, since every row is copied to all blocks of the
    other side, but enough tasks to fill the cluster."""
    right_blocks = max(1, math.ceil(n_right / right_rows))
    left_blocks = max(1, math.ceil(n_left / left_rows), math.ceil(2 * parallelism / right_blocks))
    left_blocks = min(left_blocks, max(1, n_left))
    return left_blocks, right_blocks


def _block(key: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(blocks)).cast("int")


def _with_blocks(df: DataFrame, key: str, own: str, own_n: int, other: str, other_n: int, prefix: str = "_l") -> DataFrame:
    return df.select(
        F.col(key).cast("long").alias(f"{prefix}key"),
        F.col("features").alias(f"{prefix}features"),
        _block(key, own_n).alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))).alias(other),
    )


def _cogroup(left: DataFrame, left_key: str, right: DataFrame, right_key: str,
             left_blocks: int, right_blocks: int, fn, schema: T.StructType,
             exclude: DataFrame | None = None) -> DataFrame:
    """Each pair of blocks as one group.  A pair in ``exclude`` goes to the one group that holds
    both its rows, as a left row that names the right id in ``_lexcluded`` and has no vector."""
    ship_package(left.sparkSession)
    lrep = _with_blocks(left, left_key, "_lb", left_blocks, "_rb", right_blocks, "_l")
    rrep = _with_blocks(right, right_key, "_rb", right_blocks, "_lb", left_blocks, "_r")
    if exclude is not None:
        lrep = lrep.withColumn("_lexcluded", F.lit(None).cast("long")).unionByName(exclude.select(
            F.col(left_key).cast("long").alias("_lkey"), F.lit(None).cast("array<double>").alias("_lfeatures"),
            _block(left_key, left_blocks).alias("_lb"), _block(right_key, right_blocks).alias("_rb"),
            F.col(right_key).cast("long").alias("_lexcluded"),
        ))
    return lrep.groupBy("_lb", "_rb").cogroup(rrep.groupBy("_lb", "_rb")).applyInPandas(fn, schema)


def _places(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted id stands in ``ids``; -1 if it doesn't."""
    order = np.argsort(ids, kind="stable")
    at = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)]
    return np.where(ids[at] == wanted, at, -1)


def _block_sizes(left: DataFrame, right: DataFrame, left_blocks, right_blocks) -> tuple[int, int]:
    if left_blocks is None or right_blocks is None:
        parallelism = left.sparkSession.sparkContext.defaultParallelism
        lb, rb = choose_blocks(left.count(), right.count(), parallelism)
        left_blocks = left_blocks or lb
        right_blocks = right_blocks or rb
    return left_blocks, right_blocks


def blocked_top_k(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    k: int,
    kind: str = "dot",
    exclude_self: bool = False,
    out_left: str = "left_id",
    out_right: str = "right_id",
    out_score: str = "score",
    left_blocks: int | None = None,
    right_blocks: int | None = None,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """For every left row, the ``k`` right rows with the highest score, ranked 1..k.

    ``left`` and ``right`` hold an id column and ``features`` (``array<double>``).
    ``kind`` is ``"dot"`` or ``"cosine"`` (cosine is -1 when either norm is 0).
    ``exclude_self`` drops the pair whose two ids are equal.  ``exclude`` holds
    pairs (columns ``left_key`` and ``right_key``) that are no candidates.
    Returns ``out_left int, out_right int, out_score double, rank int``.
    """
    left_blocks, right_blocks = _block_sizes(left, right, left_blocks, right_blocks)
    schema = T.StructType(
        [
            T.StructField(out_left, T.LongType()),
            T.StructField(out_right, T.LongType()),
            T.StructField(out_score, T.DoubleType()),
            T.StructField("rank", T.IntegerType()),
        ]
    )

    masked = exclude is not None

    def kernel(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if masked:
            named = lpdf["_lfeatures"].isna()
            excluded, lpdf = lpdf[named], lpdf[~named]
        if len(lpdf) == 0 or len(rpdf) == 0:
            return pd.DataFrame({f.name: pd.Series(dtype="int64" if f.name != out_score else "float64")
                                 for f in schema.fields})
        a = _matrix(lpdf["_lfeatures"])
        b = _matrix(rpdf["_rfeatures"])
        lids = lpdf["_lkey"].to_numpy(dtype=np.int64)
        rids = rpdf["_rkey"].to_numpy(dtype=np.int64)
        lengths = np.sqrt(np.einsum("ij,ij->i", b, b))
        longest_first = np.argsort(-lengths, kind="stable")
        b, rids, lengths = b[longest_first], rids[longest_first], lengths[longest_first]
        if masked:
            rows, columns = _places(lids, excluded["_lkey"].to_numpy(np.int64)), _places(rids, excluded["_lexcluded"].to_numpy(np.int64))
            order = np.argsort(rows, kind="stable")
            order = order[(rows[order] >= 0) & (columns[order] >= 0)]
            rows, columns = rows[order], columns[order]
        parts = []
        for start in range(0, len(lids), _CHUNK):
            own, own_ids = a[start:start + _CHUNK], lids[start:start + _CHUNK]
            reach = np.sqrt(np.einsum("ij,ij->i", own, own))
            least = np.full(len(own), -np.inf)  # a row's k-th score so far
            best: tuple[np.ndarray, ...] | None = None
            for first in range(0, len(rids), _COLUMNS):
                # No score exceeds the product of the two lengths, and the longest vectors come first.
                open_rows = np.arange(len(own))
                if kind == "dot" and best is not None:
                    open_rows = np.flatnonzero(~(reach * lengths[first] * (1 + 1e-9) + 1e-9 < least))
                    if not len(open_rows):
                        break
                mine, theirs, their_ids = own[open_rows], b[first:first + _COLUMNS], rids[first:first + _COLUMNS]
                s = _scores(mine, theirs, kind)
                if exclude_self:
                    s = np.where(own_ids[open_rows, None] == their_ids[None, :], -np.inf, s)
                if masked:
                    here = slice(*np.searchsorted(rows, [start, start + _CHUNK]))
                    at = np.full(len(own), -1)
                    at[open_rows] = np.arange(len(open_rows))
                    row, column = at[rows[here] - start], columns[here] - first
                    inside = (row >= 0) & (column >= 0) & (column < len(their_ids))
                    s[row[inside], column[inside]] = -np.inf

                def rescore(r: np.ndarray, c: np.ndarray, mine: np.ndarray = mine, theirs: np.ndarray = theirs) -> np.ndarray:
                    return _pair_scores(mine[r], theirs[c], kind)

                cut = least[open_rows]
                if np.isfinite(cut).all():  # then only what reaches a row's k-th score matters
                    r, c = np.nonzero(s >= (cut - 1e-9 * np.maximum(1.0, np.abs(cut)))[:, None])
                    found = open_rows[r], their_ids[c], rescore(r, c)
                else:
                    r, *found = _top_k_rows(s, their_ids, k, rescore)
                    found = open_rows[r], *found
                best = found if best is None else _merged([best[:3], found[:3]], k)
                full = best[3] == k
                least[best[0][full]] = best[2][full]
            r, ids, sc, rank = best
            parts.append(pd.DataFrame({out_left: lids[start:start + _CHUNK][r], out_right: ids,
                                       out_score: sc, "rank": rank.astype(np.int32)}))
        return pd.concat(parts, ignore_index=True)

    scored = _cogroup(left, left_key, right, right_key, left_blocks, right_blocks, kernel, schema, exclude)
    if right_blocks > 1:
        w = Window.partitionBy(out_left).orderBy(F.desc(out_score), F.asc(out_right))
        scored = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return scored.select(
        F.col(out_left).cast("int").alias(out_left),
        F.col(out_right).cast("int").alias(out_right),
        F.col(out_score),
        F.col("rank").cast("int").alias("rank"),
    )


def blocked_all_pairs(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    kind: str = "cosine",
    out_left: str = "left_id",
    out_right: str = "right_id",
    out_score: str = "score",
    left_blocks: int | None = None,
    right_blocks: int | None = None,
) -> DataFrame:
    """Every (left, right) pair with its score: used when the full matrix is the result."""
    left_blocks, right_blocks = _block_sizes(left, right, left_blocks, right_blocks)
    schema = T.StructType(
        [
            T.StructField(out_left, T.LongType()),
            T.StructField(out_right, T.LongType()),
            T.StructField(out_score, T.DoubleType()),
        ]
    )

    def kernel(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        if len(lpdf) == 0 or len(rpdf) == 0:
            return pd.DataFrame({out_left: pd.Series(dtype="int64"), out_right: pd.Series(dtype="int64"),
                                 out_score: pd.Series(dtype="float64")})
        a = _matrix(lpdf["_lfeatures"])
        b = _matrix(rpdf["_rfeatures"])
        lids = lpdf["_lkey"].to_numpy(dtype=np.int64)
        rids = rpdf["_rkey"].to_numpy(dtype=np.int64)
        parts = []
        for start in range(0, len(lids), _CHUNK):
            s = _scores(a[start:start + _CHUNK], b, kind)
            n_l, n_r = s.shape
            parts.append(pd.DataFrame({out_left: np.repeat(lids[start:start + _CHUNK], n_r),
                                       out_right: np.tile(rids, n_l), out_score: s.ravel()}))
        return pd.concat(parts, ignore_index=True)

    pairs = _cogroup(left, left_key, right, right_key, left_blocks, right_blocks, kernel, schema)
    return pairs.select(F.col(out_left).cast("int").alias(out_left),
                        F.col(out_right).cast("int").alias(out_right), F.col(out_score))
