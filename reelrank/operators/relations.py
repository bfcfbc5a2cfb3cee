"""Users of like taste, from an index of taste directions.

Comparing every user with every other is out of reach for many users, so directions are divided
into cells around centres that are fitted on a bounded sample.  A user is looked up in the cells
nearest to theirs and compared exactly with everybody there.  Users with the same direction are
looked up as one, so that no cell fills up with copies, and large cells are split among tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.blocks import blocked_top_k
from reelrank.operators.recommend import user_vectors
from reelrank.session import materialize, ship_package

SAMPLE = 50_000
MOST_CELLS = 4_096
CELL_ROWS = 400
BLOCK_ROWS = 8_192
ROUNDS = 12
PROBES = 8


def fit_centres(sample: np.ndarray, cells: int, seed: int = 0) -> np.ndarray:
    """Unit vectors that the rows of ``sample``, unit vectors too, gather around."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(ROUNDS):
        nearest = np.concatenate([np.argmax(part @ centres.T, axis=1) for part in np.array_split(sample, 1 + len(sample) // 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-300), centres)
    return centres


def _nearest_cells(centres: np.ndarray, probes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = min(probes, len(centres))
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                closeness = part["features"].flatten().to_numpy().reshape(len(part), -1) @ centres.T
                cells = np.argsort(-closeness, axis=1, kind="stable")[:, :most].astype(np.int32)
                offsets = np.arange(len(part) + 1, dtype=np.int32) * most
                yield pa.record_batch({
                    "id": part["id"], "uid": part["uid"], "features": part["features"],
                    "cells": pa.ListArray.from_arrays(offsets, pa.array(cells.ravel())),
                })

    return assign


def _search(most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each query of a cell, the ``most`` closest members of the cell."""
    def unit(table: pa.Table) -> np.ndarray:
        return table["features"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(queries: pa.Table, members: pa.Table) -> pa.Table:
        rows: list[np.ndarray] = [np.zeros(0, int)]
        found: list[np.ndarray] = [np.zeros(0, int)]
        closeness: list[np.ndarray] = [np.zeros(0)]
        if queries.num_rows and members.num_rows:
            asked, known = unit(queries), unit(members).T
            count = min(most, members.num_rows)
            for start in range(0, len(asked), 1024):
                close = asked[start : start + 1024] @ known
                best = np.argpartition(-close, count - 1, axis=1)[:, :count]
                rows.append(np.repeat(np.arange(start, start + len(close)), count))
                found.append(best.ravel())
                closeness.append(np.take_along_axis(close, best, axis=1).ravel())
        return pa.table({
            "id": queries["id"].take(pa.array(np.concatenate(rows))),
            "other": members["uid"].take(pa.array(np.concatenate(found))),
            "similarity": np.concatenate(closeness),
        })

    return search


def _closest_directions(directions: DataFrame, most: int, probes: int) -> DataFrame:
    """``id, other, similarity``: for each direction the ``most`` closest ones found, itself included.

    ``directions`` has ``id, uid, features``.  ``other`` is a ``uid``, since many rows name a direction and
    its user's number is a quarter as long as its id."""
    count = directions.count()
    sampled = directions.where(F.rand(0) < SAMPLE / max(count, 1)).limit(SAMPLE).select("features").toPandas()
    if sampled.empty:
        sampled = directions.limit(1).select("features").toPandas()
    if sampled.empty:
        return directions.select("id", F.col("uid").alias("other"), F.lit(0.0).alias("similarity"))
    centres = fit_centres(np.stack(sampled["features"]), min(MOST_CELLS, 1 + count // CELL_ROWS))
    placed = materialize(
        directions.mapInArrow(_nearest_cells(centres, probes), "id binary, uid int, features array<double>, cells array<int>"), "directions"
    )
    homes = placed.select("id", "uid", "features", F.col("cells")[0].alias("cell"))
    # One row per cell: how many parts its members and those who look there are dealt into.
    sizes = F.broadcast(homes.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"),
        F.ceil(F.count("*") * probes / (4 * BLOCK_ROWS)).cast("int").alias("turns"),
    ))

    def dealt(rows: DataFrame, own: str, every: str) -> DataFrame:
        return rows.join(sizes, "cell").select(
            *[F.col(name).alias(name) for name in ("id", "uid", "features", "cell")], F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(every) - 1)).alias(every),
        )

    keys = ["cell", "parts", "turns"]
    queries = dealt(placed.select("id", "uid", "features", F.explode("cells").alias("cell")), "turns", "parts")
    found = queries.groupBy(*keys).cogroup(dealt(homes, "parts", "turns").groupBy(*keys)).applyInArrow(
        _search(most), "id binary, other int, similarity double"
    )
    return _first(found, "id", "other", most)


def _first(rows: DataFrame, key: str, item: str, most: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("similarity"), item))
    return rows.withColumn("rank", place).where(F.col("rank") <= most).drop("rank")


def user_relations(user_factors: DataFrame, k: int = 10, probes: int = PROBES) -> DataFrame:
    """The ``k`` users whose taste is most like each user's: ``uid, sim_uid, similarity, rank``.

    ``similarity`` is the exact cosine of the two vectors, or -1 if one is all zero.  Which users are
    found is approximate: those in the ``probes`` cells nearest to the user's direction.  Users
    for whom these hold fewer than ``k`` others are compared with everybody.
    """
    ship_package(user_factors.sparkSession)
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    users = materialize(user_vectors(user_factors).withColumn("norm", norm).select(
        "uid", "features", F.when(F.col("norm") > 0, F.transform("features", lambda x: x / F.col("norm"))).alias("direction")
    ).withColumn("id", F.unhex(F.md5(F.col("direction").cast("string")))), "users")
    tasteful = users.where("direction is not null")
    same = Window.partitionBy("id").orderBy("uid")
    members = tasteful.select("uid", "id", "direction", F.row_number().over(same).alias("place"), F.first("uid").over(same).alias("first")).where(
        F.col("place") <= k + 1)
    members = materialize(members, "directions-of-users")
    directions = members.where("place = 1").select("id", "uid", F.col("direction").alias("features"))
    close = _closest_directions(directions, k + 1, probes)
    offers = _first(close.join(members.select(F.col("first").alias("other"), "uid"), "other"), "id", "uid", k + 1)
    lists = offers.groupBy("id").agg(F.collect_list(F.struct(F.col("uid").alias("sim_uid"), "similarity")).alias("offers"))

    first = [row[0] for row in users.select("uid").orderBy("uid").limit(k + 1).collect()]
    anyone = F.array(*[F.struct(F.lit(uid).alias("sim_uid"), F.lit(-1.0).alias("similarity")) for uid in first])
    offered = tasteful.join(lists, "id").select("uid", "offers")
    if first:
        offered = offered.unionByName(users.where("direction is null").select("uid", anyone.alias("offers")))
    others = F.filter("offers", lambda offer: offer["sim_uid"] != F.col("uid"))
    best_first = F.array_sort(others, lambda a, b: F.when(a["similarity"] > b["similarity"], -1).when(a["similarity"] < b["similarity"], 1)
                              .otherwise(F.signum(a["sim_uid"] - b["sim_uid"]).cast("int")))
    ranked = materialize(offered.select("uid", F.slice(best_first, 1, k).alias("offers")), "relations")

    short = ranked.where(F.size("offers") < min(k, max(len(first) - 1, 0))).select("uid")
    exact = blocked_top_k(users.join(short, "uid", "left_semi"), "uid", users, "uid", k, kind="cosine", exclude_self=True,
                          out_left="uid", out_right="sim_uid", out_score="similarity")
    full = ranked.join(short, "uid", "left_anti").select("uid", F.posexplode("offers").alias("place", "offer")).select(
        "uid", "offer.sim_uid", "offer.similarity", (F.col("place") + 1).alias("rank")
    )
    return full.unionByName(exact)
