"""A Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

Rows are leaves; those of a group form a tree, and the groups' roots form the tree above.  The
tree is worked through forward in time: nodes are labelled by level and place, and a priority
queue ordered by label hands each digest on to its parent.  Between blocks of 4,096 nodes the
queue is Spark's exchange, so a billion leaves take three steps.  A sweep in the opposite
direction hands every node the rest of its proof, from its parent up to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.session import materialize, ship_package

LEVELS_AT_ONCE = 12
NODE = "tree string, place long, nodes long, digest string"
PROOF = "array<struct<left:string,right:string>>"


def row_digest(*fields: Column) -> Column:
    """A row's digest: SHA-256 of its fields, each led by its length in bytes, or ``-`` if null."""
    def stated(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(stated, fields)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; equal to the tree's root if both are genuine."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def _sweep(digests: Sequence[str], levels: int) -> list[list[str]]:
    """The digests of a block, level by level; a node's label is its level and place."""
    swept: list[list[str]] = [[] for _ in range(levels + 1)]
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    while queue:
        level, place, digest = heappop(queue)
        swept[level].append(digest)
        if level == levels:
            continue
        if queue and queue[0][:2] == (level, place + 1) and place % 2 == 0:
            sibling = heappop(queue)[2]
            swept[level].append(sibling)
            digest += sibling
        heappush(queue, (level + 1, place // 2, sha256(digest.encode()).hexdigest()))
    return swept


def _swept_block(nodes: pa.Table) -> list[list[str]]:
    """The levels between a block's nodes, in order, and the single one that it hands on."""
    levels = min((nodes["nodes"][0].as_py() - 1).bit_length(), nodes["step"][0].as_py())
    return _sweep(nodes["digest"].to_pylist(), levels)


def _block_root(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    count, step = nodes["nodes"][0].as_py(), nodes["step"][0].as_py()
    root = _swept_block(nodes)[-1]
    return pa.table({
        "tree": nodes["tree"][:1],
        "place": nodes["block"][:1],
        "nodes": pa.array([-(-count >> step)], pa.int64()),
        "digest": pa.array(root, pa.string()),
    })


def _block_proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Each node's proof: its siblings in the block, then what was handed to the block's root."""
    nodes = nodes.sort_by("place")
    rest = [above["proof"][0].as_py()]
    for own in reversed(_swept_block(nodes)[:-1]):
        padded = [*own, ""]
        rest = [
            [{"left": own[place - 1], "right": ""} if place % 2 else {"left": "", "right": padded[place + 1]}, *rest[place // 2]]
            for place in range(len(own))
        ]
    for name in above.column_names:
        if name == "proof":
            nodes = nodes.append_column(name, pa.array(rest, above["proof"].type))
        elif name not in ("tree", "place"):
            nodes = nodes.append_column(name, pa.repeat(above[name][0], len(nodes)))
    return nodes


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the leaves of each tree by ``key``; a tree of any size is spread over many tasks."""
    order = ["tree", "key", "digest"]
    dealt = materialize(
        leaves.repartitionByRange(*order).sortWithinPartitions(*order).drop("key").withColumn("at", F.monotonically_increasing_id()),
        "leaves-in-order",
    ).withColumn("part", F.shiftright("at", 33))
    runs = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select(
        "tree", "part", "first", F.sum("n").over(tree).alias("nodes"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("before"),
    )
    return dealt.join(runs, ["tree", "part"]).select(
        "tree", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "nodes", "digest", "row"
    )


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("step", F.lit(LEVELS_AT_ONCE)).withColumn("block", F.shiftright("place", LEVELS_AT_ONCE))


def _sweep_up(leaves: DataFrame) -> list[DataFrame]:
    """The nodes at the bottom of each step's blocks, and last the roots of all trees."""
    steps = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 1
    while len(steps) == 1 or most > 1:
        below = _in_blocks(steps[-1].select("tree", "place", "nodes", "digest"))
        steps.append(materialize(below.groupBy("tree", "block").applyInArrow(_block_root, NODE), "nodes"))
        most = -(-most >> LEVELS_AT_ONCE)
    return steps


def _sweep_down(steps: list[DataFrame], handed: DataFrame) -> DataFrame:
    """The leaves with their proofs, from what is ``handed`` to each tree's root."""
    for nodes in reversed(steps[:-1]):
        own = _in_blocks(nodes)
        added = [field for field in handed.schema if field.name not in ("tree", "place")]
        below = own.groupBy("tree", "block").cogroup(handed.groupBy("tree", "place"))
        handed = below.applyInArrow(_block_proofs, StructType([*own.schema, *added])).drop("nodes", "digest", "step", "block")
    return handed


def prove_rows(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """The digests and proof of every row, which comes back whole in the struct ``row``.

    ``digest`` names the rows' digests (see ``row_digest``).  Within a ``group`` leaves ascend by
    ``order`` and then by digest, so that repeated and null keys have a place too (null first); groups
    ascend by their UTF-8 bytes, null first.  Every two consecutive nodes become the SHA-256 of
    their digests, a last single one of its own, until one is left: ``subroot`` for the group,
    ``root`` for all.  ``proof`` lists the siblings on the way up, left or right.
    """
    ship_package(rows.sparkSession)
    leaves = materialize(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("key"), F.col(digest).alias("digest"), F.struct(*[rows[f"`{name}`"] for name in rows.columns]).alias("row"),
    ), "leaves")
    steps = _sweep_up(materialize(_placed(leaves), "leaves"))
    groups = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", "digest").alias("row"))
    above = _sweep_up(_placed(groups))
    whole = above[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
    handed = _sweep_down(above, whole).select("row.tree", F.lit(0).cast("long").alias("place"), "proof", F.col("row.digest").alias("subroot"), "root")
    return _sweep_down(steps, handed).select("row", "subroot", "root", "proof")
