"""Exact deduplication by Grace hashing: complete texts are compared, bucket by bucket.

Each task first merges the copies it meets itself, so that a text with a huge number of copies
isn't moved once for each.  The rest is split by the leading bits of a hash, level after level,
until the different texts of every bucket fit into one table in memory.  Spark's shuffle files
are the spill files; only sizes are looked at to find the depth, so a text is moved once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.rows import map_texts, number_rows
from reelrank.session import discard, materialize, ship_package

TABLE_BYTES = 64 << 20
BITS_A_LEVEL = 3


def _merge_nearby(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Name each row's first copy in this task (``first``); only that one carries the text on."""
    table: dict[str, tuple[int, str, int]] = {}
    held, number = 0, TaskContext.get().partitionId() << 36
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            text = text or ""
            seen = table.get(text)
            carried, size = None, 0
            if seen is None:
                if held > TABLE_BYTES:
                    table, held = {}, 0
                data = text.encode()
                digest = sha256(data)
                seen = table[text] = (number, digest.hexdigest(), int.from_bytes(digest.digest()[:8], "little", signed=True))
                number += 1
                carried, size = text, len(data)
                held += size + 200
            rows.append((doc_id, *seen, size, carried))
        yield pd.DataFrame(rows, columns=["doc_id", "first", "text_sha256", "hash", "size", "text"])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows with identical complete texts get the same ``group``, the smallest ``first`` of them."""
    table: dict[str, int] = {}
    firsts: list[int] = []
    slots: list[int] = []
    least: list[int] = []
    for batch in batches:
        for first, text in zip(batch["first"], batch["text"], strict=True):
            slot = table.setdefault(text, len(table))
            if slot == len(least):
                least.append(first)
            least[slot] = min(least[slot], first)
            firsts.append(first)
            slots.append(slot)
    if firsts:
        yield pd.DataFrame({"first": firsts, "group": [least[slot] for slot in slots]})


def _bucket(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - BITS_A_LEVEL * depth).cast("int") if depth else F.lit(0)


def needed_depth(firsts: DataFrame, table_bytes: int = TABLE_BYTES) -> int:
    """The number of times to split until each bucket's different texts fit in a table.

    A bucket that is left with a single text can't be split and is left as it is.
    """
    sizes = firsts.groupBy("hash").agg(F.max("size").alias("size"))
    depth = 0
    while depth < 8:
        buckets = sizes.groupBy(_bucket(depth).alias("bucket")).agg(F.sum("size").alias("size"), F.count("*").alias("texts"))
        if buckets.filter((F.col("size") > table_bytes) & (F.col("texts") > 1)).isEmpty():
            break
        depth += 1
    return depth


def find_copies(documents: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """For each row the copy that stays, the size of its group and whether it is the one.

    Texts are equal if identical as they stand; null counts as empty.  Of equal texts that with
    the largest ``doc_id`` stays (``keep_id``); rows that repeat its id as well are all ``kept``.
    """
    ship_package(documents.sparkSession)
    seen = materialize(
        map_texts(
            documents, _merge_nearby, "doc_id long, first long, text_sha256 string, hash long, size long, text string"
        ),
        "texts",
    )
    firsts = seen.filter("text is not null")
    depth = needed_depth(firsts, table_bytes)
    groups = materialize(
        firsts.select("first", "text", _bucket(depth).alias("bucket")).repartitionById(1 << BITS_A_LEVEL * depth, "bucket")
        .select("first", "text").mapInPandas(_compare, "first long, group long"),
        "groups",
    )
    counted = seen.groupBy("first").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n")).join(groups, "first")
    totals = counted.groupBy("group").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    found = seen.select("doc_id", "first", "text_sha256").join(groups.join(totals, "group").drop("group"), "first").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )
    copies = materialize(found, "copies")
    discard(seen, groups)
    return copies


def drop_copies(documents: DataFrame) -> DataFrame:
    """One row for each different text, that with the largest ``doc_id``; same columns.

    Of rows that also share their id, or have none, one stays.
    """
    rows = number_rows(documents)
    copies = find_copies(rows.select(F.col("number").alias("doc_id"), "row.text"))
    ids = rows.select("number", F.col("row.doc_id").alias("own"))
    kept = copies.select(F.col("doc_id").alias("number"), "keep_id").join(ids, "number").groupBy("keep_id").agg(F.max(F.struct("own", "number")).alias("last"))
    return rows.join(kept.select("last.number"), "number", "left_semi").select("row.*")
