"""A uniform random shuffle of a table into shards of exact size.

The table is cut into slices by a hash of its key.  A communication matrix, drawn from the
multivariate hypergeometric distribution, fixes how many rows each slice sends to each cell
of each shard; those are the counts that a uniform permutation of all rows would give.  Each
slice permutes its rows and deals them out by its line of the matrix, and each cell permutes
what it receives.  All sizes are known before any row moves, so no shard is ever gathered
into one task and every slot number follows from the cell's offset.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 250_000
MOST_SLICES = 1024


def even_sizes(total: int, parts: int) -> list[int]:
    """``total`` cut into ``parts`` sizes that differ by one at most."""
    return [total // parts + (part < total % parts) for part in range(parts)]


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows are good; beyond NumPy's range, by the normal limit."""
    if drawn == 0 or good == 0:
        return 0
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, drawn))
    total = good + bad
    share = good / total
    spread = (drawn * share * (1 - share) * (total - drawn) / (total - 1)) ** 0.5
    return int(min(good, drawn, max(0, drawn - bad, round(rng.normal(drawn * share, spread)))))


def communication_matrix(slice_sizes: list[int], cell_sizes: list[int], seed: int) -> list[list[int]]:
    """Rows that each slice sends to each cell; line and column sums are the given sizes."""
    rng = np.random.default_rng(seed)
    free = list(cell_sizes)
    matrix = []
    for size in slice_sizes:
        left, others, line = size, sum(free), []
        for cell, room in enumerate(free):
            others -= room
            sent = _hypergeometric(rng, room, others, left)
            line.append(sent)
            left -= sent
            free[cell] -= sent
        matrix.append(line)
    return matrix


def _reached(starts: Column, rank: Column) -> Column:
    """Index of the last start that is not beyond ``rank``."""
    return F.size(F.filter(starts, lambda start: start <= rank)) - 1


def shuffle_into_shards(rows: DataFrame, key: str, shards: int = 16, seed: int = 0) -> DataFrame:
    """Deal ``rows`` into ``shards`` uniformly at random, with row counts at most one apart.

    ``key`` should tell rows apart; rows that repeat a key (or have none) are dealt out as
    any others, though which of them goes where is then arbitrary.  Returns every input
    column inside the struct ``row``, so no name can clash, with ``shard`` (int, from 0) and
    ``slot`` (long, gapless from 0 within the shard).  An empty table gives no rows.  The
    same rows and seed give the same shuffle.
    """
    spark: SparkSession = rows.sparkSession
    packed = rows.select(F.col(key).alias("key"), F.struct(*[rows[f"`{name}`"] for name in rows.columns]).alias("row"))
    total = rows.count()
    slices = min(MOST_SLICES, max(64, -(-total // ROWS_PER_SLICE)))
    cells_a_shard = max(16, -(-slices // shards))
    slice_of = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(slices)).cast("int")
    counted = {r[0]: r[1] for r in packed.groupBy(slice_of.alias("slice")).count().collect()}
    shard_sizes = even_sizes(total, shards)
    cell_sizes = [size for shard in shard_sizes for size in even_sizes(shard, cells_a_shard)]
    matrix = communication_matrix([counted.get(s, 0) for s in range(slices)], cell_sizes, seed)
    plan = []
    for number, line in enumerate(matrix):
        starts = [0, *accumulate(line)]
        by_shard = [starts[s * cells_a_shard : (s + 1) * cells_a_shard] for s in range(shards)]
        plan.append((number, [cells[0] for cells in by_shard], by_shard))
    lines = spark.createDataFrame(plan, "slice int, shard_starts array<long>, cell_starts array<array<long>>")
    offsets = [[0, *accumulate(even_sizes(size, cells_a_shard))][:-1] for size in shard_sizes]
    cell_offsets = F.array(*[F.array(*[F.lit(o).cast("long") for o in shard]) for shard in offsets])

    in_slice = Window.partitionBy("slice").orderBy(F.xxhash64("key", F.lit(seed + 1)), "key")
    in_cell = Window.partitionBy("shard", "cell").orderBy(F.xxhash64("key", F.lit(seed + 2)), "key")
    return (
        packed.withColumn("slice", slice_of)
        .withColumn("rank", F.row_number().over(in_slice) - 1)
        .join(F.broadcast(lines), "slice")
        .withColumn("shard", _reached(F.col("shard_starts"), F.col("rank")))
        .withColumn("cell", _reached(F.get("cell_starts", F.col("shard")), F.col("rank")))
        .select("key", "row", "shard", "cell")
        .withColumn("rank", F.row_number().over(in_cell) - 1)
        .select("row", "shard", (F.get(F.get(cell_offsets, F.col("shard")), F.col("cell")) + F.col("rank")).alias("slot"))
    )


def shard_documents(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """Shard and slot of every document, with its size (UTF-8 bytes and one) and checksum.

    A null text counts as empty.  Only ids, sizes and checksums are moved, not the texts.
    """
    text = F.coalesce("text", F.lit(""))
    small = documents.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(small, "doc_id", shards, seed).select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
