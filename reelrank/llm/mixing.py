"""Mixing sources to target weights by drawing fixed-length blocks of words.

Each source's documents are laid end to end in random order and cut into blocks.  Every shard
of the output draws how many blocks it takes from each source from a multinomial distribution
over what the sources still have to give, so the totals come out as wanted.  A source's slots
are mapped to its blocks by pseudorandom index permutations, one for each pass over the source,
and blocks are joined by index: no block is taken twice before all have been taken once.
"""

from __future__ import annotations

import re
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from reelrank.llm.rows import number_rows
from reelrank.session import materialize, ship_package

BLOCK = 256
SHARDS = 64
ROWS_PER_SLICE = 250_000
SLOTS_PER_CHUNK = 1 << 16
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def share_out(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """``total`` shared by weight; no share exceeds ``most`` times its size.

    What is above that is shared again among the others, until none is above.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size]
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > most * sizes[i]]
        for i in full or open_:
            targets[i] = most * sizes[i] if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def draw_counts(wanted: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard takes from each source; each column adds up to what is wanted."""
    rng = np.random.default_rng(seed)
    left = np.array(wanted, np.int64)
    counts = np.zeros((shards, len(left)), np.int64)
    for shard in range(shards):
        room = int(left.sum()) // (shards - shard)
        while room:  # what a source can't give any more is drawn again from the others
            drawn = np.minimum(rng.multinomial(room, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            room -= int(drawn.sum())
    return counts


def _permutation(blocks: int, rng: np.random.Generator) -> tuple[int, int]:
    """Factor and shift of a permutation i -> (factor * i + shift) mod blocks, within 64 bits."""
    highest = max(2, min(blocks, 2**62 // max(blocks, 1)))
    factor = int(rng.integers(1, highest))
    while gcd(factor, blocks) != 1:
        factor = factor % (highest - 1) + 1
    return factor, int(rng.integers(0, blocks))


def draw_mixture(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
    block: int = BLOCK, shards: int = SHARDS, seed: int = 0, number: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Which parts of which documents a mixture takes, and how often.

    The sources, in code-point order with null last, get the weights in turn.  The mixture has
    ``share`` times the words of all documents; a source gives at most ``most`` times its own.
    Returns the documents' figures (``number``, ``doc_id``, ``size`` in words, ``source_size``,
    ``target``) and the parts taken: ``number``, ``first`` (index of the part's first word), ``n``
    (words) and ``times``.  ``number`` tells rows apart, as ids may be null or repeated; it is
    made up unless it names a column.  Documents without words give nothing.  The number of sources has to be
    modest: their sizes are looked at together.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = materialize(documents.select(
        F.monotonically_increasing_id().alias("number") if number is None else F.col(number).alias("number"), "doc_id", "source", size.alias("size")
    ), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sources))], share * sum(sizes), most)
    blocks = [-(-n // block) for n in sizes]
    wanted = [min(round(most * b), round(t * b / n)) if n else 0 for n, b, t in zip(sizes, blocks, targets, strict=True)]
    counts = draw_counts(wanted, shards, seed)

    rng = np.random.default_rng(seed + 1)
    passes = [[_permutation(b, rng) for _ in range(-(-w // b))] if b else [] for b, w in zip(blocks, wanted, strict=True)]
    table = spark.createDataFrame(
        [(i, r["source"], r["size"], float(t), b, p) for i, (r, t, b, p) in enumerate(zip(sources, targets, blocks, passes, strict=True))],
        "origin int, source string, source_size long, target double, blocks long, passes array<struct<factor:long,shift:long>>",
    )

    slices = max(16, -(-sum(r["rows"] for r in sources) // ROWS_PER_SLICE))
    key = F.xxhash64("doc_id", F.lit(seed))
    numbered = sized.alias("d").join(F.broadcast(table.drop("passes", "blocks")).alias("s"), F.expr("d.source <=> s.source")).select(
        "number", "doc_id", "size", "origin", "source_size", "target", F.pmod(key, F.lit(slices)).alias("slice")
    )
    starts = numbered.groupBy("origin", "slice").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("origin").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("origin", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("origin", "slice").orderBy(key, "doc_id", "size", "number").rowsBetween(Window.unboundedPreceding, -1)
    laid = (
        numbered.filter("size > 0").withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(starts.withColumnRenamed("start", "slice_start"), ["origin", "slice"])
        .select("number", "size", "origin", (F.col("start") + F.col("slice_start")).alias("start"))
    )
    first, last = F.greatest("start", F.col("block") * block), F.least(F.expr("start + size"), (F.col("block") + 1) * block)
    parts = laid.withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})"))).select(
        "number", "block", "origin", (first - F.col("start")).alias("first"), (last - first).alias("n")
    )

    before_shard = np.cumsum(counts, axis=0) - counts
    drawn = spark.createDataFrame(
        [(shard, i, int(before_shard[shard, i]), int(counts[shard, i])) for shard in range(shards) for i in range(len(sources)) if counts[shard, i]],
        "shard int, origin int, first_slot long, slots long",
    )
    chunk = F.col("chunk") * SLOTS_PER_CHUNK
    slots = (
        drawn.withColumn("chunk", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOTS_PER_CHUNK})")))
        .withColumn("slot", F.explode(F.sequence(F.col("first_slot") + chunk, F.col("first_slot") + F.least(F.col("slots"), chunk + SLOTS_PER_CHUNK) - 1)))
        .join(F.broadcast(table.select("origin", "blocks", "passes")), "origin")
        .withColumn("pass", F.expr("passes[cast(slot div blocks as int)]"))
        .select("origin", F.expr("(pass.factor * (slot % blocks) + pass.shift) % blocks").alias("block"))
    )
    times = slots.groupBy("origin", "block").agg(F.count("*").alias("times"))
    taken = parts.join(times, ["origin", "block"]).select("number", "first", "n", "times")
    return numbered.select("number", "doc_id", "size", "source_size", "target"), taken


def mixture_figures(documents: DataFrame, **settings: object) -> DataFrame:
    """For every document its size, its source's size and target, and the words taken from it."""
    figures, taken = draw_mixture(documents, **settings)
    words = taken.groupBy("number").agg(F.sum(F.col("n") * F.col("times")).alias("taken"))
    return figures.join(words, "number", "left").drop("number").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


@F.pandas_udf(ArrayType(StringType()))
def _cut_out(texts: pd.Series, parts: pd.Series) -> pd.Series:
    """The stretches of each text that its parts cover, once for each time they are taken."""
    found = []
    for text, taken in zip(texts, parts, strict=True):
        spans = [m.span() for m in WORD.finditer(text)]
        runs = []
        taken = sorted((p["first"], p["n"], p["times"]) for p in taken)
        for layer in range(1, max(t for _, _, t in taken) + 1):
            end = None
            for first, n, times in taken:
                if times < layer:
                    continue
                if first == end:
                    runs[-1][1] = end = first + n
                else:
                    end = first + n
                    runs.append([first, end])
        found.append([text if end - first == len(spans) else text[spans[first][0] : spans[end - 1][1]] for first, end in runs])
    return pd.Series(found, dtype=object)


def mix(documents: DataFrame, **settings: object) -> DataFrame:
    """The mixture itself, with the same columns as ``documents``.

    Neighbouring blocks of a document that are taken together make one row, so a document that
    is taken whole stays whole; what is taken twice comes in two rows with the same ``doc_id``.
    """
    ship_package(documents.sparkSession)
    rows = number_rows(documents)
    _, taken = draw_mixture(rows.select("number", "row.doc_id", "row.source", "row.text"), **settings, number="number")
    parts = taken.groupBy("number").agg(F.collect_list(F.struct("first", "n", "times")).alias("parts"))
    cut = rows.join(parts, "number").select("row", F.explode(_cut_out("row.text", "parts")).alias("stretch"))
    new = {"text": F.col("stretch"), "n_chars": F.length("stretch").cast("long")}
    return cut.select(*[(new[c] if c in new else F.col(f"row.`{c}`")).alias(c) for c in documents.columns])
