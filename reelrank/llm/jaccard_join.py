"""Links between documents whose sets of word n-grams have a high Jaccard similarity.

Two similar sets share at least k of the rarest elements of each, if each side offers its
k-prefix: the |s| - overlap + k elements that come first in an order shared by all sets.  A
longer prefix costs more postings but asks for more matches, so fewer pairs need checking.
Each document picks its own k by the estimated cost of both; a pair then has to match in as
many elements as the smaller k of the two asks for.

Groups of near copies are not expanded into all their pairs.  Equal sets are merged first.
Then every document is checked against one neighbour of another group, a few times over, which
joins most of a group, and after that only pairs from different groups are candidates.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.components import connected
from reelrank.llm.rows import map_texts, number_rows
from reelrank.session import discard, materialize, ship_package

COUNTER_BITS = 22
SEGMENT = 1 << 16
MOST_MATCHES = 8
STEPS_A_DOUBLING = 4
NEAREST_ROUNDS = 3
SKETCH_BITS = 12


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct hashes of ``size`` consecutive words, in order; A-Z count as a-z.

    A text of fewer words is one element as a whole; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    count = max(1, len(hashes) - size + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(min(size, len(hashes))):
        mixed = (mixed ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _count_elements(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots = 1 << COUNTER_BITS
        counts = np.zeros(slots, np.int64)
        held: list[np.ndarray] = []
        waiting = 0
        for batch in batches:
            for text in batch["text"]:
                held.append((shingles(text, size) & np.uint64(slots - 1)).astype(np.int64))
                waiting += len(held[-1])
                if waiting > slots:
                    counts += np.bincount(np.concatenate(held), minlength=slots)
                    held, waiting = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=slots)
        for segment, part in enumerate(counts.reshape(-1, SEGMENT)):
            if part.any():
                yield pd.DataFrame({"segment": [segment], "counts": [zlib.compress(part.astype("<u4").tobytes(), 1)]})

    return count


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, packed in zip(batch["segment"], batch["counts"], strict=True):
            part = np.frombuffer(zlib.decompress(packed), "<u4").astype(np.int64)
            totals[segment] = totals[segment] + part if segment in totals else part
    for segment, total in totals.items():
        level = np.round(STEPS_A_DOUBLING * np.log2(1.0 + total)).astype(np.uint8)
        yield pd.DataFrame({"segment": [segment], "counts": [level.tobytes()]})


def element_frequencies(documents: DataFrame, size: int) -> np.ndarray:
    """How common elements are, by the low bits of their hashes, as steps of a logarithm.

    Covers all documents; its size is fixed at 2**22 bytes, whatever the input's.
    """
    parts = (
        documents.select("text").mapInPandas(_count_elements(size), "segment int, counts binary")
        .repartition(64, "segment").mapInPandas(_add_up, "segment int, counts binary").collect()
    )
    levels = np.zeros(1 << COUNTER_BITS, np.uint8)
    for segment, packed in parts:
        levels[segment * SEGMENT : (segment + 1) * SEGMENT] = np.frombuffer(bytes(packed), np.uint8)
    return levels


def choose_prefix(elements: np.ndarray, levels: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """How many matches to ask for, and the prefix that goes with it, rarest element first."""
    level = levels[(elements & np.uint64(len(levels) - 1)).astype(np.int64)]
    order = np.lexsort((elements, level))
    overlap = -(-percent * len(elements) // 100)
    most = min(overlap, MOST_MATCHES)
    # The cost is that of meeting texts of the same size, which share more than `overlap`.
    alike = len(elements) + (-2 * percent * len(elements) // (100 + percent))
    found = np.cumsum(np.exp2(level[order[: alike + most]] / STEPS_A_DOUBLING))[alike:]
    matches = np.arange(1, len(found) + 1)
    # Postings to read, and pairs to check at a cost of their length: of the documents met in
    # so many postings, at most one in `matches` can be met that often.
    k = int(np.argmin(found * (1 + len(elements) / matches))) + 1
    return k, elements[order[: len(elements) - overlap + k]]


def _describe(size: int, percent: int, levels: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                elements = shingles(text, size)
                k, prefix = choose_prefix(elements, levels, percent) if len(elements) else (0, elements)
                rows.append((doc_id, len(elements), xxhash.xxh3_128_digest(elements.tobytes()), k, prefix.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "content", "k", "prefix"])

    return describe


def sketch(elements: np.ndarray) -> np.ndarray:
    """One bit for each of 2**12 slots, set where an element falls; 512 bytes, however large the set."""
    slots = np.zeros(1 << SKETCH_BITS, bool)
    slots[(elements >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)] = True
    return np.packbits(slots).view(np.int64)


def _sets(size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text, size) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["doc_id"], "n": [len(elements) for elements in found], "sketch": [sketch(elements) for elements in found],
                                "elements": [elements.view(np.int64) for elements in found]})

    return sets


def _may_link(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that their sketches don't rule out; no pair that is similar enough is lost.

    A slot that only one set fills holds an element that the other lacks, which bounds the overlap.
    """
    one = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("sketch").alias("in_a"))
    two = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("in_b"))
    alone = "aggregate(zip_with(in_{0}, in_{1}, (x, y) -> bit_count(x & ~y)), 0, (total, bits) -> total + bits)"
    most = F.least(F.expr("n_a - " + alone.format("a", "b")), F.expr("n_b - " + alone.format("b", "a")))
    return (
        pairs.join(one, "a").join(two, "b").select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), most.alias("most"))
        .filter(100 * F.col("most") >= percent * (F.col("sizes") - F.col("most"))).select("a", "b")
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough.

    Most documents meet some text in a common phrase only, so whole sets move just for pairs that
    pass by their sketches.  These pairs are written first, which frees what the search for them
    shuffled.
    """
    pairs = materialize(_may_link(pairs.select("a", "b"), sets, percent), "pairs")
    one = sets.select(F.col("id").alias("a"), F.col("elements").alias("of_a"))
    # Many documents are checked against few originals, so only these move besides the documents' own sets.
    two = sets.select(F.col("id").alias("b"), F.col("elements").alias("of_b")).join(pairs.select("b").distinct(), "b", "left_semi")
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a").join(two, "b")
        .select("a", "b", (F.size("of_a") + F.size("of_b")).alias("sizes"), both.alias("both"))
        .filter(100 * F.col("both") >= percent * (F.col("sizes") - F.col("both"))).select("a", "b")
    )


def _band(n: Column) -> Column:
    """Sizes in steps of 5%."""
    return F.floor(F.log(n.cast("double")) / math.log(1.05)).cast("int")


def _nearest(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """For each document the one of another group that it meets most often, as pairs (a, b).

    Of the documents that meet in an element, only the likeliest original counts: that with the
    fewest rarer elements.
    """
    placed = postings.join(groups.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left").select(
        "element", "place", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    centres = placed.groupBy("element").agg(F.min(F.struct("place", "doc_id", "component")).alias("centre")).select(
        "element", F.col("centre.doc_id").alias("b"), F.col("centre.component").alias("other")
    )
    return (
        placed.join(centres, "element").filter("component <> other").groupBy(F.col("doc_id").alias("a"), "b").count()
        .groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b")
    )


def _across_groups(postings: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that match often enough for a link to be possible.

    A pair needs an overlap that follows from both sizes.  Its first k matches then lie so early
    in both sets that ``needed`` elements still fit in; a posting is offered only to sizes for
    which that holds.  So texts that differ from a much copied one by more than the links allow
    don't meet its copies in the elements that all of them have.
    """
    placed = postings.join(groups.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    mixed = (
        placed.groupBy("element", "component").count()
        .groupBy("element").agg(F.max(F.struct("count", "component")).alias("most"), F.count("*").alias("components"))
        .filter("components > 1").select("element", F.col("most.component").alias("main"))
    )
    # Rarer elements that only one group has can't match here: of those before an element,
    # at most `before` can.
    earlier = Window.partitionBy("doc_id").orderBy("place")
    placed = placed.join(mixed, "element").withColumn("before", F.row_number().over(earlier) - 1)
    placed = materialize(placed.withColumn("in_main", F.expr("component = main")).drop("main", "least_k"), "mixed")

    share = percent / (100 + percent)
    least = F.ceil(F.col("n") * percent / 100)
    most = F.least("n", F.floor((F.col("n") - F.col("place") + F.col("k") - 1) / share + 1e-6) - F.col("n"))
    partners = F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    larger = (
        placed.withColumn("most", most).filter(F.col("most") >= least)
        .withColumn("band", F.explode(F.sequence(_band(least), _band(F.col("most")))))
        .withColumn("partner", F.explode(partners)).alias("x")
    )
    smaller = placed.filter(F.expr(f"place <= n - {2 * share} * n + k - 1 + 1e-6")).withColumn("band", _band(F.col("n"))).alias("y")
    rest = F.least(F.expr("x.n - x.place"), F.expr("y.n - y.place")) - 1
    needed = F.expr(f"{percent} * (x.n + y.n)") / (100 + percent) - 1e-6
    k = F.least("x.k", "y.k")
    return (
        larger.join(smaller, F.expr("x.element = y.element and x.band = y.band and x.partner = y.in_main and x.component <> y.component")
                    & F.expr("(x.n > y.n or x.n = y.n and x.doc_id > y.doc_id)")
                    & F.expr(f"100 * y.n >= {percent} * x.n")
                    & (rest + k >= needed) & (F.least("x.before", "y.before") + 1 + rest >= needed))
        .select(
            F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"),
            rest.alias("rest"), needed.alias("needed"), k.alias("k"),
        )
        .groupBy("a", "b").agg(F.count("*").alias("met"), F.min("rest").alias("rest"), F.max("needed").alias("needed"), F.max("k").alias("k"))
        .filter((F.col("met") >= F.col("k")) & (F.col("met") + F.col("rest") >= F.col("needed")))
    )


def link_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` hundredths.

    The sets are the distinct runs of ``size`` words.  Returns for each row ``doc_id``,
    ``n_shingles`` (the set's size) and ``component_id``, the smallest ``doc_id`` reachable over
    links.  Null, empty and blank texts have no elements and are linked with nothing, themselves
    a component each.  Every document needs an id of its own.  All links are found: whatever is skipped lies within a group that is
    already connected.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select("doc_id", "text")
    levels = element_frequencies(texts, size)
    described = materialize(
        map_texts(texts, _describe(size, percent, levels), "doc_id long, n int, content binary, k int, prefix array<long>"), "prefixes"
    )
    sizes = materialize(described.select("doc_id", "n", "content"), "sizes")
    contents = sizes.filter("n > 0").groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    # Prefixes are bulky: they are written once for each content, and go as soon as they have been read.
    originals = materialize(described.drop("content").join(contents.select("doc_id"), "doc_id", "left_semi"), "originals")
    discard(described)

    postings = originals.select("doc_id", "n", "k", F.posexplode("prefix").alias("place", "element"))
    met = postings.groupBy("element").agg(F.count("*").alias("docs"), F.min("k").alias("least_k")).filter("docs > 1")
    met_postings = postings = materialize(postings.join(met.select("element", "least_k"), "element"), "postings")
    discard(originals)
    active = postings.groupBy("doc_id").agg(F.count("*").alias("met"), F.least(F.min("k"), F.min("least_k")).alias("k")).filter("met >= k")
    postings = postings.join(active.select("doc_id"), "doc_id", "left_semi")
    sets = materialize(texts.join(active.select("doc_id"), "doc_id", "left_semi").mapInPandas(_sets(size), "id long, n int, sketch array<long>, elements array<long>"), "sets")

    groups = spark.createDataFrame([], "id long, component long")
    for _ in range(NEAREST_ROUNDS):
        links = _verified(_nearest(postings, groups), sets, percent)
        groups = connected(links.union(groups.select("id", "component")))
    links = _verified(_across_groups(postings, groups, percent), sets, percent)
    groups = connected(links.union(groups.select("id", "component")))

    shared = (
        contents.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .filter("copies > 1 or component is not null")
        .select("content", F.coalesce("component", "doc_id").alias("component"))
    )
    linked = sizes.join(shared, "content", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).alias("component")
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    linked = materialize(linked, "components")
    discard(sizes, met_postings, sets)
    return linked


def drop_near_copies(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each linked group, that with the smallest ``doc_id``; same columns.

    Rows may share their ids or have none; such a row stays only where no other of its group has one.
    """
    rows = number_rows(documents)
    linked = link_documents(rows.select(F.col("number").alias("doc_id"), "row.text"), size, percent)
    own = rows.select("number", F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "number").alias("own"))
    kept = linked.select(F.col("doc_id").alias("number"), "component_id").join(own, "number").groupBy("component_id").agg(F.min("own").alias("first"))
    return rows.join(kept.select("first.number"), "number", "left_semi").select("row.*")
