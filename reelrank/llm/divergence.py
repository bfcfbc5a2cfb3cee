"""How far the sources of a language differ in their words, and which words set each one apart.

Every source has a share for each common term of its language.  The distance of two sources is
the sum of the differences over all these terms.  Most terms don't occur in most sources, so each
distance starts from the shares of terms without occurrences and is corrected where there are some.
For terms that two sources have in common, the corrections come from a frequent-pattern tree: a
term is a path of its sources and their shares, in order, and terms with the same beginning
share it.  Each node is compared with its ancestors once, whatever the number of terms behind it.
All sums are of whole numbers, so the result doesn't depend on how the work is divided.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import materialize, ship_package

SCALE = 1_000_000_000
PRIOR = 5
TERMS_HELD = 500_000
NODES_HELD = 200_000

_SPACES = bytes(32 if byte < 65 or 90 < byte < 97 or 122 < byte < 128 else byte + 32 * (byte < 91) for byte in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of letters and of characters outside ASCII in a UTF-8 text; only A-Z are lower-cased."""
    return text.translate(_SPACES).split()


def _count(batches: Iterator[pa.RecordBatch], most: int = TERMS_HELD) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, added up within a task."""
    held: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = {}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in held.items():
            terms = pa.array(occurrences.keys(), pa.binary()).cast(pa.string())
            yield pa.record_batch({
                "lang": pa.repeat(pa.scalar(lang, pa.string()), len(terms)),
                "source": pa.repeat(pa.scalar(source, pa.string()), len(terms)),
                "term": terms,
                "n": pa.array(occurrences.values(), pa.int64()),
                "documents": pa.array([documents[term] for term in occurrences], pa.int64()),
            })

    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts, strict=True):
            occurrences, documents = held.setdefault((lang, source), (Counter(), Counter()))
            size -= len(occurrences)
            found = Counter(terms_of(text))
            occurrences.update(found)
            documents.update(found.keys())
            size += len(occurrences)
            if size > most:
                yield from counted()
                held, size = {}, 0
    yield from counted()


class TermTree:
    """A frequent-pattern tree of paths (source, share, share without occurrences), in source order."""

    def __init__(self) -> None:
        self.nodes = 0
        self._children: dict = {}

    def insert(self, path: list[tuple[int, int, int]], terms: int = 1) -> None:
        children = self._children
        for item in path:
            node = children.get(item)
            if node is None:
                node = children[item] = [0, {}]
                self.nodes += 1
            node[0] += terms
            children = node[1]

    def corrections(self) -> dict[tuple[int, int], int]:
        """For each pair of sources with terms in common, what these add to the distance.

        Each source by itself was already corrected as if the other had no occurrences.
        """
        found: dict[int, np.ndarray] = {}
        path = np.zeros((3, 64), np.int64)
        stack = [(0, item, node) for item, node in self._children.items()]
        while stack:
            depth, item, (terms, children) = stack.pop()
            source, share, unused = item
            if depth == path.shape[1]:
                path = np.concatenate([path, np.zeros_like(path)], axis=1)
            path[:, depth] = item
            if depth:
                sources, shares, without = path[:, :depth]
                both = np.abs(shares - share) - np.abs(shares - unused) - np.abs(without - share) + np.abs(without - unused)
                sums = found.get(source)
                if sums is None:  # the sources before it, by number
                    sums = found[source] = np.zeros(source, np.int64)
                sums[sources] += terms * both
            stack.extend((depth + 1, *child) for child in children.items())
        return {(int(first), source): int(sums[first]) for source, sums in found.items() for first in np.flatnonzero(sums)}


def _correct(batches: Iterator[pa.RecordBatch], most: int = NODES_HELD) -> Iterator[pa.RecordBatch]:
    """Insert the paths of each language into trees of limited size; corrections simply add up."""
    tree, current = TermTree(), None

    def corrected() -> Iterator[pa.RecordBatch]:
        found = tree.corrections()
        yield pa.record_batch({
            "lang": pa.repeat(pa.scalar(current, pa.string()), len(found)),
            "a": pa.array([a for a, _ in found], pa.int32()),
            "b": pa.array([b for _, b in found], pa.int32()),
            "value": pa.array(found.values(), pa.int64()),
        })

    for batch in batches:
        for lang, path, terms in zip(batch["lang"].to_pylist(), batch["path"].to_pylist(), batch["terms"].to_pylist(), strict=True):
            if lang != current or tree.nodes > most:
                yield from corrected()
                tree, current = TermTree(), lang
            tree.insert([(step["number"], step["share"], step["unused"]) for step in path], terms)
    yield from corrected()


def _share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths plus one; exact whatever the counts."""
    return F.expr(f"1 + cast({SCALE} as decimal(10, 0)) * ({n} + {PRIOR}) div nullif({total} + {PRIOR} * {terms}, 0)")


def count_terms(documents: DataFrame, least_documents: int) -> DataFrame:
    """The terms in at least so many documents of their language, with their occurrences by source.

    ``documents`` has ``lang``, ``source`` and ``text`` without nulls.
    """
    ship_package(documents.sparkSession)
    counted = documents.select("lang", "source", "text").mapInArrow(_count, "lang string, source string, term string, n long, documents long")
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .filter(F.col("documents") >= least_documents)
    )


def _distances(used: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of every ordered pair of a language's sources (``a``, ``b``)."""
    other = groups.select("lang", F.col("number").alias("b"), F.col("unused").alias("other_unused"))
    pairs = groups.select("lang", F.col("number").alias("a"), "terms", "unused").join(other, "lang").filter("a != b")
    unused = F.coalesce(F.col("terms") * F.abs(F.col("unused") - F.col("other_unused")), F.lit(0))

    # Terms that ``a`` uses, against the share of an unused term in ``b``: running sums over a's shares.
    shares = used.groupBy("lang", F.col("number").alias("a"), F.col("share").alias("at")).agg(F.count("*").alias("n"), F.max("unused").alias("unused"))
    points = shares.withColumn("b", F.lit(None).cast("int")).unionByName(
        pairs.select("lang", "a", "b", F.col("other_unused").alias("at"), F.lit(0).cast("long").alias("n"), "unused")
    )
    everything = Window.partitionBy("lang", "a")
    below = everything.orderBy("at")
    weight = F.col("n") * F.col("at")
    alone = points.select(
        "lang", "a", "b", "at", "unused", F.sum("n").over(below).alias("n_below"), F.sum(weight).over(below).alias("below"),
        F.sum("n").over(everything).alias("n_all"), F.sum(weight).over(everything).alias("all"),
    ).filter("b is not null").select(
        "lang", "a", "b",
        (F.col("at") * (2 * F.col("n_below") - F.col("n_all")) + F.col("all") - 2 * F.col("below")
         - F.col("n_all") * F.abs(F.col("unused") - F.col("at"))).alias("value"),
    )

    paths = used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("number", "share", "unused"))).alias("path"))
    paths = materialize(paths.groupBy("lang", "path").agg(F.count("*").alias("terms")), "paths")
    together = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").mapInArrow(_correct, "lang string, a int, b int, value long")

    one_way = alone.unionByName(together)
    other_way = one_way.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")
    return (
        pairs.select("lang", "a", "b", unused.alias("value")).unionByName(one_way).unionByName(other_way)
        .groupBy("lang", "a", "b").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    )


def compare_sources(documents: DataFrame, least_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """Rank for every source of a language the other sources by distance, and its own words.

    Rows of part ``pair`` have another source as ``item`` and the sum of all differences in share as
    ``value``; all are ranked.  Those of part ``term`` have a term that the source uses more than the
    language as a whole, and by how much; ``top_terms`` are kept.  The terms are those in at least
    ``least_documents`` documents of the language.  Null text, lang and source count as empty; a
    source without terms has its pairs, and a language without common terms has distances of 0.
    """
    named = documents.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    kept = materialize(count_terms(named, least_documents), "terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    used = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(
        named.select("lang", "source").distinct().join(languages, "lang", "left").join(totals, ["lang", "source"], "left")
        .na.fill(0, ["terms", "lang_total", "total"])
        .withColumn("number", F.row_number().over(Window.partitionBy("lang").orderBy("source")))
        .withColumn("unused", _share("0", "total", "terms")),
        "sources",
    )
    used = materialize(
        used.join(groups, ["lang", "source"]).select(
            "lang", "source", "number", "term", "unused", _share("n", "total", "terms").alias("share"),
            _share("lang_n", "lang_total", "terms").alias("lang_share"),
        ),
        "shares",
    )
    name = groups.select("lang", F.col("number").alias("a"), "source")
    item = groups.select("lang", F.col("number").alias("b"), F.col("source").alias("item"))
    pairs = _distances(used, groups).join(name, ["lang", "a"]).join(item, ["lang", "b"])
    own = used.filter("share > lang_share").withColumn("value", F.col("share") - F.col("lang_share")).withColumnRenamed("term", "item")
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("part", F.lit("pair")).withColumn("rank", place).select(columns)
        .unionByName(own.withColumn("part", F.lit("term")).withColumn("rank", place).filter(F.col("rank") <= top_terms).select(columns))
    )
