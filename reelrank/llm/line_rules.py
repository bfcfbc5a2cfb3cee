"""Quality rules for documents, foremost how often their lines recur on the same host.

A line that many different texts of one host share is boilerplate: it is taken out of all but
one of them, and a document that consists of little else is rejected.  Copies of a text count
once, so a page that was fetched a hundred times does not turn its own lines into boilerplate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.native import BLANKS, let, words
from reelrank.session import materialize

WINDOW = 8
LINE_LIMIT = 10
LEAST_LEFT = 0.2


def repeated_words(tokens: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(ordered: Column) -> Column:
            twins = F.filter(
                ordered,
                lambda e, k: F.coalesce(F.get(ordered, k - 1)["h"] == e["h"], F.lit(False))
                | F.coalesce(F.get(ordered, k + 1)["h"] == e["h"], F.lit(False)),
            )
            return F.aggregate(
                F.sort_array(F.transform(twins, lambda e: e["i"])),
                F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
                lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n")),
                lambda a: a["n"],
            )

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(let(placed, again))

    def joined(step: int) -> Callable[[Column], Column]:
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    # Hashes of one word become hashes of two, four and then eight words.
    hashes = let(let(let(F.transform(tokens, lambda word: F.xxhash64(word)), joined(1)), joined(2)), joined(4))
    windows = let(hashes, lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - WINDOW + 1, F.lit(0))))
    return let(windows, covered)


def normalised(line: Column) -> Column:
    """A line as compared: in lower case, without white space at its ends."""
    return F.lower(F.btrim(line, F.lit(BLANKS)))


def text_key() -> list[Column]:
    """``host`` and ``content``, which tell different texts of a host apart."""
    return [F.coalesce("source", F.lit("")).alias("host"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("content")]


def text_facts(documents: DataFrame) -> DataFrame:
    """What the rules need to know of each whole text, from one pass over it.

    Counts of words, characters, symbols and repeats (null text: all zero), and ``lines``, the
    hash and length of every line that isn't blank.  ``content`` tells different texts apart.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    tokens = words(F.col("text"))

    def of_words(found: Column) -> Column:
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.length(F.array_join(found, "")).cast("long").alias("word_chars"),
            repeated_words(found).alias("n_repeat_words"),
        )

    def of_lines(found: Column) -> Column:
        hashed = F.transform(found, lambda line: let(normalised(line), lambda said: F.struct(
            F.xxhash64(said).alias("line"), F.length(said).alias("n"))))
        return F.struct((F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"), hashed.alias("lines"))

    return documents.select(
        "doc_id",
        *text_key(),
        let(tokens, of_words).alias("w"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(filled, of_lines).alias("l"),
    ).select("doc_id", "host", "content", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.lines")


def common_lines(facts: DataFrame, line_limit: int = LINE_LIMIT) -> DataFrame:
    """Where lines stand that more than ``line_limit`` different texts of their host share.

    One row for each such place: ``host`` and ``content`` of the text, ``place`` (index of the
    line), ``line`` (hash) and ``n`` (characters); copies of a text repeat its rows.  One text
    keeps the line, as do its copies; those places are left out.
    """
    placed = facts.select("host", "content", F.posexplode("lines").alias("place", "at")).select("host", "content", "place", "at.*")
    shared = (
        placed.select("host", "line", "content").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("texts"), F.min("content").alias("keeper"))
        .filter(F.col("texts") > line_limit)
    )
    return placed.join(shared, ["host", "line"]).filter(F.col("content") != F.col("keeper")).select("host", "content", "place", "line", "n")


def judge(documents: DataFrame, line_limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT) -> DataFrame:
    """A verdict on every document: ``kept`` is false if it fails the base rules (under 20
    words, or over 30% of them in repeated passages) or if taking out its common lines leaves
    under ``least_left`` of its characters.

    ``removed_lines`` has the hashes of the lines taken out, or null.  Empty and null texts
    fail.  A null source is a host of its own.  Ids may repeat or be null.
    """
    return _judge(documents, line_limit, least_left).drop("host", "content")


def _judge(documents: DataFrame, line_limit: int, least_left: float) -> DataFrame:
    """``judge`` with ``host`` and ``content``, on which alone a verdict depends."""
    facts = materialize(text_facts(documents), "text-facts")
    # A set of places, so that copies of a text don't add to what it loses.
    depleted = common_lines(facts, line_limit).groupBy("host", "content").agg(
        F.collect_set(F.struct("place", "line", "n")).alias("at")
    ).select(
        "host", "content",
        F.aggregate("at", F.lit(0).cast("long"), lambda total, at: total + at["n"]).alias("removed_chars"),
        F.array_distinct("at.line").alias("removed_lines"),
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, at: total + at["n"])
    removed = F.coalesce("removed_chars", F.lit(0).cast("long"))
    return (
        facts.withColumns({"base_failed": failed, "line_chars": chars}).drop("lines")
        .join(depleted, ["host", "content"], "left")
        .withColumn("removed_chars", removed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("line_chars") - F.col("removed_chars") >= least_left * F.col("line_chars")))
    )


def clean(documents: DataFrame, line_limit: int = LINE_LIMIT, least_left: float = LEAST_LEFT) -> DataFrame:
    """The documents that pass, without their common lines; same columns as the input.

    ``n_chars``, where there is such a column, is set to the new length.
    """
    verdict = _judge(documents, line_limit, least_left).filter("kept").groupBy("host", "content").agg(
        F.first("removed_lines").alias("removed_lines")
    )
    row = documents.select(*text_key(), F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"))
    left = F.array_join(
        F.filter(
            F.split("row.text", "\n"),
            lambda line: ~F.array_contains("removed_lines", F.xxhash64(normalised(line))),
        ),
        "\n",
    )
    text = F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(left)
    new = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast("long")}
    return row.join(verdict, ["host", "content"]).withColumn("new_text", text).select(
        *[(new[c] if c in new else F.col(f"row.`{c}`")).alias(c) for c in documents.columns]
    )
