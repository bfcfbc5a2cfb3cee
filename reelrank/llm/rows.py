"""Rows that keep their identity, whatever their ids: repeated, missing or beyond a float's precision."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize


def map_texts(documents: DataFrame, function: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """``mapInPandas`` over ``doc_id`` and ``text``; ``schema`` has a ``doc_id long``.

    The ids travel as text: beside a null, pandas would turn whole numbers into floats.
    """
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    mapped = texts.mapInPandas(function, schema.replace("doc_id long", "doc_id string"))
    return mapped.withColumn("doc_id", F.col("doc_id").cast("long"))


def number_rows(documents: DataFrame) -> DataFrame:
    """Every row as the struct ``row``, with a ``number`` of its own; written, so that numbers stay."""
    row = F.struct(*[documents[f"`{name}`"] for name in documents.columns])
    return materialize(documents.select(F.monotonically_increasing_id().alias("number"), row.alias("row")), "rows", compression="zstd")
