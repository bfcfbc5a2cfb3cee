"""Readers and writers for the engine's tables, with explicit schemas.

Every table is read with a declared schema so that a scan never infers types from data
and Catalyst can prune columns and push filters into the Parquet reader.  ``location`` is
a folder (or file) path; ``fmt`` picks the data source, so the same entry points read
Parquet, ORC, JSON or a JDBC table (``fmt="jdbc"`` with url/dbtable options).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MOVIE_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rated_at", T.TimestampType()),
    ]
)

RATING_INSERTS_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("stored_at", T.TimestampType())])

RATING_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("mid", T.LongType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("director", T.StringType()),
        T.StructField("cast_names", T.ArrayType(T.StringType())),
        T.StructField("poster", T.StringType()),
    ]
)

MOVIE_FACTORS_SCHEMA = T.StructType(
    [T.StructField("mid", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType()))]
)

USER_FACTORS_SCHEMA = T.StructType(
    [T.StructField("uid", T.LongType()), T.StructField("features", T.ArrayType(T.DoubleType()))]
)

SIMILAR_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("mid", T.IntegerType()),
        T.StructField("sim_id", T.IntegerType()),
        T.StructField("similarity", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

SCHEMAS = {
    "movie_ratings": MOVIE_RATINGS_SCHEMA,
    "rating_inserts": RATING_INSERTS_SCHEMA,
    "rating_events": RATING_EVENTS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "movie_factors": MOVIE_FACTORS_SCHEMA,
    "user_factors": USER_FACTORS_SCHEMA,
    "similar_items": SIMILAR_ITEMS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    location: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    **options: str,
) -> DataFrame:
    """Scan a whole table with an explicit schema.

    For ``fmt="jdbc"`` pass ``url``, ``dbtable`` and, for a parallel scan,
    ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt == "jdbc":
        return reader.load()
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(location)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the engine's tables from ``<folder>/<name>.parquet`` with its schema."""
    return read_table(spark, table_path(folder, name), SCHEMAS[name])


def write_table(df: DataFrame, location: str, mode: str = "errorifexists", fmt: str = "parquet",
                partition_by: list[str] | None = None, **options: str) -> None:
    """Create and fill a result table.

    The default mode fails when the table exists and leaves it unchanged; pass
    ``mode="overwrite"`` to replace it.  ``fmt="jdbc"`` writes through a JDBC connection.
    """
    writer = df.write.format(fmt).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "jdbc":
        writer.save()
    else:
        writer.save(location)


def append_table(df: DataFrame, location: str, fmt: str = "parquet", **options: str) -> None:
    """Append rows to a table without touching the rows already there."""
    write_table(df, location, mode="append", fmt=fmt, **options)


def export_csv(df: DataFrame, location: str, mode: str = "errorifexists") -> None:
    """Write a table as comma-separated text files, each with a header line.

    Doubles are written with Spark's shortest round-trip representation, so they read
    back as the same values.
    """
    df.write.mode(mode).option("header", "true").csv(location)


def read_csv(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read CSV files that carry a header line, with an explicit schema."""
    return spark.read.option("header", "true").schema(schema).csv(location)
