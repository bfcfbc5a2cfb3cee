"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import divergence, exact_dedup, jaccard_join, language, lattice, line_rules, manifest, mixing, packing, quality, sharding, subwords
from reelrank.session import ship_package


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt uniformly into 16 shards with equal row counts."""
    return sharding.shard_documents(_documents(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule figures and a verdict for every document."""
    return line_rules.judge(_documents(spark, folder)).drop("removed_lines")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.find_copies(_documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group under links of 90% common three-word runs."""
    return jaccard_join.link_documents(_documents(spark, folder), size=3, percent=90)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """What a mixture of all sources, weighted 5, 2, 1 in turn, takes from every document."""
    return mixing.mixture_figures(_documents(spark, folder))


def word_tokenizer_file() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into sequences of power-of-two lengths, at most 2048 tokens."""
    return packing.pack(_documents(spark, folder), word_tokenizer_file(), with_ids=False)


def _fifth(remainder: int) -> Column:
    """Whether a document is in that fifth of all ids, by a checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == remainder


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from labels outside the held-out fifth."""
    documents = _documents(spark, folder)
    model = quality.train(documents, spark.read.parquet(f"{folder}/labels.parquet").filter(~_fifth(0)))
    return quality.score_documents(documents, model).select(
        "doc_id", _fifth(0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from those outside the held-out fifth."""
    documents = _documents(spark, folder)
    found = language.identify(documents, language.train(documents.filter(~_fifth(0))))
    return found.select("doc_id", _fifth(0).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document, learnt from those outside the held-out fifth."""
    documents = _documents(spark, folder)
    scored = lattice.score_documents(documents, documents.filter(~_fifth(1)), word_tokenizer_file())
    return scored.select("doc_id", _fifth(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    ship_package(spark)
    file = word_tokenizer_file()
    encoded = _documents(spark, folder).select("doc_id", subwords.encode(F.col("text"), file).alias("ids"))
    return encoded.withColumn("decoded", subwords.decode(F.col("ids"), file)).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's Merkle proof, and whether it still leads to the root.

    To show what a manifest detects, ``n_chars`` is raised by one in a seventh of the documents before
    their proofs are checked; those are not ``verified``, unless they have no ``n_chars``.
    """
    documents = _documents(spark, folder)

    def digest(n_chars: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaves = documents.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(altered, digest(F.col("n_chars") + 1)).alias("altered"))
    proven = manifest.prove_rows(leaves, "lang", "doc_id", "leaf")
    siblings = F.transform("proof", lambda step: F.concat(step["left"], step["right"]))
    return proven.select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        manifest.fold(F.coalesce("row.altered", "row.leaf"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each language's sources differ in their common terms, and the terms that mark each one."""
    return divergence.compare_sources(_documents(spark, folder))
