"""No text is lost, doubled or renamed when ids repeat, are missing or exceed a float's precision."""

import gzip
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelrank.llm import archives, exact_dedup, jaccard_join, jobs, language, lattice, mixing, packing, quality

BIG = 2**60 + 1
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, number int, row string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of 60 words: each id stands in several rows, some rows have none."""
    rng = np.random.default_rng(12)
    texts = [" ".join(f"{'abcdefghij'[k]}{rng.integers(10**6)}" for k in rng.integers(10, size=60)) for _ in range(12)]
    ids = [None, None, BIG, BIG, BIG + 2, 7, 7, 8, None, 9, 10, 10]
    own = [(i, text, "en", f"s{k % 2}", len(text), k, "r") for k, (i, text) in enumerate(zip(ids, texts, strict=True))]
    again = [(i, text, *rest) for (_, text, *rest), i in zip(own, [5, None, BIG, 3, None, 7], strict=False)]
    return own + again + [(None, None, None, None, None, 0, None), (BIG, "", "en", None, 0, 1, "r")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def texts_of(frame):
    return Counter(row["text"] or "" for row in frame.collect())


def test_each_text_stays_once(documents, rows):
    different = {row[1] or "" for row in rows}
    kept = exact_dedup.drop_copies(documents)
    assert kept.columns == documents.columns and texts_of(kept) == dict.fromkeys(different, 1)
    by_text = {row["text"] or "": row["doc_id"] for row in kept.collect()}
    for text in different:
        own = [row[0] for row in rows if (row[1] or "") == text and row[0] is not None]
        assert by_text[text] == max(own, default=None)
    near = texts_of(jaccard_join.drop_near_copies(documents))
    assert {text: n for text, n in near.items() if text} == dict.fromkeys(different - {""}, 1)
    assert near[""] == 2  # texts without words are linked with nothing


def test_the_mixture_takes_every_source(documents, rows):
    taken = Counter()
    for row in mixing.mix(documents, block=16).collect():
        assert any(row["doc_id"] == own[0] and row["text"] in (own[1] or "") for own in rows)
        taken[row["source"]] += len(row["text"].split())
    figures = mixing.mixture_figures(documents, block=16)
    assert figures.count() == len(rows)
    assert sum(taken.values()) == figures.agg(F.sum("taken")).first()[0] == pytest.approx(1.5 * 18 * 60, rel=0.05)


def test_ids_come_back_as_they_are(spark, documents, rows):
    ids = Counter(row[0] for row in rows)
    file = jobs.word_tokenizer_file()
    model = quality.train(documents, spark.createDataFrame([(7, 1), (8, 0)], "doc_id long, quality int"))
    for frame in (
        packing.pack(documents, file).filter("start = 0"), exact_dedup.find_copies(documents), quality.score_documents(documents, model),
        language.identify(documents, language.train(documents)), lattice.score_documents(documents, documents, file),
    ):
        assert Counter(row["doc_id"] for row in frame.select("doc_id").collect()) == ids


def test_every_stage_takes_such_rows(spark, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, "").count() > 0


def test_packed_ids_of_letters_whose_lower_case_depends_on_the_word(spark):
    texts = ["İstanbul", "ΟΔΟΣ ΟΔΟΣ.", "Σ", "aΣ bΣc İ"]
    tokenizer = Tokenizer.from_file(jobs.word_tokenizer_file())
    found = {i: [] for i in range(len(texts))}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in packing.pack(frame, jobs.word_tokenizer_file()).orderBy("doc_id", "start").collect():
        found[row["doc_id"]] += row["ids"]
    assert found == {i: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}


def test_reading_goes_on_after_damage():
    """Made-up records: a length beyond the file, one too short, and a gap; plain and compressed."""
    def record(name, body, length=None):
        return b"http://h/%s 1.2.3.4 20010203040506 text/html %d\n%s\n" % (name, len(body) if length is None else length, body)

    start = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain 4\n1 0 \n"
    parts = [start, record(b"a", b"one"), record(b"b", b"two", 10**9), record(b"c", b"three"), record(b"d", b"four\nfive", 2), b"junk\n\n", record(b"e", b"six")]
    for data in (b"".join(parts), gzip.compress(b"".join(parts)), b"".join(map(gzip.compress, parts))):
        found = list(archives.parse_arc(data))
        assert [(r["url"][-1], r["block"]) for r in found if "url" in r] == [("a", b"one"), ("c", b"three"), ("d", b"fo"), ("e", b"six")]
        assert [r["skipped"] for r in found if "skipped" in r] == [record(b"b", b"two", 10**9), b"ur\nfive\njunk\n\n"]
