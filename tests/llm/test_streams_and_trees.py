"""Subword streams, Merkle manifests and source divergence against plain restatements."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm import divergence, jobs, manifest, subwords

ODD_TEXTS = [
    "", " \n\t", "İstanbul ΟΔΟΣ Σ", "a<|endoftext|>b <|startoftext|>", "x" * 3000, "can't it's 'reelly 12,5 ½ ...,,,", "é́ ́a",
    " a b\x1cc\x85d", "ﬁn ŉ ǅ", "日本語 עברית", "Ça, né.",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(jobs.word_tokenizer_file())


@pytest.fixture(scope="module")
def codec():
    with open(jobs.word_tokenizer_file(), encoding="utf-8") as file:
        return subwords.codec(file.read())


def made_up_words(kinds, count, seed):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(kinds, rng.integers(1, 900))) for _ in range(count)]


def test_tokens_and_text_equal_the_library(tokenizer, codec):
    letters, parts = list("etaoinshrdlumñü"), ["th", "e", "in", "an", "er", "ing", "re", "mor", "ous", "tion"]
    anything = [chr(c) for c in (*range(32, 0x250), *range(0x370, 0x600), *range(0x1F300, 0x1F400))]
    for text in [*ODD_TEXTS, *made_up_words(letters, 60, 1), *made_up_words(parts, 60, 2), *made_up_words(anything, 60, 3)]:
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        ids = codec.encode(text.encode())
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert codec.decode(ids) == tokenizer.decode(expected, skip_special_tokens=False)


def test_lookahead_follows_chains_of_merges():
    """In ``abcd...`` the last letter decides on the merge before it, and so on to the left."""
    assert subwords.sufficient_lookahead([("a", "b")]) == 1
    assert subwords.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert subwords.sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    with pytest.raises(ValueError, match="before its parts"):
        subwords.sufficient_lookahead([("ab", "c"), ("a", "b")])


def test_small_windows_give_the_same_tokens():
    """Made-up merge lists and words: a window just above the lookahead changes nothing."""
    rng = np.random.default_rng(4)
    for _ in range(60):
        vocabulary, merges = {letter: i for i, letter in enumerate("abc")}, []
        for _ in range(12):
            a, b = (str(part) for part in rng.choice(list(vocabulary), 2))
            if a + b not in vocabulary and len(a + b) < 9:
                merges.append((a, b))
                vocabulary[a + b] = len(vocabulary)
        streamed, whole = subwords.Transducer(vocabulary, merges), subwords.Transducer(vocabulary, merges)
        streamed._window = streamed.lookahead + 10
        whole._window = 10**9
        word = rng.integers(3, size=400).tolist()
        assert list(streamed.tokens(word)) == list(whole.tokens(word))


def test_bytes_become_text_across_tokens():
    """A byte-level vocabulary that splits a character over three tokens, and a lone first byte."""
    from tokenizers import decoders, models, pre_tokenizers

    spelt = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str("a€")[0][0]
    library = Tokenizer(models.BPE(vocab={letter: i for i, letter in enumerate(spelt)}, merges=[]))
    library.pre_tokenizer, library.decoder = pre_tokenizers.ByteLevel(add_prefix_space=False), decoders.ByteLevel()
    own = subwords.Codec(library.to_str())
    for ids in ([0, 1, 2, 3, 0], [1, 0], [0, 1, 2]):
        assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_encoded_columns(spark, tokenizer):
    rows = [(i, text, "mine") for i, text in enumerate([None, *ODD_TEXTS])] + [(None, "a", "b"), (3, "a", "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    coded = frame.withColumn("tokens", subwords.encode(F.col("text"), jobs.word_tokenizer_file()))
    for row in coded.withColumn("again", subwords.decode(F.col("tokens"), jobs.word_tokenizer_file())).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["tokens"], "<u4").tolist() == ids
        assert row["again"] == tokenizer.decode(ids, skip_special_tokens=False)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels, place):
    found = []
    for level in levels[:-1]:
        found.append(level[place ^ 1] if place ^ 1 < len(level) else "")
        place //= 2
    return found


@pytest.mark.parametrize("levels_at_once", [12, 2])
def test_manifest_equals_a_tree_in_memory(spark, monkeypatch, levels_at_once):
    """Groups of 1 to 70 rows, a null and an empty one, repeated and null keys, clashing names."""
    monkeypatch.setattr(manifest, "LEVELS_AT_ONCE", levels_at_once)
    sizes = {None: 3, "": 1, "é": 70, "z": 17, "a": 64, "b": 2}
    rows = [(group, None if i == 1 else i // 2, f"{group}{i}", "x", 5) for group, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(rows, "lang string, key long, value string, digest string, tree int").repartition(4)
    proven = manifest.prove_rows(frame.withColumn("own", manifest.row_digest(F.col("value"), F.col("key"))), "lang", "key", "own")
    found = proven.withColumn("folded", manifest.fold(F.col("row.own"), F.col("proof"))).collect()

    def leaf(row):
        return digest(f"{len(row[2].encode())}:{row[2]}", "-" if row[1] is None else f"{len(str(row[1]))}:{row[1]}")

    trees = {}
    for group in sorted(sizes, key=lambda g: (g is not None, (g or "").encode())):
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (r[1] is not None, r[1] or 0, leaf(r)))
        trees[group] = levels_of([leaf(r) for r in own])
    top = levels_of([levels[-1][0] for levels in trees.values()])
    assert len(found) == len(rows) and {r["row"]["value"] for r in found} == {r[2] for r in rows}
    for row in found:
        levels = trees[row["row"]["lang"]]
        expected = siblings(levels, levels[0].index(row["row"]["own"])) + siblings(top, list(trees).index(row["row"]["lang"]))
        assert [step["left"] + step["right"] for step in row["proof"]] == expected
        assert (row["subroot"], row["root"], row["folded"]) == (levels[-1][0], top[-1][0], top[-1][0])


def test_altered_rows_are_not_verified(spark, tmp_path):
    rows = [(i, f"text {i}", "en", None, None if i % 5 == 0 else i) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.dataset_manifest(spark, str(tmp_path)).collect():
        altered = zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0 and row["doc_id"] % 5 != 0
        assert row["verified"] != altered


TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def divergence_by_hand(rows, least, top):
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = TERM.findall(text.translate(LOWER))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        documents[lang].update(set(terms))
    found = []
    for lang, own in sources.items():
        kept = [term for term, n in documents[lang].items() if n >= least]
        shares = {}
        for source in [*own, None]:
            total = sum(counts[lang, source][t] for t in kept) + 5 * len(kept)
            shares[source] = {t: 1 + 10**9 * (counts[lang, source][t] + 5) // total for t in kept}
        for source in own:
            mine, whole = shares[source], shares[None]
            pairs = [(-sum(abs(mine[t] - shares[o][t]) for t in kept), o.encode(), o) for o in own if o != source]
            terms = [(whole[t] - mine[t], t.encode(), t) for t in kept if counts[lang, source][t] and mine[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranked)]
    return sorted(found)


def test_divided_work_adds_up():
    """Counts and corrections are the same however often a task empties its tables."""
    steps = [[{"number": i, "share": 9 * i + j, "unused": i} for i in range(1 + j % 3, 6)] for j in range(40)]
    step = pa.struct([("number", pa.int32()), ("share", pa.int64()), ("unused", pa.int64())])
    paths = pa.record_batch({"lang": ["a"] * 20 + ["b"] * 20, "path": pa.array(steps, pa.list_(step)), "terms": [2] * 40})
    texts = pa.record_batch({"lang": ["a", "b"] * 9, "source": ["s", "s", "t"] * 6, "text": ["x y y", "y z"] * 9})
    for work, given, keys in ((divergence._correct, paths, ["lang", "a", "b"]), (divergence._count, texts, ["lang", "source", "term"])):
        sums = []
        for most in (1, 10**6):
            rows = pa.Table.from_batches(list(work(iter([given]), most)))
            value = rows.column_names[3]
            sums.append(sorted(rows.group_by(keys).aggregate([(value, "sum")]).to_pylist(), key=str))
        assert sums[0] == sums[1] and len(sums[0]) > 3


def test_divergence_by_hand(spark):
    """Made-up texts; null and empty fields, a source without terms, a language without common ones."""
    rng = np.random.default_rng(6)
    words = ["Été", "été", "it's", "a1b", "Zoo", "zoo", "ö", *(f"w{'abcdefgh'[i % 8]}{'xyz' [i % 3]}" for i in range(24))]
    rows = [
        (["en", "de", None, ""][i % 4], [None, "s1", "s2", "s3", "s4"][rng.integers(5)], " ".join(rng.choice(words[i % 9 :], 30)))
        for i in range(160)
    ]
    rows += [("en", "silent", None), ("en", "silent", "12 ..."), ("fr", "s1", "seul"), ("fr", "s2", ""), ("it", "s1", "uno")]
    frame = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("term", F.lit(1)).withColumn("n", F.lit(1))
    found = divergence.compare_sources(frame.repartition(3), 7, 4).collect()
    assert sorted(map(tuple, found)) == divergence_by_hand(rows, 7, 4)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert divergence.compare_sources(nothing).count() == 0
    assert manifest.prove_rows(nothing, "lang", "doc_id", "text").count() == 0
    assert nothing.select(subwords.encode(F.col("text"), jobs.word_tokenizer_file())).count() == 0
