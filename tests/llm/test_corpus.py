"""Corpus operators against plain restatements, on small tables with odd rows."""

import itertools
import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha1, sha256
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelrank.llm import archives, components, exact_dedup, jaccard_join, jobs, language, lattice, line_rules, mixing, packing, quality, sharding

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, slot int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near and exact copies, repeats, and null, empty, blank and long ones."""
    rng = np.random.default_rng(5)
    vocabulary = ["".join(rng.choice(list("abcdeéo"), 5)) for _ in range(400)]
    found = [None, None, "", " \n\t", "one", "ONE", "a b", "...", "x" * 5000, "né e. Ça,", "Σ ΑΣ. it's 12,5"]
    for group in range(6):
        base = list(rng.choice(vocabulary, 120))
        for copy in range(8):
            words = list(base)
            for _ in range(copy // 2):
                words[rng.integers(120)] = f"new{rng.integers(10**6)}"
            found.append(" ".join(words[:60]) + "\n" + " ".join(words[60:]) + "\nShared last line of the host.")
    found += [" ".join(["again and again we say the same thing"] * 9), found[20], found[20].upper(), " ".join(rng.choice(vocabulary, 9000))]
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "r", 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199)]
    found = {r["id"]: r["component"] for r in components.connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {199: 199, 200: 199}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_links_equal_a_comparison_of_all_pairs(documents, texts, size, percent):
    def elements(text):
        words = [w.lower() for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))] if (text or "").isascii() else WORD.findall(text)
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: elements(t) for i, t in enumerate(texts)}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = by_id(jaccard_join.link_documents(documents, size, percent))
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r["component_id"] for i, r in found.items()} == group


def test_few_candidates_among_many_edits_of_one_text(spark, monkeypatch):
    """Made-up edits of one text, most of them too far apart to be linked, don't all meet each other."""
    rng = np.random.default_rng(9)
    base, rows = [f"w{i}" for i in range(150)], []
    for i in range(400):
        edited = list(base)
        for place in rng.integers(150, size=i % 9):
            edited[place] = f"e{rng.integers(300)}"
        rows.append((i, " ".join(edited)))
    met, search = [], jaccard_join._across_groups

    def counted(*given):
        pairs = search(*given)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_across_groups", counted)
    found = by_id(jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80))
    assert all(r["component_id"] == 0 for i, r in found.items() if i % 9 < 3)
    assert met[0] < 5 * len(rows)


def test_whole_sets_move_only_for_pairs_that_may_link(spark, monkeypatch):
    """Made-up texts that share a phrase with the next one, and nothing else, are told apart by their sketches."""
    phrases = [" ".join(f"p{i}w{j}" for j in range(20)) for i in range(51)]
    rows = [(i, f"{phrases[i]} {phrases[i + 1]}") for i in range(50)]
    checked, write = [], jaccard_join.materialize

    def counted(frame, name):
        table = write(frame, name)
        if name == "pairs":
            checked.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "materialize", counted)
    found = by_id(jaccard_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80))
    assert all(r["component_id"] == i for i, r in found.items())
    assert checked and sum(checked) == 0


@pytest.mark.parametrize("table_bytes", [64 << 20, 2000])
def test_exact_copies(documents, texts, table_bytes):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    for i, row in by_id(exact_dedup.find_copies(documents, table_bytes)).items():
        own = groups[texts[i] or ""]
        assert tuple(row)[1:] == (max(own), len(own), i == max(own), sha256((texts[i] or "").encode()).hexdigest())


def test_rule_figures(documents, texts):
    for i, row in by_id(line_rules.judge(documents)).items():
        text = texts[i] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        count = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(8)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_common_lines_go_from_all_texts_but_one(documents):
    cleaned = [r["text"] for r in line_rules.clean(documents.withColumn("source", F.lit("host")), line_limit=10).collect()]
    holders = {text for text in cleaned if "Shared last line" in text}
    assert len(cleaned) > 40 and len(holders) == 1


def test_rows_that_share_or_lack_an_id_are_judged_by_their_text(spark):
    """Made-up texts, each in three rows; a common line is a third of every one."""
    line = " ".join(f"c{k}" for k in range(18))
    own = [" ".join(f"w{i}x{k}" for k in range(25)) for i in range(12)]
    rows = [(i or None, f"{text}\n{line}", "host") for i, text in enumerate(own)] * 3
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [r["kept"] for r in line_rules.judge(frame).collect()] == [True] * 36
    cleaned = Counter(r["text"] for r in line_rules.clean(frame).collect())
    assert Counter(text.split("\n")[0] for text in cleaned.elements()) == dict.fromkeys(own, 3)
    assert sum(n for text, n in cleaned.items() if line in text) == 3


def test_shards_are_exact_and_uniform(spark):
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("x").alias("shard"))
    dealt = sharding.shuffle_into_shards(rows, "doc_id", 7).select("row.doc_id", "row.shard", F.col("shard").alias("to"), "slot").collect()
    slots = defaultdict(list)
    for row in dealt:
        slots[row["to"]].append(row["slot"])
    assert sorted(r["doc_id"] for r in dealt) == list(range(1003))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values())) == [143] * 5 + [144] * 2
    matrix = np.array(sharding.communication_matrix([5, 0, 12], [6, 6, 5], 1))
    assert matrix.sum(axis=1).tolist() == [5, 0, 12] and matrix.sum(axis=0).tolist() == [6, 6, 5]


def test_mixture_meets_its_targets(documents, texts):
    assert mixing.share_out([100, 100, 0], [5, 1, 1], 250) == [200, 50, 0]
    rows = mixing.mixture_figures(documents, block=16).collect()
    for own in ({r["target"]: [x for x in rows if x["target"] == r["target"]] for r in rows}).values():
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.05)
    assert all(r["taken"] <= 2 * r["size"] and r["size"] == len(WORD.findall(texts[r["doc_id"]] or "")) for r in rows)
    taken = Counter()
    for row in mixing.mix(documents, block=16).collect():
        assert row["text"] in texts[row["doc_id"]]
        taken[row["doc_id"]] += len(WORD.findall(row["text"]))
    assert taken == Counter({r["doc_id"]: r["taken"] for r in rows if r["taken"]})


def test_packed_pieces_join_to_the_tokens(documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(jobs.word_tokenizer_file())
    pieces = defaultdict(list)
    for row in packing.pack(documents, jobs.word_tokenizer_file()).orderBy("doc_id", "start").collect():
        assert row["length"] & (row["length"] - 1) == 0 and row["length"] <= 2048 and row["offset"] == 0
        assert row["ids_crc32"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes()) and row["start"] == len(pieces[row["doc_id"]])
        pieces[row["doc_id"]] += row["ids"]
    assert pieces == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_factorisation_machine_learns_an_interaction():
    rng = np.random.default_rng(2)
    rows = rng.choice([-1.0, 1.0], (3000, 6))
    model = quality.fit(rows[:2000], (rows[:2000, 0] * rows[:2000, 1] > 0).astype(float))
    assert ((model.scores(rows[2000:]) > 0.5) == (rows[2000:, 0] * rows[2000:, 1] > 0)).mean() > 0.95
    pairs = sum(model.factors[i] @ model.factors[j] * x * y for (i, x), (j, y) in itertools.combinations(enumerate(model.scaled(rows)[0]), 2))
    linear = model.bias[0] + model.scaled(rows)[0] @ model.weights
    assert model.margins(model.scaled(rows))[0] == pytest.approx(linear + pairs)


def test_mixed_languages_are_labelled_in_spans(spark):
    known = [("the house and the garden are here " * 9, "en"), ("das haus und der garten sind hier " * 9, "de"), ("это наш дом и сад " * 9, "ru")]
    model = language.train(spark.createDataFrame(known, "text string, lang string"))
    rows = [(0, "the garden and the house are here das haus und der garten sind hier und hier"), (1, "12 ..."), (2, None), (3, "наш сад"), (4, "")]
    found = by_id(language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert [(s["lang"], s["first"], s["n"]) for s in found[0]["spans"]] == [("en", 0, 7), ("de", 7, 9)]
    assert [found[i]["lang_pred"] for i in range(5)] == ["de", "und", "und", "ru", "und"]


def test_a_rare_language_keeps_its_texts_beside_a_very_common_one(spark):
    known = [("the house and the garden are here " * 2000, "en")] * 10 + [("la casa y el jardín están aquí " * 10, "es")]
    model = language.train(spark.createDataFrame(known, "text string, lang string"))
    rows = [(0, "el jardín y la casa están aquí"), (1, "the garden and the house are here")]
    found = by_id(language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert [found[i]["lang_pred"] for i in range(2)] == ["es", "en"]


def test_viterbi_equals_all_paths():
    rng = np.random.default_rng(3)
    lengths = np.array([4, 0, 6, 1])
    scores = rng.normal(size=(11, 3))
    path, end = language.best_path(scores, lengths, 0.7), 0
    for length in lengths:
        own, end = scores[end : end + length], end + length
        value = lambda p, own=own: sum(own[range(len(p)), p]) - 0.7 * sum(a != b for a, b in itertools.pairwise(p))
        best = max((value(list(p)) for p in itertools.product(range(3), repeat=int(length))), default=0)
        assert value(list(path[end - length : end])) == pytest.approx(best)


def test_bulky_prefixes_go_before_postings_are_written(documents, monkeypatch):
    write, delete, names, events = jaccard_join.materialize, jaccard_join.discard, {}, []

    def written(frame, name):
        events.append(("write", name))
        table = write(frame, name)
        names[id(table)] = name, table
        return table

    def deleted(*tables):
        events.extend(("delete", names[id(table)][0]) for table in tables)
        delete(*tables)

    monkeypatch.setattr(jaccard_join, "materialize", written)
    monkeypatch.setattr(jaccard_join, "discard", deleted)
    jaccard_join.link_documents(documents)
    assert events.index(("delete", "prefixes")) < events.index(("write", "postings"))


def test_lattice_adds_up_all_segmentations():
    model = lattice.make_lattice({b"ab": 5, b"a": 3, b"b ": 4, b"ab ": 2, b"c": 1}, 2)
    said = b"abab "
    total = 0.0
    for cuts in itertools.product([False, True], repeat=len(said) - 1):
        marks = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(said)]
        parts = [said[a:b] for a, b in itertools.pairwise(marks)]
        if all(p in model.pieces for p in parts):
            total += np.exp(sum(model.pieces[p] for p in parts))
    assert model.word(b"abab") == pytest.approx(np.log(total))
    usage = {}
    model.add_usage(b"abab", 3, usage)
    assert sum(len(p) * n for p, n in usage.items()) == pytest.approx(3 * len(said))
    assert np.isfinite(model.word("né".encode()))
    words = [b"abab", b"", "né".encode(), b"c", b"ab" * 50, b"abab"]
    assert model.words(words) == pytest.approx([model.word(w) for w in words])
    each = {}
    for n, word in enumerate(words):
        if word:
            model.add_usage(word, n, each)
    together = model.usage(words, list(range(len(words))))
    assert {p: together.get(p, 0) for p in each} == pytest.approx(each, abs=1e-3)


def test_language_model_scores(documents, texts):
    tokens = [lattice.tokens_of(t) for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 2 for w in t)
    scale = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, row in by_id(lattice.score_documents(documents, documents.filter("doc_id % 2 = 1"), jobs.word_tokenizer_file())).items():
        assert (row["n_tokens"], row["n_known"]) == (len(tokens[i]), sum(w in counts for w in tokens[i]))
        assert row["base_score"] == pytest.approx(sum(np.log10((counts[w] + 0.5) / scale) for w in tokens[i]))
        assert row["score"] < 0


def test_every_repeated_word_is_a_piece_of_its_own(spark, monkeypatch):
    """Made-up words: how many are handed to the tasks doesn't change any score."""
    rows = [(0, "zqxjkvw " * 9 + "the house " * 40), (1, "qvxzjwk " * 9 + "the garden " * 40), (2, "zqxjkvw"), (3, "wvkjxqz"), (4, "y" * 90)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for most in (1 << 17, 2):
        monkeypatch.setattr(lattice, "COMMON_WORDS", most)
        scored = by_id(lattice.score_documents(frame, frame.filter("doc_id < 2"), jobs.word_tokenizer_file()))
        found.append([scored[i]["score"] for i in range(5)])
    assert found[1] == pytest.approx(found[0])
    assert found[1][2] > found[1][3] + 2


def test_frequent_words_are_not_looked_up_again_in_tasks(monkeypatch):
    model, asked = lattice.make_lattice({b"a": 3, b"b ": 4}, 2), []
    monkeypatch.setattr(model, "words", lambda words: asked.extend(words) or np.full(len(words), -9.0))
    monkeypatch.setattr(lattice, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    common = {b"ab": (5, -1.0), b"": (2, -0.5)}
    [rows] = lattice._score(model, common, 10.0)(iter([pd.DataFrame({"doc_id": ["1"], "text": ["ab c AB"]})]))
    assert asked == [b"c"]
    assert rows["said"].tolist() == [-2.5] and rows["smaller"][0].tolist() == [-9.0]


@pytest.mark.parametrize("version", ["1", "2"])
def test_archives_convert_with_revisits(spark, tmp_path, version):
    """Made-up records; one payload contains what looks like a record, one URL a space."""
    payloads = [b"p" * 1500, b"WARC/1.1\r\n\r\nhttp://x 0 0 t 5\n", b"p" * 1500, b"", b"short", b"short", b"p" * 1500]
    about = f"{version} 0 test\nfields\n".encode()
    data = b"filedesc://t.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(about), about)
    middle = b"" if version == "1" else b" 200 - - 0 t.arc"
    for i, payload in enumerate(payloads):
        block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
        data += b"http://h/a b?%d 1.2.3.4 20010203040506 text/html%s %d\n%s\n" % (i, middle, len(block), block)
    (tmp_path / "t.arc").write_bytes(data)
    warc = archives.read_warc(spark, archives.convert(spark, str(tmp_path), F.col("url")))
    found = {int(r["url"].rsplit("?")[-1]): r for r in warc.collect()}
    assert [(found[i]["size"], found[i]["digest"]) for i in range(7)] == [(len(p), sha1(p).hexdigest()) for p in payloads]
    assert {i for i, r in found.items() if r["type"] == "revisit"} == {0, 2}
    assert found[0]["refers_to"] == "http://h/a b?6" and found[0]["date"] == "2001-02-03T04:05:06Z"


def test_empty_tables(spark, nothing):
    for frame in (
        jaccard_join.link_documents(nothing), exact_dedup.find_copies(nothing), line_rules.judge(nothing), line_rules.clean(nothing),
        sharding.shard_documents(nothing), mixing.mixture_figures(nothing), mixing.mix(nothing), packing.pack(nothing, jobs.word_tokenizer_file()),
        lattice.score_documents(nothing, nothing, jobs.word_tokenizer_file()), language.identify(nothing, language.train(nothing)),
        quality.score_documents(nothing, quality.train(nothing, spark.createDataFrame([], "doc_id long, quality int"))),
    ):
        assert frame.count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, documents):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, "").columns == documents.columns, name
    assert corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).count() > 0
