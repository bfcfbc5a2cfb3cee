"""Language identification for texts that may mix languages.

The script of a word narrows the languages it can belong to, and its letter trigrams score
those.  A Viterbi pass over the words, with a penalty for every change of language, then labels
the text's spans; the language of most words is that of the text.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.rows import map_texts
from reelrank.session import ship_package

TRIGRAMS = 1 << 16
SWITCH_PENALTY = 12.0
PART_CHARACTERS = 8_000_000
EXCLUDED = -30.0

# First code points of the ranges that tell scripts apart.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Other Indic"), (0x0E00, "Thai"), (0x0E80, "Other"), (0x10A0, "Georgian"), (0x1100, "Hangul"),
    (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"),
    (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7B0, "Other"),
]
_STARTS = [start for start, _ in SCRIPTS]


def script_of(word: str) -> str | None:
    """The script of a word's first letter; None without a letter."""
    letter = next(filter(str.isalpha, word), None)
    return None if letter is None else SCRIPTS[bisect_right(_STARTS, ord(letter)) - 1][1]


def trigrams(word: str) -> list[int]:
    """Hashed letter trigrams of a word with its ends marked, and the hash of the whole word."""
    letters = " " + "".join(filter(str.isalpha, word.lower())) + " "
    found = [zlib.crc32(letters[i : i + 3].encode()) % TRIGRAMS for i in range(len(letters) - 2)]
    return [*found, zlib.crc32(letters.encode()) % TRIGRAMS]


def joined_trigrams(words: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of all words in a row, and where each word's begin."""
    found = [trigrams(word) for word in words]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.int64, int(lengths.sum())), np.cumsum(lengths) - lengths


@dataclass
class LanguageModel:
    """Languages, the log-probability of each trigram in each, and the languages of each script."""

    languages: list[str]
    scores: np.ndarray
    by_script: dict[str, np.ndarray]

    def words(self, words: Iterable[str]) -> np.ndarray:
        """A score for each word and language, best 0; words without letters score 0 in all."""
        words = list(words)
        scripts = [script_of(word) for word in words]
        lettered = np.array([script is not None for script in scripts], bool)
        rows = np.zeros((len(words), len(self.languages)), np.float32)
        if lettered.any():
            ids, starts = joined_trigrams(word for word, script in zip(words, scripts, strict=True) if script is not None)
            found = np.add.reduceat(self.scores[ids], starts, axis=0)
            found -= found.max(axis=1, keepdims=True)
            everything = np.ones(len(self.languages), bool)
            allowed = np.array([self.by_script.get(script, everything) for script in scripts if script is not None])
            rows[lettered] = np.where(allowed, found, EXCLUDED)
        return rows


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words: dict[str, Counter[str]] = defaultdict(Counter)
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"], strict=True):
            words[lang].update(text.split())
    for lang, counted in words.items():
        scripts: Counter[str] = Counter()
        lettered = {}
        for word, n in counted.items():
            if (script := script_of(word)) is not None:
                scripts[script] += n
                lettered[word] = n
        ids, starts = joined_trigrams(lettered)
        repeats = np.repeat(np.fromiter(lettered.values(), np.int64, len(lettered)), np.diff(starts, append=len(ids)))
        totals = np.bincount(ids, weights=repeats, minlength=TRIGRAMS).astype(np.int64)
        found = np.flatnonzero(totals)
        names = [*(None for _ in found), *scripts]
        yield pd.DataFrame({
            "lang": lang, "trigram": [*found, *(-1 for _ in scripts)], "script": names, "n": [*totals[found], *scripts.values()],
        })


def train(documents: DataFrame) -> LanguageModel:
    """Learn from all texts whose ``lang`` is known; the model's size depends on the languages only."""
    ship_package(documents.sparkSession)
    known = documents.filter("lang is not null and text is not null").select("text", "lang")
    counts = (
        known.mapInPandas(_count, "lang string, trigram int, script string, n long")
        .groupBy("lang", "trigram", "script").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    number = {lang: i for i, lang in enumerate(languages)}
    totals = np.full((TRIGRAMS, len(languages)), 0.5)
    by_trigram = counts[counts["trigram"] >= 0]
    totals[by_trigram["trigram"], by_trigram["lang"].map(number).astype(int)] += by_trigram["n"]
    scripts = counts[counts["trigram"] < 0].pivot_table(index="script", columns="lang", values="n", aggfunc="sum", fill_value=0)
    scripts = scripts.reindex(columns=languages, fill_value=0)
    # A script's share of each language's own words, so that no language depends on how common the others are.
    usual = scripts / scripts.sum().clip(lower=1) > 0.001
    by_script = {name: row.to_numpy() for name, row in usual.iterrows() if row.any()}
    return LanguageModel(languages, np.log(totals / totals.sum(axis=0)).astype(np.float32), by_script)


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The languages of all words of several texts, laid end to end, by Viterbi."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths[order], -np.arange(longest), side="left")
    came_from = np.empty(scores.shape, np.uint8)
    value = np.zeros((len(lengths), scores.shape[1]))
    own = np.arange(scores.shape[1], dtype=np.uint8)
    for step in range(longest):
        n = active[step]
        at, best = starts[:n] + step, value[:n].argmax(axis=1)
        switched = value[np.arange(n), best] - penalty
        stay = value[:n] >= switched[:, None]
        came_from[at] = np.where(stay, own, best[:, None])
        value[:n] = np.where(stay, value[:n], switched[:, None]) + scores[at]
    path = np.empty(len(scores), np.uint8)
    state = value.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = came_from[at, state[:n]]
    return path


def _label(model: LanguageModel, penalty: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        table = np.empty((0, len(model.languages)), np.float32)
        for batch in batches:
            # The path is followed through all texts of a part at once, in as many steps as the longest has words.
            sizes = batch["text"].str.len().fillna(0)
            for _, part in batch.groupby((sizes.cumsum() // PART_CHARACTERS).to_numpy()):
                if len(known) > 500_000:
                    known = {}
                texts = [(text or "").split() for text in part["text"]]
                new = {word for words in texts for word in words if word not in known}
                if len(known) + len(new) > len(table):
                    table = np.concatenate([table, np.empty((len(table) + len(new), table.shape[1]), np.float32)])
                table[len(known) : len(known) + len(new)] = model.words(new)
                known.update(zip(new, range(len(known), len(known) + len(new)), strict=True))
                numbers = np.fromiter((known[word] for words in texts for word in words), np.int64)
                lengths = np.array([len(words) for words in texts])
                scores = table[numbers]
                path = best_path(scores, lengths, penalty)
                telling, end, rows = scores.any(axis=1), 0, []
                for doc_id, length in zip(part["doc_id"], lengths, strict=True):
                    own, tells, end = path[end : end + length], telling[end : end + length], end + length
                    votes = np.bincount(own[tells], minlength=len(model.languages))
                    turns = np.flatnonzero(np.diff(own, prepend=255)) if length else np.empty(0, np.int64)
                    spans = [{"lang": model.languages[own[a]], "first": int(a), "n": int(b - a)} for a, b in zip(turns, [*turns[1:], length], strict=False)]
                    top = int(votes.argmax()) if votes.any() else -1
                    rows.append((doc_id, model.languages[top] if top >= 0 else None, votes[top] / votes.sum() if top >= 0 else 0.0, spans))
                yield pd.DataFrame(rows, columns=["doc_id", "lang_pred", "score", "spans"])

    return label


def identify(documents: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The language of every whole text, and its spans.

    Returns ``doc_id``, ``lang_pred``, ``score`` (that language's share of the words that tell
    languages apart) and ``spans`` (language, index of the first word, number of words).  Texts
    without a letter, and null, are ``und`` with score 0; so is everything if nothing was learnt.
    """
    ship_package(documents.sparkSession)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return documents.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                                F.lit(None).cast("array<struct<lang:string,first:long,n:long>>").alias("spans"))
    texts = documents.select("doc_id", F.when(lettered, F.col("text")).alias("text"))
    labelled = map_texts(
        texts, _label(model, penalty), "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first:long,n:long>>"
    )
    return labelled.withColumn("lang_pred", F.coalesce("lang_pred", F.lit("und")))
