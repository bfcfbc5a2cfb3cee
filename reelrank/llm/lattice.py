"""Language-model scores from a subword lattice.

Every way to write a word as pieces of an existing vocabulary counts: a forward recursion in
log space adds up the probabilities of all segmentations, so the score is the probability of the
text itself and not of one tokenisation.  The vocabulary's pieces, and every word that the
training texts repeat as a piece of its own, get their probabilities from all training texts:
first from one segmentation of each word, then from all of them, weighted (expectation
maximisation).  Words as pieces stay in a table, since their number grows with the texts.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from math import exp, log, log10

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.rows import map_texts
from reelrank.session import materialize, ship_package

WORD_END = b" "
# Words handed to every task, which saves joining them; scores don't depend on it.
COMMON_WORDS = 1 << 17
# Words that occur this often are pieces of their own.
WHOLE_WORD_COUNT = 2
FLUSH_WORDS = 1_000_000
SMOOTHING = 0.1
ROUNDS = 2
HASH_BASE = np.uint64(0x100000001B3)
BLOCK_WORDS = 4096
# Words up to this length run through the recursion together; longer ones, one by one.
LONGEST_TOGETHER = 64
TEXTS_TOGETHER = 256
# Taken off the count of a whole word, so that rare words are left to smaller pieces.
DISCOUNT = 1.0
# Words with their count as a piece of its own (``whole``) and, marked, smaller pieces with theirs.
PIECES = "word binary, n long, whole double, piece boolean"


def tokens_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z as a-z, and an end, which is an empty word."""
    return [*(text or "").encode().lower().split(), b""]


def key_of(word: bytes) -> int:
    """A 64-bit key of a word."""
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens_of(text))
        if len(counts) > FLUSH_WORDS:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
            counts = Counter()
    if counts:
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def _vocabulary(definition: str) -> tuple[object, Callable[[str], str], dict[str, bytes]]:
    """The vocabulary's model, its spelling of bytes, and the bytes of each of its characters."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers

    spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    # Every byte that can occur in UTF-8, found in the spelling of characters that contain it.
    spelt: dict[str, bytes] = {}
    for character in [*map(chr, range(0x800)), *(chr(c) for c in range(0x800, 0x110000, 0x400) if not 0xD800 <= c < 0xE000)]:
        for letter, byte in zip(spell(character)[0][0], character.encode(), strict=True):
            spelt[letter] = bytes([byte])
    return Tokenizer.from_str(definition).model, lambda text: spell(text)[0][0], spelt


def _count_pieces(definition: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, spell, spelt = _vocabulary(definition)
        counts: Counter[str] = Counter()
        ended = "</w>"
        for batch in batches:
            whole = np.zeros(len(batch))
            for i, (word, n) in enumerate(zip(batch["word"], batch["n"], strict=True)):
                if word:
                    spelling = spell(bytes(word).decode())
                    values = [token.value for token in model.tokenize(spelling)]
                    for value in values:
                        counts[value] += n
                    if n >= WHOLE_WORD_COUNT and values != [spelling + ended]:
                        whole[i] = n
            yield pd.DataFrame({"word": batch["word"], "n": batch["n"], "whole": whole, "piece": False})
        pieces = [b"".join(spelt[c] for c in value.removesuffix(ended)) + WORD_END * value.endswith(ended) for value in counts]
        yield pd.DataFrame({"word": pieces, "n": 0, "whole": list(map(float, counts.values())), "piece": True})

    return count


def _by_length(words: list[bytes], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, at most ``most`` at a time, and their bytes as a matrix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for first in range(0, len(group), most):
            at = group[first : first + most]
            yield at, np.frombuffer(b"".join([words[i] for i in at]), np.uint8).reshape(len(at), -1)


def _prefix_hashes(letters: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the first 0, 1, 2, ... bytes of each row."""
    hashes = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    for i in range(letters.shape[1]):
        hashes[:, i + 1] = hashes[:, i] * HASH_BASE + letters[:, i] + np.uint64(1)
    return hashes


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)


class Lattice:
    """Log-probabilities of words over all their segmentations into pieces.

    ``word`` and ``add_usage`` take one word; ``words`` and ``usage`` do the same for many, with
    the recursion run over all words of one length together.  ``total`` is the logarithm of the
    count that stands for probability 1.
    """

    def __init__(self, pieces: dict[bytes, float], end: float, total: float = 0.0) -> None:
        self.pieces, self.end, self.total = pieces, end, total
        self.longest = max(map(len, pieces), default=1)
        self.names = list(pieces)
        hashes = np.zeros(len(pieces), np.uint64)
        for at, letters in _by_length(self.names, len(pieces)):
            hashes[at] = _prefix_hashes(letters)[:, -1]
        order = np.argsort(hashes)
        self.names = [self.names[i] for i in order]
        self.hashes = hashes[order]
        # The last score is that of whatever isn't a piece.
        self.scores = np.array([*(pieces[name] for name in self.names), -1e300])
        self.powers = np.array([pow(int(HASH_BASE), i, 1 << 64) for i in range(self.longest + 1)], np.uint64)

    def _find(self, hashes: np.ndarray, taken: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these hashes; ``taken`` marks the slots that pieces have."""
        found = np.full(hashes.shape, len(self.names), np.int64)
        likely = taken[_slots(hashes)]
        wanted = hashes[likely]
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.names) - 1)
        found[likely] = np.where(self.hashes[at] == wanted, at, len(self.names))
        return found

    def _forward(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """Places of words, log-probabilities of their beginnings, and the pieces that end at each byte."""
        taken = np.zeros(1 << 22, bool)
        taken[_slots(self.hashes)] = True
        for at, letters in _by_length([word + WORD_END for word in words], BLOCK_WORDS):
            hashes, size = _prefix_hashes(letters), letters.shape[1]
            forward, arcs = np.zeros((len(at), size + 1)), []
            for stop in range(1, size + 1):
                first = max(0, stop - self.longest)
                pieces = self._find(hashes[:, stop, None] - hashes[:, first:stop] * self.powers[stop - first : 0 : -1], taken)
                paths = forward[:, first:stop] + self.scores[pieces]
                top = paths.max(axis=1)
                forward[:, stop] = top + np.log(np.exp(paths - top[:, None]).sum(axis=1))
                arcs.append(pieces)
            yield at, forward, arcs

    def words(self, words: list[bytes]) -> np.ndarray:
        """``word`` for each of the words."""
        found = np.full(len(words), self.end)
        usual = [i for i, word in enumerate(words) if 0 < len(word) <= LONGEST_TOGETHER]
        for at, forward, _ in self._forward([words[i] for i in usual]) if usual else ():
            found[np.take(usual, at)] = forward[:, -1]
        for i, word in enumerate(words):
            if len(word) > LONGEST_TOGETHER:
                found[i] = self.word(word)
        return found

    def whole(self, counts: np.ndarray) -> np.ndarray:
        """Log-probabilities of words as pieces of their own, from their counts as such."""
        return np.log(counts, out=np.full(len(counts), -np.inf), where=counts > 0) - self.total

    def usage(self, words: list[bytes], often: list[int]) -> dict[bytes, float]:
        """How often the words, with their counts, are expected to use each piece."""
        return self.usage_beside(words, np.array(often), np.full(len(words), -np.inf))[0]

    def usage_beside(self, words: list[bytes], often: np.ndarray, whole: np.ndarray) -> tuple[dict[bytes, float], np.ndarray]:
        """``usage`` where words can be pieces of their own too, with log-probabilities ``whole``.

        Also returns how often each word is expected to be written in smaller pieces.
        """
        used, smaller = np.zeros(len(self.names) + 1), np.zeros(len(words))
        usual = [i for i, word in enumerate(words) if 0 < len(word) <= LONGEST_TOGETHER]
        for at, forward, arcs in self._forward([words[i] for i in usual]) if usual else ():
            share = np.zeros(forward.shape)
            places, found = np.take(usual, at), forward[:, -1]
            share[:, -1] = smaller[places] = often[places] * np.exp(found - np.logaddexp(found, whole[places]))
            for stop in range(len(arcs), 0, -1):
                pieces = arcs[stop - 1]
                first = stop - pieces.shape[1]
                part = share[:, stop, None] * np.exp(forward[:, first:stop] + self.scores[pieces] - forward[:, stop, None])
                share[:, first:stop] += part
                used += np.bincount(pieces.ravel(), part.ravel(), len(used))
        usage = {self.names[i]: float(used[i]) for i in np.flatnonzero(used[:-1])}
        for i, word in enumerate(words):
            if len(word) > LONGEST_TOGETHER:
                found = self.word(word)
                smaller[i] = often[i] * np.exp(found - np.logaddexp(found, whole[i]))
                self.add_usage(word, smaller[i], usage)
        return usage, smaller

    def word(self, word: bytes) -> float:
        """Natural logarithm of the marginal probability; the empty word is a text's end."""
        if not word:
            return self.end
        said, get = word + WORD_END, self.pieces.get
        forward = [0.0]
        for stop in range(1, len(said) + 1):
            paths = [
                forward[start] + score
                for start in range(max(0, stop - self.longest), stop)
                if (score := get(said[start:stop])) is not None
            ]
            if not paths:
                forward.append(-1e300)
                continue
            top = max(paths)
            forward.append(top if len(paths) == 1 else top + log(sum([exp(path - top) for path in paths])))
        return forward[-1]

    def add_usage(self, word: bytes, n: float, usage: dict[bytes, float]) -> None:
        """Add how often ``n`` occurrences of a word are expected to use each piece."""
        said, get = word + WORD_END, self.pieces.get
        size = len(said)
        forward, arcs = [0.0] + [-1e300] * size, []
        for stop in range(1, size + 1):
            paths = []
            for start in range(max(0, stop - self.longest), stop):
                piece = said[start:stop]
                if (score := get(piece)) is not None:
                    arcs.append((start, stop, piece, score))
                    paths.append(forward[start] + score)
            if paths:
                top = max(paths)
                forward[stop] = top + log(sum([exp(path - top) for path in paths]))
        # Shares of the paths that reach each place, from the end backwards.
        share = [0.0] * size + [float(n)]
        for start, stop, piece, score in reversed(arcs):
            if share[stop] > 1e-6:
                used = share[stop] * exp(forward[start] + score - forward[stop])
                share[start] += used
                usage[piece] = usage.get(piece, 0.0) + used


def _count_usage(lattice: Lattice) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        usage: dict[bytes, float] = {}
        for batch in batches:
            often, whole = batch["n"].to_numpy(), batch["whole"].to_numpy()
            found, smaller = lattice.usage_beside([bytes(word) for word in batch["word"]], often, lattice.whole(whole))
            for piece, n in found.items():
                usage[piece] = usage.get(piece, 0.0) + n
            whole = np.where(whole > 0, np.maximum(often - smaller - DISCOUNT, 0.0), 0.0)
            yield pd.DataFrame({"word": batch["word"], "n": often, "whole": whole, "piece": False})
        yield pd.DataFrame({"word": list(usage), "n": 0, "whole": list(usage.values()), "piece": True})

    return count


def make_lattice(counts: dict[bytes, float], ends: int, whole: float = 0.0) -> Lattice:
    """Probabilities of pieces and of a text's end from their counts, smoothed.

    Each byte that UTF-8 uses is a piece, within a word and with the word's end, so no word is
    impossible.  ``whole`` is the count of all words that are pieces of their own.
    """
    smoothed = {bytes([b]) + tail: SMOOTHING for b in range(0xF5) if b != 0x20 for tail in (b"", WORD_END)}
    for piece, n in counts.items():
        smoothed[piece] = smoothed.get(piece, 0.0) + n
    total = log(sum(smoothed.values()) + ends + SMOOTHING + whole)
    return Lattice({piece: log(n) - total for piece, n in smoothed.items()}, log(ends + SMOOTHING) - total, total)


def _learn(counts: DataFrame, count: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], ends: int) -> tuple[DataFrame, Lattice]:
    """Words with their counts as pieces of their own, and the lattice of all smaller pieces."""
    found = materialize(counts.mapInPandas(count, PIECES), "pieces")
    words = found.filter("not piece").drop("piece")
    pieces = found.filter("piece").groupBy("word").agg(F.sum("whole")).collect()
    whole = words.agg(F.sum("whole")).first()[0] or 0.0
    return words, make_lattice({bytes(piece): n for piece, n in pieces if n > 0}, ends, whole)


def _say(lattice: Lattice) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Log-probabilities of words, written in smaller pieces or as one of their own."""
    def say(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            said = np.logaddexp(lattice.words([bytes(word) for word in batch["word"]]), lattice.whole(batch["whole"].to_numpy()))
            yield pd.DataFrame({"word": batch["word"], "n": batch["n"], "said": said})

    return say


def _score(lattice: Lattice, common: dict[bytes, tuple[int, float]], scale: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Scores of texts; ``common`` has the counts and log-probabilities of frequent words."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base = {word: (log10((n + 0.5) / scale), said) for word, (n, said) in common.items()}
        known: dict[bytes, float] = {}
        before: dict[bytes, float] = {}
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            rows = []
            for first in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.iloc[first : first + TEXTS_TOGETHER]
                texts = [Counter(tokens_of(text)) for text in part["text"]]
                if len(known) > FLUSH_WORDS // 2:
                    before, known = known, {}
                new = set().union(*texts).difference(base, known)
                known.update({word: before[word] for word in new & before.keys()})
                new = list(new.difference(known))
                known.update(zip(new, lattice.words(new).tolist(), strict=True))
                for doc_id, counted in zip(part["doc_id"], texts, strict=True):
                    total = base_score = 0.0
                    met = size = 0
                    rare, often, smaller = [], [], []
                    for word, n in counted.items():
                        size += n
                        if word in base:
                            single, said = base[word]
                            total += n * said
                            base_score += n * single
                            met += n
                        else:
                            rare.append(key_of(word))
                            often.append(n)
                            smaller.append(known[word])
                    rows.append((row, doc_id, size, met, base_score, total, np.array(rare, np.int64), np.array(often, np.int32), np.array(smaller, float)))
                    row += 1
            yield pd.DataFrame(rows, columns=["row", "doc_id", "n_tokens", "met", "base", "said", "rare", "often", "smaller"])

    return score


def score_documents(documents: DataFrame, training: DataFrame, vocabulary_file: str, rounds: int = ROUNDS) -> DataFrame:
    """Log-probabilities (base 10) of every whole text, learnt from the ``training`` documents.

    ``score`` is the lattice's.  ``base_score`` is that of single words with half a count added
    to each; ``n_known`` of the ``n_tokens`` (words and an end) occur in ``train_tokens``.  Null
    texts count as empty.  What is known of the 131,072 most frequent words is handed to every
    task, that of all others is joined, so there may be any number of words.
    """
    ship_package(documents.sparkSession)
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()
    counts = materialize(
        training.select("text").mapInPandas(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words"
    )
    tokens, distinct, ends = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.length("word") == 0, F.col("n"))), F.lit(0))
    ).first()
    scale = tokens + 0.5 * (distinct + 1)
    words, lattice = _learn(counts, _count_pieces(definition), ends)
    for _ in range(rounds):
        words, lattice = _learn(words, _count_usage(lattice), ends)
    # Their probabilities are worked out once, not in every task that meets them.
    frequent = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).repartition(documents.sparkSession.sparkContext.defaultParallelism)
    common = {bytes(word): (n, said) for word, n, said in frequent.mapInPandas(_say(lattice), "word binary, n long, said double").collect()}

    scored = materialize(
        map_texts(
            documents, _score(lattice, common, scale),
            "row long, doc_id long, n_tokens long, met long, base double, said double, rare array<long>, often array<int>, smaller array<double>",
        ),
        "scored",
    )
    by_key = words.mapInPandas(_keys, "word long, n long, whole double")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "often", "smaller")).alias("at")).select(
        "row", F.col("at.rare").alias("word"), F.col("at.often").alias("times"), F.col("at.smaller").alias("smaller")
    )
    n = F.coalesce("n", F.lit(0))
    whole = F.when(F.col("whole") > 0, F.log("whole") - F.lit(lattice.total))
    either = F.greatest("smaller", whole) + F.log1p(F.exp(-F.abs(F.col("smaller") - whole)))
    rest = rare.join(by_key, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10((n + 0.5) / F.lit(scale))).alias("rest"),
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more"),
        F.sum(F.col("times") * F.coalesce(either, "smaller")).alias("rest_said"),
    )
    return scored.drop("rare", "often", "smaller").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("met") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        ((F.col("said") + F.coalesce("rest_said", F.lit(0.0))) / F.lit(log(10))).alias("score"),
    )


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"word": [key_of(bytes(word)) for word in batch["word"]], "n": batch["n"], "whole": batch["whole"]})
