"""Byte-pair encoding and decoding as streams, in constant memory whatever a word's length.

Whether a merge applies near the end of what has been read can depend on what follows, but only
so far: each later merge moves the doubt left by at most one token, and the merge list limits
such chains.  The longest chain is the lookahead; tokens that end before it are final and are
emitted at once.  Decoding is a state machine too: it holds back the bytes of a character until
the last of them has come.
"""

from __future__ import annotations

import json
import os
import re
from codecs import getincrementaldecoder
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

NEVER = 1 << 40
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^\x00-\x7F])")
MOST_WORDS = 250_000
LONGEST_KEPT = 64
TOKENS_AT_ONCE = 1 << 16


def sufficient_lookahead(merges: Iterable[tuple[str, str]], suffix: str = "") -> int:
    """How many symbols before the end of the input can still change their tokens.

    ``reach[t]`` is the greatest distance to which the doubt has moved when token ``t`` may start
    there.  A merge of ``left`` with such a token moves it on by the length of ``left``.  Every
    part of a merge must come from an earlier one, as in any trained list.
    """
    reach: defaultdict[str, int] = defaultdict(int)
    made: set[str] = set()
    for left, right in merges:
        size = len(left.removesuffix(suffix))
        if any(len(part.removesuffix(suffix)) > 1 and part not in made for part in (left, right)):
            raise ValueError(f"{left!r} + {right!r} is listed before its parts")
        farthest = max(reach[left], reach[right] + size)
        reach[left] = farthest
        reach[left + right] = max(reach[left + right], farthest)
        made.add(left + right)
    return max(reach.values(), default=0)


class Transducer:
    """Turns the symbols of one word after another into tokens, reading no more than it needs."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = "") -> None:
        ids = vocabulary
        self._last = {ids[symbol]: ids[symbol + suffix] for symbol in ids if len(symbol) == 1}
        self._rank = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in reversed(list(enumerate(merges)))}
        self._made = [ids[a + b] for a, b in merges]
        self._size = {number: len(token.removesuffix(suffix)) for token, number in ids.items()}
        self.lookahead = sufficient_lookahead(merges, suffix)
        self._window = 4 * self.lookahead + 2 * max(self._size.values())

    def _merge(self, tokens: list[int]) -> list[int]:
        """Apply the merges in their order."""
        rank, made = self._rank.get, self._made
        ranks = [rank(a << 32 | b, NEVER) for a, b in pairwise(tokens)]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            token = tokens[at] = made[least]
            del tokens[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(tokens[at - 1] << 32 | token, NEVER)
            if at < len(ranks):
                ranks[at] = rank(token << 32 | tokens[at + 1], NEVER)
        return tokens

    def tokens(self, word: list[int]) -> Iterator[int]:
        """The token ids of a word's symbols, each as soon as nothing that follows can change it."""
        start = 0
        while len(word) - start > self._window:
            end = start + self._window - self.lookahead
            for token in self._merge(word[start : start + self._window]):
                if start + self._size[token] > end:
                    break
                start += self._size[token]
                yield token
        if start < len(word):
            yield from self._merge([*word[start:-1], self._last[word[-1]]])


def _pieces(vocabulary: dict[str, int], decoder: dict | None) -> tuple[dict[int, bytes], int]:
    """The bytes that each token adds to a text, and how many characters to leave out in front.

    Without a decoder, tokens are written as they stand in the vocabulary, with spaces between.
    A byte-level one spells every byte by a character: itself if visible, else one from 256 on.
    """
    if decoder is None:
        return {number: b" " + token.encode() for token, number in vocabulary.items()}, 1
    if decoder["type"] != "ByteLevel":
        raise ValueError(f"decoder {decoder['type']} isn't supported")
    visible = [byte for byte in range(256) if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174]
    hidden = sorted(set(range(256)) - set(visible))
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    return {
        number: bytes(map(byte_of.get, token)) if byte_of.keys() >= set(token) else token.encode()
        for token, number in vocabulary.items()
    }, 0


class Codec:
    """Encodes and decodes whole texts as the ``tokenizers`` library does with the same definition.

    For byte-pair vocabularies that ignore case and white space and keep a run of letters together.
    The library normalises and splits what isn't plain letters; all tokens come from the transducer.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        described = json.loads(definition)
        model, added = described["model"], {token["content"]: token["id"] for token in described["added_tokens"]}
        library = Tokenizer.from_str(definition)
        self._normalise = library.normalizer.normalize_str if library.normalizer else str
        self._split = library.pre_tokenizer.pre_tokenize_str
        merges = [tuple(pair) if isinstance(pair, list) else tuple(pair.split(" ")) for pair in model["merges"]]
        self._transducer = Transducer(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self._vocabulary = model["vocab"]
        self._letters: dict[str, list[int]] = {}
        self._added = added
        self._marks = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self._known: dict[bytes, bytes] = {}
        self._before: dict[bytes, bytes] = {}
        self._numbers = [number.to_bytes(4, "little") for number in range(max((model["vocab"] | added).values()) + 1)]
        self._pieces, self._skip = _pieces(model["vocab"] | added, described["decoder"])

    def _symbols(self, text: str) -> Iterator[list[int]]:
        """The words of a text as the library splits it, each as the ids of its symbols."""
        for piece, _ in self._split(self._normalise(text)):
            yield [self._vocabulary[symbol] for symbol in piece]

    def _ids(self, text: str) -> Iterator[int]:
        for part in self._marks.split(text) if self._marks else [text]:
            if part in self._added:
                yield self._added[part]
            elif part:
                for word in self._symbols(part):
                    yield from self._transducer.tokens(word)

    def _plain(self, letters: str) -> list[int]:
        """The symbols of plain letters, which don't depend on their neighbours."""
        found: list[int] = []
        for letter in letters:
            if letter not in self._letters:
                self._letters[letter] = next(self._symbols(letter))
            found += self._letters[letter]
        return found

    def _packed(self, ids: Iterable[int]) -> bytes:
        return b"".join([self._numbers[number] for number in ids])

    def _find(self, word: bytes) -> bytes:
        text = word.decode()
        letters = LETTERS.match(text) if len(word) <= LONGEST_KEPT else None
        if not letters:
            return self._packed(self._ids(text))
        body = letters[0].lower().encode()
        if body == word:
            return self._packed(self._transducer.tokens(self._plain(letters[0])))
        return b"".join([self._known.get(part) or self._learn(part) for part in (body, text[letters.end() :].encode()) if part])

    def _learn(self, word: bytes) -> bytes:
        """Tokens of a word that isn't among the latest; frequent words survive when those are full."""
        found = self._before.get(word) or self._find(word)
        if len(word) <= LONGEST_KEPT:
            if len(self._known) >= MOST_WORDS:
                self._before, self._known = self._known, {}
            self._known[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit numbers."""
        known, learn = self._known.get, self._learn
        return b"".join([known(word) or learn(word) for word in text.split()])

    def decode(self, ids: bytes) -> str:
        """The text of such ids; bytes that form no character become replacement characters."""
        state = getincrementaldecoder("utf-8")("replace")
        piece = self._pieces.__getitem__
        numbers = np.frombuffer(ids, "<u4")
        parts = [
            state.decode(b"".join(map(piece, numbers[start : start + TOKENS_AT_ONCE].tolist())))
            for start in range(0, len(numbers), TOKENS_AT_ONCE)
        ]
        return ("".join(parts) + state.decode(b"", final=True))[self._skip :]


@lru_cache(maxsize=2)
def codec(definition: str) -> Codec:
    """The codec of a definition, kept between the tasks of a Python worker."""
    return Codec(definition)


def encode(text: Column, tokenizer_file: str) -> Column:
    """The token ids of each text as little-endian unsigned 32-bit numbers in a binary value.

    The file describes a byte-pair vocabulary for the ``tokenizers`` library; no special tokens are
    added, but those written in a text are recognised.  A null text counts as empty and has none.
    Call ``ship_package`` first on a cluster without this package.
    """
    definition = _definition(tokenizer_file)

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = codec(definition)
        return pa.array([encoder.encode(text or b"") for text in texts.cast(pa.binary()).to_pylist()], pa.binary())

    return ids(text)


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The texts of ids as ``encode`` gives them, special tokens included; null ids give an empty text."""
    definition = _definition(tokenizer_file)

    @F.arrow_udf("string")
    def texts(numbers: pa.Array) -> pa.Array:
        decoder = codec(definition)
        return pa.array([decoder.decode(own or b"") for own in numbers.to_pylist()], pa.string())

    return texts(ids)


def _definition(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as file:
        return file.read()
