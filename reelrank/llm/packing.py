"""Packing by powers of two: sequences for training that never cross a document.

A document's tokens are cut into runs of the longest sequence length and then by the binary
digits of what is left, so every piece has a power of two as its length and is a sequence of
its own.  Batches are formed from sequences of one length, so nothing is padded.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from reelrank.llm.rows import map_texts
from reelrank.session import ship_package

LONGEST = 2048
END_ID = 1
MOST_WORDS = 250_000
BATCH_TOKENS = 500_000
CONTEXTUAL = {"İ", "Σ"}  # their lower case isn't one letter, or depends on the word


class WordTokenizer:
    """Token ids of whole texts, with the ids of words met before kept at hand.

    For vocabularies that ignore case and white space and keep a run of letters together: there
    a text's ids are those of its words in a row, and a word of letters needs no splitting.
    Ids are little-endian unsigned 32-bit numbers.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._known: dict[bytes, bytes] = {}
        self._before: dict[bytes, bytes] = {}

    def _ids(self, part: str) -> list[int]:
        if not part.isalpha() or not is_normalized("NFC", part) or not CONTEXTUAL.isdisjoint(part):
            return self._tokenizer.encode(part, add_special_tokens=False).ids
        part = part.lower()
        return [token.id for token in self._model.tokenize(part if part.isascii() else self._as_bytes(part)[0][0])]

    def _learn(self, word: bytes) -> bytes:
        """Ids of a word that isn't among the latest; frequent words survive when those are full."""
        if found := self._before.get(word):
            self._known[word] = found
            return found
        # A full stop or comma after a letter or digit is a token by itself.
        body = word.rstrip(b".,")
        if len(body) < len(word) and body[-1:].isalnum():
            found = b"".join(self._known.get(part) or self._learn(part) for part in (body, word[len(body):]))
        else:
            found = np.array(self._ids(word.decode()), "<u4").tobytes()
        self._known[word] = found
        return found

    def encode(self, text: str) -> bytes:
        words = text.encode().split()
        if len(self._known) > MOST_WORDS:
            self._before, self._known = self._known, {}
        known = self._known.get
        return b"".join([known(word) or self._learn(word) for word in words])


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, kept between the tasks of a Python worker."""
    return WordTokenizer(definition)


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, none above ``longest`` (one itself), that add up to ``tokens``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def _cut(definition: str, longest: int, end_id: int, with_ids: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    end = np.array([end_id], "<u4").tobytes()
    columns = COLUMNS + ["ids"] * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(definition)
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if held > BATCH_TOKENS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
                ids = tokenizer.encode(text or "") + end
                start, tokens = 0, len(ids) // 4
                held += tokens
                for length in piece_lengths(tokens, longest):
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, zlib.crc32(piece), tokens, sequence, 0)
                                + ((np.frombuffer(piece, "<u4").astype(np.int32),) if with_ids else ()))
                    start += length
                    sequence += 1
            yield pd.DataFrame(rows, columns=columns)

    return cut


COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def pack(documents: DataFrame, tokenizer_file: str, longest: int = LONGEST, end_id: int = END_ID, with_ids: bool = True) -> DataFrame:
    """Cut documents into sequences of 1, 2, 4 ... ``longest`` tokens; one row for each.

    ``start`` and ``length`` tell where the piece lies in its document's ``doc_tokens`` ids (the
    text's and ``end_id``), ``ids`` has its token ids and ``ids_crc32`` their checksum.  As a
    piece fills its sequence, ``offset`` is 0.  Write the result partitioned by ``length`` to
    draw batches of equal length.  A null text counts as empty: its end id is packed alone.
    Rows with a null or repeated ``doc_id`` are packed like all others.
    """
    ship_package(documents.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    schema = ", ".join(f"{name} long" for name in COLUMNS) + ", ids array<int>" * with_ids
    return map_texts(documents, _cut(definition, longest, end_id, with_ids), schema)
