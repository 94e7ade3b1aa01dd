"""Token ids of whole texts, cut into pieces of bounded length."""

from __future__ import annotations

import functools
import re
import sys
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

ID_BYTES = 4
#: Words whose ids a worker remembers; beyond that it starts afresh.
REMEMBERED_WORDS = 400_000
#: Texts whose ids leave a worker together.
ROWS_AT_ONCE = 256

#: Letters that normalisation only lower-cases, then common punctuation, which always is a token group of its own.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?]*)")
#: Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordTokenizer(dict):
    """Ids as little-endian unsigned 32-bit integers, from a lower-casing byte-level BPE that drops white space.

    Such a tokenizer never joins text across a space, nor letters with punctuation. So each distinct word
    is encoded once and remembered, which gives the ids of encoding the text whole.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._letters: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if len(self) + len(self._letters) > REMEMBERED_WORDS:
            self.clear()
            self._letters.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            ids = _as_bytes(self._tokenizer.encode(word, add_special_tokens=False).ids)
        else:
            letters = plain[1].lower()
            ids = self._letters.get(letters)
            if ids is None:
                tokens = self._tokenizer.model.tokenize(letters.encode().decode("latin-1").translate(BYTE_LETTERS))
                ids = self._letters[letters] = _as_bytes([token.id for token in tokens])
            if plain[2]:
                ids += self[plain[2]]
        self[word] = ids
        return ids


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, dtype="<u4").tobytes()


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, with the words it remembers, per worker process and file."""
    return WordTokenizer(path)


def cut_tokens(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, piece_tokens: int) -> Iterator[pa.RecordBatch]:
    """For batches of (id, text), rows of (id, piece, token_ids): the ids of each text and ``end_id``, cut into pieces."""
    tokenizer, end, size = word_tokenizer(tokenizer_path), _as_bytes([end_id]), piece_tokens * ID_BYTES
    for batch in batches:
        ids, texts = batch.columns
        for first in range(0, len(texts), ROWS_AT_ONCE):
            rows, numbers, pieces = [], [], []
            for row in range(first, min(first + ROWS_AT_ONCE, len(texts))):
                encoded = tokenizer.encode(texts[row].as_py() or "") + end
                for number, start in enumerate(range(0, len(encoded), size)):
                    rows.append(row)
                    numbers.append(number)
                    pieces.append(encoded[start : start + size])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(pieces, pa.binary())], names=["id", "piece", "token_ids"])
