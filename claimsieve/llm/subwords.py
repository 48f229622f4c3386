"""Token ids of text columns by a vocabulary file of the tokenizers library.

The library spends most of its time on words it has met before. Texts are
therefore cut where no token of a byte-pair vocabulary can reach across, the
library encodes each distinct piece once, and the pieces' ids are put together
with numpy. The ids are those that the library gives for the whole text.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from claimsieve.llm.words import LOWER, strings, utf8

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 0x61) & ((_BYTES | 32) <= 0x7A) & (_BYTES < 0x80)
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_BLANK = (_BYTES == 0x20) | (_BYTES == 0x0A)
_MARK = np.isin(_BYTES, np.frombuffer(b".,;:!?$%&*#()", np.uint8))


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where a blank follows a visible character, or a punctuation mark a
    letter. Two-byte characters from U+00C0 up hold no white space."""
    cut = np.zeros(len(data), bool)
    two = np.zeros(len(data), bool)
    two[1:] = (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:] = _BLANK[data[1:]] & (_VISIBLE[data] | two)[:-1] | _MARK[data[1:]] & (_LETTER[data] | latin)[:-1]
    return cut


class SubwordEncoder:
    """`capacity` bounds the pieces remembered; beyond it the memory starts anew."""

    def __init__(self, path: str, capacity: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.capacity = capacity
        normal = self.tokenizer.normalizer
        self.folds = normal is not None and normal.normalize_str("A\nB") == "a b"
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, pieces: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(encoded), np.uint32))
        self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(list(map(len, encoded))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and where each text's ids start
        (one more entry gives the end). A null text has none."""
        data, bounds = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        cut = _cuts(data)
        if self.folds and not np.any((data[:-1] == 0x3C) & (data[1:] == 0x7C)):
            # Case and line breaks make no difference, but inside "<|...|>".
            data = np.where(data == 0x0A, np.uint8(0x20), LOWER[data])
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        at = np.flatnonzero(cut)
        pieces = strings(data, at).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) + len(distinct) > self.capacity:
            self._forget()
        if new := [p for p in distinct if p not in self.known]:
            self._learn(new)
        which = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[pieces.indices.to_numpy()]
        first, count = self.starts[which], self.starts[which + 1] - self.starts[which]
        ends = np.cumsum(count)
        ids = self.ids[np.repeat(first - ends + count, count) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(at, bounds)]


_encoders: dict[str, SubwordEncoder] = {}


def encoder(path: str) -> SubwordEncoder:
    """This Python worker's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = SubwordEncoder(path)
    return _encoders[path]
