"""Count a text's tokens with a transducer compiled from the tokenizer.

The byte-pair vocabulary becomes a deterministic transducer over the bytes of
a word: a transition says by how many tokens the count changes, an end how many
more the finished word has. What follows a prefix depends only on the places
where a later token could still begin and on the last token before each of
them, so prefixes that agree in these share a state. States and transitions are
compiled when a text first needs them, with the library's own model.

A text is cut into words, its chunks. Every chunk starts in the start state, so
its state map is one number, and the maps compose by addition: all chunks of a
batch run through the transducer side by side, one byte at a time, and a prefix
sum over the chunks gives the count of every text.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from claimsieve.llm.words import slices

END = "</w>"
#: Words of more bytes are counted by the library.
LONGEST = 64
SPACE, LETTER, NUMBER, OTHER = range(4)


def _classes() -> np.ndarray:
    """The class of every character, as the vocabulary's split pattern sees it."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.int8, 0x110000)
    spaces = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[spaces] = SPACE
    return table


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    itself where it is visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordTransducer:
    """`capacity` bounds the compiled states; beyond it compilation starts anew."""

    def __init__(self, path: str, capacity: int = 300_000):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END:
            raise ValueError(f"{path} is no byte-pair vocabulary with word ends")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.inner = BPE(vocab=model["vocab"], merges=merges)
        self.whole = Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.characters = _byte_characters()
        self.classes = _classes()
        self.open = {token.removesuffix(END)[:n] for token in model["vocab"] for n in range(len(token.removesuffix(END)))}
        self.open |= {token.removesuffix(END) for token in model["vocab"] if token.endswith(END)}
        self.capacity = capacity
        self._reset()

    def _reset(self) -> None:
        start = (("", "", 0),)
        self.states = {start: 0}
        self.keys = [start]
        self.prefixes = [""]
        # Column 0 is for bytes that no text has had so far.
        self.bytes = [None]
        self.columns = np.zeros(256, np.int16)
        self.next = np.full((1024, 64), -1, np.int32)
        self.change = np.zeros((1024, 64), np.int8)
        self.last = np.full(1024, -128, np.int8)

    def _grow(self, states: int, columns: int) -> None:
        room = (0, max(0, states - len(self.next))), (0, max(0, columns - self.next.shape[1]))
        self.next = np.pad(self.next, room, constant_values=-1)
        self.change = np.pad(self.change, room)
        self.last = np.pad(self.last, room[0], constant_values=-128)

    def _compile(self, state: int, column: int) -> None:
        character = self.characters[self.bytes[column]]
        prefix = self.prefixes[state] + character
        tokens = self.inner.tokenize(prefix)
        before = len(self.inner.tokenize(self.prefixes[state])) if state else 0
        change = len(tokens) - before
        key = [(part + character, token, count - change) for part, token, count in self.keys[state]]
        key = (*(k for k in key if k[0] in self.open), ("", tokens[-1].value, 0))
        if key not in self.states:
            self.states[key] = len(self.keys)
            self.keys.append(key)
            self.prefixes.append(prefix)
            if len(self.keys) > len(self.next):
                self._grow(len(self.next) * 3 // 2, 0)
        self.next[state, column] = self.states[key]
        self.change[state, column] = change

    def _finish(self, state: int) -> None:
        prefix = self.prefixes[state]
        self.last[state] = len(self.whole.model.tokenize(prefix)) - len(self.inner.tokenize(prefix))

    def count_words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word, given as a place and a length in `data`."""
        if len(self.keys) > self.capacity:
            self._reset()
        for byte in np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.columns == 0)).tolist():
            self.columns[byte] = len(self.bytes)
            self.bytes.append(byte)
            if len(self.bytes) > self.next.shape[1]:
                self._grow(0, self.next.shape[1] + 32)
        symbols = self.columns[data]
        order = np.argsort(-lengths, kind="stable")
        longer = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(1, LONGEST + 1))
        first = int(np.count_nonzero(lengths > LONGEST))
        at, state, count = starts[order], np.zeros(len(order), np.int32), np.zeros(len(order), np.int64)
        for step in range(LONGEST):
            lane = slice(first, longer[step])
            if lane.start >= lane.stop:
                break
            column, old = symbols[at[lane] + step], state[lane]
            new = self.next[old, column]
            if len(missing := np.flatnonzero(new < 0)):
                for pair in np.unique(old[missing].astype(np.int64) << 8 | column[missing]).tolist():
                    self._compile(pair >> 8, pair & 255)
                new = self.next[old, column]
            count[lane] += self.change[old, column]
            state[lane] = new
        for s in np.unique(state[first:]).tolist():
            if self.last[s] == -128 and s:
                self._finish(s)
        count[first:] += self.last[state[first:]]
        for i in range(first):
            word = data[at[i] : at[i] + lengths[order[i]]].tolist()
            count[i] = len(self.whole.model.tokenize("".join(map(self.characters.__getitem__, word))))
        out = np.empty(len(order), np.int64)
        out[order] = count
        return out

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; texts with a special token's string in them are
        counted by the library."""
        own = [i for i, t in enumerate(texts) if "<|" in t and any(s in t for s in self.special)]
        counts = np.zeros(len(texts), np.int64)
        for i in own:
            counts[i] = len(self.whole.encode(texts[i], add_special_tokens=False).ids)
            texts[i] = ""
        # Lower case character by character: a final sigma is no special case.
        joined = "\n".join(t if t.isascii() else unicodedata.normalize("NFC", t).replace("Σ", "σ") for t in texts)
        characters = np.frombuffer(joined.lower().encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(t.lower()) if t.isascii() else len(unicodedata.normalize("NFC", t).lower()) for t in texts])
        ends += np.arange(len(texts))
        kind = self.classes[characters]
        begins = kind == NUMBER
        begins[:1] = True
        begins[1:] |= kind[1:] != kind[:-1]
        self._contractions(characters, kind, begins)
        starts = np.flatnonzero(begins)
        width = 1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF)
        place = np.append(0, np.cumsum(width))
        words = kind[starts] != SPACE
        first, after = place[starts], place[np.append(starts[1:], len(characters))]
        data = np.frombuffer(joined.lower().encode(), np.uint8)
        each = np.zeros(len(starts) + 1, np.int64)
        each[1:][words] = self.count_words(data, first[words], (after - first)[words])
        total = np.cumsum(each)[np.searchsorted(starts, np.append(-1, ends), side="left")]
        return counts + np.diff(total)

    @staticmethod
    def _contractions(characters: np.ndarray, kind: np.ndarray, begins: np.ndarray) -> None:
        """An apostrophe that begins a word keeps a following s, t, m, d, re, ve
        or ll, and the next word begins after it."""
        quotes = np.flatnonzero(begins & (characters == ord("'")))
        after = [np.append(characters, [0, 0])[quotes + n] for n in (1, 2)]
        one = np.isin(after[0], [ord(c) for c in "stmd"])
        two = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            two |= (after[0] == ord(a)) & (after[1] == ord(b))
        for found, length in ((quotes[one], 2), (quotes[two], 3)):
            begins[found + 1] = False
            rest = found + length
            begins[rest[rest < len(begins)]] = True


_transducers: dict[str, WordTransducer] = {}


def count_tokens(
    documents: DataFrame, tokenizer: str, limit: int, row: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return per document `row`, n_bytes, n_tokens and over_limit (more than
    `limit` tokens). A null text counts as empty; every row gives one row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _transducers:
            _transducers[tokenizer] = WordTransducer(tokenizer)
        for batch in slices(batches, text, 4 << 20):
            tokens = _transducers[tokenizer].count(batch.column(text).fill_null("").to_pylist())
            yield pa.record_batch([*batch.columns[::2], pa.array(tokens)], [row, "n_bytes", "n_tokens"])

    given = documents.select(F.col(row), F.col(text), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = documents.schema[row].dataType.simpleString()
    counted = given.mapInArrow(count, f"`{row}` {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
