"""Words of Arrow text columns, cut with numpy on the UTF-8 bytes.

A word is a longest run of bytes of a given class. Both classes hold every
byte from 0x80 up, so characters outside ASCII are never cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_BYTES = np.arange(256)
#: A-Z as a-z, every other byte as it is.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)
#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Everything but the space and the ASCII control characters that part words.
NOT_SPACE = (_BYTES != 0x20) & ~((_BYTES >= 0x09) & (_BYTES <= 0x0D))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each text starts
    (one more entry gives the end). A null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def strings(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The strings that begin at `starts` and together fill `data`."""
    offsets = np.append(starts, len(data)).astype(np.int64)
    data = np.ascontiguousarray(data)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))


def split_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Lower-cased words of every text, as codes into an array of the distinct
    words, and the place of each text's first word (one more entry: the end)."""
    data, bounds = utf8(texts)
    data = LOWER[data]
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = bounds[:-1][bounds[:-1] < len(data)]
    begins[first] = inside[first]
    words = strings(data[inside], np.flatnonzero(begins[inside])).dictionary_encode()
    return words.indices.to_numpy(), words.dictionary, np.searchsorted(np.flatnonzero(begins), bounds)


def hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.to_pylist()), np.uint64, len(words))


def slices(batches, column: str, most_bytes: int):
    """Cut record batches so that a slice holds at most `most_bytes` of text in
    `column`, or a single longer text."""
    for batch in batches:
        _, bounds = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
