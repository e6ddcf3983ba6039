"""Word and shingle hashes of whole texts, computed batch-wise with numpy.

Words are maximal runs of characters other than ASCII white space
(``\\x20`` and ``\\x09``-``\\x0D``), with A-Z lower-cased.  A null text has no
words.  Hashes depend on the bytes alone, so every executor agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes hashed at a time: temporaries take about 40 times this much memory.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    byte = np.arange(256, dtype=np.uint64)
    lower = np.where((byte >= 65) & (byte <= 90), byte + np.uint64(32), byte)
    space = (byte == 32) | ((byte >= 9) & (byte <= 13))
    return mix((lower + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)), space


BYTE_HASH, IS_SPACE = _byte_tables()
WORD_BASE = 0x9E3779B97F4A7C15


def _powers(n: int, base: int = WORD_BASE) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte position of every word in a UTF-8 byte array."""
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = ~IS_SPACE[data]
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    position = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))), axis=0) \
        if starts[0] == 0 else np.concatenate((
            np.zeros(starts[0], np.int64),
            np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))))
    terms = np.where(inside, BYTE_HASH[data] * _powers(int(position.max()) + 1)[position], np.uint64(0))
    return mix(np.add.reduceat(terms, starts)), starts


def text_words(texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn; texts are hashed in chunks."""
    if isinstance(texts, pa.ChunkedArray):
        for chunk in texts.chunks:
            yield from text_words(chunk)
        return
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        # A space after each text keeps words of neighbours apart.
        lengths = np.diff(offsets[first:last + 1])
        ends = np.cumsum(lengths + 1)
        joined = np.insert(data[offsets[first]:offsets[last]], np.cumsum(lengths), 32)
        hashes, starts = word_hashes(joined)
        yield from np.split(hashes, np.searchsorted(starts, ends)[:-1])
        first = last


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words, in text order.

    A text with fewer words is one shorter run; one without words has none.
    """
    if not len(words):
        return words
    n = max(1, len(words) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(min(k, len(words))):
        out = (out + words[j:j + n]) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return mix(out + np.uint64(min(k, len(words))))
