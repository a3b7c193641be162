"""Words of Arrow text columns as 64-bit hashes, computed on whole batches with numpy.

A word is a run of characters other than ASCII white space (0x20 and 0x09-0x0D); A-Z count as a-z.
A text is read in segments of about two megabytes, so that very long texts need little memory
besides their word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# All of ASCII but letters and digits: words without their punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE[65:91] = _BYTE[97:123]
_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers[base]) < n:
        p = np.full(n + (1 << 16), base, dtype=np.uint64)
        p[0] = 1
        _powers[base] = np.cumprod(p, dtype=np.uint64)
    return _powers[base][:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, one after the other, and the offsets of each text; a null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Segment:
    """Words of one stretch of the texts: ``text`` holds the index of each word's text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, begin: int, between: np.ndarray) -> None:
        word = ~between[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        inside = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, begin + len(data))]
        cut[inside - begin] = True
        cut[[0, -1]] = True
        before, after = np.zeros_like(word), np.zeros_like(word)
        before[1:], after[:-1] = word[:-1], word[1:]
        self.starts = np.flatnonzero(word & (~before | cut[:-1]))
        self.ends = np.flatnonzero(word & (~after | cut[1:])) + 1
        self.text = np.searchsorted(offsets, self.starts + begin, side="right") - 1
        self.data = data
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=self._sums[1:])

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Hashes of the words, or of their first ``length`` bytes."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        back = _power(_BASE_INVERSE, len(self.data) + 1)[self.starts]
        return mix((self._sums[ends] - self._sums[self.starts]) * back)


def segments(texts: pa.Array, size: int = SEGMENT_BYTES, between: np.ndarray = _SPACE) -> Iterator[Segment]:
    """The words of all texts in order; a segment ends at white space or at the end of a text.

    ``between`` marks the bytes that separate words, white space among them.
    """
    data, offsets = utf8(texts)
    begin = 0
    while begin < len(data):
        end = min(begin + size, len(data))
        limit = int(offsets[np.searchsorted(offsets, end)])
        while end < limit:
            space = np.flatnonzero(_SPACE[data[end : min(end + 4096, limit)]])
            if len(space):
                end += int(space[0])
                break
            end = min(end + 4096, limit)
        yield Segment(data[begin:end], offsets, begin, between)
        begin = end


def hash_of(word: str) -> int:
    """The hash that a segment gives a word, or the beginning of a word."""
    return int(next(segments(pa.array([word]), between=np.zeros(256, dtype=bool))).hashes()[0])


class Lexicon:
    """Values of word hashes, looked up for many words at once."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order]
        self._some = np.zeros(1 << 16, dtype=bool)
        self._some[self.hashes >> np.uint64(48)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the known hashes, and their values."""
        at = np.flatnonzero(self._some[hashes >> np.uint64(48)])
        if not len(at) or not len(self.hashes):
            return at[:0], self.values[:0]
        found = np.searchsorted(self.hashes, hashes[at]).clip(max=len(self.hashes) - 1)
        same = self.hashes[found] == hashes[at]
        return at[same], self.values[found[same]]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the offset of its first word (one more at the end)."""
    parts = [(s.hashes(), s.text) for s in segments(texts, 1 << 18)]  # a segment takes some 40 times its bytes
    if not parts:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    text = np.concatenate([t for _, t in parts])
    return np.concatenate([h for h, _ in parts]), np.searchsorted(text, np.arange(len(texts) + 1))


def blocks(texts: pa.Array, size: int = 2 * SEGMENT_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about ``size`` bytes, of one text at least."""
    _, offsets = utf8(texts)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1)
        end = min(end, len(texts))
        yield texts.slice(begin, end - begin)
        begin = end
