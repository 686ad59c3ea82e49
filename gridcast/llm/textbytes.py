"""Vectorised hashing of words and character n-grams over the UTF-8 bytes of many texts.

A batch of texts is laid end to end with one line feed after each, so that no
word or n-gram spans two texts. White space is ``[\\x20\\x09-\\x0D]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: Keeps the first n of eight little-endian bytes.
FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that every bit of a hash depends on every bit of its input."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = 4 * BLOCK) -> Iterator[tuple[slice, list[bytes]]]:
    """Runs of neighbouring texts of about ``max_bytes``, or one longer text; a null text is empty."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        raw = text.as_buffer().to_pybytes() if text.is_valid else b""
        if run and size + len(raw) > max_bytes:
            yield slice(first, i), run
            first, size, run = i, 0, []
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield slice(first, first + len(run)), run


class TextBytes:
    """Texts end to end: ``data`` (with eight zero bytes behind), and where each text starts and ends."""

    def __init__(self, texts: list[bytes], lower: bool = True) -> None:
        data = np.frombuffer(b"\n".join(texts) + b"\n" + bytes(8), np.uint8)
        self.data = LOWER[data] if lower else data
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths
        self.size = len(data) - 8
        #: The eight bytes from every position on, as one number each.
        self.eights = np.ndarray(self.size, "<u8", self.data, strides=(1,))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word, and for each text the index of its first word (one more entry than texts)."""
        space = IS_SPACE[self.data[: self.size]]
        change = np.flatnonzero(space[1:] != space[:-1]) + 1
        if not space[0]:
            change = np.concatenate([[0], change])
        start, end = change[::2], change[1::2]
        hashes = mix((end - start).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        which, at, left = np.arange(len(start)), start, end - start
        while len(which):
            hashes[which] = mix(hashes[which] ^ (self.eights[at] & FIRST[np.minimum(left, 8)])) + np.uint64(1)
            more = left > 8
            which, at, left = which[more], at[more] + 8, left[more] - 8
        return hashes, np.searchsorted(start, np.concatenate([self.starts, [self.size]]))

    def ngrams(self, n: int, bits: int, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and buckets (``bits`` wide) of the n-byte strings that start in [begin, end).

        White space may only be the first or last byte, where it marks the edge of a word.
        """
        end = min(end, self.size - n + 1)
        if end <= begin:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        space = IS_SPACE[self.data[begin : end + n - 1]]
        whole = np.ones(end - begin, bool)
        for k in range(1, n - 1):
            whole &= ~space[k : k + end - begin]
        if n <= 2:
            whole &= ~space[: end - begin]
        at = np.flatnonzero(whole)
        grams = self.eights[at + begin] & FIRST[n]
        salt = np.uint64((0x9E3779B97F4A7C15 * (2 * n + 1)) & 0xFFFFFFFFFFFFFFFF)
        return at + begin, ((grams * salt) >> np.uint64(64 - bits)).astype(np.int64)

    def sums(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of ``values`` over its positions ``at`` (ascending)."""
        total = np.zeros((len(values) + 1, *values.shape[1:]))
        np.cumsum(values, axis=0, out=total[1:])
        cut = np.searchsorted(at, np.concatenate([self.starts, [self.size]]))
        return total[cut[1:]] - total[cut[:-1]]
