"""Many texts as one byte array, with the words of all of them hashed at once."""

from __future__ import annotations

import functools

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
# A random value for each byte, so that texts that differ a little differ in all bits.
BYTES = np.random.default_rng(20_240_601).integers(0, 1 << 64, 256, np.uint64)
# Bytes that end a word: ASCII white space, or everything in ASCII but letters and digits.
SPACES = np.isin(np.arange(256), list(b"\0 \t\n\r\v\f"))
MARKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


@functools.lru_cache(2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    return _powers(int(base), 1 << max(10, int(n - 1).bit_length()))[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the differences of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class PackedText:
    """``data`` holds the UTF-8 bytes of each text, followed by two zero bytes; text ``i`` is ``data[start[i]:end[i]]``."""

    def __init__(self, texts: list[str | bytes | None]):
        parts = [t if isinstance(t, bytes) else (t or "").encode() for t in texts]
        self.data = np.frombuffer(b"\0\0".join([*parts, b""]) or b"\0\0", np.uint8)
        sizes = np.array([len(p) for p in parts], np.int64)
        self.end = np.cumsum(sizes + 2) - 2
        self.start = self.end - sizes

    def words(self, ends: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first byte of each word, its 64-bit hash and its text's number; ``ends`` marks the bytes between words."""
        between = np.r_[True, ends[self.data], True]
        first = np.flatnonzero(between[:-1] & ~between[1:])
        last = np.flatnonzero(~between[:-1] & between[1:])
        return first, self.hashes(first, last), np.searchsorted(self.end, first)

    @functools.cached_property
    def sums(self) -> np.ndarray:
        return np.r_[np.zeros(1, np.uint64), np.cumsum(BYTES[self.data] * powers(BASE, len(self.data)))]

    def hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """64-bit hashes of the strings from each ``first`` byte up to, not including, ``last``."""
        return mixed((self.sums[last] - self.sums[first]) * powers(INVERSE, len(self.data))[first])
