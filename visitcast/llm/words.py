"""Whole Arrow columns of text as arrays of word hashes.

Tasks that must look at every word of every document work on NumPy arrays
over the UTF-8 bytes, not on Python strings, so a word costs nanoseconds.
Word hashes are 64 bits wide and depend only on the word, so they can be
compared between tasks, runs and tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts that a task works on at a time; its arrays and tables of powers take some 50 times as much.
CHUNK_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUE[0] = 0
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _alphabet(word_byte) -> np.ndarray:
    """Byte -> lower-cased byte, or 0 where the byte separates words."""
    codes = np.zeros(256, np.uint8)
    for b in range(256):
        low = b + 32 if 65 <= b <= 90 else b
        codes[b] = (low or 255) if word_byte(low) else 0
    return codes


#: Anything but ASCII white space.
SPACED = _alphabet(lambda b: b != 32 and not 9 <= b <= 13)
#: ASCII letters and digits, and everything outside ASCII.
ALPHANUMERIC = _alphabet(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)
#: ASCII letters and everything outside ASCII.
LETTERS = _alphabet(lambda b: 97 <= b <= 122 or b >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            t = np.full(size, base, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = tuple(tables)
    return _powers


@dataclass
class Words:
    """The words of some texts: ``hashes[first[i]:first[i + 1]]`` are text i's."""

    hashes: np.ndarray
    first: np.ndarray
    codes: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.counts)

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``k`` consecutive words, and where each text's
        begin.  A text with fewer words, but some, has one: all its words."""
        n = self.counts
        out = np.zeros(len(self.hashes), np.uint64)
        for i in range(min(k, len(self.hashes))):
            out[: len(out) - i] += self.hashes[i:] * _STEP[i]
        short = np.flatnonzero((n > 0) & (n < k))
        for t in short:
            own = self.hashes[self.first[t]:self.first[t + 1]]
            out[self.first[t]] = (own * _STEP[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
        kept = np.where(n >= k, n - k + 1, np.minimum(n, 1))
        place = np.arange(len(out)) - np.repeat(self.first[:-1], n)
        bounds = np.zeros(len(n) + 1, np.int64)
        np.cumsum(kept, out=bounds[1:])
        return mix(out[place < np.repeat(kept, n)]), bounds


def utf8_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts together, and where each begins; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, places, data = texts.buffers()
    at = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return raw, at - at[0]


def run_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash for the bytes from each start to the next; zeros don't count."""
    up, down = _power_tables(len(codes))
    return mix(np.add.reduceat(_BYTE_VALUE[codes] * up[: len(codes)], starts) * down[starts])


def read_words(texts: pa.Array, alphabet: np.ndarray = SPACED) -> Words:
    """Split and hash the words of all texts."""
    raw, at = utf8_parts(texts)
    codes = alphabet[raw]
    word = codes != 0
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = at[(at > 0) & (at < len(raw))]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, at)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), first, codes, starts)
    return Words(run_hashes(codes, starts), first, codes, starts)


def in_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """The column in pieces of whole texts of about ``max_bytes``, so that
    memory follows the longest text and not the batch."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes)
    begin = 0
    while begin < len(texts):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + max_bytes, "right")))
        yield texts.slice(begin, end - begin)
        begin = end
