"""Byte-level BPE as a tree reduction.

Token sequences form a monoid: the tokens of two neighbouring strings can be
joined into the tokens of both together.  A string is halved until single
characters are left, and the tree is joined upwards.

A join must respect merges across the seam.  It encodes a window around the
seam again and widens it until the tokens next to it stay as they are.  That
is enough for an exact result: merges go by rank, leftmost first, so the first
merge across a border between two tokens would also happen if these two stood
alone.  A sequence is therefore right if every two neighbours, encoded by
themselves, give just these two tokens.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: Splits a text into the strings that are encoded one by one (the pattern published with the vocabulary).
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: New strings, halves or windows after which a process forgets those not used since as many before, at about 200 bytes each.
KEPT = 70_000
#: Longer ones are rare and not kept.
KEPT_LENGTH = 32

#: Windows of at most so many bytes are merged without a queue.
SCANNED = 48

Tokens = tuple[int, ...]


class BytePairs:
    """A vocabulary given by ranks: bytes of a token -> its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.spelled = pa.array([self.bytes_of.get(i) for i in range(max(self.bytes_of) + 1)], pa.binary())
        self.split = regex.compile(pattern).findall
        self.words, self.halves, self.windows = _Kept(self._word), _Kept(self._half), _Kept(self._window)

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers, one after the other."""
        return b"".join(map(self.words.__getitem__, self.split(text)))

    def decode(self, ids: Sequence[int]) -> bytes:
        """Bytes of the ids: those of both halves, one after the other."""
        if len(ids) > 1_000:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode_column(self, ids: pa.Array) -> pa.Array:
        """Bytes of each list of ids.  The bytes of all ids lie side by side in
        one buffer, where joining two neighbours, on every level of the
        tree, only takes away the border between them."""
        leaves = self.spelled.take(ids.flatten())
        if leaves.null_count:
            raise ValueError("an id is null or outside the vocabulary")
        _, borders, data = leaves.buffers()
        borders = np.frombuffer(borders, np.int32)[leaves.offset:leaves.offset + len(leaves) + 1] if len(leaves) else np.zeros(1, np.int32)
        first = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(borders[first].tobytes()), data or pa.py_buffer(b"")])

    def _word(self, word: str) -> bytes:
        whole = self.ranks.get(word.encode())
        return array("i", self._half(word) if whole is None else [whole]).tobytes()

    def _half(self, part: str) -> Tokens:
        if len(part) < 2:
            return self.merged(part.encode())
        # In long strings, a power of two keeps runs of one character in step on both sides.
        middle = len(part) // 2 if len(part) <= KEPT_LENGTH else 1 << (len(part) - 1).bit_length() - 1
        return self.joined(self.halves[part[:middle]], self.halves[part[middle:]])

    def _window(self, tokens: Tokens) -> Tokens:
        return self.merged(self.decode(tokens))

    def _differ(self, *pair: int) -> bool:
        """Whether two tokens become others where they meet."""
        return self.windows[pair] != pair

    def joined(self, left: Tokens, right: Tokens) -> Tokens:
        """Tokens of two neighbouring strings together."""
        a = b = 1
        while True:
            window = self.windows[left[-a:] + right[:b]]
            wider_left = window[0] != left[-a] and a < len(left) and self._differ(left[-a - 1], window[0])
            wider_right = window[-1] != right[b - 1] and b < len(right) and self._differ(window[-1], right[b])
            if not wider_left and not wider_right:
                return left[:-a] + window + right[b:]
            a, b = min(len(left), a << wider_left), min(len(right), b << wider_right)

    def merged(self, data: bytes) -> Tokens:
        """Tokens of a window: neighbours of the lowest rank become one token,
        the leftmost first, until no two neighbours are in the vocabulary."""
        size = len(data)
        if size <= SCANNED:
            return self._scanned(data)
        end, before = [*range(1, size + 1)], [*range(-1, size)]
        waiting: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and end[i] < size:
                until = end[end[i]]
                rank = self.ranks.get(data[i:until])
                if rank is not None:
                    heapq.heappush(waiting, (rank, i, until))

        for i in range(size):
            offer(i)
        while waiting:
            _, i, until = heapq.heappop(waiting)
            second = end[i]
            if i < second < size and end[second] == until:
                end[i], end[second], before[until] = until, 0, i
                offer(before[i])
                offer(i)
        found, i = [], 0
        while i < size:
            found.append(self.ranks[data[i:end[i]]])
            i = end[i]
        return tuple(found)


    def _scanned(self, data: bytes) -> Tokens:
        """As ``merged``, looking through all neighbours for each merge, which is faster for few."""
        rank, none = self.ranks.get, 1 << 31
        border, pairs = [*range(len(data) + 1)], [rank(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (lowest := min(pairs)) < none:
            i = pairs.index(lowest)
            del border[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(data[border[i]:border[i + 2]], none)
            if i:
                pairs[i - 1] = rank(data[border[i - 1]:border[i + 1]], none)
        return tuple([self.ranks[data[a:b]] for a, b in zip(border, border[1:])])


class _Kept(dict):
    """Results by key, computed when first asked for.  When full, they are
    set aside, and only those asked for again come back."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute, self.aside = compute, {}

    def __missing__(self, key):
        found = self.aside.get(key)
        if found is None:
            found = self.compute(key)
        if len(key) <= KEPT_LENGTH:
            if len(self) >= KEPT:
                self.aside = dict(self)
                self.clear()
            self[key] = found
        return found


_loaded: dict[int, BytePairs] = {}


def _loaded_pairs(content: bytes, pattern: str) -> BytePairs:
    """One vocabulary for each Python process, file and pattern."""
    key = hash((content, pattern))
    if key not in _loaded:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if rank}
        _loaded[key] = BytePairs(ranks, pattern)
    return _loaded[key]


def codec(path: str, pattern: str = PATTERN) -> tuple[Callable, Callable]:
    """Column functions ``encode`` (text to 32-bit ids) and ``decode`` (ids
    to bytes) for a file of ranks, one base64 token and its rank a line.

    Whole texts are encoded; special tokens spelled out in them are ordinary
    text.  A null or empty text has no ids, and null or no ids are no bytes.
    An id outside the vocabulary or a null id is an error.
    """
    with open(path, "rb") as f:
        content = f.read()

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        pairs = _loaded_pairs(content, pattern)
        ids = [pairs.encode(t.as_py() or "") for t in texts]
        first = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32())
        return pa.ListArray.from_arrays(first, pa.array(np.frombuffer(b"".join(ids), np.int32)))

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        return _loaded_pairs(content, pattern).decode_column(ids)

    return encode, decode
