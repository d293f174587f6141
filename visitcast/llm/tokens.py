"""Token ids of whole text columns.

Splitting and merging is most of a tokenizer's work and repeats for every
occurrence of a word.  Here each different word of a task's texts is encoded
once by the tokenizer, and its ids are copied to wherever the word stands.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from visitcast.llm.words import in_chunks, run_hashes, utf8_parts

END_OF_TEXT = 2
#: Different words whose ids a process keeps, at about 40 bytes each.
KEPT_WORDS = 500_000

_ASCII = np.arange(256)
_BLANK = (_ASCII == 32) | ((_ASCII >= 9) & (_ASCII <= 13))
_LETTER = ((_ASCII | 32) >= 97) & ((_ASCII | 32) <= 122)
_MARK = np.isin(_ASCII, list(b'.,;:!?|)("#$%&*'))
#: A lone space and then letters and digits, ending in a Latin letter.
_PLAIN = re.compile(r" [A-Za-z0-9]*[A-Za-z]")
#: Plain words that are encoded as one text.
JOINED_WORDS = 256
#: First bytes of characters that may be white space outside ASCII.
_MAYBE_BLANK = np.isin(_ASCII, [0xC2, 0xE1, 0xE2, 0xE3])


def word_starts(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the texts can be cut without changing any token.

    That is before a lone space between two words, on both sides of a lone
    line break or tab, and between a Latin letter and a punctuation mark.
    Tokenizers that split at words and punctuation begin a token there.
    """
    blank = _BLANK[raw]
    lead = np.flatnonzero(_MAYBE_BLANK[raw])
    for i in range(3):
        blank[np.minimum(lead + i, len(raw) - 1)] = True
    space, letter = raw == 32, _LETTER[raw]
    wide = np.flatnonzero((raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)) + 1
    letter[wide] = True
    lone = np.zeros(len(raw), bool)
    lone[1:-1] = blank[1:-1] & (raw[1:-1] < 33) & ~blank[:-2] & ~blank[2:]
    edges = at[at < len(raw)]
    lone[edges], lone[at[at > 0] - 1] = False, False
    cut = lone.copy()
    cut[1:] |= (lone[:-1] & ~space[:-1]) | (letter[:-1] & _MARK[raw[1:]])
    cut[edges] = True
    return np.flatnonzero(cut)


class _Words:
    """A tokenizer and the ids of the words it has seen, sorted by hash."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.stop = self.ids_of(["."])[0]
        self.forget()

    def forget(self) -> None:
        self.known, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of plain words and how many each has.  A call of the tokenizer
        costs more than a word, so many words go into one text, with a full
        stop after each: texts can be cut on both sides of it."""
        texts = [".".join(words[i:i + JOINED_WORDS]) + "." for i in range(0, len(words), JOINED_WORDS)]
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(x, np.uint32) for x in self.ids_of(texts)]])
        stop = ids == self.stop[0]
        return ids[~stop], np.diff(np.flatnonzero(stop), prepend=-1) - 1

    def learn(self, hashes: np.ndarray, words: list[str], by_words: bool) -> None:
        plain = np.array([by_words and len(self.stop) == 1 and _PLAIN.fullmatch(w) is not None for w in words], bool)
        joined, joined_size = self.encode_plain([w for w, p in zip(words, plain) if p])
        others = self.ids_of([w for w, p in zip(words, plain) if not p])
        size = np.zeros(len(words), np.int64)
        size[plain], size[~plain] = joined_size, [len(x) for x in others]
        begin = np.zeros(len(words), np.int64)
        for own, before in ((plain, len(self.ids)), (~plain, len(self.ids) + len(joined))):
            begin[own] = before + np.cumsum(size[own]) - size[own]
        self.ids = np.concatenate([self.ids, joined, np.fromiter(chain.from_iterable(others), np.uint32)])
        place = np.searchsorted(self.known, hashes)
        self.known, self.begin, self.size = (np.insert(old, place, new) for old, new in (
            (self.known, hashes), (self.begin, begin), (self.size, size)))

    def encode(self, texts: pa.Array, end_id: int, by_words: bool) -> tuple[np.ndarray, np.ndarray]:
        raw, at = utf8_parts(texts)
        n = np.zeros(len(texts), np.int64)
        if not len(raw):
            return np.full(len(texts), end_id, np.uint32), np.arange(len(texts) + 1)
        starts = word_starts(raw, at) if by_words else np.unique(at[at < len(raw)])
        hashes, one, every = np.unique(run_hashes(np.where(raw == 0, 255, raw).astype(np.uint8), starts), return_index=True, return_inverse=True)
        if len(self.known) > KEPT_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        ends, data = np.append(starts, len(raw)), raw.tobytes()
        self.learn(hashes[new], [data[ends[i]:ends[i + 1]].decode() for i in one[new]], by_words)
        entry = np.searchsorted(self.known, hashes)[every]
        size = self.size[entry]
        owner = np.searchsorted(at, starts, "right") - 1
        n += np.bincount(owner, size, len(texts)).astype(np.int64)
        source = np.repeat(self.begin[entry] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        first = np.concatenate([[0], np.cumsum(n + 1)])
        out = np.full(first[-1], end_id, np.uint32)
        inner = np.ones(len(out), bool)
        inner[first[1:] - 1] = False
        out[inner] = self.ids[source]
        return out, first


_loaded: dict[int, _Words] = {}


def _words_of(content: str) -> _Words:
    """One tokenizer for each Python process and file."""
    key = hash(content)
    if key not in _loaded:
        _loaded[key] = _Words(content)
    return _loaded[key]


def encoder(path: str, end_id: int = END_OF_TEXT, by_words: bool = True) -> Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]:
    """A function that takes a column of texts and yields, for some texts at a
    time, all their 32-bit ids and where each text's begin (one more at the
    end), with ``end_id`` after each text.

    ``path`` is a file of the tokenizers library; its content goes to the
    tasks.  Special tokens spelled out in a text are ordinary text, and null
    is an empty text.  Set ``by_words`` to False for a tokenizer whose tokens
    can span a space or join letters and punctuation.
    """
    with open(path, encoding="utf-8") as f:
        content = f.read()

    def encode(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in in_chunks(texts):
            yield _words_of(content).encode(part, end_id, by_words)

    return encode


def as_lists(ids: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Ids as an Arrow column of 32-bit integer lists."""
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids.view(np.int32)))
