"""Packing of token sequences into windows of fixed length, without gaps to speak of.

A document is cut into full windows and a rest.  Rests are packed by
minimum bin slack: for the longest rest left, the lengths that fill its
window closest to capacity are found among all lengths left, by dynamic
programming over the reachable sums, kept as the bits of one integer.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitcast.llm.storage import stored
from visitcast.llm.tokens import as_lists

WINDOW = 4_096
#: Pieces packed together; only the last windows of a block can have gaps.
BLOCK_PIECES = 20_000

PIECES = ("piece_id bigint, doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
          "doc_tokens bigint, ids array<int>")


def best_fill(count: np.ndarray, room: int, longest: int) -> list[tuple[int, int]]:
    """Lengths and how often each, out of ``count`` by length, whose sum comes
    closest to ``room`` from below; none is longer than ``longest``."""
    reach, steps, mask = 1, [], (1 << room + 1) - 1
    for length in np.flatnonzero(count[: min(room, longest) + 1])[::-1].tolist():
        left, times = min(int(count[length]), room // length), 1
        while left and not reach >> room & 1:
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= reach << length * times & mask
            left, times = left - times, 2 * times
        if reach >> room & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + times
            total -= length * times
    return list(used.items())


def fill_windows(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of every piece.  A fill that the lengths left allow
    several times is used as often."""
    order = np.argsort(lengths, kind="stable")
    count = np.bincount(lengths, minlength=window + 1)
    next_of = np.cumsum(count) - count
    target, offset = np.zeros((2, len(lengths)), np.int64)
    windows = 0
    for longest in range(window, 0, -1):
        while count[longest]:
            count[longest] -= 1
            fill = dict(best_fill(count, window - longest, longest))
            count[longest] += 1
            fill[longest] = fill.get(longest, 0) + 1
            repeats = min(int(count[length]) // times for length, times in fill.items())
            begin = 0
            for length, times in fill.items():
                own = order[next_of[length]:next_of[length] + repeats * times]
                target[own] = windows + np.arange(len(own)) // times
                offset[own] = begin + np.arange(len(own)) % times * length
                next_of[length] += len(own)
                count[length] -= len(own)
                begin += length * times
            windows += repeats
    return target, offset


def cut_pieces(docs: DataFrame, encode: Callable, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """A stored table of every document's pieces: full windows, then the rest."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            done = 0
            for ids, first in encode(batch.column(1)):
                size = np.diff(first)
                count = -(-size // window)
                owner = np.repeat(np.arange(len(size)), count)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * window
                ends = np.append(first[owner] + start, len(ids))
                yield pa.RecordBatch.from_arrays([
                    pa.array(number + np.arange(len(owner))), batch.column(0).slice(done, len(size)).take(pa.array(owner)),
                    pa.array(start), pa.array(np.diff(ends)),
                    pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(ends[:-1], ends[1:])], pa.int64()),
                    pa.array(size[owner]), as_lists(ids, ends)],
                    ["piece_id", "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
                done, number = done + len(size), number + len(owner)

    return stored(docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, PIECES), "pieces")


def pack(docs: DataFrame, encode: Callable, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Pieces of all documents with their ids and their place: ``sequence_id``
    and ``offset`` in that sequence.

    ``encode`` turns texts into ids (``tokens.encoder``).  Offsets of a
    sequence are gapless from 0; what remains up to ``window`` is padding.
    Null and empty texts are packed with their end id alone; repeated rows
    and rows without a key are packed like any other.  Sequence ids are
    unique, but not gapless.  Pieces are dealt to blocks at random, so no
    block depends on a key or a length that many pieces share.
    """
    pieces = cut_pieces(docs, encode, key, text, window)
    blocks = pieces.count() // BLOCK_PIECES + 1

    def place(block: pa.Table) -> pa.Table:
        block = block.sort_by("piece_id")
        target, offset = fill_windows(block.column("length").to_numpy(), window)
        return pa.table({"piece_id": block.column("piece_id"), "sequence_id": target * blocks + block.column("block").to_numpy(),
                         "offset": offset})

    placed = (pieces.select("piece_id", "length", F.pmod(F.xxhash64("piece_id"), F.lit(blocks)).alias("block"))
              .groupBy("block").applyInArrow(lambda block: place(block), "piece_id bigint, sequence_id bigint, offset bigint"))
    return pieces.join(placed, "piece_id").drop("piece_id")
