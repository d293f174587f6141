"""Shared beginnings of conversations, as a prefix trie.

Conversations are sorted by their turns, so those that begin alike stand side
by side.  A node of the trie, a distinct sequence of first turns, is then an
interval of rows.  Its ends are found by binary search over a sparse table of
range minima of the common lengths between neighbours, for each node on its own.

The sorted rows are cut into slices of bounded size wherever the cut falls.  A
slice also sees its neighbours' nearest rows, so sums over a node that spans
slices add up, and only such nodes are merged afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitcast.llm.storage import stored
from visitcast.llm.words import mix

ROWS_PER_SLICE = 20_000
TURNS = "array<struct<a: bigint, b: bigint, size: bigint>>"
KEY = ["depth", "a", "b"]
_SLICE = ("depth int, a bigint, b bigint, parent_a bigint, parent_b bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
          "n_children bigint, n_leaves bigint, saved_tokens bigint, first_end bigint, ends string, whole boolean")


def ordered_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: ``conv_id`` and its ``turns`` in order,
    each as a 128-bit digest of role and text and the text's size in bytes.

    Null roles and texts count as empty, a null turn number comes first, and
    turns of one number are ordered by digest.  Rows without a conversation
    id are left out.  Digests take 24 bytes a turn, so texts stay where they are.
    """
    said = F.coalesce(F.col(text), F.lit(""))
    by = F.coalesce(F.col(role), F.lit(""))
    one = F.struct(F.col(turn).alias("turn"), F.xxhash64(by, said).alias("a"), F.xxhash64(said, F.lit(1), by).alias("b"),
                   F.octet_length(said).cast("bigint").alias("size"))
    return (turns.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).cast("bigint").alias("conv_id"), one.alias("one"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["a"], t["b"], t["size"])).cast(TURNS).alias("turns")))


def _minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry i of row k is the least of 2**k values from i on."""
    table = [values]
    while 2 << len(table) - 1 <= len(values):
        half = 1 << len(table) - 1
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def _least(table: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least value from ``first`` to ``last``, both included."""
    level = np.frexp((last - first + 1).astype(float))[1] - 1
    out = np.empty(len(first), table[0].dtype)
    for k in np.unique(level):
        own = level == k
        out[own] = np.minimum(table[k][first[own]], table[k][last[own] - (1 << int(k)) + 1])
    return out


def _extent(table: list[np.ndarray], row: np.ndarray, depth: np.ndarray, side: int) -> np.ndarray:
    """The farthest row, to the right (1) or left (-1), up to which all rows
    share their first ``depth`` turns with ``row``."""
    at, rows = row.copy(), len(table[0])
    for k in reversed(range(len(table))):
        step = 1 << k
        begin = at + 1 if side > 0 else at - step + 1
        fits = (begin > 0) & (begin + step <= rows)
        fits[fits] = table[k][begin[fits]] >= depth[fits]
        at[fits] += side * step
    return at


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])


def slice_nodes(rows: pa.Table) -> pa.Table:
    """Nodes of one slice.  The first and last row may belong to neighbours
    (no ``conv_id``) and only tell how far their turns agree."""
    rows = rows.sort_by("place").combine_chunks()
    turns = rows.column("turns").combine_chunks()
    length = np.asarray(turns.value_lengths(), np.int64)
    a, b, size = (np.asarray(x, np.int64) for x in turns.flatten().flatten())
    first = _sums(length)

    # Common first turns of each row and the one before it.
    depth = np.arange(len(a)) - np.repeat(first[:-1], length)
    other = np.repeat(np.concatenate([[0], first[:-2]]), length) + depth
    inside = depth < np.repeat(np.concatenate([[0], length[:-1]]), length)
    other[~inside] = 0
    equal = inside & (a == a[other]) & (b == b[other])
    common = length.copy()
    filled = np.flatnonzero(length)
    if len(filled):
        common[filled] = np.minimum.reduceat(np.where(equal, length.repeat(length), depth), first[filled])
    common[0] = -1

    ids = rows.column("conv_id").combine_chunks()
    own = np.flatnonzero(ids.is_valid())
    low, high = own[0], own[-1] + 1
    conv = ids.slice(low, high - low).to_numpy()
    before, after = common[low:high], np.append(common[low + 1:], -1)[:high - low]
    length, first = length[low:high], first[low:high + 1]
    inner = before.copy()
    inner[0] = -1

    # Every sequence of first turns, at the first row that has it.
    n = length - inner
    start = _sums(n)
    row = np.repeat(np.arange(len(n)), n)
    depth = np.arange(start[-1]) - start[row] + inner[row] + 1
    table = _minima(inner)
    last = _extent(table, row, depth, 1)
    above = np.maximum(depth - 1, 0)
    up = _extent(table, row, above, -1)
    parent = start[up] + above - inner[up] - 1
    new = depth > before[row]
    members = last - row + 1

    read = _sums(size)
    turn = first[row] + above
    of_turn = np.where(depth > 0, np.append(size, 0)[np.minimum(turn, len(size))], 0)
    said = read[first[last + 1]] - read[first[row]] - members * (read[turn] - read[first[row]])
    fresh, leaves = _sums(np.where(new, of_turn, 0)), _sums((length > after).astype(np.int64))
    least = _least(_minima(conv), row, last)

    # Digests of the sequences: sums of values that depend on turn and position.
    position = np.arange(len(a), dtype=np.uint64) - np.repeat(_sums(np.asarray(turns.value_lengths(), np.int64))[:-1].astype(np.uint64),
                                                             np.asarray(turns.value_lengths(), np.int64))
    sums = [_sums(mix(x.view(np.uint64) ^ mix(position + np.uint64(seed)))) for x, seed in ((a, 1), (b, 1 << 40))]
    names = [[(s[first[row] + d] - s[first[row]]).view(np.int64) for s in sums] for d in (depth, above)]

    # Conversations that end at a node stand first in its interval.
    same = np.append((length[1:] == length[:-1]) & (inner[1:] == length[1:]), False)
    stops = np.flatnonzero(~same)
    ending = depth == length[row]
    ends = np.full(len(row), None, object)
    ends[ending] = [",".join(map(str, conv[i:j + 1])) for i, j in zip(row[ending], stops[np.searchsorted(stops, row[ending])])]

    whole = new & ((last < len(n) - 1) | (after[-1] < depth))
    return pa.table({
        "depth": pa.array(depth, pa.int32()), "a": names[0][0], "b": names[0][1], "parent_a": names[1][0], "parent_b": names[1][1],
        "conv_id": least, "parent_conv_id": pa.array(least[parent], mask=~whole[parent] | (depth == 0)), "n_convs": members,
        "n_children": np.bincount(parent[new & (depth > 0)], minlength=len(row)), "n_leaves": leaves[last + 1] - leaves[row],
        "saved_tokens": said - (fresh[start[last + 1]] - fresh[:-1]), "first_end": pa.array(conv[row], mask=~ending),
        "ends": pa.array(ends, pa.string()), "whole": whole})


def prefix_trie(conversations: DataFrame, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """A row for each distinct sequence of first turns among conversations
    (``conv_id`` and ``turns``, as ``ordered_turns`` returns them).

    ``conv_id`` is the least id of its members, the conversations that begin
    with it, and ``depth`` its number of turns; the root has none and holds
    all, also conversations without turns.  ``parent_conv_id`` names the node
    one turn shorter, ``n_children`` counts those one turn longer,
    ``n_leaves`` the nodes below it (or itself) without any.
    ``saved_tokens`` are the bytes of text that need not be read again when
    members share what they have in common from this node on.  ``ends`` lists
    the members that end here, ascending, with commas.  Repeated ids count as
    often as they stand there.  Without conversations there is no node.
    """
    known = stored(conversations.select("conv_id", "turns"), "conversations")
    slices = known.count() // rows_per_slice + 1
    rows = stored(known.repartitionByRange(slices, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                  .withColumn("place", F.monotonically_increasing_id())
                  .withColumn("slice", F.spark_partition_id()), "sorted-conversations")
    order = Window.orderBy("slice")
    edges = (rows.groupBy("slice").agg(F.min_by("turns", "place").alias("low"), F.max_by("turns", "place").alias("high"))
             .select("slice", F.array(F.struct(F.lit(-1).cast("bigint").alias("place"), F.lag("high").over(order).alias("turns")),
                                      F.struct(F.lit((1 << 63) - 1).alias("place"), F.lead("low").over(order).alias("turns"))).alias("near"))
             .select("slice", F.inline("near")).where(F.col("turns").isNotNull()))
    found = stored(rows.unionByName(edges, allowMissingColumns=True).groupBy("slice").applyInArrow(slice_nodes, _SLICE), "trie-slices")
    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    ends = F.array_sort(F.collect_list(F.when(F.col("ends").isNotNull(), F.struct("first_end", "ends"))))
    merged = found.where("not whole").groupBy(*KEY).agg(
        F.any_value("parent_a").alias("parent_a"), F.any_value("parent_b").alias("parent_b"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in counts], F.array_join(ends["ends"], ",").alias("ends"))
    nodes = found.where("whole").unionByName(merged, allowMissingColumns=True)
    parents = merged.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                            F.col("conv_id").alias("merged_parent"))
    return (nodes.where("parent_conv_id is null").join(parents, ["depth", "parent_a", "parent_b"], "left")
            .withColumn("parent_conv_id", F.col("merged_parent"))
            .unionByName(nodes.where("parent_conv_id is not null"), allowMissingColumns=True)
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", *counts, F.coalesce("ends", F.lit("")).alias("ends")))
