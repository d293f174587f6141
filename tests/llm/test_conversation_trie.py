"""The prefix trie against a trie of dictionaries, on made-up conversations."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitcast.llm.conversation_trie import TURNS, ordered_turns, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]


def brute_force(talks):
    members = defaultdict(list)
    for conv, turns in talks:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        under = [below[c] for c in children[node]]
        below[node] = (sum(u[0] for u in under) or 1, saved + sum(u[1] for u in under))
    return sorted(((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *below[node],
                    ",".join(map(str, sorted(c for c, turns in talks if tuple(turns) == node)))) for node, m in members.items()), key=str)


def talks():
    # Made-up chat turns; a third of all conversations is the same.
    random = np.random.default_rng(5)
    said = [("user", "hi"), ("assistant", "héllo"), ("user", ""), ("", "hi"), ("user", "x" * 999)]
    found = [(i, [said[j] for j in random.integers(0, 5, random.integers(0, 6))]) for i in range(80)]
    return found + [(100 + i, [said[0], said[1], said[0]]) for i in range(50)] + [(200, [said[2]] * 400), (-3, [said[0]])]


@pytest.mark.parametrize("rows_per_slice", [20_000, 9])
def test_nodes_equal_brute_force(spark, rows_per_slice):
    rows = [(c, turns) for c, turns in talks()]
    turns = spark.createDataFrame([(c, n, role, text, 1) for c, t in rows for n, (role, text) in enumerate(t)],
                                  "conv_id bigint, turn int, role string, text string, a int")
    given = ordered_turns(turns.repartition(5))
    ids = spark.createDataFrame([(c,) for c, t in rows if not t], "conv_id bigint")
    silent = ids.select("conv_id", F.array().cast(TURNS).alias("turns"))
    got = sorted(map(tuple, prefix_trie(given.unionByName(silent), rows_per_slice).select(*COLUMNS).collect()), key=str)
    assert got == brute_force(rows)


def test_nulls_count_as_empty_and_come_first(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (2, 0, "", "first"), (2, 1, "user", ""), (None, 0, "user", "lost"), (3, 0, None, "first"),
            (3, 0, None, "first")]
    nodes = prefix_trie(ordered_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    assert brute_force([(1, [("", "first"), ("user", "")]), (2, [("", "first"), ("user", "")]), (3, [("", "first")] * 2)]) == \
        sorted(map(tuple, nodes.select(*COLUMNS).collect()), key=str)


def test_no_conversations_have_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert prefix_trie(ordered_turns(turns)).count() == 0
