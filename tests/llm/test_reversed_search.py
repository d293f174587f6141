"""Reversed search against scoring every document for every query, on made-up texts."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from visitcast.llm import reversed_search
from visitcast.llm.reversed_search import search

WORDS = [*"alpha beta gamma delta epsilon zeta eta theta iota kappa".split(), "Über", "x1"]


def say(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n, p=np.arange(1, 13) / 78))


def terms(text):
    return Counter(re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute_force(docs, items, k):
    counts = [(i, terms(t)) for i, t in docs]
    n, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    queries = defaultdict(set)
    for i, t in items:
        queries[i] |= set(terms(t))
    out = []
    for i, query in queries.items():
        scored = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in query if c[t])
            if score and i is not None:
                scored.append((-score, doc is None, doc))
        out += [(i, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return sorted(out)


DOCS = [(i, say(i, 5 + i % 40)) for i in range(300)] + [(300, None), (301, ""), (302, "?!"), (5, say(5, 10)), (5, say(5, 10)),
                                                        (None, say(7, 12)), (303, say(1, 20_000)), (304, "unique übung UNIQUE")]
ITEMS = [(1, "Alpha beta"), (2, "UNIQUE ÜBUNG"), (3, None), (4, "nothing here"), (5, say(3, 6)), (5, "theta"), (5, "theta"), (None, "alpha")]


@pytest.mark.parametrize("entries, block", [(2_000_000, 2_000_000), (3, 50)])
def test_best_documents_equal_brute_force(spark, monkeypatch, entries, block):
    monkeypatch.setattr(reversed_search, "INDEX_ENTRIES", entries)
    monkeypatch.setattr(reversed_search, "BLOCK", block)
    docs = spark.createDataFrame([(*d, 0.5) for d in DOCS], "doc_id bigint, text string, score double")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    got = sorted(map(tuple, search(docs, items, k=7).collect()))
    assert got == brute_force(DOCS, ITEMS, 7)


def test_empty_tables_give_no_rows(spark):
    docs, items = spark.createDataFrame(DOCS, "doc_id bigint, text string"), spark.createDataFrame(ITEMS, "item_id int, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
