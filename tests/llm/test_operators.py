"""The corpus operators against brute force, on small made-up rows with nulls,
empty texts, repeated rows and clashing column names."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from visitcast.llm import (components, decontaminate, fingerprints, language, licences, near_duplicates, packing, queries,
                           setsketch, shards, token_files, tokens, toxicity, url_rules)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def text(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(i)) for i in range(30)] + [(30, None), (31, ""), (32, text(1)), (33, text(2) + " end"), (33, text(2) + " end"),
                                                (34, "word"), (None, text(3)), (35, text(5, 9_000))]
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("score", F.lit("own"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def tokenizer(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_longest_address_rule_wins(spark):
    rules = [("com", "/", "allow"), ("shop.com", "/a", "block"), ("x.shop.com", "/a/b", "allow"), ("shop.com", "/a", "allow")]
    urls = ["http://shop.com/a/b", "http://X.SHOP.com/a/b?q", "http://notshop.com/a", "http://shop.com.org/a", None, "", "shop.com/a",
            "http://shop.com", "http://y.x.shop.com/a/bc#f", "http://shop.com/a/b"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge(
        pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    block, none = ("shop.com/a", "block"), (None, "allow")
    assert got == {0: block, 1: ("x.shop.com/a/b", "allow"), 2: ("com/", "allow"), 3: none, 4: none, 5: none, 6: none, 7: none,
                   8: ("x.shop.com/a/b", "allow"), 9: block}


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 10, 1_000])
def test_shards_are_even_and_gapless(spark, rows):
    df = spark.range(rows).select((F.col("id") * 3).alias("id"))
    slots = {}
    for r in shards.shuffled_shards(df, "id", 4, seed=5).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == rows
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert rows < 4 or max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_fingerprints_estimate_containment(docs):
    f = fingerprints.fingerprint
    part = F.substring("text", F.lit(1), (F.char_length("text") / 2).cast("int"))
    rows = docs.select("doc_id", f(F.col("text")).alias("a"), fingerprints.likeness(f(F.col("text")), f(part)).alias("near")).collect()
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].a == by_id[32].a != by_id[2].a and by_id[30].a == by_id[31].a == [] and len(by_id[34].a) == 1
    assert by_id[35].near > 0.95 and by_id[31].near == 1


def test_merged_fingerprints_equal_those_of_all_shingles(spark):
    # One word is one shingle, so the parts have the same shingles as the whole.
    f = lambda c: fingerprints.fingerprint(F.col(c), words=1)
    random = np.random.default_rng(6)
    parts = [[" ".join(f"w{i}" for i in random.integers(0, 999, random.integers(0, 5))) for _ in "abc"] for _ in range(300)] + [[None, "", "x"]]
    rows = spark.createDataFrame(parts, "a string, b string, c string").withColumn("whole", F.concat_ws(" ", "a", "b", "c"))
    merged = fingerprints.merge(fingerprints.merge(f("a"), f("b")), f("c"))
    assert rows.where(merged != f("whole")).count() == 0 and rows.where(F.size(merged) > 1).count() > 100


def test_next_text_across_slices_of_long_ids(spark):
    ids = [None, *sorted(set(np.random.default_rng(4).integers(-(1 << 62), 1 << 62, 9_000).tolist()))]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id bigint, text string")
    got = {r.doc_id: r.next_text for r in queries.with_next_text(docs).collect()}
    assert got == {i: f"text {j}" for i, j in zip(ids, ids[1:] + ids[:1])}
    assert queries.with_next_text(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(docs, empty):
    base = text(77, 80).split()
    edits = [(100 + i, " ".join(base[:70 - i] + ["new"] * (i % 3) + base[70 - i:])) for i in range(25)]
    rows = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(edits, "doc_id bigint, text string"))
    sets = {}
    for r in rows.collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        if r.doc_id is not None:
            sets[r.doc_id] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if sets[i] and sets[j] and group[i] != group[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates.near_duplicates(rows, words=4).collect()
    assert len(got) == rows.count()
    assert {r.doc_id: r.component_id for r in got} == {**group, None: None}
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got if r.doc_id is not None)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in components.connected(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_sketches_merge_and_estimate():
    h = np.random.default_rng(1).integers(0, 1 << 63, 3_000, dtype=np.uint64)
    a, b, both = (setsketch.sketches(x, np.array([0, len(x)]))[0] for x in (h[:2_000], h[1_000:], h))
    assert (np.maximum(a, b) == both).all()
    assert not setsketch.may_reach(0.8, a, b[None], 2_000, np.array([2_000]))[0]
    assert setsketch.may_reach(0.6, a, both[None], 2_000, np.array([3_000]))[0]


def test_toxic_words_are_learned(spark, empty):
    rows = [(i, text(i, 30) + (" vile" if i % 4 == 0 else ""), i, int(i % 4 == 0)) for i in range(1_500)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, k int, toxic int")
    score = toxicity.scorer(toxicity.learn(df.where("doc_id < 1200").drop("toxic"), df.select("doc_id", "toxic"), "doc_id", "toxic"))
    got = df.where("doc_id >= 1200").select("toxic", score(F.col("text")).alias("s")).collect()
    assert sum((r.s >= 0.5) == (r.toxic == 1) for r in got) > 0.97 * len(got)
    assert toxicity.learn(empty, df.select("doc_id", "toxic").limit(0), "doc_id", "toxic") == {}
    assert empty.select(toxicity.scorer({})(F.col("text"))).count() == 0


def test_languages_also_of_mixed_words(spark):
    # Two made-up languages with their own syllables.
    speak = lambda r, s: " ".join("".join(r.choice(s, 3)) for _ in range(40))
    rows = [(i, "xy"[i % 2], speak(np.random.default_rng(i), (["ka", "to", "ri"], ["wen", "gul", "sch"])[i % 2])) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    identify = language.identifier(*language.learn(df.where("doc_id < 150"), "doc_id", "lang"))
    got = df.where("doc_id >= 150").select("lang", identify(F.col("text")).alias("f")).collect()
    assert all(r.lang == r.f.lang and 0.9 < r.f.score <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("katori",)], "text string")
    assert [r[0].lang for r in odd.select(identify(F.col("text"))).collect()] == ["und"] * 3 + ["x"]


def test_words_of_mixed_texts_are_labelled(spark, empty):
    # Two made-up languages with their own syllables; texts switch between them every dozen words.
    syllables = {"x": ["ka", "to", "ri"], "y": ["wen", "gul", "sch"]}
    speak = lambda r, lang, n: ["".join(r.choice(syllables[lang], 3)) for _ in range(n)]
    rows = [(i, "xy"[i % 2], " ".join(speak(np.random.default_rng(i), "xy"[i % 2], 40))) for i in range(200)]
    model = language.learn(spark.createDataFrame(rows, "doc_id bigint, lang string, text string"), "doc_id", "lang")
    mixed = [" ".join(w for part in "xyx" for w in speak(np.random.default_rng(i), part, 12)) for i in range(500, 520)]
    texts = spark.createDataFrame([(t,) for t in [*mixed, None, "", "12 !?"]], "text string")
    *got, null, blank, digits = [r[0] for r in texts.select(language.word_labeller(*model)(F.col("text"))).collect()]
    labels = [[part.lang for part in parts for _ in range(part.n_words)] for parts in got]
    right = sum(a == b for found in labels for a, b in zip(found, "x" * 12 + "y" * 12 + "x" * 12, strict=True))
    assert right >= 0.97 * 36 * len(got) and null == blank == digits == []
    assert all(p.first_word == sum(q.n_words for q in parts[:i]) for parts in got for i, p in enumerate(parts))
    nothing = language.learn(empty.withColumn("lang", F.lit(None).cast("string")), "doc_id", "lang")
    assert nothing[0] == [] and texts.select(language.identifier(*nothing)(F.col("text")).alias("f")).where("f.lang <> 'und'").count() == 0
    assert texts.where(F.size(language.word_labeller(*nothing)(F.col("text"))) > 0).count() == 0


def test_passages_with_replaced_words_are_found(spark):
    passage = text(900, 25).split()
    changed = [w if i % 6 else "other" for i, w in enumerate(passage)]
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "too short")], "item_id bigint, text string")
    rows = [(0, text(1, 30) + " " + " ".join(changed) + " " + text(2, 30)), (1, text(3, 300)), (2, None), (3, "too short")]
    found = decontaminate.benchmark_overlaps(benchmark)
    got = spark.createDataFrame(rows, "doc_id bigint, text string").select("doc_id", found(F.col("text")).alias("o")).collect()
    assert {r.doc_id: [(o.item_id, o.first_word, o.n_equal) for o in r.o] for r in got} == {0: [(1, 30, 20)], 1: [], 2: [], 3: [(3, 0, 2)]}
    assert benchmark.sparkSession.createDataFrame([("any",)], "text string").select(
        decontaminate.benchmark_overlaps(benchmark.limit(0))(F.col("text"))).first()[0] == []


def overlaps(passage, *texts):
    return [[(o["first_word"], o["n_equal"]) for o in found] for found in decontaminate.Index([1], [passage]).overlaps(pa.array(texts))]


def test_excerpts_and_shifted_passages_are_found():
    # Made-up words, each different.
    passage, other = [f"p{i}" for i in range(59)], [f"t{i}" for i in range(40)]
    inserted = passage[:20] + ["new"] + passage[20:40] + ["new"] + passage[40:]
    missing = passage[:20] + passage[21:40] + passage[41:]
    texts = [other + part + other for part in (passage[10:35], inserted, missing, passage[10:22], passage + passage)]
    assert overlaps(" ".join(passage), *map(" ".join, texts)) == [[(30, 25)], [(40, 59)], [(40, 57)], [], [(40, 59), (99, 59)]]
    assert overlaps("a b c d e", "a b c d e a b c d e") == [[(0, 5), (5, 5)]]


def test_short_passages_are_found_word_for_word():
    assert overlaps("Who wrote it?", "who wrote IT who wrote it", "who wrote", "who ever wrote it", "") == [[(0, 3), (3, 3)], [], [], []]
    assert overlaps("the", "the " * 30_000)[0] == [(i, 1) for i in range(30_000)]


def test_many_passages_with_the_same_beginning(monkeypatch):
    # Made-up passages; every place where their common words stand is a hit for each.
    passages = [f"which of the following is {' '.join(f'p{i}x{j}' for j in range(12))}" for i in range(300)]
    index = decontaminate.Index(list(range(300)), passages)
    texts = pa.array(["which of the following is " * 50 + passages[7] + " and " + passages[290], passages[3]])
    whole = index.overlaps(texts)
    monkeypatch.setattr(decontaminate, "BLOCK_HITS", 1_000)
    assert index.overlaps(texts) == whole
    assert [[o["item_id"] for o in found if o["n_equal"] == 17] for found in whole] == [[7, 290], [3]]


@pytest.mark.parametrize("size", [5, 6, 7, 8, 9, 16, 17, 25, 59])
def test_no_passage_with_half_its_words_is_missed(size):
    random, passage = np.random.default_rng(size), [f"p{i}" for i in range(size)]
    equal = max(5, (size + 1) // 2)
    places = [set(random.permutation(size)[:equal]) for _ in range(300)] + [set(np.linspace(0, size - 1, equal).astype(int))]
    texts = [" ".join(["t"] * 9 + [w if i in kept else "new" for i, w in enumerate(passage)] + ["t"] * 9) for kept in places]
    assert overlaps(" ".join(passage), *texts) == [[(9, equal)]] * len(texts)


def test_licences(spark):
    rows = [(0, "Under the MIT License, or the Apache license."), (1, None), (2, "apache, mit; license"),
            (3, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software")]
    got = {r.doc_id: r for r in licences.scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert (got[0].named_places, got[0].named, got[0].n_words) == ([2, 6], ["apache", "mit"], 8)
    assert got[1].licences == [] and got[1].n_words == 0 and got[1].licence_score == 0
    assert got[2].named_places == [1] and got[3].named == [] and got[3].licences == ["mit"]


def test_common_notices_and_short_names(spark):
    want = {
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": ["isc"],
        "SPDX-License-Identifier: Apache-2.0": ["apache"], "This work is under CC BY 4.0.": ["cc-by"], "CC BY-SA 4.0": ["cc-by-sa"],
        "CC-BY-NC 4.0": ["cc-by-nc"], "Creative Commons Attribution-ShareAlike": ["cc-by-sa"], "CC0 1.0": ["cc0"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "GPL-3.0-or-later": ["gpl"], "cc was sent by mail": [], "apache has 2 or 0": [], "": [],
        "please send it cc by mail": [], "the apache 2 0 victory in the match": [], "Licensed under GNU GPL version 3": ["gpl"],
        "Permission is granted to anyone to use this code for any purpose": [],
        "Permission is granted to anyone to use this software for any purpose, also in commercial applications, and to alter it and "
        "redistribute it freely, subject to these restrictions": ["zlib"],
        "Permission to use, copy, modify, and delete files is given by the administrator": []}
    got = licences.scan(spark.createDataFrame([(t,) for t in want], "text string").withColumn("t", F.col("text"))).collect()
    assert {r.t: r.licences for r in got} == want


def test_named_licences_match_brute_force(spark, empty):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    bits = ["mit", "MIT", "license", "License", "apache", "general", "public", "the", "permission", "é", "2"]
    random = np.random.default_rng(8)
    texts = [None, "", *(random.choice([" ", ", ", "-"]).join(random.choice(bits, random.integers(1, 60))) for _ in range(200)), "mit license the " * 9_000]
    texts += texts[:9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("licences", F.lit("own"))
    got = {r.doc_id: r for r in licences.scan(docs).collect()}
    assert len(got) == len(texts) and licences.scan(empty).count() == 0
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
        want = [(at, label) for at in range(len(words)) for p, label in phrases.items() if words[at:at + len(p.split())] == p.split()]
        assert (got[i].n_words, got[i].named_places, got[i].named) == (len(words), [at for at, _ in want], sorted({x for _, x in want}))
        assert set(got[i].named) <= set(got[i].licences)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_plain_words_share_calls_of_the_tokenizer(name):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(tokenizer(name))
    sizes = []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return own.encode_batch_fast(texts, **options)

    # Invented words, some of them with digits, signs or other letters.
    text = "start " + " ".join(f"w{i:x}a{i % 7}q" for i in range(3000)) + " 1.5 a.b it's é. été x9 end."
    with open(tokenizer(name), encoding="utf-8") as f:
        words = tokens._Words(f.read())
    words.tokenizer = Counted()
    ids, _ = words.encode(pa.array([text]), 2, True)
    assert ids.tolist() == [*own.encode(text, add_special_tokens=False).ids, 2]
    assert sum(sizes) < 100


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers_own(name):
    from tokenizers import Tokenizer
    own = Tokenizer.from_file(tokenizer(name))
    own.encode_special_tokens = True
    bits = ["a", "B", " ", " ", "  ", "\n", "\t", "'s", "é", "́", " ", "　", "Σ", "1", "!", ",", "<|endoftext|>", "\x1c", "漢", "\0"]
    random = np.random.default_rng(3)
    texts = ["".join(random.choice(bits, random.integers(0, 30))) for _ in range(1_500)]
    got = [ids[a:b].tolist() for ids, first in tokens.encoder(tokenizer(name))(pa.array(texts)) for a, b in zip(first[:-1], first[1:])]
    assert got == [own.encode(t, add_special_tokens=False).ids + [2] for t in texts]


def test_token_files_round_trip(spark, docs, scratch):
    token_files.write_tokens(docs, scratch, tokens.encoder(tokenizer()))
    got = token_files.read_tokens(spark, scratch).withColumn("crc", token_files.ids_crc32("ids")).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    assert all(r.n_tokens == len(r.ids) and r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)


def test_packing_places_every_piece_once(docs, empty):
    encode = tokens.encoder(tokenizer("word_bpe_49k.json"))
    got = packing.pack(docs, encode, window=256).collect()
    used = {}
    for r in got:
        assert r.length == len(r.ids) <= 256
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in used.values():
        pieces.sort()
        assert [o for o, _ in pieces] == np.cumsum([0] + [n for _, n in pieces])[:-1].tolist() and sum(pieces[-1]) <= 256
    assert sum(r.length for r in got) > 250 * (len(used) - 2)
    assert packing.pack(empty, encode).count() == 0


def test_best_fill_is_closest_to_capacity():
    for seed in range(30):
        count = np.random.default_rng(seed).integers(0, 3, 12)
        count[0] = 0
        sums = {0}
        for length, n in enumerate(count):
            for _ in range(n):
                sums |= {s + length for s in sums}
        fill = packing.best_fill(count, 23, 11)
        assert all(times <= count[length] for length, times in fill)
        assert sum(length * times for length, times in fill) == max(s for s in sums if s <= 23)
