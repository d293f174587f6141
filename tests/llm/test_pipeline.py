"""Stages of the corpus pipeline on small made-up documents."""

import base64
import uuid

import numpy as np
import pytest

import corpus_pipeline

SYLLABLES = {"x": ["ka", "to", "ri"], "y": ["wen", "gul", "sch"], "z": ["op", "emi", "uda"], "v": ["bly", "fro", "jix"]}


def speak(seed, lang, words=40):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(SYLLABLES[lang], 3)) for _ in range(words))


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(i, speak(i, "x"), None) for i in range(5)], "doc_id bigint, text string, lang string")
    assert corpus_pipeline.keep_identified(spark, docs, "").count() == 5


def test_unlearned_languages_and_encoded_texts_are_dropped(spark):
    # Made-up languages with their own syllables; one has no labels.
    rows = [(i, speak(i, "xyzv"[i % 4]), "xyzv"[i % 4]) for i in range(400)]
    odd = [(1_000, " ".join(base64.b64encode(np.random.default_rng(i).bytes(30)).decode() for i in range(40)), None),
           (1_001, "12 !?", None), (1_002, None, None), (1_003, "мир дом вода лес " * 10, None), (1_004, speak(9_999, "x"), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, "").collect()} == {*range(400), 1_004}


def test_texts_that_mix_learned_languages_stay(spark):
    # Made-up languages with their own syllables.
    rows = [(i, speak(i, "xyzv"[i % 4]), "xyzv"[i % 4]) for i in range(400)]
    mixed = [(500 + i, " ".join(speak(900 + i + j, "xyzv"[(i + j) % 4], 30) for j in range(2 + i % 3)), None) for i in range(30)]
    docs = spark.createDataFrame(rows + mixed, "doc_id bigint, text string, lang string")
    assert corpus_pipeline.keep_identified(spark, docs, "").count() == 430


def test_near_duplicates_are_dropped_by_row(spark):
    one, two, three = (speak(i, "x") for i in (1, 2, 3))
    rows = [(5, one), (5, one), (None, two), (None, two), (7, one), (7, three), (3, two + " end"), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()), key=str)
    assert got == sorted([(5, one), (7, three), (3, two + " end"), (8, None), (8, None)], key=str)


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of made-up tables: two languages, toxic documents with the word "vile", a benchmark."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/tables-{uuid.uuid4().hex[:10]}"
    rows = [(i, speak(i, "xy"[i % 2]) + (" vile" * 3 if i % 4 == 0 else ""), "xy"[i % 2], "own") for i in range(1_200)]
    passage = speak(77_777, "x", 20)
    rows += [(2_000, speak(8_001, "x") + " " + passage, None, None), (2_001, rows[1][1], None, None), (2_001, rows[1][1], None, None),
             (None, speak(8_002, "y"), None, None), (2_002, None, None, None), (2_003, "", None, None)]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write(rows, "doc_id bigint, text string, lang string, _row string", "documents")
    write([(i, int(i % 4 == 0)) for i in range(1_200)] + [(None, 1), (3, None)], "doc_id bigint, toxic int", "labels")
    write([(1, passage), (2, None), (3, "")], "item_id bigint, text string", "benchmark")
    return folder


def test_all_stages_keep_clean_documents(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in packed} == {i for i in range(1_200) if i % 4} | {None}
    pieces = {}
    for r in packed:
        pieces.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for at in pieces.values():
        assert [o for o, _ in sorted(at)] == [sum(n for _, n in sorted(at)[:i]) for i in range(len(at))]


def test_stages_on_an_empty_table_and_odd_rows(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0
    odd = docs.where("doc_id >= 2000 or doc_id is null")
    ids = lambda stage: sorted((r.doc_id for r in stage(spark, odd, tables).collect()), key=str)
    assert ids(corpus_pipeline.drop_contaminated) == [2_001, 2_001, 2_002, 2_003, None]
    assert ids(corpus_pipeline.drop_near_duplicates) == [2_000, 2_001, 2_002, 2_003, None]
    # None of these has a label, so nothing is toxic.
    assert ids(corpus_pipeline.drop_toxic) == [2_000, 2_001, 2_001, 2_002, 2_003, None]
    assert set(ids(corpus_pipeline.pack_sequences)) == {2_000, 2_001, 2_002, 2_003, None}
    assert {r._row for r in corpus_pipeline.drop_near_duplicates(spark, docs.limit(9), tables).collect()} == {"own"}
