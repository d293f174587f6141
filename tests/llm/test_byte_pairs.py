"""Tree-reduced byte-level BPE against a whole-text tokenizer, on made-up texts."""

import os
import random

import numpy as np
import pytest
import tiktoken

from visitcast.llm import byte_pairs

PIECES = ["a", "b", "─", "é", "=", "-", " ", "1", "한", "ab", "the", "ing", " s", "\n", "😀", "A", "　", "'s", "\t", "é"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs(path):
    with open(path, "rb") as f:
        return byte_pairs._loaded_pairs(f.read(), byte_pairs.PATTERN)


@pytest.fixture(scope="module")
def whole(pairs):
    return tiktoken.Encoding("whole", pat_str=byte_pairs.PATTERN, mergeable_ranks=pairs.ranks, special_tokens={}).encode_ordinary


def texts():
    pick = random.Random(3)
    yield from ("", " ", "<|endoftext|>", "word", "─" * 3_001, "abc" * 5_000, "ab" * 4_097, "한글" * 2_000)
    yield "".join(pick.choice("abcdefgh") for _ in range(20_000))
    for _ in range(3_000):
        start = pick.randrange(len(PIECES))
        yield "".join(pick.choice(PIECES[start:start + pick.choice([1, 2, 20])]) for _ in range(pick.choice([3, 9, 40])))


def test_ids_equal_encoding_each_match_whole(pairs, whole):
    for text in texts():
        ids = np.frombuffer(pairs.encode(text), np.int32).tolist()
        assert ids == whole(text), text[:50]
        assert pairs.decode(ids) == text.encode()


def test_joins_do_not_depend_on_where_a_word_is_cut(pairs):
    for word in ("internationalisation", "aaaaaaaaaaaaa", "─────────", "thththeing"):
        for cut in range(1, len(word)):
            assert pairs.joined(pairs._half(word[:cut]), pairs._half(word[cut:])) == pairs.merged(word.encode())


def test_columns_take_nulls_empty_texts_and_empty_tables(spark, path, whole):
    encode, decode = byte_pairs.codec(path)
    docs = spark.createDataFrame([(1, "a text"), (1, "a text"), (2, None), (3, ""), (None, "x " * 50_000)], "doc_id int, text string")
    got = docs.select("text", encode("text").alias("ids")).select("text", "ids", decode("ids").alias("back")).collect()
    assert len(got) == 5
    for r in got:
        assert r.ids == whole(r.text or "") and bytes(r.back) == (r.text or "").encode()
    assert docs.limit(0).select(encode("text")).count() == 0
