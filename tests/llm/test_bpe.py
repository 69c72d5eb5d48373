"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit

from estateflow.llm.bpe import BytePairCodec, read_ranks
from estateflow.llm.corpus import tokenizer_file
from estateflow.llm.words import WordCache, split_words
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_column


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def test_token_ids_match_tiktoken_and_round_trip(spark, codec):
    rng = random.Random(0)
    parts = [
        *"aaéß中😀01'.=   \n\t\x1c\x85\xa0\u1680\u2009\u2028\u205f\u3000\u0301",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)),
    ]
    texts += [f"{chr(code_point)}'s" for code_point in range(0xE000, 0x34000, 97)]
    texts += [
        pattern * repeats
        for pattern in ("a", "=", "ab", "0")
        for repeats in range(1, 70)
    ]
    encode = brute_force.byte_encoding().encode_ordinary
    expected = [
        dict(ids=encode(text or ""), decoded=(text or "").encode()) for text in texts
    ]
    assert evaluate_column(spark, texts, codec.round_trip("text")) == expected


def test_encode_and_decode_work_independently(spark, codec):
    assert evaluate_column(
        spark, [None, "Grüße 😀"], codec.decode(codec.encode("text"))
    ) == [b"", "Grüße 😀".encode()]
    ids_with_nulls = expr("if(text = 'ab', array(64, NULL, 65), NULL)")
    assert evaluate_column(spark, [None, "ab"], codec.decode(ids_with_nulls)) == [
        b"",
        b"ab",
    ]
    with pytest.raises(PythonException):
        evaluate_column(spark, [""], codec.decode(lit([60_000])))


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(spark, {b"a": 0})


@given(st.lists(st.text("ab é\n\xa0\u3000")))
def test_split_words_is_lossless(texts):
    words, offsets = split_words(pa.array(["unused", *texts])[1:])
    assert [
        "".join(words[start:stop].to_pylist())
        for start, stop in zip(offsets, offsets[1:])
    ] == texts


@pytest.mark.parametrize(("max_bytes", "computed"), [(1000, "a b c"), (0, "a b c b")])
def test_full_cache_recomputes_without_changing_results(max_bytes, computed):
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words.to_pylist()) or words, pa.string(), max_bytes
    )
    assert [cache(pa.array(list(words))).to_pylist() for words in ("aba", "cbc")] == [
        list("aba"),
        list("cbc"),
    ]
    assert misses == computed.split()
