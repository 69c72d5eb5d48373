"""Test fingerprints against a reference chunker with a byte-by-byte rolling hash."""

import random

import pytest
import xxhash
from pyspark.sql.functions import lit

from estateflow.llm.fingerprints import Chunking, containment, fingerprint
from tests.llm import brute_force
from tests.llm.brute_force import chunk_by_content
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_column, generate_words


@pytest.mark.parametrize("sizes", [Chunking(), Chunking(64, 200, 300)])
def test_chunks_match_reference_gear_hash(spark, sizes):
    def encode_chunk(chunk):
        return (xxhash.xxh3_64_intdigest(chunk) >> 16 << 16) + len(chunk) - 2**63

    expected = [
        sorted(set(map(encode_chunk, chunk_by_content((text or "").encode(), sizes))))
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        evaluate_column(spark, EDGE_CASE_TEXTS, fingerprint("text", sizes)) == expected
    )


def test_containment_measures_overlap_regardless_of_position(spark):
    text, other = (
        " ".join(generate_words(random.Random(seed), 3000)) for seed in (0, 1)
    )
    half = len(text) // 2
    shifted_texts = [text, f"x{text}", other + text, text[half:] + text[:half]]
    expected = dict.fromkeys(shifted_texts, 1) | {text[:half] + other: 0.5, other: 0}
    actual = evaluate_column(
        spark, expected, containment(fingerprint(lit(text)), fingerprint("text"))
    )
    assert actual == pytest.approx(list(expected.values()), abs=0.02)
    assert actual == pytest.approx(
        [brute_force.compute_containment(text, candidate) for candidate in expected]
    )


def test_empty_text_matches_only_null_or_empty_text(spark):
    assert evaluate_column(
        spark, [None, "", "x"], containment(fingerprint(lit("")), fingerprint("text"))
    ) == [1, 1, 0]


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError, match="at least 16"):
        Chunking(least=8)
