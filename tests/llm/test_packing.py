"""Test sequence packing against a reference best-fit decreasing implementation and direct tokenizer output."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from estateflow.llm import packing
from estateflow.llm.best_fit import plan_placements
from estateflow.llm.corpus import tokenizer_file
from estateflow.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import group_rows, records


@given(st.lists(st.integers(1, 20), max_size=80))
def test_placement_plan_matches_best_fit_decreasing(lengths):
    tokens_per_window = defaultdict(int)
    placed_counts = Counter()
    for step in plan_placements(Counter(lengths), 20):
        assert step.first == placed_counts[step.length]
        placed_counts[step.length] = step.stop
        for window in range(
            step.first_window, step.first_window + (step.stop - step.first) // step.each
        ):
            assert tokens_per_window[window] == step.used
            tokens_per_window[window] += step.each * step.length
    assert placed_counts == Counter(lengths)
    assert sorted(tokens_per_window.values()) == brute_force.best_fit_decreasing(
        lengths, 20
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_tokens_round_trip_through_packed_sequences(spark, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        "It's e\u0301 \u0301<|endoftext|>x\x1c y\u3000 z",
    ]
    ids = [None, *range(1, len(texts))]
    pieces_df = tokenize_into_pieces(
        documents(spark, texts, ids),
        tokenizer_file("word_bpe_49k.json"),
        1,
        64,
        by_word,
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(packed_df, pad_id=7, window=64))
    }
    tokens = {
        key: np.frombuffer(row["ids"], "<u4").tolist() for key, row in sequences.items()
    }

    pieces_by_document = group_rows(packed_df.orderBy("start"), "doc_id")
    for key, expected in zip(ids, brute_force.tokenize_documents(texts)):
        parts = [
            tokens[row["sequence_id"]][row["offset"] :][: row["length"]]
            for row in pieces_by_document[key,]
        ]
        assert [token for part in parts for token in part] == expected
        assert all(len(part) == 64 for part in parts[:-1]) and pieces_by_document[key,][
            0
        ]["doc_tokens"] == len(expected)
    for key, row in sequences.items():
        n_tokens = row["n_tokens"]
        assert tokens[key][n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [7] * (64 - n_tokens)
        )


def test_packs_skewed_lengths_and_duplicate_rows_without_gaps(spark):
    length_expr = "if(id % 3 = 0, 7, 1 + pmod(hash(id), 50)) AS length"
    pieces_df = spark.range(0, 900, numPartitions=5).selectExpr(
        "id AS doc_id", "0 AS start", length_expr, "'x' AS number"
    )
    packed_rows = records(
        pack_pieces(
            pieces_df.union(pieces_df.limit(40)).selectExpr("*", "'stale' AS offset"),
            50,
        )
    )
    tokens_per_sequence = Counter()
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert (row["offset"], row["number"]) == (
            tokens_per_sequence[row["sequence_id"]],
            "x",
        )
        tokens_per_sequence[row["sequence_id"]] += row["length"]
    assert len(packed_rows) == 940 and sorted(tokens_per_sequence) == list(
        range(len(tokens_per_sequence))
    )
    assert sorted(tokens_per_sequence.values()) == brute_force.best_fit_decreasing(
        [row["length"] for row in packed_rows], 50
    )


def test_pieces_with_hot_or_null_keys_are_distributed_across_stripes(
    spark, monkeypatch
):
    original_numbering = packing._number_within_length
    striped_dfs = []
    monkeypatch.setattr(
        packing,
        "_number_within_length",
        lambda df: striped_dfs.append(df) or original_numbering(df),
    )
    doc_id_expr = "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id"
    packed_df = pack_pieces(
        spark.range(9000).selectExpr(
            doc_id_expr, "0 AS start", "5 AS length", "id AS serial"
        ),
        50,
    )
    serials, *placement_columns = zip(
        *packed_df.select("serial", "sequence_id", "offset").collect()
    )
    assert sorted(serials) == list(range(9000))
    assert sorted(zip(*placement_columns)) == [
        (sequence_id, offset)
        for sequence_id in range(900)
        for offset in range(0, 50, 5)
    ]
    assert (
        max(Counter(striped_dfs[0].select("stripe").collect()).values()) < 2 * 9000**0.5
    )


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="length of 1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)
