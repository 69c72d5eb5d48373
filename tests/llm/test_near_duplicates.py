"""Test near-duplicate clustering against exact comparison of all documents that share a shingle."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from estateflow.llm import candidates, corpus, minmax, near_duplicates
from estateflow.llm.minmax import Similarity, min_max_signature
from estateflow.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words


def assert_matches_brute_force(spark, texts, percent=85, **options):
    rows = cluster_near_duplicates(
        documents(spark, texts), Similarity(percent), **options
    ).collect()
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in rows
    } == brute_force.duplicate_classes(dict(enumerate(texts)), percent)
    assert len(rows) == len(texts) and all(
        row.kept == (row.doc_id == row.component_id) for row in rows
    )


def build_near_duplicate_corpus():
    """Build exact duplicates, near-threshold variants, a long transitive chain, and texts sharing only a passage."""
    rng = random.Random(0)
    base = generate_words(rng, 150)
    passage = generate_words(rng, 120)
    chain = generate_words(rng, 400)

    def make_variant(n_edits):
        words = list(base)
        for position in rng.sample(range(len(base)), n_edits):
            words[position] = f"edit{rng.randrange(3)}"
        return words

    word_lists = [make_variant(rng.randint(1, 3)) for _ in range(120)] + [
        make_variant(2)
    ] * 30
    word_lists += [passage + generate_words(rng, rng.randint(9, 30)) for _ in range(80)]
    word_lists += [chain[start : start + 100] for start in range(0, 300, 6)]
    return [" ".join(words) for words in rng.sample(word_lists, len(word_lists))]


def test_handles_edge_case_texts_and_pairs_exactly_at_threshold(spark):
    words = [f"w{i}" for i in range(200)]
    at_threshold = [words[:21], words[:24]]
    below_threshold = [words[50:138], words[50:153]]
    shingling_cases = [
        "SAME\ttext\n",
        "É",
        "é",
        "same\xa0text",
        "a b c d",
        "a b c d e",
        "a a a a a a a",
        "a a a a a",
    ]
    assert_matches_brute_force(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *shingling_cases,
            *map(" ".join, at_threshold + below_threshold),
            EDGE_CASE_TEXTS[-1] + " more",
        ],
    )


def test_skewed_buckets_lose_no_edges_when_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 100)
    assert_matches_brute_force(spark, build_near_duplicate_corpus(), tile_rows=8)


def test_recovers_edges_missed_due_to_sketch_errors(spark, monkeypatch):
    monkeypatch.setattr(minmax, "_PARITY_BITS", (64, 64))
    assert_matches_brute_force(spark, build_near_duplicate_corpus(), percent=80)


def test_shared_passage_does_not_create_large_comparison_groups(spark, monkeypatch):
    rng = random.Random(1)
    original_tiles = candidates._tiles
    tiled_rows = []
    monkeypatch.setattr(
        candidates,
        "_tiles",
        lambda df, size: tiled_rows.extend(df.collect()) or original_tiles(df, size),
    )
    passage = generate_words(rng, 200)
    assert_matches_brute_force(
        spark,
        [" ".join(passage + generate_words(rng, 25)) for _ in range(300)],
        tile_rows=8,
    )
    assert all(row.outsiders <= 8 for row in tiled_rows)


def test_avoids_all_pairs_verification_for_documents_just_below_threshold(
    spark, monkeypatch
):
    original_confirm = near_duplicates._confirm
    pair_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_confirm",
        lambda *args: pair_counts.append(args[0].count()) or original_confirm(*args),
    )
    passage = " ".join(f"w{i}" for i in range(117))
    assert_matches_brute_force(
        spark,
        [
            passage + "".join(f" {doc_id}/{j}" for j in range(10))
            for doc_id in range(200)
        ],
    )
    assert 0 < sum(pair_counts) < 3 * 200


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        ["a b", "A B", "a b", "c", "c", None, None, "a b"],
        ids=[5, 2, 2, 7, 7, 8, 9, None],
    )
    deduplicated_df = drop_near_duplicates(docs_df.select(docs_df.columns[::-1]))
    assert deduplicated_df.columns == docs_df.columns[::-1]
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "2",
        "7",
        "8",
        "9",
        "None",
    ]


def test_keeps_most_complete_row_per_id_regardless_of_input_order(spark):
    texts = [None, "a", "b c", "a c", "b c"]
    langs = ["z", "z", "x", "z", "y"]
    for step in (1, -1):
        docs_df = documents(spark, texts[::step], [1] * 5, langs[::step]).withColumn(
            "row", create_map(*[lit(1)] * 2)
        )
        assert drop_near_duplicates(docs_df).select(
            "text", "lang", "row"
        ).collect() == [("b c", "y", {1: 1})]


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    original_links = near_duplicates._links
    row_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda df: row_counts.append(df.count()) or original_links(df),
    )
    passage = " ".join(f"w{i}" for i in range(100))
    clusters_df = cluster_near_duplicates(
        documents(spark, [passage, passage + " more", "other"] * 300, [4, 5, 6] * 300)
    )
    assert Counter(clusters_df.select("doc_id", "component_id").collect()) == {
        (4, 4): 300,
        (5, 4): 300,
        (6, 6): 300,
    }
    assert row_counts == [1]


def test_signatures_estimate_similarity_without_bias():
    rng = np.random.default_rng(0)
    shingles = rng.integers(2**64, size=3000, dtype=np.uint64)
    permutations = rng.integers(2**32, size=(2, 5000, 1), dtype=np.uint32) | 1
    matches = min_max_signature(shingles[:2400], *permutations) == min_max_signature(
        shingles[600:], *permutations
    )
    assert matches.mean(axis=0) == pytest.approx([0.6, 0.6], abs=0.025)


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="cannot find"):
        Similarity(percent=20)
