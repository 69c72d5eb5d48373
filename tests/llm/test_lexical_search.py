"""Test ranked lexical search across term-partitioned stages."""

import random

import pyarrow as pa
import pytest

from estateflow.llm import lexical_search
from estateflow.llm.lexical_search import LexicalIndex, StoredLexicalIndex
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import (
    get_executed_plan,
    get_file_mtimes,
    overtaken_at,
    settings,
    stopping_at,
)


def items(spark, texts, ids=None):
    return documents(spark, texts, ids).selectExpr("*", "doc_id AS item_id")


@pytest.fixture(scope="module")
def corpus():
    """Return texts with Zipf-distributed words; a third are duplicates of a single text."""
    rng = random.Random(0)
    vocabulary = generate_words(rng, 2000)
    weights = [1 / rank for rank in range(1, 2001)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.choice([3, 30, 300])))
        for _ in range(400)
    ]
    return rng.sample(texts + texts[:1] * 200, 600)


@pytest.mark.parametrize(
    ("segment_documents", "bundle_items", "stage_bounds"),
    [(8192, 256, ()), (37, 4, (0.002, 0.02, 0.2))],
)
def test_ranking_is_exact_regardless_of_partitioning(
    spark, corpus, segment_documents, bundle_items, stage_bounds
):
    ids = random.Random(1).sample(range(-(2**40), 2**40), len(corpus))
    queries = corpus[:20]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        index = LexicalIndex(
            documents(spark, corpus, ids).repartition(3), segment_documents
        )
        ranked_df = index.search(items(spark, queries), 10, bundle_items, stage_bounds)
        assert sorted(ranked_df.collect()) == brute_force.rank_documents(
            zip(ids, corpus), enumerate(queries), 10
        )
        plan = get_executed_plan(ranked_df).split("== Initial Plan ==")[0]
    assert plan.count("FlatMapCoGroupsInArrow") == len(stage_bounds) + 1


def test_handles_edge_case_texts_as_documents_and_queries(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉCOLE école Ecole_ecole ecole", "@A[Z`a{z/0:9\x7f\x80"]
    ranked_df = LexicalIndex(documents(spark, texts)).search(
        items(spark, [*texts, "unknown", "École"])
    )
    assert sorted(ranked_df.collect()) == brute_force.rank_documents(
        enumerate(texts), enumerate([*texts, "unknown", "École"])
    )


def test_score_matches_hand_computed_value(spark):
    ranked_df = LexicalIndex(documents(spark, ["a a b c", "b c", None])).search(
        items(spark, ["A a"])
    )
    assert ranked_df.collect() == [(0, 1, 0, 693 * (2 * 10**9 // (2000 + 20 * 116)))]


def test_term_in_every_document_scores_zero(spark):
    index = LexicalIndex(documents(spark, ["the"] * 600 + ["the end"]))
    assert [
        row[:3] for row in index.search(items(spark, ["the", "the end"])).collect()
    ] == [(1, 1, 600)]


def test_handles_duplicate_and_null_ids(spark):
    index = LexicalIndex(
        documents(spark, ["a", "a", "b", "a", "c"], ids=[1, 1, 2, None, 3])
    )
    ranked_df = index.search(items(spark, ["a", "b", "a", "c"], ids=[5, 5, 5, None]))
    assert sorted(ranked_df.collect()) == brute_force.rank_documents(
        [(1, "a"), (1, "a"), (2, "b"), (3, "c")], [(5, "a b")]
    )


@pytest.mark.parametrize(
    ("texts", "queries"), [([], ["a"]), (["a"], []), ([None, "!"], ["a"])]
)
def test_empty_index_or_query_set_returns_no_rows(spark, texts, queries):
    assert (
        LexicalIndex(documents(spark, texts)).search(items(spark, queries)).collect()
        == []
    )


def test_segments_are_bounded_in_rows_and_bytes(monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", 10)
    batches = [
        pa.record_batch({"text": texts})
        for texts in (["a"] * 5, ["b" * 8, "c", "d" * 99], ["e"])
    ]
    segments = lexical_search._iter_segments(iter(batches), max_rows=4)
    assert [
        "".join(text[0] for text in segment["text"].to_pylist()) for segment in segments
    ] == ["aaaa", "abc", "d", "e"]


def test_stored_index_appends_batches_without_rewrites_and_ranks_with_global_statistics(
    spark, corpus, tmp_path
):
    index = StoredLexicalIndex(spark, str(tmp_path))
    queries = corpus[:10]
    index.add(documents(spark, corpus[:250]), "first", segment_documents=100)
    mtimes_before = get_file_mtimes(tmp_path)
    index.add(documents(spark, corpus[250:], range(250, len(corpus))), "../second")
    index.add(documents(spark, []), "empty")
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    ranked_df = (
        StoredLexicalIndex(spark, str(tmp_path))
        .read()
        .search(items(spark, queries), 10)
    )
    assert sorted(ranked_df.collect()) == brute_force.rank_documents(
        enumerate(corpus), enumerate(queries), 10
    )


def test_adding_a_batch_is_atomic_and_idempotent(spark, tmp_path):
    index = StoredLexicalIndex(spark, f"{tmp_path}/index")
    docs_df = documents(spark, ["a b", "c", None])
    with stopping_at(lexical_search, "move_first"):
        index.add(docs_df, "crawl")
    assert index.read().search(items(spark, ["a"])).collect() == []
    for _ in range(2):
        index.add(docs_df, "crawl")
    postings = index.read()
    assert (postings.n_documents, postings.n_terms) == (2, 3)


def test_batch_added_by_concurrent_jobs_is_indexed_once(spark, tmp_path):
    index = StoredLexicalIndex(spark, str(tmp_path))
    docs_df = documents(spark, ["a b", "c"])
    with overtaken_at(
        lexical_search, "move_first", lambda: index.add(docs_df, "crawl")
    ):
        index.add(docs_df, "crawl")
    assert index.read().n_documents == 2


def test_withdrawn_batch_does_not_affect_ranking_and_its_name_can_be_reused(
    spark, corpus, tmp_path
):
    index = StoredLexicalIndex(spark, str(tmp_path))
    queries = corpus[:5]
    index.add(documents(spark, corpus[:100]), "first")
    index.add(documents(spark, corpus[200:300], range(200, 300)), "second")
    for batch_name in ("second", "second", "unknown"):
        index.withdraw(batch_name)
    index.add(documents(spark, corpus[100:150], range(100, 150)), "second")
    ranked_df = index.read().search(items(spark, queries), 10)
    assert sorted(ranked_df.collect()) == brute_force.rank_documents(
        enumerate(corpus[:150]), enumerate(queries), 10
    )


def test_selective_term_lookup_prunes_stored_index_scan(spark, tmp_path):
    index = StoredLexicalIndex(spark, str(tmp_path))
    index.add(
        documents(spark, [" ".join(f"w{i * 7919 % 50_000}" for i in range(50_000))]),
        "crawl",
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        postings_df = index.read().of_terms(
            spark.range(0, 50_000, 4000).selectExpr("'w' || id AS term")
        )
        assert len(postings_df.collect()) == 13
        scan = postings_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 10_000
    for count in (0, 1000, 1001):
        assert (
            index.read()
            .of_terms(spark.range(count).selectExpr("'w' || id AS term"))
            .count()
            == count
        )
