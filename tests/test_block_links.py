"""Tests for linking similar word sets by processing whole blocks within Spark tasks."""

import random
from fractions import Fraction

import pytest

from estateflow.operators.similarity import SetMatcher
from tests.support import get_executed_plan
from tests.test_operators import find_matching_pairs, find_component_roots

SETS_SCHEMA = "id string, block string, words array<string>"


def generate_word_sets():
    """Yield variations of a few base word sets, some with unique words, in blocks of highly skewed sizes."""
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(150)]
    base_sets = [set(rng.sample(vocabulary, size)) for size in (0, 1, 4, 5, 8, 12, 90)]
    for i in range(600):
        unique_words = {f"{i}-{j}" for j in range(rng.choice([0, 0, 1, 2]))}
        words = (
            rng.choice(base_sets) ^ set(rng.sample(vocabulary, rng.randrange(3)))
            | unique_words
        )
        yield f"{i:03}", rng.choice(["a", "a", "a", None, str(i % 20), str(i)]), sorted(
            words
        )


@pytest.mark.parametrize(
    "matcher", [SetMatcher(), SetMatcher(Fraction(1, 2)), SetMatcher(tile=10)]
)
def test_links_are_valid_matches_and_preserve_connected_components(spark, matcher):
    sets = list(generate_word_sets())
    matches = {
        (pair["id_a"], pair["id_b"], pair["block"])
        for pair in find_matching_pairs(sets, matcher.threshold)
    }
    links = set(
        map(
            tuple,
            matcher.links(spark.createDataFrame(sets, SETS_SCHEMA))
            .filter("id_a <> id_b")
            .collect(),
        )
    )
    assert links <= matches
    assert find_component_roots(link[:2] for link in links) == find_component_roots(
        match[:2] for match in matches
    )


def test_moderately_sized_blocks_are_shuffled_once(spark):
    plan = get_executed_plan(
        SetMatcher().links(
            spark.createDataFrame(list(generate_word_sets()), SETS_SCHEMA)
        )
    )
    assert plan.split("== Initial Plan ==")[0].count("Exchange hashpartitioning") == 1
