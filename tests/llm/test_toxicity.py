"""Test deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
from itertools import product

import numpy as np
import pytest

from estateflow.llm.deobfuscation import ORDER, SYMBOLS, Decoder, build_lattice
from estateflow.llm.letters import code_points
from estateflow.llm.toxicity import drop_toxic, fit_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    evaluate_column,
    generate_words,
)

INSULTS = ["idiot", "stupid", "loser", "trash"]
BENIGN_WORDS = "you are a good friend and i will call well known people".split()


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def generate_text_with(rng, extra_words, n_words=40):
    all_words = [*generate_words(rng, n_words), *BENIGN_WORDS, *extra_words]
    return " ".join(rng.sample(all_words, len(all_words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_flags = [int(i % 5 == 0) for i in range(600)]
    texts = [
        generate_text_with(
            rng, rng.choices(INSULTS, k=2 * is_toxic), rng.choice([10, 40, 400])
        )
        for is_toxic in toxic_flags
    ]
    duplicate_texts = ["idiot loser among many innocent bystanders"] * 300
    label_rows = [
        *enumerate(toxic_flags + [1] * 300),
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 1),
        (900, 0),
    ]
    return fit_toxicity_model(
        documents(spark, [*texts, *duplicate_texts, None]),
        labels(spark, label_rows),
        max_rows_per_label=400,
    )


SURPRISALS = np.random.default_rng(0).uniform(0, 6, [SYMBOLS] * ORDER)
SYMBOL_LOOKUP = np.array([0] * ord("a") + [*range(1, 28)])
INITIAL_HISTORY = (0,) * (ORDER - 1)


def run_decoder(unit):
    """Return the unit's lattice, the candidate readings at each position, and the Viterbi path."""
    lattice = build_lattice(
        code_points(f"{unit} ").astype(np.int32), np.array([0, len(unit) + 1])
    )
    candidates = [
        np.flatnonzero(np.isfinite(costs)).tolist() for costs in lattice.costs
    ]
    return (
        lattice,
        candidates,
        Decoder(SYMBOL_LOOKUP, SURPRISALS.ravel()).viterbi(lattice),
    )


def advance_history(lattice, history, position, reading):
    """Return the updated n-gram history and the transition cost for one reading."""
    code_point = lattice.readings[position, reading]
    obfuscation_cost = (
        lattice.opening_costs if history == INITIAL_HISTORY else lattice.costs
    )[position, reading]
    if code_point < 0:
        return history, obfuscation_cost
    return (
        (*history[1:], SYMBOL_LOOKUP[code_point]) if code_point else INITIAL_HISTORY
    ), obfuscation_cost + SURPRISALS[*history, SYMBOL_LOOKUP[code_point]]


def compute_path_cost(lattice, path):
    history, total = INITIAL_HISTORY, 0
    for position, reading in enumerate(path):
        history, cost = advance_history(lattice, history, position, reading)
        total += cost
    return total


def test_viterbi_matches_exhaustive_search_on_small_lattices():
    rng = random.Random(0)
    for _ in range(300):
        lattice, candidates, decoded_path = run_decoder(
            "".join(rng.choices("abcdeoo10$!. ", k=rng.randint(1, 10)))
        )
        assert compute_path_cost(lattice, decoded_path) == pytest.approx(
            min(compute_path_cost(lattice, path) for path in product(*candidates))
        )


@pytest.mark.parametrize(
    "parts", [["a1", "o.", "0", "!"], ["abc", "d", "1", "oo", "."]]
)
def test_decodes_long_unit_as_single_lattice(parts):
    lattice, candidates, decoded_path = run_decoder(
        "".join(random.Random(0).choices(parts, k=700))
    )
    min_costs = {INITIAL_HISTORY: 0}
    for position, readings in enumerate(candidates):
        previous_costs, min_costs = min_costs, {}
        for history, reading in product(previous_costs, readings):
            next_history, cost = advance_history(lattice, history, position, reading)
            min_costs[next_history] = min(
                previous_costs[history] + cost, min_costs.get(next_history, np.inf)
            )
    assert compute_path_cost(lattice, decoded_path) == pytest.approx(
        min_costs[INITIAL_HISTORY]
    )


def test_restores_obfuscated_words_and_preserves_plain_words(spark, model):
    expected = {
        "You 1d10t!!!": "you idiot ",
        "$tup1d tr@sh, 1053r": "stupid trash loser ",
        "you i d i o t, friend": "you idiot friend ",
        "a l.o.s.e.r and s-t-u-p-i-d": "a loser and stupid ",
        "s t u p 1 d l o s e r": "stupid loser ",
        "stuuuuupid iiidiooot": "stupid idiot ",
        f"lo{'o' * 100}ser": "loser ",
        "id\u200biot ｔｒａｓｈ": "idiot trash ",
        "I will call a good, well-known friend!": "i will call a good well known friend ",
        "2024 3.14 !!!": "",
        None: "",
    }
    assert evaluate_column(spark, expected, model.deobfuscator.restore("text")) == list(
        expected.values()
    )


def test_drops_texts_with_obfuscated_insults_at_any_position_and_keeps_benign_texts(
    spark, model
):
    rng = random.Random(1)
    toxic_texts = [
        generate_text_with(rng, ["1d10t", "l o s e r"]),
        generate_text_with(rng, [], 5000) + " stuuupid tr4sh",
    ]
    benign_texts = [
        generate_text_with(rng, []),
        generate_text_with(rng, [], 5000),
        "many innocent bystanders",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, benign_texts + toxic_texts)
    assert (
        drop_toxic(docs_df, model).collect()
        == docs_df.limit(len(benign_texts)).collect()
    )


def test_scores_are_independent_of_row_order_and_batch(spark, model):
    scores = evaluate_column(spark, EDGE_CASE_TEXTS, model.score("text"))
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores)
    assert (
        evaluate_column(spark, EDGE_CASE_TEXTS[::-1], model.score("text"))
        == scores[::-1]
    )
    assert evaluate_column(spark, [None], model.score("text")) == scores[:1]


@pytest.mark.parametrize(
    ("known", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(0, 0), (1, 1)], 0.5)]
)
def test_falls_back_to_class_prior_with_too_few_labels(spark, known, score):
    fitted_model = fit_toxicity_model(
        documents(spark, ["some words", None]), labels(spark, known)
    )
    assert evaluate_column(
        spark, ["some words", None], fitted_model.score("text")
    ) == pytest.approx([score, score])
