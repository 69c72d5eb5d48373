"""Test periodic run detection and removal, and the underlying convolution."""

import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estateflow.llm import periodic_runs
from estateflow.llm.convolution import PRIMES, occurrences, squared_differences
from estateflow.llm.jobs import run_report
from estateflow.llm.periodic_runs import RunFinder, collapse_runs, cut_runs, find_runs
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, evaluate_column
from tests.support import get_executed_plan


def compute_runs(texts, min_length=6, min_repeats=4):
    result = RunFinder(min_length, min_repeats).analyse(pa.array(texts, pa.string()))
    return [
        [tuple(run.values()) for run in runs]
        for runs in result.field("runs").to_pylist()
    ]


def generate_nested_repeats(rng, depth):
    """Generate a word list with nested repetitions, each of which may be slightly truncated."""
    if not depth:
        return rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(0, 3))
    parts = (
        generate_nested_repeats(rng, depth - 1) * rng.randint(1, 9)
        + generate_nested_repeats(rng, 0)
        for _ in range(rng.randint(1, 2))
    )
    return [word for part in parts for word in part[rng.randint(0, 2) :]][:1500]


@pytest.mark.parametrize("prime", PRIMES)
@pytest.mark.parametrize("length", [1, 2, 64])
def test_sums_of_squared_differences_are_exact(prime, length):
    blocks, windows = np.split(
        np.random.default_rng(0).integers(0, 2**31, (3 * length, 3)), [length]
    )
    sums = [
        ((blocks - windows[shift : shift + length]).astype(object) ** 2).sum(axis=0)
        for shift in range(length)
    ]
    assert (
        squared_differences(blocks, windows, prime).tolist()
        == (np.array(sums) % prime).tolist()
    )


def test_sum_divisible_by_first_prime_does_not_cause_false_match():
    prime = next(iter(PRIMES))
    delta = next(
        delta
        for delta in range(1, 2**16)
        if round((prime - delta**2) ** 0.5) ** 2 == prime - delta**2
    )
    blocks = np.zeros((2, 1), int)
    windows = np.array([[delta], [round((prime - delta**2) ** 0.5)], [1], [1]])
    assert squared_differences(blocks, windows, prime)[0] == 0
    assert not occurrences(blocks, windows).any()


@pytest.mark.parametrize(
    ("min_length", "min_repeats"), [(6, 4), (1, 3), (20, 3), (9, 5)]
)
def test_finds_all_nested_and_overlapping_runs(min_length, min_repeats):
    rng = random.Random(min_length)
    word_lists = [generate_nested_repeats(rng, rng.randint(0, 4)) for _ in range(500)]
    expected = [
        brute_force.find_periodic_runs(words, min_length, min_repeats)
        for words in word_lists
    ]
    assert (
        compute_runs([" ".join(words) for words in word_lists], min_length, min_repeats)
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab \t\x0b\xa0", max_size=80), min_size=1, max_size=4))
def test_runs_do_not_cross_document_boundaries(texts):
    assert compute_runs(texts) == [
        brute_force.find_periodic_runs(brute_force.words(text)) for text in texts
    ]


def test_finds_minimum_length_run_for_each_period_at_any_offset():
    cases = [
        (start, max(6, 4 * period), period)
        for period in range(1, 35)
        for start in range(2 * period + 6)
    ]

    def build_text(start, length, period):
        return " ".join(
            [
                *(f"x{i}" for i in range(start)),
                *(str(i % period) for i in range(length)),
            ]
        )

    assert compute_runs([build_text(*case) for case in cases]) == [
        [case] for case in cases
    ]
    assert not any(
        compute_runs(
            [build_text(start, length - 1, period) for start, length, period in cases]
        )
    )


def test_comparison_count_is_bounded_for_long_single_word_runs(monkeypatch):
    original_reach = periodic_runs._reach
    match_lengths = []
    monkeypatch.setattr(
        periodic_runs,
        "_reach",
        lambda *args: match_lengths.append(original_reach(*args)) or match_lengths[-1],
    )
    (runs,) = compute_runs([("a " * 20_000 + "b ") * 5])
    assert set(runs) == {
        (0, 100_005, 20_001),
        *((20_001 * i, 20_000, 1) for i in range(5)),
    }
    assert np.concatenate(match_lengths).sum() < 10 * 100_005 * np.log2(100_005)


def test_collapse_runs_keeps_first_period_of_each_run(spark):
    expected = {
        "so ha ha ha ha ha\nha there": "so ha there",
        "ha ha ha ha ha": "ha ha ha ha ha",
        "ha Ha ha ha ha ha": "ha Ha ha ha ha ha",
        "buy now " * 4 + "buy": "buy now",
        " \t".join(["x x x x x x y"] * 4): "x y",
        None: "",
    }
    assert evaluate_column(spark, expected, collapse_runs("text")) == list(
        expected.values()
    )


def cut_by_hand(text):
    words = list(re.finditer(r"[ \t-\r]*([^ \t-\r]+)", text))
    runs = brute_force.find_periodic_runs([word[1] for word in words])
    dropped_words = {
        words[i]
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    dropped_groups = (
        list(group)
        for is_dropped, group in groupby(words, dropped_words.__contains__)
        if is_dropped
    )
    spans = [
        dict(start=group[0].start(), end=group[-1].end()) for group in dropped_groups
    ]
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return dict(text=text, spans=spans)


def test_cut_matches_word_by_word_reference():
    rng = random.Random(0)

    def render_text(words):
        separators = rng.choices([" ", "\n", " \t", "\r\n\r\n"], k=len(words))
        text = "".join(
            separator + word for separator, word in zip(separators, words)
        ).translate({ord("b"): "é", ord("c"): "😀x"})
        return rng.choice([text, text.lstrip(), text + "\n"])

    for batch_size in (1, 1, 2, 3, 300):
        texts = [
            render_text(generate_nested_repeats(rng, rng.randint(0, 3)))
            for _ in range(batch_size)
        ]
        assert RunFinder(6, 4).cut(
            pa.array(["skipped", *texts])[1:]
        ).to_pylist() == list(map(cut_by_hand, texts))


def test_cut_runs_preserves_whitespace_and_texts_without_runs(spark):
    repetitive_text = "Café\n\n" + "buy now\n" * 5 + "\n  Signed"
    expected = [
        dict(text="Café\n\nbuy now\n\n  Signed", spans=[dict(start=13, end=45)])
    ]
    expected += [dict(text=text, spans=[]) for text in EDGE_CASE_TEXTS]
    assert (
        evaluate_column(spark, [repetitive_text, *EDGE_CASE_TEXTS], cut_runs("text"))
        == expected
    )
    assert evaluate_column(spark, [], cut_runs("text")) == []
    (udf_node,) = set(
        re.findall(
            "ArrowEvalPython.*",
            get_executed_plan(documents(spark, [None]).select(cut_runs("text"))),
        )
    )
    assert udf_node.count("convert(") == 1


def test_report_handles_edge_cases_and_breaks_ties_by_earliest_run(spark):
    texts = [*EDGE_CASE_TEXTS, "a b " * 4 + "c " * 8, "é😀 " * 6]
    report_df = run_report(documents(spark, texts, ids=[None, *[7] * (len(texts) - 1)]))
    assert [row[1:] for row in report_df.collect()] == [
        brute_force.summarize_periodic_runs(brute_force.words(text)) for text in texts
    ]
    assert "Exchange" not in get_executed_plan(report_df)
    assert run_report(documents(spark, [])).collect() == []


def test_rejects_min_repeats_below_three(spark):
    with pytest.raises(ValueError, match="three times"):
        find_runs("text", min_repeats=2)
