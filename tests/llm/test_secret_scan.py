"""Test the regex automaton and secret scanner. All credentials in this file are fake."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estateflow.llm.automaton import matcher, build_reverse_automaton
from estateflow.llm.secret_scan import Rule, find_secrets
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, evaluate_column, to_span_tuples


def compound(parts):
    templates = st.sampled_from(
        [
            "{}{}",
            "({}|{})",
            "({})*{}",
            "({})+{}",
            "{}({})?",
            "({}){{2,3}}{}",
            "(?i:{}){}",
        ]
    )
    return st.builds(str.format, templates, parts, parts)


PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\d"]), compound, max_leaves=4
)


@settings(deadline=None)
@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abA1\n", max_size=12))
def test_reverse_automaton_finds_match_starts_for_each_pattern(patterns, text):
    automaton = build_reverse_automaton(patterns)
    states = automaton.run(np.frombuffer(text[::-1].encode(), np.uint8))[::-1]
    expected = [
        sum(
            bool(re.match(pattern, text[offset:])) << bit
            for bit, pattern in enumerate(patterns)
        )
        for offset in range(len(text))
    ]
    assert automaton.accepts[states].tolist() == expected


def test_automaton_state_propagates_across_lanes():
    automaton = matcher(["(aaa)+"])
    accepted = automaton.accepts[automaton.run(np.frombuffer(b"a" * 3000, np.uint8))]
    assert accepted.tolist() == [0, 0, 1] * 1000


def test_equivalent_patterns_minimise_to_same_state_count():
    assert [
        len(matcher([pattern]).accepts) for pattern in ("(a|b)*abb", "(a*b*)*a(bb|bb)")
    ] == [5, 5]


@pytest.mark.parametrize("pattern", ["^a", "a(?=b)", r"(a)\1", "a+?", "a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        matcher([pattern])


def test_base_rules_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *"==:  '\"é😀\nxZ",
        "token",
        "API_key",
        "apikey",
        "Passwd",
        "secret=",
        "AKIA",
        "ABCD1234",
        "0123456789ab",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(4000)),
    ]
    texts += [
        "token=token = abcdefgh",
        "f" * 23,
        "f" * 24,
        "f" * 200_000,
        f"token{' ' * 5000}= abcdef",
        "AKIA" * 9000,
    ]
    actual = evaluate_column(spark, texts, find_secrets("text"))
    assert [to_span_tuples(spans) for spans in actual] == [
        brute_force.find_secret_spans(text) for text in texts
    ]


def test_detects_additional_secret_types(spark):
    filler = "Made" * 10
    secrets = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nTWFkZQ==\n-----END TEST PRIVATE KEY-----",
        "jwt": f"eyJ{filler}.eyJ{filler}.{filler}",
        "bearer": f"Bearer {filler}",
        "url_password": "postgres://user:made-up@",
        "github": f"ghp_{filler}",
        "google": f"AIza{filler}",
        "slack": f"xoxb-{filler}",
        "stripe": f"sk_live_{filler}",
    }
    actual = evaluate_column(
        spark, [f"é {secret} é" for secret in secrets.values()], find_secrets("text")
    )
    assert [to_span_tuples(spans) for spans in actual] == [
        [(kind, 2, 2 + len(secret))] for kind, secret in secrets.items()
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    actual = evaluate_column(
        spark, ["a<b", "c>d", "<é>"], find_secrets("text", [Rule("tag", "<[^>]+>")])
    )
    assert [to_span_tuples(spans) for spans in actual] == [[], [], [("tag", 0, 3)]]
