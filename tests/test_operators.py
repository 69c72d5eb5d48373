"""Compare distributed operators with reference implementations, using settings that force large-group code paths."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from estateflow.operators.comparables import ComparableSearch
from estateflow.operators.components import connected_components
from estateflow.operators.kmeans import cluster_points
from estateflow.operators.ordering import with_row_number, with_lag_and_lead
from estateflow.operators.overlap import count_shared_items
from estateflow.operators.quantiles import exact_quantiles
from estateflow.operators.similarity import SetMatcher
from estateflow.plans.market.valuation import value_by_comparables
from estateflow.sources.tables import read_tables
from tests import awkward
from tests.support import assert_same_rows, get_executed_plan, group_rows, write_tables


def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    samplers = {
        None: lambda: rng.choice([7, 7, 7, 10**15]),
        "close": lambda: 50_000_000 + rng.randrange(100_000),
        "signed": lambda: rng.randint(-5, 5),
        "wide": lambda: int(10 ** rng.uniform(0, 15)),
    }
    sizes = [size for size in (1, 2, 5, 400) for _ in range(size)]
    rows = [
        (key, size, sampler(), rng.randint(1, 3))
        for key, sampler in samplers.items()
        for size in sizes
    ]
    probabilities = {"least": 0.0, "tenth": 0.1, "median": 0.5, "greatest": 1.0}
    df = spark.createDataFrame(
        [*rows, ("wide", 5, None, 9)], "name string, size int, price bigint, times int"
    )

    expected = []
    for (name, size), group in group_rows(
        df.dropna(subset="price"), "name", "size"
    ).items():
        expanded_prices = [row["price"] for row in group for _ in range(row["times"])]
        quantiles = {
            label: float(np.quantile(expanded_prices, q))
            for label, q in probabilities.items()
        }
        expected.append(
            dict(quantiles, name=name, size=size, count=len(expanded_prices))
        )
    assert_same_rows(
        exact_quantiles(
            df, ["name", "size"], "price", probabilities, "count", weight="times"
        ),
        expected,
    )


def test_blocked_windows_match_native_window_functions(spark):
    df = spark.range(600).selectExpr(
        "id",
        "nullif(id % 3, 0) AS key",
        "nullif(hash(id) % 40, 1) AS block",
        "-id AS value",
    )
    over_clause = "OVER (PARTITION BY key ORDER BY block DESC NULLS LAST, id)"
    window_args = (["key"], ["block DESC NULLS LAST"], ["id"])
    assert_same_rows(
        with_row_number(df, *window_args, "n"),
        df.selectExpr("*", f"row_number() {over_clause} AS n"),
    )
    expected_df = df.selectExpr(
        "*",
        f"lag(value) {over_clause} AS previous_value",
        f"lead(value) {over_clause} AS next_value",
    )
    assert_same_rows(with_lag_and_lead(df, *window_args, "value"), expected_df)


def test_shared_items_are_counted_across_chunks(spark):
    rng = random.Random(2)
    holders_by_item = [
        rng.sample(range(30), rng.choice([1, 2, 2, 5, 30])) for _ in range(60)
    ]
    rows = [
        (item, holder)
        for item, holders in enumerate(holders_by_item)
        for holder in holders
    ]
    holdings_df = spark.createDataFrame(rows, ["item", "holder"])
    expected = [
        dict(
            holder_a=a,
            holder_b=b,
            shared=sum(a in holders and b in holders for holders in holders_by_item),
        )
        for a, b in combinations(range(30), 2)
    ]
    assert_same_rows(count_shared_items(holdings_df, holders_per_chunk=4), expected)


def find_component_roots(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        component = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(component, component))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_connected_components_handles_long_chains_hubs_and_loops(spark):
    rng = random.Random(3)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, spoke) for spoke in range(900, 1100)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges_df = spark.createDataFrame(edges * 2, ["a", "b"]).repartition(7)
    assert dict(connected_components(edges_df).collect()) == find_component_roots(edges)


@pytest.fixture(scope="module")
def word_sets():
    """Generate near-duplicate word sets of varying sizes from a small vocabulary, skewed toward one block."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(24)]
    base_sets = [
        set(rng.sample(vocabulary, size)) for size in (0, 1, 2, 4, 5, 9, 10, 10, 16, 20)
    ]
    variants = (
        rng.choice(base_sets) ^ set(rng.sample(vocabulary, rng.randrange(4)))
        for _ in range(500)
    )
    return [
        (f"{i:03}", rng.choice("aaab"), sorted(words))
        for i, words in enumerate(variants)
    ]


def find_matching_pairs(sets, threshold):
    for (id_a, block_a, words_a), (id_b, block_b, words_b) in combinations(sets, 2):
        intersection_size = len({*words_a} & {*words_b})
        union_size = len({*words_a, *words_b})
        if (
            block_a == block_b
            and intersection_size
            and intersection_size >= threshold * union_size
        ):
            yield dict(
                id_a=id_a,
                id_b=id_b,
                block=block_a,
                shared=intersection_size,
                total=union_size,
            )


MATCHERS = [
    SetMatcher(),
    SetMatcher(crowd=2, tile=5),
    SetMatcher(Fraction(3, 5), crowd=8, max_depth=2),
]


@pytest.mark.parametrize("matcher", MATCHERS)
def test_similar_pairs_match_brute_force(spark, word_sets, matcher):
    pairs_df = matcher.pairs(
        spark.createDataFrame(word_sets, "id string, block string, words array<string>")
    )
    assert_same_rows(pairs_df, find_matching_pairs(word_sets, matcher.threshold))


@pytest.mark.parametrize("matcher", MATCHERS)
def test_links_yield_same_components_as_all_pairs(spark, word_sets, matcher):
    links_df = matcher.links(
        spark.createDataFrame(word_sets, "id string, block string, words array<string>")
    )
    expected = find_component_roots(
        (pair["id_a"], pair["id_b"])
        for pair in find_matching_pairs(word_sets, matcher.threshold)
    )
    assert (
        find_component_roots((link.id_a, link.id_b) for link in links_df.collect())
        == expected
    )


def test_link_count_is_linear_for_large_near_duplicate_group(spark):
    words_expr = (
        "array_append(split('a b c d e f g h i j k l', ' '), string(id)) AS words"
    )
    near_duplicates_df = spark.range(3000).selectExpr(
        "string(id) AS id", "'one' AS block", words_expr
    )
    assert SetMatcher().links(near_duplicates_df).filter("id_a <> id_b").count() == 2999


def test_numbered_boilerplate_matches_only_base_phrase(spark):
    words_expr = "array_compact(array_append(split('a b c d e', ' '), string(nullif(id, 0)))) AS words"
    numbered_df = spark.range(100_000).selectExpr(
        "string(id) AS id", "'one' AS block", words_expr
    )
    assert SetMatcher().pairs(numbered_df).groupBy(
        "id_a", "shared", "total"
    ).count().collect() == [("0", 5, 6, 99_999)]


@pytest.fixture(scope="module")
def dense_dir(tmp_path_factory):
    """Write listings for one place with many distinct areas per day and one title covering wide area ranges."""
    rng = random.Random(5)
    dates = sorted(
        {row["date"] for row in awkward.tables()["listings"] if row["date"]}
    )[:7]
    listings = []
    for i in range(2500):
        area = rng.choice([500, rng.randrange(200, 1500), rng.randrange(200, 1500)])
        title = (
            "stock"
            if area // 250 % 2 or rng.random() < 0.4
            else rng.choice([None, "other", str(i)])
        )
        price = rng.choice(["", f"{rng.randint(1, 99)} tỷ", f"{rng.randint(1, 99)} tỷ"])
        row = dict(
            feed="flats",
            address="A",
            title=title,
            price=price,
            area=f"{area // 10},{area % 10} m²",
        )
        listings.append(dict(row, id=str(rng.random()), date=rng.choice(dates)))
    return write_tables(
        tmp_path_factory.mktemp("dense"), listings=listings, feeds=awkward.FEEDS
    )


def test_valuation_of_dense_place_shuffles_only_twice(spark, dense_dir):
    valuations_df = value_by_comparables(
        *read_tables(spark, dense_dir, "listings", "feeds"),
        ComparableSearch(tile_rows=300),
    )
    plan = get_executed_plan(valuations_df).split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 2


def test_clusters_are_non_empty_given_enough_distinct_points(spark):
    groups = {
        "single": [(0.1, 0.1)] * 3,
        "four": [(0.0, float(n)) for n in range(4)] * 2,
        "one cell": [(0.001 + n * 1e-6, 0.001 - n * 1e-7) for n in range(8)],
    }
    points_df = spark.createDataFrame(
        [
            dict(group=name, x=x, y=y)
            for name, points in groups.items()
            for x, y in points
        ]
    )
    for (name,), rows in group_rows(cluster_points(points_df, 6), "group").items():
        clusters = [row["cluster"] for row in sorted(rows, key=lambda row: row["y"])]
        assert clusters == sorted(clusters)
        assert set(clusters) == set(range(1, min(6, len(set(groups[name]))) + 1))
