"""Test nearest-neighbour search against a brute-force scan."""

import math

import numpy as np
import pyarrow as pa
import pytest

from estateflow.llm.kdtree import KdTree
from estateflow.llm.neighbours import (
    IndexSettings,
    ProjectionIndex,
    chi_square_quantile,
)
from tests.llm import brute_force
from tests.llm.support import with_conflicting_columns
from tests.support import group_rows


def embeddings(spark, ids, vectors):
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    return spark.createDataFrame(with_conflicting_columns(table))


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.99, 12, 26.217)],
)
def test_chi_square_quantiles(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)


@pytest.mark.parametrize("size", [1, 33, 3000])
def test_kdtree_yields_all_points_in_distance_order(size):
    points = np.random.default_rng(0).integers(9, size=(size, 3)).astype(float)
    indices, distances = map(
        np.concatenate, zip(*KdTree(points).nearest_first(np.full(3, 2.5)))
    )
    assert sorted(indices) == list(range(size))
    assert distances.tolist() == sorted(np.square(points - 2.5).sum(axis=1))


def test_maintains_recall_across_cells_shards_and_blocks_with_skewed_data(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(4000, 24))
        + 3 * rng.normal(size=(8, 24))[rng.integers(8, size=4000)]
    ).astype("f4")
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, range(4000), vectors.tolist())
    index = ProjectionIndex(
        embeddings_df, IndexSettings(sample_rows=1000, shard_rows=300, block_queries=8)
    )
    results = group_rows(
        index.search(embeddings_df.filter("vec_id % 50 = 0")).orderBy("rank"),
        "query_id",
    )

    recalls = []
    for query_id in range(0, 4000, 50):
        actual = [(row["score"], row["vec_id"]) for row in results[query_id,]]
        expected = brute_force.nearest(range(4000), vectors, query_id)
        assert (
            actual == (expected if query_id % 3 == 0 else sorted(actual))
            and len(actual) == 10
        )
        recalls.append(len(set(actual) & set(expected)) / 10)
    assert np.mean(recalls) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, -math.inf]]
    rows = [
        (9, [1, 1]),
        (9, [1, 1]),
        (8, [1, 2]),
        (7, [1]),
        (None, [1, 1]),
        *enumerate(invalid_vectors),
    ]
    embeddings_df = embeddings(spark, *zip(*rows))
    expected = [
        (7, 1, 9, 1.0),
        (7, 2, 8, 2.0),
        (8, 1, 9, 1.0),
        (8, 2, 7, 2.0),
        (9, 1, 7, 1.0),
        (9, 2, 8, 1.0),
    ]
    assert (
        sorted(ProjectionIndex(embeddings_df).search(embeddings_df).collect())
        == expected
    )


def test_index_deduplicates_rows_but_keeps_distinct_vectors_with_same_id(spark):
    rows = [(1, [9, 9]), (1, [1, 2]), *[(2, [1, 4])] * 500, (3, [1, 1])]
    embeddings_df = embeddings(spark, *zip(*rows))
    index = ProjectionIndex(embeddings_df)
    assert index._rows.count() == 4
    expected = [
        (1, 1, 3, 1.0),
        (1, 2, 2, 2.0),
        (3, 1, 1, 1.0),
        (3, 2, 2, 3.0),
        (3, 3, 1, math.sqrt(128)),
    ]
    assert (
        sorted(index.search(embeddings_df.filter("vec_id != 2")).collect()) == expected
    )
