"""Approximate nearest neighbour search using stable random projections (based on Sun et al., 2014, "SRS").

Vectors are projected onto a few Gaussian directions. For any two vectors, the ratio of squared projected distance
to squared true distance then follows a chi-square distribution. A search scans rows in order of projected distance
and computes the exact distance for each. It terminates early once the projected distance is large enough that any
row closer than the current k-th neighbour would already have been seen, with the requested confidence.

The projections are indexed by a kd-tree. Its top levels partition the table into cells, which Spark distributes
across the cluster; the lower levels are built by the task that searches a cell. A query probes its own cell first,
then only the cells that the stopping condition does not prune. Pruning depends on the data: for vectors with no
cluster structure, few rows can be skipped and the cost approaches that of a full scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from estateflow.llm.batches import to_list_array, lengths_to_offsets
from estateflow.llm.corpus import deduplicate_rows, find_duplicate_keys
from estateflow.llm.kdtree import KdTree, Splits, box_distances, split_points
from estateflow.workspace import materialize

_SAMPLES_PER_CELL = 32
# Projections of identical vectors may differ slightly due to floating-point rounding.
_ROUNDING_TOLERANCE = 1e-24


@dataclass(frozen=True)
class IndexSettings:
    """Configuration for ``ProjectionIndex``.

    The top levels of the tree are fitted on a sample of at most ``sample_rows`` rows, but every row is indexed.
    Each task holds up to roughly ``shard_rows`` indexed rows and ``block_queries`` queries.
    """

    projections: int = 12
    sample_rows: int = 65_536
    shard_rows: int = 32_768
    block_queries: int = 16_384
    seed: int = 0


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Invert the chi-square CDF by bisection, using the series expansion of the lower incomplete gamma function."""
    if not 0 < probability < 1:
        raise ValueError("a confidence must lie strictly between 0 and 1")

    def cdf(value: float) -> float:
        powers = (degrees / 2 + step for step in range(int(value) + 100))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 4.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` for rows with a non-null id and a finite, non-zero vector without nulls."""
    return vectors.select("vec_id", "embedding").filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )


def _to_matrix(vectors: pa.ListArray, min_width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(min_width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _project(matrix: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.einsum("ij,kj->ik", matrix[:, : directions.shape[1]], directions)


def _assign_cells(
    vectors: DataFrame, directions: np.ndarray, splits: Splits
) -> DataFrame:
    """Add each vector's projected ``point`` and its ``cell``."""

    def project_and_assign(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _project(
                _to_matrix(batch["embedding"], directions.shape[1]), directions
            )
            point_array = to_list_array(
                points.ravel(), np.arange(len(points) + 1) * len(directions)
            )
            yield batch.append_column("point", point_array).append_column(
                "cell", pa.array(splits.leaf_of(points))
            )

    return vectors.mapInArrow(
        project_and_assign,
        f"{vectors.schema.toDDL()}, point array<double>, cell bigint",
    )


class ProjectionIndex:
    """Approximate nearest neighbour index over the ``vec_id`` and ``embedding`` columns of a DataFrame.

    Rows rejected by ``filter_valid_vectors`` are excluded from both the index and the queries. Shorter vectors are
    zero-padded. Duplicate rows are indexed once, while distinct vectors that share an id are all indexed.
    Other columns are ignored. Searching an empty index returns no rows.
    """

    def __init__(
        self, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        vectors = deduplicate_rows(
            filter_valid_vectors(vectors), find_duplicate_keys(vectors, "vec_id")
        )
        n_rows, n_dims = vectors.agg(
            count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        self._settings = settings
        self._directions = np.random.default_rng(settings.seed).standard_normal(
            (settings.projections, n_dims)
        )
        self._splits = self._fit_splits(vectors, n_rows)
        self._rows = materialize(
            _assign_cells(vectors, self._directions, self._splits), "index"
        )

        def build_bound_expr(agg_func: str) -> str:
            return f"array({', '.join(f'{agg_func}(point[{axis}])' for axis in range(settings.projections))})"

        bound_cols = expr(build_bound_expr("min")).alias("low"), expr(
            build_bound_expr("max")
        ).alias("high")
        cell_stats = (
            self._rows.groupBy("cell")
            .agg(count("*").alias("size"), *bound_cols)
            .toArrow()
        )
        self._cells = cell_stats["cell"].to_numpy()
        self._low = _to_matrix(cell_stats["low"].combine_chunks(), settings.projections)
        self._high = _to_matrix(
            cell_stats["high"].combine_chunks(), settings.projections
        )
        # Tree splits cannot separate identical vectors, so shard oversized cells to limit skew.
        shard_rows = min(
            settings.shard_rows, 1.5 * n_rows / (len(self._splits.axes) + 1)
        )
        self._shards = np.ceil(cell_stats["size"].to_numpy() / shard_rows).astype(
            np.int64
        )

    def _fit_splits(self, vectors: DataFrame, n_rows: int) -> Splits:
        settings = self._settings
        sampled_vectors = vectors.filter(
            pmod(xxhash64("vec_id"), n_rows // settings.sample_rows + 1) == 0
        )
        empty_splits, _ = split_points(np.empty((0, settings.projections)), 0)
        sample = _assign_cells(sampled_vectors, self._directions, empty_splits).select(
            "vec_id", "point"
        )
        points = (
            sample.orderBy(F.hash("vec_id"), "vec_id")
            .limit(settings.sample_rows)
            .toArrow()["point"]
        )
        n_cells = min(
            max(math.sqrt(n_rows) / 8, 2 * n_rows / settings.shard_rows),
            len(points) / _SAMPLES_PER_CELL,
        )
        return split_points(
            _to_matrix(points.combine_chunks(), settings.projections),
            int(math.log2(max(n_cells, 1))),
        )[0]

    def search(
        self, queries: DataFrame, k: int = 10, confidence: float = 0.98
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each ``(vec_id, embedding)`` query.

        Returns ``query_id, rank, vec_id, score``, where ``score`` is the double-precision Euclidean distance between
        the original vectors. Each true neighbour is found with probability at least ``confidence``. Ties are broken
        by the smaller ``vec_id``, and a query never matches its own id. If queries share an id, only the
        lexicographically smallest vector is used. If there are fewer than ``k`` other rows, all are returned.
        """
        reach = chi_square_quantile(confidence, self._settings.projections)
        queries = (
            filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding"))
        )
        queries = materialize(
            _assign_cells(queries, self._directions, self._splits), "queries"
        )
        own_cell_hits = materialize(
            _select_top_k(
                self._visit(queries.withColumn("radius", lit(math.inf)), k, reach), k
            ),
            "found",
        )
        radii = own_cell_hits.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS radius"
        )
        bounded_queries = queries.join(radii, "vec_id", "left").fillna(
            {"radius": math.inf}
        )
        other_cell_hits = self._visit(
            self._other_cells(bounded_queries, reach), k, reach
        )
        return _select_top_k(
            own_cell_hits.drop("rank").unionByName(other_cell_hits), k
        ).select("query_id", "rank", "vec_id", "score")

    def _other_cells(self, queries: DataFrame, reach: float) -> DataFrame:
        """Return one row per query for each other cell whose bounding box is within the stopping distance."""
        cells = self._cells
        low = self._low
        high = self._high

        @arrow_udf("array<bigint>")
        def find_probe_cells(
            points: pa.Array, own_cells: pa.Array, radii: pa.Array
        ) -> pa.Array:
            probe_cells = [
                cells[
                    (
                        box_distances(point, low, high)
                        <= _stopping_distance(point, radius, reach)
                    )
                    & (cells != own_cell)
                ]
                for point, own_cell, radius in zip(
                    _to_matrix(points, 0), own_cells.to_numpy(), radii.to_numpy()
                )
            ]
            return to_list_array(
                np.concatenate(probe_cells),
                lengths_to_offsets([len(ids) for ids in probe_cells]),
            )

        routed = materialize(
            queries.withColumn("cells", find_probe_cells("point", "cell", "radius")),
            "queries",
        )
        return routed.withColumn("cell", explode("cells"))

    def _visit(self, probes: DataFrame, k: int, reach: float) -> DataFrame:
        """Cogroup each query block with each index shard of the same cell, and search every combination."""
        counts = dict(probes.groupBy("cell").count().collect())
        blocks = np.ceil(
            [counts.get(cell, 0) / self._settings.block_queries for cell in self._cells]
        ).astype(np.int64)
        layout = pa.table(
            {"cell": self._cells, "shards": self._shards, "blocks": blocks}
        )
        # Safe to broadcast: there are at most ``sample_rows / _SAMPLES_PER_CELL`` cells.
        layout = broadcast(
            probes.sparkSession.createDataFrame(layout).filter("blocks > 0")
        )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str, *columns: str
        ) -> DataFrame:
            return df.join(layout, "cell").selectExpr(
                "cell",
                f"pmod(xxhash64(vec_id, embedding, cell), {salt_col}s) AS {salt_col}",
                f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
                *columns,
            )

        rows = salt_and_replicate(
            self._rows, "shard", "block", "vec_id", "embedding"
        ).groupBy("cell", "shard", "block")
        queries = salt_and_replicate(
            probes, "block", "shard", "vec_id", "embedding", "radius"
        ).groupBy("cell", "shard", "block")
        search = partial(_search_shard, directions=self._directions, k=k, reach=reach)
        return rows.cogroup(queries).applyInArrow(
            lambda shard, block: search(shard, block),
            "query_id bigint, vec_id bigint, score double",
        )


def _stopping_distance(point: np.ndarray, radius: float, reach: float) -> float:
    """Return the squared projected distance beyond which a row is unlikely to lie within ``radius``."""
    return reach * radius**2 + _ROUNDING_TOLERANCE * (point @ point)


def _search_shard(
    shard: pa.Table, block: pa.Table, directions: np.ndarray, k: int, reach: float
) -> pa.Table:
    queries = _to_matrix(block["embedding"].combine_chunks(), directions.shape[1])
    ids, vectors = _contenders(shard, queries.shape[1], k)
    tree = KdTree(_project(vectors, directions))

    def find_nearest(
        query_id: int, query: np.ndarray, point: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        hit_ids, scores = ids[:0], np.empty(0)
        for rows, projected_distances in tree.nearest_first(point):
            rows = rows[
                (projected_distances <= _stopping_distance(point, radius, reach))
                & (ids[rows] != query_id)
            ]
            exact_distances = np.sqrt(np.square(vectors[rows] - query).sum(axis=1))
            in_radius = exact_distances <= radius
            hit_ids = np.append(hit_ids, ids[rows[in_radius]])
            scores = np.append(scores, exact_distances[in_radius])
            top_k = np.lexsort((hit_ids, scores))[:k]
            hit_ids, scores = hit_ids[top_k], scores[top_k]
            radius = scores[-1] if len(top_k) == k else radius
            if projected_distances[-1] > _stopping_distance(point, radius, reach):
                break
        return hit_ids, scores

    query_ids = block["vec_id"].to_numpy().astype(np.int64)
    hit_ids, scores = zip(
        *map(
            find_nearest,
            query_ids,
            queries,
            _project(queries, directions),
            block["radius"].to_numpy(),
        )
    )
    hit_query_ids = np.repeat(query_ids, [len(hits) for hits in hit_ids])
    return pa.table(
        {
            "query_id": hit_query_ids,
            "vec_id": np.concatenate(hit_ids),
            "score": np.concatenate(scores),
        }
    )


def _contenders(
    shard: pa.Table, min_width: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate ids and vectors. Among identical vectors, only the ``k + 1`` smallest ids can be in a top k."""
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy().astype(np.int64)
    vectors = _to_matrix(shard["embedding"].combine_chunks(), min_width)
    byte_keys = vectors.view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(byte_keys, kind="stable")
    candidate_rows = np.sort(
        order[
            np.arange(len(order))
            - np.searchsorted(byte_keys, byte_keys[order], sorter=order)
            <= k
        ]
    )
    return ids[candidate_rows], vectors[candidate_rows]


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits.withColumn("rank", rank).filter(col("rank") <= k)
