"""Two-dimensional k-means for many groups at once, using very few passes over the data.

Points are first aggregated into a fine grid whose cell count does not depend on the data volume. The many
iterations and restarts needed to find good centres run on those cells. Lloyd's algorithm on the original
points then only has to confirm or refine the result.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from estateflow.operators.joins import skew_safe_join
from estateflow.workspace import materialize

# Grid resolution near the origin. Cells grow in proportion to their distance from it.
CELLS_PER_UNIT = 25
RESTARTS = 8
# Convergence tolerance: stop once updating the centres reassigns at most this fraction of points.
SETTLED_SHARE = 0.01
MAX_PASSES = 100


def cluster_points(points: DataFrame, k: int) -> DataFrame:
    """Standardise ``x`` and ``y`` within each ``group``, and add a ``cluster`` numbered from 1 by mean ``y``.

    A group gets fewer than ``k`` clusters only if it has fewer than ``k`` distinct points. Raises ``RuntimeError``
    if the clusters do not converge within ``MAX_PASSES``.
    """
    scale_exprs = (
        expr(
            f"struct(avg({axis}) AS mean, stddev_pop({axis}) AS spread) AS {axis}_scale"
        )
        for axis in "xy"
    )
    scales = materialize(points.groupBy("group").agg(*scale_exprs), "scales")
    # Keep each group's model state in a single row, so that each pass over the points needs only one join.
    model = materialize(
        _init_centres_from_grid(_standardise_points(points, scales), k).join(
            scales, "group"
        ),
        "centres",
    )
    for _ in range(MAX_PASSES):
        model = materialize(
            _update_centres(_assign_clusters(points, model), k).join(model, "group"),
            "centres",
        )
        assigned = _assign_clusters(points, model)
        changes = assigned.groupBy("group", "is_short").agg(
            expr(
                f"avg(CAST({_nearest_centre_expr('means')}.at <> nearest.at AS INT)) AS share"
            )
        )
        if changes.where(f"is_short OR share > {SETTLED_SHARE}").isEmpty():
            return assigned.selectExpr(
                *points.columns,
                "CAST(array_position(by_height, nearest.at) AS INT) AS cluster",
            )
        model = model.selectExpr(*scales.columns, "means AS centres")
    raise RuntimeError(f"the clusters have not settled after {MAX_PASSES} passes")


def _standardise_points(points: DataFrame, model: DataFrame) -> DataFrame:
    """Join points to their group's ``model`` row and z-score the coordinates. A constant coordinate becomes 0."""
    return skew_safe_join(points, model, ["group"]).withColumns(
        {
            axis: expr(
                f"coalesce(try_divide({axis} - {axis}_scale.mean, {axis}_scale.spread), 0)"
            )
            for axis in "xy"
        }
    )


def _assign_clusters(points: DataFrame, model: DataFrame) -> DataFrame:
    return _standardise_points(points, model).selectExpr(
        "*", f"{_nearest_centre_expr('centres')} AS nearest"
    )


def _nearest_centre_expr(centres: str) -> str:
    distance = "(c.x - x) * (c.x - x) + (c.y - y) * (c.y - y)"
    return f"array_min(transform({centres}, (c, at) -> struct({distance} AS distance, at AS at)))"


def _update_centres(assigned: DataFrame, k: int) -> DataFrame:
    """Compute each group's cluster means. With fewer than ``k``, add the farthest point of any splittable cluster."""
    return (
        assigned.groupBy("group", "nearest.at")
        .agg(
            expr("struct(avg(x) AS x, avg(y) AS y) AS mean"),
            expr(
                "if(min(x) < max(x) OR min(y) < max(y), max(struct(nearest.distance, x, y)), NULL) AS spare"
            ),
        )
        .groupBy("group")
        .agg(
            expr("sort_array(collect_list(struct(at, mean))).mean AS means"),
            expr("sort_array(collect_list(struct(mean.y, at))).at AS by_height"),
            expr("max(spare) AS spare"),
            expr(f"count(*) < {k} AND count(spare) > 0 AS is_short"),
        )
        .withColumn(
            "means",
            expr("if(is_short, array_append(means, struct(spare.x, spare.y)), means)"),
        )
    )


def _init_centres_from_grid(points: DataFrame, k: int) -> DataFrame:
    def fit_group(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["cell_x", "cell_y"])
        centres = _weighted_kmeans(
            cells[["x", "y"]].to_numpy(), cells["weight"].to_numpy(), k
        )
        return pd.DataFrame(
            {
                "group": cells["group"].iloc[:1],
                "centres": [[{"x": x, "y": y} for x, y in centres]],
            }
        )

    schema = points.selectExpr(
        "group", "CAST(NULL AS ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>) AS centres"
    ).schema
    cell_keys = (
        expr(f"floor(asinh({axis}) * {CELLS_PER_UNIT}) AS cell_{axis}") for axis in "xy"
    )
    return (
        points.groupBy("group", *cell_keys)
        .agg(expr("avg(x) AS x"), expr("avg(y) AS y"), expr("count(*) AS weight"))
        .groupBy("group")
        .applyInPandas(fit_group, schema)
    )


def _weighted_kmeans(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means from several seeded k-means++ starts and return the centres with the lowest inertia."""
    rng = np.random.default_rng(0)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return (cells[:, 0] - centres[:, :1]) ** 2 + (cells[:, 1] - centres[:, 1:]) ** 2

    def fit_once() -> np.ndarray:
        centres, sampling_weights = np.empty((0, 2)), weights
        while len(centres) < k and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=0)
        for _ in range(MAX_PASSES):
            nearest = squared_distances(centres).argmin(axis=0)
            cluster_weights = np.bincount(nearest, weights, len(centres))[:, None]
            sums = np.column_stack(
                [np.bincount(nearest, weights * axis, len(centres)) for axis in cells.T]
            )
            previous, centres = centres, np.divide(
                sums, cluster_weights, out=centres.copy(), where=cluster_weights > 0
            )
            if np.array_equal(previous, centres):
                break
        return centres

    candidates = [fit_once() for _ in range(RESTARTS)]
    return min(
        candidates,
        key=lambda centres: (weights * squared_distances(centres).min(axis=0)).sum(),
    )
