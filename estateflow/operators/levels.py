"""Weighted least-squares estimation of monthly levels from observed differences between months."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def fit_levels(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit each group's monthly levels to ``(month, later_month, change, weight)`` observations.

    Spark pre-aggregates to one row per month pair, so a group's problem size depends on the number of months
    and not on the data volume. Months connected by observations share an ``anchor``, the earliest of them, whose
    level is 0. The output ``weight`` is the total weight of the observations involving that month.
    """

    def fit_group(edges: pd.DataFrame) -> pd.DataFrame:
        return _solve_normal_equations(edges).assign(
            **{key: edges[key].iloc[0] for key in keys}
        )

    schema = observations.selectExpr(
        *keys, "month", "month AS anchor", "0D AS level", "0D AS weight"
    ).schema
    return (
        observations.groupBy(*keys, "month", "later_month")
        .agg(
            expr("sum(CAST(weight AS DOUBLE)) AS weight"),
            expr("sum(weight * change) AS pull"),
        )
        .groupBy(*keys)
        .applyInPandas(fit_group, schema)
    )


def _solve_normal_equations(edges: pd.DataFrame) -> pd.DataFrame:
    """Solve the normal equations, whose matrix is the Laplacian of the graph of months."""
    months, endpoints = np.unique(
        np.concatenate([edges["month"], edges["later_month"]]), return_inverse=True
    )
    earlier, later = np.split(endpoints, 2)
    weights = np.zeros((len(months), len(months)))
    weights[earlier, later] = weights[later, earlier] = edges["weight"]
    rhs = np.bincount(later, edges["pull"], len(months)) - np.bincount(
        earlier, edges["pull"], len(months)
    )

    anchors = np.arange(len(months))
    while (anchors[earlier] != anchors[later]).any():
        np.minimum.at(
            anchors, endpoints, np.tile(np.minimum(anchors[earlier], anchors[later]), 2)
        )

    is_free = anchors != np.arange(len(months))
    laplacian = np.diag(weights.sum(axis=1)) - weights
    levels = np.zeros(len(months))
    levels[is_free] = np.linalg.solve(laplacian[np.ix_(is_free, is_free)], rhs[is_free])
    return pd.DataFrame(
        {
            "month": months,
            "anchor": months[anchors],
            "level": levels,
            "weight": laplacian.diagonal(),
        }
    )
