"""Distributed connected components for graphs of any size and diameter.

Each task first runs union-find on its own partition. Components that span partitions are merged by alternating
the large-star and small-star steps of Kiveris et al. (2014), which need a logarithmic number of passes and
never collect all of a node's neighbours in one task.
"""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from estateflow.operators.joins import skew_safe_join
from estateflow.workspace import materialize

MAX_NODES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in a two-column edge list.

    A component's root is its smallest node id. Runs fastest if edges that are likely to be connected share a partition.
    """
    edges = edges.toDF("node", "root")
    links = materialize(edges.mapInArrow(_find_local_components, edges.schema), "links")
    while not _is_forest_of_stars(links):
        links = materialize(
            _small_star(materialize(_large_star(links), "links")), "links"
        )
    return links


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on a partition's edges, linking each node to the smallest node in its local component."""
    parents: dict[Hashable, Hashable] = {}

    def find(node: Hashable) -> Hashable:
        while (parent := parents.get(node)) is not None:
            parents[node] = grandparent = parents.get(parent, parent)
            node = grandparent
        return node

    def flush(schema: pa.Schema) -> pa.RecordBatch:
        nodes = list(parents)
        stars = pa.RecordBatch.from_pydict(
            {"node": nodes, "root": [find(node) for node in nodes]}, schema
        )
        parents.clear()
        return stars

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= MAX_NODES_IN_MEMORY:
            yield flush(batch.schema)
    if parents:
        yield flush(batch.schema)


def _is_forest_of_stars(links: DataFrame) -> bool:
    """Check for convergence: no node has more than one outgoing link, and no root has any."""
    roles = links.selectExpr("stack(2, node, 1, root, 0) AS (node, is_child)")
    node_flags = roles.groupBy("node").agg(
        expr("max(is_child) = 1 AND count(*) > 1 AS is_tangled")
    )
    return node_flags.filter("is_tangled").isEmpty()


def _get_min_roots(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(expr("min(root) AS least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its root's smallest parent, if any. Links always point to a smaller node id."""
    root_parents = _get_min_roots(links).withColumnRenamed("node", "root")
    return (
        skew_safe_join(links, root_parents, ["root"], "left")
        .selectExpr("node", "coalesce(least, root) AS root")
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep only each node's link to its smallest root, and link its other roots to that root."""
    joined = skew_safe_join(links, _get_min_roots(links), ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
