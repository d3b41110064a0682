"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node in its neighbourhood, shrinking the graph by a constant
factor regardless of topology. Long chains take O(log n) iterations, and high-degree nodes are partially aggregated
before the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wakeline.operators import skew
from wakeline.operators.skew import join_lookup
from wakeline.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked `node` with its component's minimum id, given undirected edges `a, b` between bigint ids."""
    edges = materialize(edges.select("a", "b").filter("a != b"))
    contractions = []
    while edges.count() > skew.GROUP_ROWS:
        leaders = materialize(_choose_leaders(edges, seed=len(contractions)))
        edges = materialize(_contract_edges(edges, leaders))
        contractions.append(leaders)
    components = edges.coalesce(1).mapInArrow(
        _label_remaining_components, "node bigint, component bigint"
    )
    if not contractions:
        return components
    for leaders in reversed(contractions):
        joined = join_lookup(
            leaders, components.toDF("leader", "component"), ["leader"], "left", "node"
        )
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    components = materialize(components)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("lowest"))
    return join_lookup(
        components, min_nodes, ["component"], "inner", "node"
    ).selectExpr("node", "lowest AS component")


def with_components(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add `component` and `component_size` to `nodes` (one row per node). Isolated nodes form singleton components."""
    components = materialize(connected_components(edges).toDF(id_col, "component"))
    sizes = components.groupBy("component").agg(count("*").alias("component_size"))
    components_with_sizes = join_lookup(
        components, sizes, ["component"], "inner", id_col
    )
    return nodes.join(components_with_sizes, id_col, "left").selectExpr(
        *nodes.columns,
        f"coalesce(component, {id_col}) AS component",
        "coalesce(component_size, 1) AS component_size",
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    candidates = neighbours.groupBy("node").agg(
        expr(f"min_by(neighbour, xxhash64(neighbour, {seed})) AS best")
    )
    return candidates.selectExpr(
        "node",
        f"if(xxhash64(best, {seed}) < xxhash64(node, {seed}), best, node) AS leader",
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined = join_lookup(
            edges, leaders.toDF(endpoint, "leader"), [endpoint], "inner", other_endpoint
        )
        edges = joined.selectExpr(f"leader AS {endpoint}", other_endpoint)
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Label the remaining graph's components in memory. The caller has already checked that the edge count is small."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, (a, b) = np.unique(np.hstack(edges), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
