"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with its lowest-hash neighbour and merges nodes that share a label.
This removes a constant fraction of the nodes regardless of topology, so even long chains converge
in few iterations. On odd iterations a node counts as its own neighbour, which contracts isolated
edges; even iterations collapse all the leaves of a hub at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adloom.functions.sql import aliased_columns
from adloom.operators.skew import HotKeys, hot_keys_by_size, join_lookup, join_salted
from adloom.session import materialize, materialize_counted

# Coalesce target. Most iterations have few edges left, and would otherwise still create a task and
# a file for every partition.
_EDGES_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node of its `component`.

    Each iteration computes node degrees and salts its joins for the high-degree nodes (hubs).
    """
    labels = _label_components(edges.where("a <> b"), turn=0)
    if labels is None:
        return edges.where("false").selectExpr("a AS node", "b AS component")
    return labels


def _label_components(edges: DataFrame, turn: int) -> DataFrame | None:
    """Recursively label the contracted graph and propagate its labels back to this one.

    `turn` is the iteration number. Returns None if there are no edges.
    """
    edges, n_edges = materialize_counted(edges, "edges")
    if not n_edges:
        return None
    n_tasks = n_edges // _EDGES_PER_TASK + 1
    parents = materialize(_choose_parents(edges, turn).coalesce(n_tasks), "parents")
    hubs = hot_keys_by_size("node", parents, "n_edges")
    parents = parents.drop("n_edges")
    labels = _label_components(
        _contract_edges(edges, parents, hubs).coalesce(n_tasks), turn + 1
    )
    if labels is None:
        return parents.withColumnRenamed("parent", "component")
    joined = join_lookup(
        parents, labels.withColumnRenamed("node", "parent"), hubs.under("parent")
    )
    relabelled = joined.selectExpr("node", "coalesce(component, parent) AS component")
    return materialize(relabelled.coalesce(n_tasks), "components")


def _choose_parents(edges: DataFrame, turn: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64(a, {turn}) < xxhash64(b, {turn}), a, b)"
    candidate_a, candidate_b = (
        (min_hash_endpoint, min_hash_endpoint) if turn % 2 else ("b", "a")
    )
    candidates = edges.selectExpr(
        f"stack(2, a, {candidate_a}, b, {candidate_b}) AS (node, candidate)"
    )
    min_hash_candidate = f"min_by(candidate, xxhash64(candidate, {turn}))"
    return candidates.groupBy("node").agg(
        *aliased_columns(parent=min_hash_candidate, n_edges="count(*)")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame, hubs: HotKeys) -> DataFrame:
    """Replace each endpoint with its parent, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        endpoint_parents = parents.selectExpr(
            f"node AS {endpoint}", f"parent AS parent_{endpoint}"
        )
        edges = join_salted(edges, endpoint_parents, hubs.under(endpoint))
    remaining_edges = edges.where("parent_a <> parent_b")
    endpoints = aliased_columns(
        a="least(parent_a, parent_b)", b="greatest(parent_a, parent_b)"
    )
    return remaining_edges.select(*endpoints).distinct()
