"""Compute removal effects in the Markov chain estimated from a set of journeys.

Removing a state loses the paths that enter it and then convert. The probability of such a path is
`visits / returns * success`: the expected visits to the state from the start, divided by the
expected visits from the state itself, times the probability of converting from it. All three come
from the fundamental matrix `(I - T)^-1` of the transition matrix `T`, whose columns are computed by
a sparse iterative solver. Blocks of states are distributed across tasks, each with a copy of the
transition counts. If those don't fit in one task, they stay in a DataFrame and the same algorithm
runs as joins.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from adloom.functions import sparse
from adloom.functions.sql import double_literal, aliased_columns
from adloom.operators.rows import union_by_name, with_columns
from adloom.operators.solving import solve_by_joins
from adloom.session import (
    materialize,
    materialize_counted,
    scratch_folder,
    get_shuffle_partitions,
    temporary_scratch,
    write_parquet,
)

# Pickle the solver by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sparse)

_MIN_STATES_PER_BLOCK = 48
# Array elements processed per batch, which bounds a task's memory use.
_NUMBERS_AT_ONCE = 1 << 19
# Maximum number of transitions to replicate to every task.
_MAX_COPIED_FLOWS = 5_000_000
# Solution entries per batch in the join-based solver, which bounds its scratch space.
_ENTRIES_AT_ONCE = 10_000_000


def compute_removal_effects(steps: DataFrame) -> DataFrame:
    """Return each `state` with its `removal_effect` and its share of the `credited_conversions`.

    `steps` has one row per step of a journey: its `source` state (null for the first step), its
    `target` state, and whether the journey eventually `converts`.
    """
    counts = aliased_columns(n="count(*)", n_converting="count_if(converts)")
    pair_counts = steps.groupBy("source", "target").agg(*counts)
    transitions, n_transitions = materialize_counted(pair_counts, "markov-flows")
    states = _aggregate_states(transitions)
    n_states, n_converted = states.selectExpr("count(*)", "sum(n_conversions)").first()
    if not n_converted:
        return states.selectExpr(
            "state", "0D AS removal_effect", "0D AS credited_conversions"
        )

    n_blocks = min(
        n_states // _MIN_STATES_PER_BLOCK + 1,
        get_shuffle_partitions(steps.sparkSession),
    )
    fits_in_task = n_transitions <= _MAX_COPIED_FLOWS
    solved = (
        _solve(states, transitions, n_blocks)
        if fits_in_task
        else _solve_distributed(states, transitions, n_states)
    )
    # A chain estimated from the journeys reproduces their visit counts and their conversion rate.
    effect_expr = f"n_visits * success / returns / {n_converted} AS removal_effect"
    effects = materialize(solved.selectExpr("state", effect_expr), "effects")
    (total_effect,) = effects.selectExpr("sum(removal_effect)").first()
    credit_expr = f"removal_effect * {double_literal(n_converted / total_effect)} AS credited_conversions"
    return effects.selectExpr("*", credit_expr)


def _aggregate_states(transitions: DataFrame) -> DataFrame:
    """Count each state's visits and conversions (incoming minus outgoing converting steps)."""
    incoming = transitions.selectExpr("target AS state", "n", "n_converting")
    outgoing = transitions.selectExpr(
        "source AS state", "-n_converting AS n_converting"
    )
    totals = aliased_columns(n_visits="sum(n)", n_conversions="sum(n_converting)")
    return (
        union_by_name([incoming, outgoing])
        .where("state IS NOT NULL")
        .groupBy("state")
        .agg(*totals)
    )


def _solve(states: DataFrame, transitions: DataFrame, n_blocks: int) -> DataFrame:
    """Compute each state's expected `returns` to itself and conversion probability (`success`)."""

    def solve_block(
        key: tuple, nodes: pd.DataFrame, edges: pd.DataFrame
    ) -> pd.DataFrame:
        nodes = nodes.sort_values("state")
        get_indices = pd.Index(nodes["state"]).get_indexer
        source = get_indices(edges["source"])
        target = get_indices(edges["target"])
        # Scaling by the square roots of the visits preserves the diagonal and reduces the norm to 1.
        sqrt_visits = np.sqrt(nodes["n_visits"].to_numpy())
        weights = edges["n"].to_numpy() / sqrt_visits[source] / sqrt_visits[target]
        matrix = sparse.SparseMatrix(source, target, weights)
        success = (
            matrix.solve(nodes["n_conversions"].to_numpy()[None] / sqrt_visits)[0]
            / sqrt_visits
        )

        indices = np.arange(key[0], len(nodes), n_blocks)
        returns = []
        batch_size = _NUMBERS_AT_ONCE // (len(edges) + len(nodes)) + 1
        for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
            diagonal_mask = batch[:, None] == np.arange(len(nodes))
            returns.extend(matrix.solve(diagonal_mask.astype(float))[diagonal_mask])
        return nodes.iloc[indices][["state", "n_visits"]].assign(
            returns=returns, success=success[indices]
        )

    nodes, edges = (
        with_columns(df, block=f"explode(sequence(0, {n_blocks - 1}))")
        .repartition(n_blocks, "block")
        .groupBy("block")
        for df in (states, transitions.where("source IS NOT NULL"))
    )
    schema = "state long, n_visits long, returns double, success double"
    return nodes.cogroup(edges).applyInPandas(solve_block, schema)


def _solve_distributed(
    states: DataFrame, transitions: DataFrame, n_states: int
) -> DataFrame:
    """Like `_solve`, but uses joins so that no task holds all transitions.

    `side` identifies the right-hand side being solved, and is null for the `success` vector.
    """
    spark = states.sparkSession
    states = materialize(with_columns(states, root="sqrt(n_visits)"), "markov-states")
    for endpoint in ("source", "target"):
        transitions = transitions.join(
            states.selectExpr(f"state AS {endpoint}", f"root AS {endpoint}_root"),
            endpoint,
        )
    weights = transitions.selectExpr(
        "source", "target", "n / source_root / target_root AS weight"
    )
    weights = materialize(weights, "markov-chances")
    unit_vectors = states.selectExpr("state AS side", "state", "1D AS value")
    rhs = union_by_name(
        [unit_vectors, states.selectExpr("state", "n_conversions / root AS value")]
    )

    n_blocks = n_states**2 // _ENTRIES_AT_ONCE + 1
    folder = scratch_folder(spark, "markov-solved")
    paths = [f"{folder}/{block}" for block in range(n_blocks)]
    for block, path in enumerate(paths):
        with temporary_scratch(spark):
            block_rhs = rhs.where(f"pmod(xxhash64(side), {n_blocks}) = {block}")
            write_parquet(
                solve_by_joins(weights, block_rhs).where("nvl(side = state, true)"),
                path,
            )
    aggregates = aliased_columns(
        returns="max(nvl2(side, value, NULL))", success="max(nvl2(side, NULL, value))"
    )
    solved = (
        spark.read.parquet(*paths)
        .groupBy("state")
        .agg(*aggregates)
        .join(states, "state")
    )
    return solved.selectExpr(
        "state", "n_visits", "returns", "success / root AS success"
    )
