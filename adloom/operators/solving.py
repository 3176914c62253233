"""Distributed `functions.sparse` solver for `x - A x = b`, for matrices too large for one task."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from adloom.functions.sparse import DIRECTIONS_KEPT, TOLERANCE
from adloom.functions.sql import double_literal, aliased_columns
from adloom.operators.rows import union_by_name
from adloom.session import materialize


def solve_by_joins(matrix: DataFrame, rhs: DataFrame) -> DataFrame:
    """Solve for each right-hand side `b` using the generalized conjugate residual (GCR) method.

    `matrix` holds each entry's row (`source`), column (`target`) and `weight`. `rhs` and the result
    hold a `value` per right-hand side (`side`) and `state`. Missing entries are 0.
    """
    tolerance_expr = f"{double_literal(TOLERANCE**2)} * value * value AS small_enough"
    active_df = rhs.selectExpr(
        "side", "state", tolerance_expr, "0D AS x", "value AS residual"
    )
    solutions = []
    for iteration in count():
        iteration_df = materialize(
            _run_gcr_iteration(matrix, active_df, iteration), "solver-step"
        )
        solutions.append(
            iteration_df.where("NOT is_open").selectExpr("side", "state", "x AS value")
        )
        active_df = iteration_df.where("is_open").drop("is_open")
        if active_df.isEmpty():
            return union_by_name(solutions)


def _run_gcr_iteration(matrix: DataFrame, df: DataFrame, iteration: int) -> DataFrame:
    """Update `x` along a new search direction, storing it and its image in place of the oldest."""
    residuals = df.selectExpr("side", "state AS target", "residual")
    products = matrix.join(residuals, "target").selectExpr(
        "side", "source AS state", "weight * residual AS product"
    )
    value_cols = [*df.drop("side", "state").columns, "product"]
    sums = aliased_columns(**{name: f"nvl(sum({name}), 0D)" for name in value_cols})
    df = union_by_name([df, products]).groupBy("side", "state").agg(*sums)

    used_slots = range(min(iteration, DIRECTIONS_KEPT))
    current_slot = iteration % DIRECTIONS_KEPT
    projections = [
        f"{_dot('residual - product', f'image_{n}')} AS overlap_{n}" for n in used_slots
    ]
    direction = " - ".join(
        ["residual", *(f"overlap_{n} * direction_{n}" for n in used_slots)]
    )
    image = " - ".join(
        ["residual - product", *(f"overlap_{n} * image_{n}" for n in used_slots)]
    )
    df = df.selectExpr("*", *projections).select(
        "*", *aliased_columns(direction=direction, image=image)
    )
    squared_norm = _dot("image", "image")
    step_cols = aliased_columns(
        length=f"sqrt({squared_norm})",
        step=f"{_dot('residual', 'image')} / {squared_norm}",
    )
    df = df.select("*", *step_cols).selectExpr(
        "side",
        "state",
        "small_enough",
        "x + step * direction AS x",
        "residual - step * image AS residual",
        f"direction / length AS direction_{current_slot}",
        f"image / length AS image_{current_slot}",
        *(
            f"{name}_{n}"
            for n in used_slots
            if n != current_slot
            for name in ("direction", "image")
        ),
    )
    unconverged_expr = (
        f"{_dot('residual', 'residual')} > {_dot('small_enough', '1')} AS is_open"
    )
    return df.selectExpr("*", unconverged_expr)


def _dot(a: str, b: str) -> str:
    return f"sum(({a}) * ({b})) OVER (PARTITION BY side)"
