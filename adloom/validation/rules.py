"""Column validation rules: named predicates that every value in a column must satisfy."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.sql import comma_separated, aliased_columns, quoted

log = logging.getLogger(__name__)

# A rule maps a column to a boolean expression. Boolean pandas UDFs also qualify.
Rule = Callable[[Column], Column]


class ColumnRule(NamedTuple):
    """A rule with an explicit target column, for when the rule and column names differ."""

    column: str
    rule: Rule


Rules = Mapping[str, Rule | ColumnRule]


def is_integer(value: Column) -> Column:
    """Check whether a value is numeric with no fractional part. Nulls and strings don't pass."""
    is_numeric = F.typeof(value).rlike(
        "^(tinyint|smallint|int|bigint|float|double|decimal.*)$"
    )
    return is_numeric & (value.try_cast("double") % 1 == 0)


def is_string(value: Column) -> Column:
    return (F.typeof(value) == "string") & value.isNotNull()


def evaluate_rule(df: DataFrame, name: str, rule: Rule | ColumnRule) -> Column:
    """Return a column that is true if a row passes, false if it fails and null if the rule raises.

    A null condition or a missing column counts as a failure. A rule that can't be built yields
    null for every row. So does a Python UDF that raises on any row, as that fails its whole task.
    """
    column, rule = _to_column_rule(name, rule)
    if column not in df.columns:
        return F.lit(False)
    try:
        is_valid = F.coalesce(rule(F.col(column)), F.lit(False))
        probe_df = df.where(is_valid)
        if (
            "PythonUDF"
            in probe_df._jdf.queryExecution().analyzed().condition().toJSON()
        ):
            probe_df.count()
    except Exception as error:
        # Read the column without the rule so that input and cluster errors still propagate.
        df.select(F.count(column)).first()
        log.warning("the rule %s raised: %s", name, error)
        return F.lit(None).cast("boolean")
    # `try_to_binary` returns null on any error in its argument. The always-true condition stops
    # Spark from hoisting the rule's subexpressions and evaluating them outside that guard.
    guarded_result = F.when(F.hash(column) % 2 < 2, is_valid.cast("string"))
    return F.try_to_binary(guarded_result, F.lit("utf-8")) == F.lit(b"true")


def check_rule_sets(
    df: DataFrame, rule_sets: Mapping[str, Rules], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate every rule and rule set for each group of rows in a single pass.

    The verdict is 'pass', 'invalid_values', 'missing_column', or 'rule_error' if the rule raises
    at build or execution time. A failing rule doesn't affect the verdicts of other rules.
    """
    rules = {
        (set_name, name): rule
        for set_name in rule_sets
        for name, rule in rule_sets[set_name].items()
    }
    count_aliases = {key: f"n_bad_{index}" for index, key in enumerate(rules)}
    result_columns = [
        evaluate_rule(df, key[1], rule).alias(count_aliases[key])
        for key, rule in rules.items()
    ]
    count_exprs = {
        c: f"if(count({c}) = count(*), count_if(NOT {c}), NULL)"
        for c in count_aliases.values()
    }
    counts_df = (
        df.select(*by, *result_columns)
        .groupBy(*by)
        .agg(*aliased_columns(n_rows="count(*)", **count_exprs))
    )

    def build_result_struct(set_name: str, name: str) -> str:
        count, (column, _) = count_aliases[set_name, name], _to_column_rule(
            name, rules[set_name, name]
        )
        verdict = (
            f"nvl2({count}, if({count} > 0, 'invalid_values', 'pass'), 'rule_error')"
        )
        if column not in df.columns:
            count = "bigint(NULL)"
            verdict = "'missing_column'"
        fields = f"{quoted(name)} AS column_name, n_rows, {count} AS n_bad, {verdict} AS verdict"
        return f"struct({fields})"

    stack_args = (
        f"{quoted(set_name)}, array({comma_separated(build_result_struct(set_name, name) for name in rule_set)})"
        for set_name, rule_set in rule_sets.items()
    )
    unpivot_expr = (
        f"stack({len(rule_sets)}, {comma_separated(stack_args)}) AS (rule_set, found)"
    )
    unpivoted_df = counts_df.selectExpr(*by, unpivot_expr)
    set_valid_expr = "forall(found, finding -> finding.verdict = 'pass') AS set_valid"
    return unpivoted_df.selectExpr(*by, "rule_set", "inline(found)", set_valid_expr)


def _to_column_rule(name: str, rule: Rule | ColumnRule) -> ColumnRule:
    return rule if isinstance(rule, ColumnRule) else ColumnRule(name, rule)
