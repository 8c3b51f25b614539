"""Conditional labels, conditional aggregates and null handling."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Label = str | int


def classify(rules: Mapping[Label, Column], default: Label | None = None) -> Column:
    """Return the label of the first matching rule, or `default`. Null conditions count as false."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def sum_if(condition: Column, column: str) -> Column:
    """Sum `column` over the rows matching `condition`, or return null if none match."""
    return F.sum(F.when(condition, F.col(column)))


def coalesce_zero(value: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def alert_level(high_mortality: Column, low_recovery: Column) -> Column:
    """Return DANGER if both conditions are true, WARNING if only one is, otherwise null."""
    return classify(
        {
            "DANGER": high_mortality & low_recovery,
            "WARNING": high_mortality | low_recovery,
        }
    )


def rollup_label(column: str) -> Column:
    """Cast a grouping column to string, replacing the nulls in rollup rows with ALL."""
    return F.coalesce(F.col(column).cast("string"), F.lit("ALL"))


def pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator to block predicate pushdown through it.

    When Spark pushes a filter down, it inlines the column's full expression at every reference.
    That duplicates work and can generate a method too large for the JVM to compile.
    """
    return F.explode(F.array(value))
