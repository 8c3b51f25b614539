"""Numeric helper expressions for the models."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip(value: Column, low: float, high: float) -> Column:
    """Clip `value` to the range [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def stable_mean(value: Column) -> Column:
    """Compute a deterministic mean using nine-place decimals. Summing doubles would depend on row order."""
    return F.avg(value.cast("decimal(18,9)")).cast("double")


def lookup(key: str, values: Mapping[int, float]) -> Column:
    """Look up a model parameter by the integer column `key`. Return null for missing keys."""
    entries = ", ".join(
        f"{map_key}, {float(value)!r}D" for map_key, value in values.items()
    )
    return F.expr(f"try_element_at(CAST(map({entries}) AS map<int, double>), {key})")
