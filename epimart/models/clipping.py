"""Iterative IQR clipping, which detects outliers masked by more extreme ones."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.functions.numbers import lookup
from epimart.operators.ordering import histogram, with_running_totals
from epimart.operators.quantiles import QUARTILES, quartile_fences
from epimart.operators.rows import create_literal_df
from epimart.runtime.scratch import stage
from epimart.vocabulary import TOTAL_CASES, YEAR


class _PositionRange(NamedTuple):
    """Inclusive range of sorted positions covering a year's remaining totals."""

    first: int
    last: int


def clip_outliers_iteratively(totals: DataFrame) -> DataFrame:
    """Repeatedly remove `aggregate_yearly_totals` rows outside their year's IQR fences until stable.

    Returns the removed totals with their `side` and the iteration that removed them. The remaining
    totals always form a contiguous range in sorted order, so they are sorted once and each
    iteration only scans the distinct totals to narrow each year's range.
    """
    staged = stage(totals)
    frequencies = histogram(staged, TOTAL_CASES, [YEAR])
    positions = stage(
        with_running_totals(
            frequencies, TOTAL_CASES, {"last_position": "frequency"}, [YEAR]
        )
    )
    ranges = _collect_position_ranges(positions)
    removed_ranges = []
    iteration = 0
    while ranges:
        iteration += 1
        narrowed_ranges = _collect_position_ranges(
            _filter_within_fences(positions, ranges)
        )
        for year, bounds in narrowed_ranges.items():
            removed_ranges.append(
                (year, ranges[year].first, bounds.first - 1, "LOW", iteration)
            )
            removed_ranges.append(
                (year, bounds.last + 1, ranges[year].last, "HIGH", iteration)
            )
        ranges = {
            year: bounds
            for year, bounds in narrowed_ranges.items()
            if bounds != ranges[year]
        }

    schema = (
        f"{YEAR} int, cut_from bigint, cut_to bigint, side string, removed_in_round int"
    )
    outliers = positions.join(
        create_literal_df(totals.sparkSession, removed_ranges, schema), YEAR
    ).filter(F.col("last_position").between(F.col("cut_from"), F.col("cut_to")))
    return staged.join(outliers, [YEAR, TOTAL_CASES]).select(
        *staged.columns, "side", "removed_in_round"
    )


def _filter_within_fences(
    positions: DataFrame, ranges: dict[int, _PositionRange]
) -> DataFrame:
    """Return the distinct totals in each of `ranges` that lie within that range's IQR fences."""
    first = lookup(YEAR, {year: bounds.first for year, bounds in ranges.items()})
    last = lookup(YEAR, {year: bounds.last for year, bounds in ranges.items()})
    remaining = positions.filter(F.col("last_position").between(first, last))
    q1, q3 = (
        _interpolate_total_at(first + fraction * (last - first))
        for fraction in QUARTILES
    )
    lower, upper = quartile_fences(q1, q3)
    yearly_fences = remaining.groupBy(YEAR).agg(
        lower.alias("lower"), upper.alias("upper")
    )
    with_fences = remaining.join(F.broadcast(yearly_fences), YEAR)
    return with_fences.filter(
        F.col(TOTAL_CASES).between(F.col("lower"), F.col("upper"))
    )


def _interpolate_total_at(position: Column) -> Column:
    """Return an aggregate expression for the total at a sorted position, interpolating if fractional."""
    last_position = F.col("last_position")
    total = F.col(TOTAL_CASES)
    lower = F.min(F.when(last_position >= F.floor(position), total))
    upper = F.min(F.when(last_position >= position, total))
    return lower + (upper - lower) * F.max(position % 1)


def _collect_position_ranges(positions: DataFrame) -> dict[int, _PositionRange]:
    """Return each year's position range, collecting only one row per year to the driver."""
    yearly_bounds = positions.groupBy(YEAR).agg(
        F.expr("min(last_position - frequency + 1)"), F.max("last_position")
    )
    return {
        year: _PositionRange(first, last)
        for year, first, last in yearly_bounds.collect()
    }
