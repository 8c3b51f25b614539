"""Exact quantiles for large tables. Spark's `percentile` buffers all distinct values in one task."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.75)

# Tukey's rule: outliers lie more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5

_NUM_BINS = 256


class _Bin(NamedTuple):
    """A histogram bin of `size` values in [`low`, `high`]. `before` counts the values below `low`."""

    low: float
    high: float
    size: int
    before: int = 0


def exact_quantiles(
    rows: DataFrame, value: str, *fractions: float
) -> tuple[float | None, ...]:
    """Return linearly interpolated quantiles of a column of finite values, or None for each if all are null.

    Uses histogram refinement instead of a sort. Each pass splits the range containing a target
    position into 256 bins and narrows to the matching bin, until it has one distinct value. This
    takes a few scans regardless of distribution or ties, so pass a stored or staged table.
    """
    values_df = rows.select(F.col(value).cast("double").alias("x"))
    root_bin = _Bin(*values_df.selectExpr("min(x)", "max(x)", "count(x)").first())
    if not root_bin.size:
        return (None,) * len(fractions)
    positions = [fraction * (root_bin.size - 1) for fraction in fractions]
    bin_by_index = {
        index: root_bin
        for position in positions
        for index in (math.floor(position), math.ceil(position))
    }
    while bins_to_split := {
        bin_ for bin_ in bin_by_index.values() if bin_.low < bin_.high
    }:
        for child in _split_bins(values_df, sorted(bins_to_split)):
            bin_by_index |= {
                index: child
                for index in bin_by_index
                if 0 <= index - child.before < child.size
            }

    def interpolate(position: float) -> float:
        lower = bin_by_index[math.floor(position)].low
        upper = bin_by_index[math.ceil(position)].low
        return lower + (upper - lower) * (position % 1)

    return tuple(map(interpolate, positions))


def quartile_fences(
    q1: Column, q3: Column, iqr_multiplier: float = IQR_MULTIPLIER
) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences. Values outside them are outliers."""
    margin = iqr_multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def _split_bins(values_df: DataFrame, parents: list[_Bin]) -> list[_Bin]:
    """Split each parent into equal-width bins in a single scan and return the non-empty ones."""
    when_clauses = " ".join(
        f"WHEN x BETWEEN {low!r}D AND {high!r}D"
        f" THEN {index * _NUM_BINS} + least(floor((x - {low!r}D) / {high - low!r}D * {_NUM_BINS}), {_NUM_BINS - 1})"
        for index, (low, high, _, _) in enumerate(parents)
    )
    binned_df = values_df.selectExpr("x", f"CASE {when_clauses} END AS bin").filter(
        "bin IS NOT NULL"
    )
    bin_stats_df = binned_df.groupBy("bin").agg(F.min("x"), F.max("x"), F.count("*"))
    children = []
    offsets = [parent.before for parent in parents]
    for bin_id, low, high, size in sorted(bin_stats_df.collect()):
        children.append(_Bin(low, high, size, before=offsets[bin_id // _NUM_BINS]))
        offsets[bin_id // _NUM_BINS] += size
    return children
