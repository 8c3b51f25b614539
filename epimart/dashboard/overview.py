"""Overview tab: headline figures, growth, hotspots and burden concentration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import rollup_label
from epimart.functions.rates import percent
from epimart.marts.trend import previous_year_value
from epimart.operators.ordering import histogram, with_running_totals, with_rank
from epimart.operators.rows import sum_by, sum_exprs
from epimart.runtime.scratch import stage
from epimart.star.cells import aggregate_regional_totals
from epimart.vocabulary import (
    CASES,
    CODE,
    DEATHS,
    MEASURES,
    PROVINCE_CODE,
    RECOVERED,
    TOTAL_CASES,
    YEAR,
)


def headline_figures(cells: DataFrame) -> DataFrame:
    """Compute region counts, measure totals, and recovery and mortality rates per year and for ALL years."""
    totals = (
        aggregate_regional_totals(cells)
        .rollup(YEAR)
        .agg(F.count_distinct(CODE).alias("regions"), *sum_exprs(*MEASURES))
    )
    return totals.select(
        rollup_label(YEAR).alias("periode"),
        "regions",
        *MEASURES,
        percent(RECOVERED, CASES).alias("recovery_rate"),
        percent(DEATHS, CASES).alias("mortality_rate"),
    )


def yearly_growth(yearly: DataFrame) -> DataFrame:
    """Compute year-over-year case growth per region; null if the previous calendar year is missing."""
    return (
        yearly.select(
            CODE,
            YEAR,
            TOTAL_CASES,
            previous_year_value(TOTAL_CASES).alias("previous_kasus"),
        )
        .withColumn("case_change", F.col(TOTAL_CASES) - F.col("previous_kasus"))
        .withColumn("growth_rate", percent("case_change", "previous_kasus"))
    )


def hotspots(yearly: DataFrame, top: int = 5) -> DataFrame:
    """Return each region's cases and rank within its province for its first and last years.

    A region is flagged as emerging if its rank improved and its last rank is at most `top`.
    """
    totals = stage(yearly.select(CODE, PROVINCE_CODE, YEAR, TOTAL_CASES))
    first_last_metrics = (
        with_rank(totals, "rank", TOTAL_CASES, [PROVINCE_CODE, YEAR])
        .groupBy(CODE, PROVINCE_CODE)
        .agg(
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            F.min_by(TOTAL_CASES, YEAR).alias("first_kasus"),
            F.max_by(TOTAL_CASES, YEAR).alias("last_kasus"),
            F.min_by("rank", YEAR).alias("first_rank"),
            F.max_by("rank", YEAR).alias("last_rank"),
        )
    )
    last_rank = F.col("last_rank")
    return first_last_metrics.withColumn(
        "emerging", (last_rank <= top) & (last_rank < F.col("first_rank"))
    )


def concentration(yearly: DataFrame) -> DataFrame:
    """For each region and year, compute the cumulative case share of regions with at least as many cases."""
    totals = stage(yearly.select(YEAR, CODE, TOTAL_CASES))
    case_histogram = histogram(totals, TOTAL_CASES, [YEAR])
    running_totals = with_running_totals(
        case_histogram.withColumn("cases", F.col("frequency") * F.col(TOTAL_CASES)),
        TOTAL_CASES,
        {"regions_at_or_above": "frequency", "cumulative_kasus": "cases"},
        by=[YEAR],
        descending=True,
    )
    annual_totals = sum_by(totals, [YEAR], cases_of_year=TOTAL_CASES)
    concentration_curve = running_totals.join(F.broadcast(annual_totals), YEAR)
    return totals.join(concentration_curve, [YEAR, TOTAL_CASES]).select(
        *totals.columns,
        "regions_at_or_above",
        "cumulative_kasus",
        percent("cumulative_kasus", "cases_of_year").alias("cumulative_share"),
    )
