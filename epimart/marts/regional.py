"""The regional mart, used by most reports, and the high-burden mart derived from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import classify
from epimart.functions.rates import exact_percent
from epimart.operators.ordering import with_rank_and_number
from epimart.rules import (
    BURDEN_TIERS,
    MART_FIRST_YEAR,
    MART_MIN_CASES,
    REPORT_YEAR,
    BurdenTiers,
)
from epimart.runtime.scratch import stage
from epimart.star.cells import REGION_YEAR_LABELS, aggregate_regional_totals
from epimart.vocabulary import (
    CASES,
    CODE,
    DEATHS,
    MORTALITY_RATE,
    REGION_NAME,
    RANK,
    RECOVERED,
    RECOVERY_RATE,
    TOTAL_CASES,
    TOTAL_DEATHS,
    TOTAL_RECOVERED,
    YEAR,
)

OUTCOME_TOTALS = {TOTAL_CASES: CASES, TOTAL_RECOVERED: RECOVERED, TOTAL_DEATHS: DEATHS}

# Names of the burden tiers, from priority 1 to priority 4.
TIER_NAMES = ("VERY HIGH", "HIGH", "MEDIUM", "LOW")

# Placeholder used for every region because the reports contain no population data.
NOMINAL_POPULATION = 100000


def aggregate_region_years(
    cells: DataFrame, first_year: int = MART_FIRST_YEAR, min_cases: int = MART_MIN_CASES
) -> DataFrame:
    """Aggregate cases, recoveries, deaths and rates for each region and year above `min_cases`.

    Accepts cells or regional totals and returns the mart rows before ranking and ID assignment.
    Case totals include children, although they have no reported outcomes. Rates are not capped.
    """
    totals = aggregate_regional_totals(cells).filter(
        f"{CASES} > {min_cases} AND {YEAR} >= {first_year}"
    )
    alias_exprs = (f"{measure} AS {total}" for total, measure in OUTCOME_TOTALS.items())
    return totals.selectExpr(*REGION_YEAR_LABELS, *alias_exprs).withColumns(
        {
            RECOVERY_RATE: exact_percent(TOTAL_RECOVERED, TOTAL_CASES),
            MORTALITY_RATE: exact_percent(TOTAL_DEATHS, TOTAL_CASES),
        }
    )


def region_mart(yearly: DataFrame, last_id: int = 0) -> DataFrame:
    """Rank `aggregate_region_years` rows by cases within each year and assign IDs from `last_id` + 1."""
    ranked = with_rank_and_number(
        stage(yearly), TOTAL_CASES, [CODE], [YEAR], after=last_id
    )
    return ranked.select(
        F.col("number").alias("region_id"), *yearly.columns, F.col("rank").alias(RANK)
    )


def burden_tier(tiers: BurdenTiers = BURDEN_TIERS) -> Column:
    """Return the name of the highest tier whose threshold total_kasus exceeds, or null if none."""
    return classify(
        {
            name: F.col(TOTAL_CASES) > threshold
            for name, threshold in zip(TIER_NAMES, tiers)
        }
    )


def burden_priority(tiers: BurdenTiers = BURDEN_TIERS) -> Column:
    """Return the burden tier as a priority level from 1 (most urgent) to 4."""
    return classify(
        {
            level: F.col(TOTAL_CASES) > threshold
            for level, threshold in enumerate(tiers, 1)
        }
    )


def high_burden_mart(
    yearly: DataFrame,
    year: int = REPORT_YEAR,
    tiers: BurdenTiers = BURDEN_TIERS,
    population: int = NOMINAL_POPULATION,
) -> DataFrame:
    """Return regions in the top two tiers for `year`, assigning burden_id in descending order of cases.

    Incidence is a percentage of a fixed nominal population, so it only rescales the case total.
    """
    high_burden = yearly.filter(
        (F.col(YEAR) == year) & (F.col(TOTAL_CASES) > tiers.high)
    )
    staged = stage(high_burden.select(CODE, REGION_NAME, YEAR, TOTAL_CASES))
    return with_rank_and_number(staged, TOTAL_CASES, [CODE]).select(
        F.col("number").alias("burden_id"),
        CODE,
        REGION_NAME,
        YEAR,
        exact_percent(TOTAL_CASES, population).alias("incidence_rate"),
        F.lit(population).alias("population_estimate"),
        burden_tier(tiers).alias("burden_category"),
        burden_priority(tiers).alias("priority_level"),
    )
