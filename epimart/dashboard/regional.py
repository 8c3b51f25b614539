"""Regional dashboard tab: scorecards, bottlenecks, priorities and an urban/rural comparison."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.conditions import classify
from epimart.functions.rates import is_rate_at_most, percent
from epimart.functions.text import area_type
from epimart.insights.reports import DETECTION, RECOVERY, TREATMENT
from epimart.marts.demographic import filter_adults
from epimart.operators.quantiles import exact_quantiles
from epimart.operators.rows import sum_by, sum_exprs
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.scratch import stage
from epimart.star.cells import aggregate_regional_totals
from epimart.vocabulary import (
    CASES,
    CODE,
    DEATHS,
    REGION_NAME,
    RECOVERED,
    SUCCESSES,
    SUSPECTS,
    TOTAL_CASES,
    TREATED,
    YEAR,
)

# Maps each care rate to its (numerator, denominator) columns.
CARE_RATES = {
    "detection_rate": (CASES, SUSPECTS),
    "treatment_rate": (TREATED, CASES),
    "success_rate": (SUCCESSES, TREATED),
    "mortality_rate": (DEATHS, CASES),
}


def compute_care_rates(cells: DataFrame) -> DataFrame:
    """Compute adult cases and `CARE_RATES` per region across all years. A zero denominator yields null."""
    return (
        filter_adults(cells)
        .groupBy(CODE, REGION_NAME)
        .agg(
            *sum_exprs(total_kasus=CASES),
            *(
                percent(F.sum(part), F.sum(whole)).alias(rate)
                for rate, (part, whole) in CARE_RATES.items()
            ),
        )
    )


def scorecard(cells: DataFrame) -> DataFrame:
    """Return the output of `compute_care_rates` with each region's share of all adult cases."""
    regions = stage(compute_care_rates(cells))
    case_share = percent(TOTAL_CASES, regions.agg(F.sum(TOTAL_CASES)).scalar())
    return regions.select(
        CODE, REGION_NAME, TOTAL_CASES, case_share.alias("case_share"), *CARE_RATES
    )


def bottlenecks(cascade: DataFrame) -> DataFrame:
    """Find each region's lowest-rate stage in `compute_cascade_counts` output. Ties go to the earlier stage."""
    weakest_stage = classify(
        {
            "DETECTION": is_rate_at_most(DETECTION, TREATMENT)
            & is_rate_at_most(DETECTION, RECOVERY),
            "TREATMENT": is_rate_at_most(TREATMENT, RECOVERY),
        },
        "RECOVERY",
    )
    return cascade.select(
        CODE,
        REGION_NAME,
        weakest_stage.alias("weakest_stage"),
        F.least(percent(*DETECTION), percent(*TREATMENT), percent(*RECOVERY)).alias(
            "weakest_rate"
        ),
        (percent(*DETECTION) - percent(*RECOVERY)).alias("detection_recovery_gap"),
    )


def priority_matrix(cells: DataFrame) -> DataFrame:
    """Assign regions with treated patients to quadrants split at the median caseload and success rate.

    Priority 1 is high caseload and low success, 2 high caseload only, 3 low success only and 4 neither.
    """
    totals = sum_by(cells, [CODE], TREATED, SUCCESSES, total_kasus=CASES).filter(
        F.col(TREATED) > 0
    )
    regions = stage(
        totals.select(
            CODE, TOTAL_CASES, percent(SUCCESSES, TREATED).alias("success_rate")
        )
    )
    medians = run_concurrently(
        cells.sparkSession,
        partial(exact_quantiles, regions, TOTAL_CASES, 0.5),
        partial(exact_quantiles, regions, "success_rate", 0.5),
    )
    median_cases, median_success = (
        F.lit(median).cast("double") for (median,) in medians
    )
    high_caseload = F.col(TOTAL_CASES) > median_cases
    low_success = F.col("success_rate") < median_success
    return regions.withColumns(
        {
            "median_kasus": median_cases,
            "median_success": median_success,
            "priority": classify(
                {1: high_caseload & low_success, 2: high_caseload, 3: low_success}, 4
            ),
        }
    )


def urban_rural(cells: DataFrame) -> DataFrame:
    """Aggregate region counts, cases and outcomes by year and area type (city or regency)."""
    totals = (
        aggregate_regional_totals(cells)
        .groupBy(YEAR, area_type(REGION_NAME).alias("area_type"))
        .agg(
            F.count("*").alias("regions"),
            *sum_exprs(RECOVERED, DEATHS, total_kasus=CASES),
        )
    )
    yearly_cases = F.sum(TOTAL_CASES).over(Window.partitionBy(YEAR))
    return totals.select(
        YEAR,
        "area_type",
        "regions",
        TOTAL_CASES,
        percent(TOTAL_CASES, yearly_cases).alias("case_share"),
        percent(RECOVERED, TOTAL_CASES).alias("recovery_rate"),
        percent(DEATHS, TOTAL_CASES).alias("mortality_rate"),
    )
