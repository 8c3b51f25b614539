"""Demographics tab: child vs. adult cases, and risk and adherence by sex."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.conditions import rollup_label, coalesce_zero, sum_if
from epimart.functions.rates import percent
from epimart.marts.demographic import filter_adults
from epimart.operators.rows import sum_by
from epimart.vocabulary import (
    ADULT,
    AGE_GROUP,
    CASES,
    CHILD,
    RECOVERED,
    SEX,
    SUCCESSES,
    TOTAL_CASES,
    TREATED,
    YEAR,
)


def child_ratio(cells: DataFrame) -> DataFrame:
    """Compare child and adult cases per year and for ALL years. The standard fact table double-counts children."""
    totals = cells.rollup(YEAR).agg(
        coalesce_zero(sum_if(F.col(AGE_GROUP) == CHILD, CASES)).alias("child_cases"),
        coalesce_zero(sum_if(F.col(AGE_GROUP) == ADULT, CASES)).alias("adult_cases"),
    )
    child_cases = F.col("child_cases")
    adult_cases = F.col("adult_cases")
    return totals.select(
        rollup_label(YEAR).alias("periode"),
        child_cases,
        adult_cases,
        percent(child_cases, child_cases + adult_cases).alias("child_share"),
        F.try_divide(child_cases, adult_cases).alias("child_to_adult"),
    )


def gender_risk(cells: DataFrame) -> DataFrame:
    """Compute adult case share, recovery rate and treatment success rate by sex across all years."""
    totals = sum_by(
        filter_adults(cells),
        [AGE_GROUP, SEX],
        RECOVERED,
        SUCCESSES,
        TREATED,
        total_kasus=CASES,
    )
    adult_cases = F.sum(TOTAL_CASES).over(Window.partitionBy(AGE_GROUP))
    return totals.select(
        SEX,
        TOTAL_CASES,
        percent(TOTAL_CASES, adult_cases).alias("case_share"),
        percent(RECOVERED, TOTAL_CASES).alias("recovery_rate"),
        percent(SUCCESSES, TREATED).alias("success_rate"),
    )


def adherence_gap(cells: DataFrame) -> DataFrame:
    """Compute treated adults minus treatment successes by sex and year. The gap can be negative."""
    return (
        sum_by(filter_adults(cells), [SEX, YEAR], treated=TREATED, successes=SUCCESSES)
        .withColumn("gap", F.col("treated") - F.col("successes"))
        .withColumn("gap_rate", percent("gap", "treated"))
    )
