"""Checks of each region against its own history. Each window partition holds one row per year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.conditions import classify
from epimart.operators.quantiles import IQR_MULTIPLIER, QUARTILES, quartile_fences
from epimart.sources.raw import pivot_cases_by_sex
from epimart.vocabulary import CODE, TOTAL_CASES, YEAR


def find_copied_years(cases: DataFrame) -> DataFrame:
    """Return region-years whose male and female case counts repeat the previous year's, with the original year."""
    partition_columns = [CODE, "male_cases", "female_cases"]
    same_counts_window = Window.partitionBy(*partition_columns).orderBy(YEAR)
    repeats_previous_year = (
        F.lag(YEAR).over(same_counts_window).eqNullSafe(F.col(YEAR) - 1)
    )
    return (
        pivot_cases_by_sex(cases)
        .withColumn("fresh_year", F.when(~repeats_previous_year, F.col(YEAR)))
        .withColumn("original_year", F.max("fresh_year").over(same_counts_window))
        .filter(F.isnull("fresh_year"))
        .drop("fresh_year")
    )


def find_count_spikes(
    totals: DataFrame, min_years: int = 5, fence_width: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows of `aggregate_yearly_totals` that fall outside the IQR fences of their region's history."""
    region_window = Window.partitionBy(CODE)
    totals_with_stats = totals.withColumns(
        {
            "years": F.count("*").over(region_window),
            "quartiles": F.percentile(TOTAL_CASES, list(QUARTILES)).over(region_window),
        }
    )
    total = F.col(TOTAL_CASES)
    quartiles = F.col("quartiles")
    lower_fence, upper_fence = quartile_fences(quartiles[0], quartiles[1], fence_width)
    classified_totals = totals_with_stats.filter(F.col("years") >= min_years).select(
        *totals.columns,
        lower_fence.alias("lower_fence"),
        upper_fence.alias("upper_fence"),
        classify({"HIGH": total > upper_fence, "LOW": total < lower_fence}).alias(
            "side"
        ),
    )
    return classified_totals.dropna(subset="side")
