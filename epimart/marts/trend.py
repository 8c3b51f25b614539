"""The monthly trend mart."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.rates import exact_growth
from epimart.functions.seasons import (
    SEASONAL_AMPLITUDE,
    monthly_estimate,
    explode_months,
)
from epimart.vocabulary import CODE, MONTH, TOTAL_CASES, TOTAL_RECOVERED, YEAR


def previous_year_value(column: str) -> Column:
    """Return the previous year's value, or null if missing. Rows must be unique by region and year."""
    region_window = Window.partitionBy(CODE).orderBy(YEAR)
    return F.when(
        F.lag(YEAR).over(region_window) == F.col(YEAR) - 1,
        F.lag(column).over(region_window),
    )


def trend_mart(yearly: DataFrame, amplitude: float = SEASONAL_AMPLITUDE) -> DataFrame:
    """Build twelve monthly estimates per region and year, with MoM and YoY case growth.

    Growth is null when the comparison month falls in a missing year. Monthly values are derived
    from yearly totals, so the only window function runs before the rows are exploded into months.
    """
    monthly = yearly.withColumn(
        "last_year", previous_year_value(TOTAL_CASES)
    ).withColumn(MONTH, explode_months())
    month = F.col(MONTH)
    previous_month = F.expr(f"if({MONTH} = 1, 12, {MONTH} - 1)")
    previous_month_yearly_total = F.expr(f"if({MONTH} = 1, last_year, {TOTAL_CASES})")
    estimate = partial(monthly_estimate, amplitude=amplitude)
    estimates = monthly.select(
        CODE,
        YEAR,
        MONTH,
        estimate(TOTAL_CASES, month).alias(TOTAL_CASES),
        estimate(TOTAL_RECOVERED, month).alias(TOTAL_RECOVERED),
        estimate(previous_month_yearly_total, previous_month).alias("a_month_ago"),
        estimate("last_year", month).alias("a_year_ago"),
    )
    growth_rates = {
        "mom_growth_rate": exact_growth(TOTAL_CASES, "a_month_ago"),
        "yoy_growth_rate": exact_growth(TOTAL_CASES, "a_year_ago"),
    }
    return estimates.withColumns(growth_rates).drop("a_month_ago", "a_year_ago")
