"""Spreadsheet-style pivot tables for each measure, with regions as rows and years as columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import sum_if
from epimart.rules import REPORTING_YEARS, YearRange
from epimart.vocabulary import CODE, MEASURES, REGION_NAME, YEAR


def pivot_measures(totals: DataFrame, years: YearRange = REPORTING_YEARS) -> DataFrame:
    """Pivot to one row per measure and region, with a column per year (e.g. y2019) and a `total`.

    Years with no fact rows are null. Each measure's total row has a null region code and name.
    """
    unpivoted = totals.unpivot(
        [CODE, REGION_NAME, YEAR], list(MEASURES), "measure", "amount"
    )
    year_sums = (
        sum_if(F.col(YEAR) == year, "amount").alias(f"y{year}")
        for year in range(years.first, years.last + 1)
    )
    grouped = unpivoted.groupingSets(
        [["measure", CODE, REGION_NAME], ["measure"]], "measure", CODE, REGION_NAME
    )
    return grouped.agg(*year_sums, F.sum("amount").alias("total"))
