"""Time series lookups: lagged values, moving averages and monthly estimates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epimart.functions.seasons import monthly_estimate, explode_months
from epimart.shortcuts import read_case_totals
from epimart.vocabulary import CODE, MONTH, TOTAL_CASES, YEAR


def previous_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each yearly case total with the region's previous total, even across missing years."""
    region_window = Window.partitionBy(CODE).orderBy(YEAR)
    return read_case_totals(spark, data_dir).withColumns(
        {
            "previous_year": F.lag(YEAR).over(region_window),
            "previous_kasus": F.lag(TOTAL_CASES).over(region_window),
        }
    )


def three_report_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's moving average over the current and up to two preceding yearly totals."""
    rolling_window = Window.partitionBy(CODE).orderBy(YEAR).rowsBetween(-2, 0)
    return read_case_totals(spark, data_dir).withColumn(
        "mean_kasus", F.avg(TOTAL_CASES).over(rolling_window)
    )


def mean_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average monthly cases per region and year, rounded half to even to an integer."""
    monthly_mean = monthly_estimate(TOTAL_CASES, F.lit(1), amplitude=0)
    return read_case_totals(spark, data_dir).withColumn("kasus_bulanan", monthly_mean)


def seasonal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each region's cases at the seasonal peak (March) and trough (September)."""
    return read_case_totals(spark, data_dir).withColumns(
        {
            "busiest_month": monthly_estimate(TOTAL_CASES, F.lit(3)),
            "quietest_month": monthly_estimate(TOTAL_CASES, F.lit(9)),
        }
    )


def monthly_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate the separately reported yearly case totals into twelve monthly estimates."""
    monthly = read_case_totals(spark, data_dir).withColumn(MONTH, explode_months())
    return monthly.withColumn(
        "kasus_bulanan", monthly_estimate(TOTAL_CASES, F.col(MONTH))
    )
