"""Ad hoc model queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from epimart.models.alerts import predict_alerts
from epimart.models.clipping import clip_outliers_iteratively
from epimart.models.estimates import impute_treated, rake_cases, smooth_mortality
from epimart.models.peers import cluster_peer_regions
from epimart.models.trends import forecast, fit_linear_trend
from epimart.rules import HELD_OUT_YEAR, REPORTING_YEARS, YearRange
from epimart.shortcuts import read_case_totals, read_cells, read_region_years
from epimart.sources.raw import ParquetSource, aggregate_yearly_totals
from epimart.tables import RAW_CASE_TOTALS


def region_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each region's yearly cases."""
    return fit_linear_trend(read_case_totals(spark, data_dir))


def case_forecast(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast each region's cases in `year` from the preceding years."""
    year_range = YearRange(REPORTING_YEARS.first, year)
    return forecast(
        aggregate_yearly_totals(
            ParquetSource(spark, data_dir), RAW_CASE_TOTALS, year_range
        ),
        year,
    )


def outliers_repeated_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case totals removed from each year by iterative IQR clipping."""
    return clip_outliers_iteratively(read_case_totals(spark, data_dir))


def cases_raked_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile cases by sex with the separately reported regional totals."""
    return rake_cases(ParquetSource(spark, data_dir))


def treated_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated and reported counts of treated patients."""
    return impute_treated(ParquetSource(spark, data_dir))


def mortality_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth mortality rates to reduce sampling noise in small regions."""
    return smooth_mortality(ParquetSource(spark, data_dir))


def region_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions into four peer groups with similar care rates."""
    return cluster_peer_regions(read_cells(spark, data_dir))


def risk_alert_prediction(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict each region's probability of an alert in `year`."""
    return predict_alerts(read_region_years(spark, data_dir), year)
