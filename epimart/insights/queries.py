"""Ad hoc insight report queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.insights.reports import (
    build_care_cascade,
    evaluate_gender_target,
    estimate_monthly_trend,
    get_top_regions,
)
from epimart.marts.demographic import gender_mart
from epimart.rules import REPORT_YEAR
from epimart.shortcuts import read_cells, read_region_years
from epimart.vocabulary import YEAR


def insight_top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten regions with the most cases, graded by recovery rate."""
    return get_top_regions(read_region_years(spark, data_dir))


def insight_gender_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sex meets the recovery target."""
    return evaluate_gender_target(
        gender_mart(read_cells(spark, data_dir).filter(F.col(YEAR) == REPORT_YEAR))
    )


def insight_care_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's care cascade from suspected to recovered, with a performance grade."""
    return build_care_cascade(read_cells(spark, data_dir))


def insight_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly cases for high-caseload regions."""
    return estimate_monthly_trend(read_region_years(spark, data_dir))
