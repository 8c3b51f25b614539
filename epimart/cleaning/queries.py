"""Ad hoc cleaning queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from epimart.cleaning.regions import build_identity_groups, build_name_history
from epimart.cleaning.reports import (
    get_latest_reports,
    compute_standardization_gain,
    standardize_cases,
)
from epimart.shortcuts import read_cases
from epimart.sources.raw import ParquetSource


def cases_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, standardized case reports."""
    return standardize_cases(read_cases(spark, data_dir))


def cases_standardize_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly net gain in cases loaded into the fact table after standardization."""
    return compute_standardization_gain(read_cases(spark, data_dir))


def measures_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each key in the care and child tables."""
    return get_latest_reports(ParquetSource(spark, data_dir))


def region_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region code's name history as year ranges."""
    return build_name_history(read_cases(spark, data_dir))


def region_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group region codes that refer to the same place."""
    return build_identity_groups(read_cases(spark, data_dir))
