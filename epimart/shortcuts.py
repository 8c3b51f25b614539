"""Convenience readers for ad hoc queries on a folder of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from epimart.marts.regional import aggregate_region_years
from epimart.sources.raw import ParquetSource, aggregate_yearly_totals
from epimart.star.cells import build_report_cells, build_report_totals
from epimart.tables import RAW_CASE_TOTALS, RAW_CASES


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw case reports."""
    return ParquetSource(spark, data_dir).read(RAW_CASES)


def read_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the separately reported case totals, summed by region and year."""
    return aggregate_yearly_totals(ParquetSource(spark, data_dir), RAW_CASE_TOTALS)


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard fact table's totals by region, year, sex and age group."""
    return build_report_cells(ParquetSource(spark, data_dir))


def read_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard fact table's totals by region and year."""
    return build_report_totals(ParquetSource(spark, data_dir))


def read_region_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional mart rows before ranks and ids are assigned."""
    return aggregate_region_years(read_totals(spark, data_dir))
