"""Ad hoc mart queries over a directory of raw tables.

Each mart is computed from totals without building the fact table, written to a temporary
warehouse and then read back.
"""

from pyspark.sql import DataFrame, SparkSession

from epimart.marts.demographic import age_mart, gender_mart
from epimart.marts.indicators import build_kpi_mart_from_totals, province_indicators
from epimart.marts.regional import high_burden_mart, region_mart
from epimart.marts.trend import trend_mart
from epimart.shortcuts import read_cells, read_region_years, read_totals
from epimart.sources.warehouse import Warehouse
from epimart.tables import (
    AGE_MART,
    AUDIT_COLUMNS,
    BURDEN_MART,
    GENDER_MART,
    KPI_MART,
    REGION_MART,
    TREND_MART,
    Table,
)


def mart_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly totals, rates and rank for each region."""
    return _stored(REGION_MART, region_mart(read_region_years(spark, data_dir)))


def mart_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adult cases and recoveries by sex and year."""
    return _stored(GENDER_MART, gender_mart(read_cells(spark, data_dir)))


def mart_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adult and child cases by year."""
    return _stored(AGE_MART, age_mart(read_cells(spark, data_dir)))


def mart_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs."""
    return _stored(KPI_MART, build_kpi_mart_from_totals(read_totals(spark, data_dir)))


def mart_kpi_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs that have a target, with their achievement rates."""
    kpis_with_target = mart_kpi(spark, data_dir).filter("target_value > 0")
    return kpis_with_target.select(
        "metric_name", "metric_value", "target_value", "achievement_rate"
    )


def mart_high_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions in the top two burden tiers, in descending order of cases."""
    mart = _stored(BURDEN_MART, high_burden_mart(read_region_years(spark, data_dir)))
    return mart.orderBy("burden_id")


def mart_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly estimates and growth rates for each region and year."""
    return _stored(TREND_MART, trend_mart(read_region_years(spark, data_dir))).drop(
        "trend_id"
    )


def kpi_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs and burden tier counts by province and year, without writing to the warehouse."""
    return province_indicators(read_region_years(spark, data_dir))


def _stored(table: Table, df: DataFrame) -> DataFrame:
    return Warehouse.temporary(df.sparkSession).store(table, df).drop(*AUDIT_COLUMNS)
