"""Lookups that return report-level rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.functions.text import area_type
from epimart.operators.merge import update_where
from epimart.rules import BURDEN_TIERS, REPORT_YEAR, REPORTING_YEARS
from epimart.shortcuts import read_cases
from epimart.sources.raw import ParquetSource, filter_valid_reports, union_reports
from epimart.star.dimensions import build_demography_members
from epimart.tables import RAW_CHILDREN, RAW_DEATHS, RAW_SUSPECTS, RAW_TREATED
from epimart.vocabulary import (
    ADULT,
    AGE_GROUP,
    CASES,
    CHILD,
    CODE,
    REGION_NAME,
    PROVINCE_CODE,
    PROVINCE_NAME,
    SEX,
    SEXES,
    YEAR,
)


def case_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all case reports with English column names and the area type."""
    return read_cases(spark, data_dir).select(
        "id",
        F.col(CODE).alias("region_code"),
        F.col(REGION_NAME).alias("region"),
        area_type(REGION_NAME).alias("area_type"),
        F.col(YEAR).alias("year"),
        F.col(SEX).alias("sex"),
        F.col(CASES).alias("cases"),
    )


def reports_to_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case reports from the report year onward with a negative or very-high-tier count."""
    count = F.col(CASES)
    is_suspicious = (count < 0) | (count > BURDEN_TIERS.very_high)
    return read_cases(spark, data_dir).filter(
        is_suspicious & (F.col(YEAR) >= REPORT_YEAR)
    )


def reports_without_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case reports that have a null count and a region code to follow up with."""
    return read_cases(spark, data_dir).filter(
        F.col(CASES).isNull() & F.col(CODE).isNotNull()
    )


def credibly_dated_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suspected-case reports within the reporting years."""
    suspects = ParquetSource(spark, data_dir).read(RAW_SUSPECTS)
    return suspects.filter(F.col(YEAR).between(*REPORTING_YEARS))


def treatments_with_known_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment reports whose sex exactly matches one of the warehouse's accepted values."""
    return (
        ParquetSource(spark, data_dir).read(RAW_TREATED).filter(F.col(SEX).isin(*SEXES))
    )


def latest_year_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid case reports for the latest year that has any."""
    cases = filter_valid_reports(read_cases(spark, data_dir), CASES)
    return cases.filter(F.col(YEAR) == cases.agg(F.max(YEAR)).scalar())


def all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all nine raw tables."""
    return union_reports(ParquetSource(spark, data_dir))


def region_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of province and region codes and names in the case reports."""
    return (
        read_cases(spark, data_dir)
        .select(PROVINCE_CODE, PROVINCE_NAME, CODE, REGION_NAME)
        .distinct()
    )


def deaths_without_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return death reports with negative sentinel values (meaning "unknown") replaced by null."""
    deaths = ParquetSource(spark, data_dir).read(RAW_DEATHS)
    return update_where(
        deaths, F.col(RAW_DEATHS.count) < 0, {RAW_DEATHS.count: F.lit(None)}
    )


def case_reports_as_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid case report to the adult demography member for its sex."""
    adult_members = build_demography_members(spark).filter(F.col(AGE_GROUP) == ADULT)
    joined = filter_valid_reports(read_cases(spark, data_dir), CASES).join(
        adult_members, SEX
    )
    return joined.select("id", CODE, YEAR, "demografi_id", CASES)


def child_reports_per_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid child report into one row per sex, matching its two demography members."""
    children = filter_valid_reports(
        ParquetSource(spark, data_dir).read(RAW_CHILDREN), RAW_CHILDREN.count
    )
    exploded = children.withColumn(SEX, F.explode(F.lit(list(SEXES))))
    return exploded.select(
        "id", CODE, YEAR, SEX, F.lit(CHILD).alias(AGE_GROUP), RAW_CHILDREN.count
    )
