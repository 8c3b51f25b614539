"""Lookups that aggregate by table, year and province."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epimart.functions.rates import exact_percent
from epimart.operators.quantiles import QUARTILES, exact_quantiles
from epimart.operators.rows import create_literal_df, sum_by, sum_exprs
from epimart.runtime.scratch import stage
from epimart.shortcuts import read_case_totals, read_cases, read_cells
from epimart.sources.raw import (
    ParquetSource,
    filter_valid_reports,
    union_reports,
    table_total,
    aggregate_yearly_totals,
)
from epimart.star.dimensions import build_demography_members, time_members
from epimart.tables import RAW_CASES, RAW_RECOVERED, RAW_TREATED
from epimart.vocabulary import (
    AGE_GROUP,
    CASES,
    CATEGORY,
    CODE,
    COUNT,
    PROVINCE_CODE,
    SEX,
    SEXES,
    TOTAL_CASES,
    YEAR,
)


def case_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, total cases and mean cases of the valid case reports."""
    return _read_valid_cases(spark, data_dir).agg(
        F.count("*").alias("reports"),
        *sum_exprs(total_kasus=CASES),
        F.avg(CASES).alias("mean_kasus"),
    )


def unusable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a null, negative or zero count in each non-empty raw table."""
    count = F.col(COUNT)
    return (
        union_reports(ParquetSource(spark, data_dir))
        .groupBy("table_name")
        .agg(
            F.count_if(count.isNull()).alias("missing"),
            F.count_if(count < 0).alias("negative"),
            F.count_if(count == 0).alias("zero"),
        )
    )


def reporting_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of regions reporting cases per year."""
    cases = _read_valid_cases(spark, data_dir)
    return cases.groupBy(YEAR).agg(F.count_distinct(CODE).alias("regions"))


def care_totals_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total, treated, recovered and untreated cases by year and sex."""
    care_tables = {
        "cases": RAW_CASES,
        "treated": RAW_TREATED,
        "recovered": RAW_RECOVERED,
    }
    return (
        filter_valid_reports(
            union_reports(ParquetSource(spark, data_dir), care_tables.values())
        )
        .filter(F.col(CATEGORY).isin(*SEXES))
        .groupBy(YEAR, F.col(CATEGORY).alias(SEX))
        .agg(*(table_total(table).alias(name) for name, table in care_tables.items()))
        .withColumn("untreated", F.col("cases") - F.col("treated"))
    )


def national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cases per year, with the minimum and maximum regional totals."""
    return (
        aggregate_yearly_totals(ParquetSource(spark, data_dir), RAW_CASES)
        .groupBy(YEAR)
        .agg(
            *sum_exprs(TOTAL_CASES),
            F.min(TOTAL_CASES).alias("smallest_region"),
            F.max(TOTAL_CASES).alias("largest_region"),
        )
    )


def case_total_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact first and third quartiles of the yearly regional case totals."""
    totals = read_case_totals(spark, data_dir)
    quartiles = exact_quantiles(stage(totals), TOTAL_CASES, *QUARTILES)
    return create_literal_df(spark, [quartiles], "q1 double, q3 double")


def province_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases per province and year, with their percentage of the yearly total."""
    totals = sum_by(
        _read_valid_cases(spark, data_dir), [PROVINCE_CODE, YEAR], total_kasus=CASES
    )
    yearly_total = F.sum(TOTAL_CASES).over(Window.partitionBy(YEAR))
    return totals.withColumn("case_share", exact_percent(TOTAL_CASES, yearly_total))


def province_share_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each province's share of cases in its first and last year."""
    first_last_shares = (
        province_shares(spark, data_dir)
        .groupBy(PROVINCE_CODE)
        .agg(
            F.min_by("case_share", YEAR).alias("first_share"),
            F.max_by("case_share", YEAR).alias("last_share"),
        )
    )
    return first_last_shares.withColumn(
        "has_risen", F.col("last_share") > F.col("first_share")
    )


def cases_per_nominal_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cases by the time dimension's quarter and semester, which cycle with the year number."""
    yearly_totals = sum_by(
        _read_valid_cases(spark, data_dir), [YEAR], total_kasus=CASES
    )
    return sum_by(
        yearly_totals.join(time_members(yearly_totals), YEAR),
        ["kuartal", "semester"],
        TOTAL_CASES,
    )


def cases_per_demography_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all four demography members with their case totals as counted in the fact table."""
    totals = sum_by(read_cells(spark, data_dir), [SEX, AGE_GROUP], total_kasus=CASES)
    return (
        build_demography_members(spark)
        .join(totals, [SEX, AGE_GROUP], "left")
        .fillna(0, TOTAL_CASES)
    )


def _read_valid_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_reports(read_cases(spark, data_dir), CASES)
