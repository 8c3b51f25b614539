"""Queries that compare yearly measures within and across regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.functions.rates import exact_percent, exact_ratio
from epimart.marts.regional import burden_priority, burden_tier
from epimart.operators.ordering import with_rank, with_row_numbers
from epimart.operators.rows import sum_by, with_summary
from epimart.runtime.scratch import stage
from epimart.shortcuts import read_case_totals, read_region_years
from epimart.sources.raw import (
    ParquetSource,
    filter_valid_reports,
    pivot_table_totals,
    aggregate_yearly_totals,
)
from epimart.star.dimensions import region_members, time_members
from epimart.tables import (
    RAW_CASE_TOTALS,
    RAW_CASES,
    RAW_CHILDREN,
    RAW_DEATHS,
    RAW_RECOVERED,
    RAW_SUSPECTS,
    RawTable,
)
from epimart.vocabulary import (
    CODE,
    REGION_NAME,
    PROVINCE_NAME,
    TOTAL_CASES,
    TOTAL_DEATHS,
    YEAR,
)


def burden_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the burden tier and priority of every regional mart row, including low tiers and all years."""
    return read_region_years(spark, data_dir).select(
        CODE,
        YEAR,
        TOTAL_CASES,
        burden_tier().alias("burden_category"),
        burden_priority().alias("priority_level"),
    )


def labelled_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the separately reported totals to their dimension labels, keeping only known regions and years."""
    source = ParquetSource(spark, data_dir)
    cases = source.read(RAW_CASES)
    return (
        aggregate_yearly_totals(source, RAW_CASE_TOTALS)
        .join(time_members(cases), YEAR)
        .join(region_members(cases), CODE)
        .select(PROVINCE_NAME, CODE, REGION_NAME, YEAR, "semester", TOTAL_CASES)
    )


def cases_with_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's yearly cases and deaths, filling unreported deaths with 0."""
    source = ParquetSource(spark, data_dir)
    deaths = aggregate_yearly_totals(source, RAW_DEATHS).withColumnRenamed(
        TOTAL_CASES, TOTAL_DEATHS
    )
    return (
        aggregate_yearly_totals(source, RAW_CASES)
        .join(deaths, [CODE, YEAR], "left")
        .fillna(0, TOTAL_DEATHS)
    )


def regions_with_many_deaths(
    spark: SparkSession, data_dir: str, threshold: int = 500
) -> DataFrame:
    """Return the regions with more than `threshold` deaths across all years."""
    deaths = filter_valid_reports(
        ParquetSource(spark, data_dir).read(RAW_DEATHS), RAW_DEATHS.count
    )
    totals = sum_by(deaths, [CODE], total_meninggal=RAW_DEATHS.count)
    return totals.filter(F.col(TOTAL_DEATHS) > threshold)


def open_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of cases with neither a confirmed recovery nor a death."""
    measures = _load_measures(
        spark, data_dir, cases=RAW_CASES, recovered=RAW_RECOVERED, deaths=RAW_DEATHS
    )
    open_count = F.col("cases") - (F.col("recovered") + F.col("deaths"))
    return measures.filter("cases > 0").withColumns(
        {"open_cases": open_count, "open_share": open_count * 100 / F.col("cases")}
    )


def suspects_per_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute suspects examined per diagnosed case, rounded exactly to four decimal places."""
    measures = _load_measures(spark, data_dir, cases=RAW_CASES, suspects=RAW_SUSPECTS)
    return measures.withColumn(
        "suspects_per_case", exact_ratio("suspects", "cases", places=4)
    )


def child_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute child cases as a rounded percentage of all cases, counting each child once."""
    measures = _load_measures(
        spark, data_dir, cases=RAW_CASE_TOTALS, children=RAW_CHILDREN
    )
    return measures.withColumn(
        "child_share", exact_percent("children", "cases", places=1)
    )


def recoveries_per_death(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of recoveries to deaths, or null where there are no deaths."""
    measures = _load_measures(
        spark, data_dir, recovered=RAW_RECOVERED, deaths=RAW_DEATHS
    )
    ratio = F.col("recovered") / F.nullif(F.col("deaths"), F.lit(0))
    return measures.withColumn("recoveries_per_death", ratio)


def best_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the separately reported case total per region and year, falling back to the sum across sexes."""
    source_tables = {"overall": RAW_CASE_TOTALS, "by_sex": RAW_CASES}
    totals = pivot_table_totals(ParquetSource(spark, data_dir), source_tables)
    return totals.select(CODE, YEAR, F.coalesce(*source_tables).alias(TOTAL_CASES))


def death_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by deaths within each year."""
    deaths = stage(_load_measures(spark, data_dir, deaths=RAW_DEATHS))
    return with_rank(deaths, "rank_by_deaths", "deaths", [YEAR])


def numbered_case_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly case totals with deterministic row numbers starting at 1."""
    return with_row_numbers(
        stage(read_case_totals(spark, data_dir)), "line_id", [CODE, YEAR]
    )


def yearbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly case totals sorted by year, then by case count, both descending."""
    return read_case_totals(spark, data_dir).orderBy(
        F.desc(YEAR), F.desc(TOTAL_CASES), CODE
    )


def record_years(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top `size` yearly case totals across all regions."""
    return (
        read_case_totals(spark, data_dir)
        .orderBy(F.desc(TOTAL_CASES), CODE, YEAR)
        .limit(size)
    )


def excess_over_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each yearly case total's deviation from the overall mean."""
    totals = stage(read_case_totals(spark, data_dir))
    totals_with_mean = with_summary(
        totals, totals.agg(F.avg(TOTAL_CASES).alias("mean_kasus"))
    )
    return totals_with_mean.withColumn(
        "excess", F.col(TOTAL_CASES) - F.col("mean_kasus")
    )


def standard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each yearly case total's z-score from the overall mean and sample standard deviation."""
    totals = stage(read_case_totals(spark, data_dir))
    summary_stats = totals.agg(
        F.avg(TOTAL_CASES).alias("mean_kasus"),
        F.stddev_samp(TOTAL_CASES).alias("stddev_kasus"),
    )
    z_score = F.try_divide(
        F.col(TOTAL_CASES) - F.col("mean_kasus"), F.col("stddev_kasus")
    )
    return with_summary(totals, summary_stats).withColumn("score", z_score)


def _load_measures(spark: SparkSession, data_dir: str, **tables: RawTable) -> DataFrame:
    return pivot_table_totals(ParquetSource(spark, data_dir), tables).fillna(
        0, list(tables)
    )
