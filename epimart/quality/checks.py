"""The six data quality checks that run after every warehouse build."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import classify
from epimart.functions.rates import exact_ratio
from epimart.operators.quantiles import (
    IQR_MULTIPLIER,
    QUARTILES,
    exact_quantiles,
    quartile_fences,
)
from epimart.operators.rows import sum_by, union_all
from epimart.rules import REPORT_YEAR
from epimart.runtime.scratch import stage
from epimart.sources.raw import TableSource
from epimart.tables import DIM_REGION, LOCAL_NAMES, RAW_CASES, RAW_SUCCESSES, RawTable
from epimart.vocabulary import (
    CASES,
    CODE,
    DEATHS,
    MORTALITY_RATE,
    REGION_NAME,
    RECOVERED,
    RECOVERY_RATE,
    TOTAL_CASES,
    YEAR,
)

# Values of check_type, the first column of each check's output.
COMPLETENESS = "Raw Tables Completeness Check"
CONSISTENCY = "Data Consistency Check"
OUTLIERS = "Outlier Detection"
INTEGRITY = "Dimension Integrity"
BUSINESS_RULES = "Business Rule Validation"
RECONCILIATION = "ETL Pipeline Validation"

COMPLETENESS_TABLES = (RAW_CASES, RAW_SUCCESSES)


def completeness(
    raw: TableSource, tables: Iterable[RawTable] = COMPLETENESS_TABLES
) -> DataFrame:
    """Count rows, null measures and null region codes per table, by default for the case and success reports."""
    return union_all(
        raw.read(table).agg(
            _check_type(COMPLETENESS),
            F.lit(LOCAL_NAMES[table.name]).alias("table_name"),
            F.count("*").alias("total_records"),
            F.count_if(F.isnull(table.count)).alias("null_cases"),
            F.count_if(F.isnull(CODE)).alias("null_regions"),
        )
        for table in tables
    )


def consistency(cells: DataFrame) -> DataFrame:
    """Flag region names with more outcomes (recoveries and deaths) than cases over all years, or with none."""
    cases = F.col("total_cases")
    outcomes = F.col("total_outcomes")
    validation_result = classify(
        {
            "INCONSISTENT: Outcomes > Cases": outcomes > cases,
            "WARNING: No outcomes recorded": (cases > 0) & (outcomes == 0),
        }
    )
    return (
        sum_by(
            cells,
            [REGION_NAME],
            total_cases=CASES,
            total_recovered=RECOVERED,
            total_deceased=DEATHS,
        )
        .withColumn(
            "total_outcomes", F.col("total_recovered") + F.col("total_deceased")
        )
        .select(
            _check_type(CONSISTENCY), "*", validation_result.alias("validation_result")
        )
        .dropna(subset="validation_result")
    )


def outliers(
    yearly: DataFrame,
    year: int = REPORT_YEAR,
    fence_width: float = IQR_MULTIPLIER,
    sigmas: float = 2,
) -> DataFrame:
    """Flag regions whose case total for `year` is an outlier by the IQR or standard deviation method."""
    region_totals = stage(
        yearly.filter(F.col(YEAR) == year).select(CODE, REGION_NAME, TOTAL_CASES)
    )
    total = F.col(TOTAL_CASES)
    summary_stats = region_totals.agg(
        F.avg(total),
        F.stddev_samp(total),
        exact_ratio(F.sum(total), F.count(total), places=0),
    ).first()
    mean, stddev, rounded_mean = map(F.lit, summary_stats)
    q1, q3 = map(F.lit, exact_quantiles(region_totals, TOTAL_CASES, *QUARTILES))
    lower_fence, upper_fence = quartile_fences(q1, q3, fence_width)
    status = classify(
        {
            "HIGH OUTLIER (IQR Method)": total > upper_fence,
            "LOW OUTLIER (IQR Method)": total < lower_fence,
            f"HIGH OUTLIER ({sigmas}-Sigma Method)": total > mean + sigmas * stddev,
            f"LOW OUTLIER ({sigmas}-Sigma Method)": total < mean - sigmas * stddev,
        }
    )
    return region_totals.select(
        _check_type(OUTLIERS),
        "*",
        rounded_mean.cast("bigint").alias("avg_cases"),
        F.round(stddev).cast("bigint").alias("stddev_cases"),
        status.alias("outlier_status"),
    ).dropna(subset="outlier_status")


def dimension_integrity(regions: DataFrame) -> DataFrame:
    """Check that codes in the region dimension are unique, since Parquet does not enforce key constraints."""
    row_count = F.count("*")
    distinct_code_count = F.count_distinct(CODE)
    status = classify(
        {"UNIQUE CONSTRAINT OK": row_count == distinct_code_count},
        "DUPLICATE REGIONS FOUND",
    )
    return regions.agg(
        _check_type(INTEGRITY),
        F.lit(DIM_REGION.name).alias("table_name"),
        row_count.alias("total_records"),
        distinct_code_count.alias("unique_regions"),
        status.alias("integrity_status"),
    )


def business_rules(yearly: DataFrame) -> DataFrame:
    """Count region-years with a rate outside 0 to 100. Note that `total_regions` also counts region-years."""
    recovery_rate = F.col(RECOVERY_RATE)
    mortality_rate = F.col(MORTALITY_RATE)
    return yearly.agg(
        _check_type(BUSINESS_RULES),
        F.count("*").alias("total_regions"),
        F.count_if(recovery_rate > 100).alias("invalid_recovery_rate"),
        F.count_if(mortality_rate > 100).alias("invalid_mortality_rate"),
        F.count_if(recovery_rate < 0).alias("negative_recovery_rate"),
        F.count_if(mortality_rate < 0).alias("negative_mortality_rate"),
    )


def layer_reconciliation(
    cases: DataFrame, regions: DataFrame, yearly: DataFrame
) -> DataFrame:
    """Compare region counts across the raw, staging and analytics layers.

    Only a mismatch between raw and staging indicates data loss: the mart excludes small regions by design.
    """
    counts_match = F.col("raw_regions") == F.col("staging_regions")
    region_counts = cases.agg(F.count_distinct(CODE).alias("raw_regions")).select(
        _check_type(RECONCILIATION),
        F.lit("Record Count Comparison").alias("validation_aspect"),
        "raw_regions",
        regions.agg(F.count("*")).scalar().alias("staging_regions"),
        yearly.agg(F.count_distinct(CODE)).scalar().alias("analytics_regions"),
    )
    status = classify({"PIPELINE CONSISTENT": counts_match}, "DATA LOSS DETECTED")
    return region_counts.withColumn("etl_status", status)


def _check_type(label: str) -> Column:
    return F.lit(label).alias("check_type")
