"""Data quality checks as standalone queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from epimart.quality import (
    agreement,
    checks,
    constraints,
    coverage,
    history,
    keys,
    sensitivity,
    sketches,
)
from epimart.shortcuts import (
    read_case_totals,
    read_cases,
    read_region_years,
    read_totals,
)
from epimart.sources.raw import ParquetSource
from epimart.sources.warehouse import Warehouse
from epimart.star.dimensions import (
    build_demography_members,
    region_members,
    time_members,
)
from epimart.star.fact import load_star
from epimart.star.queries import dim_region_load
from epimart.tables import RAW_CASES, RAW_DISEASES


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null measures and region codes in the case and treatment-success reports."""
    return checks.completeness(ParquetSource(spark, data_dir))


def dq_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag region names with more outcomes than cases, or with no outcomes."""
    return checks.consistency(read_totals(spark, data_dir))


def dq_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag regions whose case total is an outlier in the report year."""
    return checks.outliers(read_region_years(spark, data_dir))


def dq_dimension_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the region dimension and check that its codes are unique."""
    return checks.dimension_integrity(dim_region_load(spark, data_dir))


def dq_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regional rates outside the range 0 to 100."""
    return checks.business_rules(read_region_years(spark, data_dir))


def dq_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare region counts across the raw, staging and analytics layers."""
    cases = read_cases(spark, data_dir)
    region_years = read_region_years(spark, data_dir)
    return checks.layer_reconciliation(cases, region_members(cases), region_years)


def dq_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and null keys in the raw tables."""
    return keys.find_key_violations(ParquetSource(spark, data_dir))


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes, years and sexes with no matching dimension member."""
    raw = ParquetSource(spark, data_dir)
    cases = raw.read(RAW_CASES)
    return keys.find_orphan_values(
        raw, region_members(cases), time_members(cases), build_demography_members(spark)
    )


def dq_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and count the rows that violate each primary, unique and foreign key."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, ParquetSource(spark, data_dir))
    return constraints.check_star_constraints(warehouse)


def dq_dropped_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the case reports dropped by the fact load."""
    cases = read_cases(spark, data_dir)
    return keys.quarantine_dropped_cases(Warehouse.temporary(spark), cases)


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts, distinct counts and value ranges for all raw columns."""
    return coverage.profile_columns(ParquetSource(spark, data_dir))


def dq_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's missing yearly reports."""
    return coverage.find_missing_years(ParquetSource(spark, data_dir))


def dq_measure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each raw total is dropped or overcounted in the fact table."""
    return agreement.reconcile_measure_totals(ParquetSource(spark, data_dir))


def dq_fragile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts that would change if every report were counted exactly once."""
    return sensitivity.find_unstable_alerts(ParquetSource(spark, data_dir))


def dq_source_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region-years whose case totals differ between the three sources."""
    return agreement.find_source_mismatches(ParquetSource(spark, data_dir))


def dq_cascade_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports in which a care stage's count exceeds that of the previous stage."""
    return agreement.find_cascade_violations(ParquetSource(spark, data_dir))


def dq_copied_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case counts that repeat the previous year's."""
    return history.find_copied_years(read_cases(spark, data_dir))


def dq_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case totals that are outliers within their region's history."""
    return history.find_count_spikes(read_case_totals(spark, data_dir))


def approx_case_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the reported counts per disease and year."""
    return sketches.estimate_case_quartiles(
        ParquetSource(spark, data_dir).read(RAW_DISEASES)
    )


def approx_region_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct regions per raw table and year."""
    return sketches.estimate_region_coverage(ParquetSource(spark, data_dir))


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region codes that account for a large share of a raw table's rows."""
    return sketches.find_heavy_hitters(ParquetSource(spark, data_dir))
