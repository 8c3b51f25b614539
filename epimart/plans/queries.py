"""Warehouse jobs as standalone queries. Each runs in a temporary warehouse and reports on the result."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.ingest.bulk import load_raw_layer
from epimart.ingest.deliveries import import_lines
from epimart.marts.regional import OUTCOME_TOTALS
from epimart.operators.rows import sum_exprs, union_all
from epimart.plans.build import make_commit_marker, build_warehouse, summarise_tables
from epimart.plans.export import (
    compute_export_control_totals,
    export_pivots,
    export_reports,
)
from epimart.plans.inspection import summarise_checks, run_checks
from epimart.plans.publish import (
    Edition,
    compute_edition_control_totals,
    publish_dashboard,
)
from epimart.plans.refresh import (
    compute_mart_control_totals,
    refresh_base_marts,
    refresh_marts,
    refresh_region_mart,
)
from epimart.quality.checks import COMPLETENESS_TABLES
from epimart.rules import REPORT_YEAR
from epimart.runtime.concurrency import run_concurrently
from epimart.sources.raw import ParquetSource
from epimart.sources.warehouse import Warehouse
from epimart.star.dimensions import load_dimensions
from epimart.star.fact import load_star
from epimart.star.stored import read_stored_cells
from epimart.tables import CSV_LINES, RAW_CASES, REGION_MART
from epimart.vocabulary import AGE_GROUP, CODE, YEAR

_EDITIONS = (
    Edition("ALL"),
    Edition("SELECTED", years=range(2019, 2025), provinces=("01", "07")),
)


def warehouse_full_run(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the full warehouse, under `root` if given, and return a summary of its tables."""
    warehouse = Warehouse(spark, root) if root else Warehouse.temporary(spark)
    build_warehouse(warehouse, ParquetSource(spark, data_dir))
    return summarise_tables(warehouse)


def warehouse_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a star schema load, then aggregate the fact table by year and age group.

    The first attempt stops after loading the dimensions. The second is given only the warehouse
    root and run id, skips the committed dimensions, and loads the fact table.
    """
    source = ParquetSource(spark, data_dir)
    commit_marker = make_commit_marker("two-sittings")
    interrupted_warehouse = Warehouse.temporary(spark)
    load_dimensions(interrupted_warehouse, source.read(RAW_CASES), commit_marker)

    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    load_star(resumed_warehouse, source, mark=commit_marker)
    return (
        read_stored_cells(resumed_warehouse)
        .groupBy(YEAR, AGE_GROUP)
        .agg(
            *sum_exprs("fact_rows"),
            F.count_distinct(CODE).alias("regions"),
            *sum_exprs(**OUTCOME_TOTALS)
        )
    )


def warehouse_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines into the raw layer, load the star schema, and return the regional mart."""
    warehouse = Warehouse.temporary(spark)
    import_lines(warehouse, ParquetSource(spark, data_dir).read(CSV_LINES))
    load_star(warehouse, warehouse)
    refresh_region_mart(warehouse)
    return warehouse.read(REGION_MART).drop("region_id", "created_at")


def marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts twice, overwriting the first result, and return their control totals."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, ParquetSource(spark, data_dir))
    refresh_marts(warehouse)
    refresh_marts(warehouse)
    return compute_mart_control_totals(warehouse)


def insight_reports_export(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Export the warehouse's insight reports as CSV files and return their control totals."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, ParquetSource(spark, data_dir))
    refresh_base_marts(warehouse)
    return compute_export_control_totals(warehouse, export_reports(warehouse, year))


def pivot_reports_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six pivot tables from the star schema as CSV files and return their rows."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, ParquetSource(spark, data_dir))
    pivots, _ = export_pivots(warehouse)
    return pivots


def dashboard_publish(
    spark: SparkSession, data_dir: str, editions: Sequence[Edition] = _EDITIONS
) -> DataFrame:
    """Publish the dashboard tables for each edition and return their control totals."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, ParquetSource(spark, data_dir))

    def publish_edition(edition: Edition) -> DataFrame:
        return compute_edition_control_totals(
            warehouse, edition, publish_dashboard(warehouse, edition, extras=False)
        )

    return union_all(
        run_concurrently(
            spark, *(partial(publish_edition, edition) for edition in editions)
        )
    )


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input tables of the six data quality checks, run the checks, and count their findings."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        partial(load_raw_layer, warehouse, source, COMPLETENESS_TABLES),
        partial(load_star, warehouse, source),
    )
    refresh_region_mart(warehouse)
    run_checks(warehouse)
    return summarise_checks(warehouse)
