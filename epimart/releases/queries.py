"""Ad hoc release queries: run an initial load, apply the input folder's release and return the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.ingest.audit import repeated_files
from epimart.ingest.bulk import load_raw_layer
from epimart.ingest.deliveries import import_lines
from epimart.marts.regional import OUTCOME_TOTALS
from epimart.operators.rows import union_all
from epimart.plans.refresh import refresh_region_mart, compute_yearly_control_totals
from epimart.releases.candidates import evaluate_candidates
from epimart.releases.cases import merge_release, preview_release_changes
from epimart.releases.facts import append_new_cases, apply_release
from epimart.releases.files import apply_deliveries, withdraw_files
from epimart.releases.regions import rename_regions
from epimart.rules import FactRules
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.scratch import stage
from epimart.sources.raw import ParquetSource
from epimart.sources.warehouse import Warehouse
from epimart.star.dimensions import load_regions
from epimart.star.fact import load_star
from epimart.star.queries import FACT_COLUMNS
from epimart.star.stored import read_stored_facts
from epimart.tables import (
    CASE_RELEASE,
    CSV_LINES,
    DIM_REGION,
    FACT,
    FACT_SOURCES,
    RAW_CASES,
    REGION_MART,
)
from epimart.vocabulary import CASES, CODE, REGION_NAME, RANK, TOTAL_CASES, YEAR


def release_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the release's new, revised and unchanged keys per year, without writing anything."""
    source = ParquetSource(spark, data_dir)
    return preview_release_changes(source.read(RAW_CASES), source.read(CASE_RELEASE))


def dim_region_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region dimension with the release's new regions inserted and flagged as `added`."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_regions(warehouse, source.read(RAW_CASES))
    previous_max_id = warehouse.highest(DIM_REGION)
    load_regions(warehouse, source.read(CASE_RELEASE))
    return warehouse.read(DIM_REGION).withColumn(
        "added", F.col("wilayah_id") > previous_max_id
    )


def dim_region_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region dimension with names updated from the release."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_regions(warehouse, source.read(RAW_CASES))
    return rename_regions(warehouse, source.read(CASE_RELEASE))


def cases_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case reports after upserting the release."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_raw_layer(warehouse, source, [RAW_CASES])
    merged = merge_release(warehouse, source.read(CASE_RELEASE))
    return merged.withColumn(CASES, F.col(CASES).cast("bigint"))


def fact_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with the release's new reports added and flagged as `appended`."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, source)
    previous_max_id = warehouse.highest(FACT)
    append_new_cases(warehouse, source.read(CASE_RELEASE))
    is_appended = F.col("tb_id") > previous_max_id
    return read_stored_facts(warehouse).select(
        *FACT_COLUMNS, is_appended.alias("appended")
    )


def mart_region_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regional mart after applying the release, with each row's previous case total."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _run_initial_build(warehouse, source)
    before = warehouse.read(REGION_MART)
    apply_release(warehouse, source.read(CASE_RELEASE))
    after = warehouse.read(REGION_MART).drop("region_id", REGION_NAME, "created_at")
    previous_totals = before.select(
        CODE, YEAR, F.col(TOTAL_CASES).alias("previous_kasus")
    )
    return after.join(previous_totals, [CODE, YEAR], "left")


def warehouse_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate the star schema's key constraints for each release load strategy."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, source)
    return evaluate_candidates(warehouse, source.read(CASE_RELEASE))


def warehouse_update_cycle(
    spark: SparkSession, data_dir: str, release_day: str = "2026-03-01"
) -> DataFrame:
    """Return the yearly control totals after each `stage` of a warehouse update cycle.

    The stages are: (1) run an initial build that counts every report once, (2) load the files sent
    before `release_day`, (3) apply the release and (4) rerun the import with all files.
    """
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    lines = source.read(CSV_LINES)
    pre_release_files = stage(
        lines.filter(F.col("sent_at") < release_day).select("file_id").distinct()
    )
    stages = (
        partial(_run_initial_build, warehouse, source, FactRules(allocate=True)),
        partial(
            apply_deliveries,
            warehouse,
            lines.join(pre_release_files, "file_id", "left_semi"),
        ),
        partial(apply_release, warehouse, source.read(CASE_RELEASE)),
        partial(apply_deliveries, warehouse, lines),
    )
    control_totals = []
    for stage_number, run_stage in enumerate(stages, 1):
        run_stage()
        control_totals.append(
            compute_yearly_control_totals(warehouse).select(
                F.lit(stage_number).alias("stage"), "*"
            )
        )
    return union_all(control_totals)


def warehouse_withdraw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered files and compare the regional mart before and after withdrawing duplicate files."""
    lines = ParquetSource(spark, data_dir).read(CSV_LINES)
    warehouse = Warehouse.temporary(spark)
    duplicate_files, _ = run_concurrently(
        spark, partial(repeated_files, lines), partial(import_lines, warehouse, lines)
    )
    load_star(warehouse, warehouse)
    refresh_region_mart(warehouse)
    before = warehouse.read(REGION_MART)
    withdraw_files(warehouse, duplicate_files)
    after = warehouse.read(REGION_MART).select(CODE, YEAR, *OUTCOME_TOTALS, RANK)
    previous_metrics = before.selectExpr(
        CODE, YEAR, f"{TOTAL_CASES} AS previous_kasus", f"{RANK} AS previous_rank"
    )
    return previous_metrics.join(after, [CODE, YEAR], "left")


def _run_initial_build(
    warehouse: Warehouse, source: ParquetSource, rules: FactRules | None = None
) -> None:
    run_concurrently(
        warehouse.spark,
        partial(load_raw_layer, warehouse, source, FACT_SOURCES),
        partial(load_star, warehouse, source, rules),
    )
    refresh_region_mart(warehouse)
