"""Load delivered files incrementally into an existing warehouse and roll back incorrect imports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.ingest.deliveries import (
    IMPORTED_FILES,
    TABLES_WITH_LINEAGE,
    import_new_files,
    read_imported_rows,
)
from epimart.operators.merge import filter_new_rows
from epimart.releases.cases import STORED_CASES
from epimart.releases.facts import rebuild_years
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.scratch import stage
from epimart.sources.warehouse import Warehouse
from epimart.star.dimensions import load_dimensions
from epimart.star.fact import read_fact_rules
from epimart.tables import FACT, FACT_SOURCES, RawTable
from epimart.vocabulary import CODE, YEAR


def apply_deliveries(warehouse: Warehouse, lines: DataFrame) -> list[int]:
    """Import new files, update the fact table and regional mart, and return the rebuilt years.

    The fact table stores the last processed import as a watermark, so the next run recovers from an
    interrupted one.
    """
    import_new_files(warehouse, lines)
    watermark = warehouse.notes(FACT).get("last_import", 0)
    latest_import = warehouse.highest(IMPORTED_FILES)
    if watermark == latest_import:
        return []
    pending_files = warehouse.read(IMPORTED_FILES).filter(
        F.col("import_no") > watermark
    )
    contents, _ = run_concurrently(
        warehouse.spark,
        partial(_stage_file_contents, warehouse, pending_files),
        partial(
            load_dimensions,
            warehouse,
            warehouse.read(STORED_CASES).join(pending_files, "file_id", "left_semi"),
        ),
    )
    rebuilt_years = rebuild_years(
        warehouse,
        _get_affected_fact_years(_get_years_by_table(contents)),
        {},
        _get_affected_region_codes(contents),
    )
    warehouse.annotate(FACT, last_import=latest_import)
    return rebuilt_years


def withdraw_files(warehouse: Warehouse, files: DataFrame) -> list[int]:
    """Delete the raw rows of each file_id in `files` and update the fact table and regional mart.

    Dimension members and import records are retained, so a withdrawn file is not imported again.
    The raw tables are written last, so a retry finds the same rows and repeats the update.
    Returns the rebuilt years.
    """
    withdrawn_ids = stage(files.select("file_id").distinct())
    contents = _stage_file_contents(warehouse, withdrawn_ids)
    years_by_table = _get_years_by_table(contents)
    codes = _get_affected_region_codes(contents)
    if not years_by_table:
        return []
    remaining_by_table = {
        table: filter_new_rows(
            warehouse.read(TABLES_WITH_LINEAGE[table]), withdrawn_ids, ["file_id"]
        )
        for table in years_by_table
    }
    rebuilt_years = (
        rebuild_years(
            warehouse,
            _get_affected_fact_years(years_by_table),
            remaining_by_table,
            codes,
        )
        if warehouse.exists(FACT)
        else []
    )
    write_jobs = (
        partial(warehouse.replace, TABLES_WITH_LINEAGE[table], df)
        for table, df in remaining_by_table.items()
    )
    run_concurrently(warehouse.spark, *write_jobs)
    return rebuilt_years


def _stage_file_contents(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Stage the distinct target tables, region codes and reporting years of each file's imported rows."""
    reporting_year = F.when(
        F.col(YEAR).between(*read_fact_rules(warehouse).years), F.col(YEAR)
    ).alias(YEAR)
    imported_rows = read_imported_rows(warehouse).filter("file_id IS NOT NULL")
    contents = imported_rows.select(
        "file_id", "target_table", CODE, reporting_year
    ).distinct()
    return stage(contents.join(files, "file_id", "left_semi"))


def _get_years_by_table(contents: DataFrame) -> dict[RawTable, list[int]]:
    """Map each raw table containing rows from the files to the reporting years of those rows."""
    years_by_name = dict(
        contents.groupBy("target_table").agg(F.collect_set(YEAR)).collect()
    )
    return {
        table: years_by_name[table.name]
        for table in TABLES_WITH_LINEAGE
        if table.name in years_by_name
    }


def _get_affected_fact_years(years_by_table: dict[RawTable, list[int]]) -> set[int]:
    return {year for table in FACT_SOURCES for year in years_by_table.get(table, ())}


def _get_affected_region_codes(contents: DataFrame) -> DataFrame:
    return (
        contents.filter(
            F.col("target_table").isin([table.name for table in FACT_SOURCES])
        )
        .select(CODE)
        .distinct()
    )
