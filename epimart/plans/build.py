"""Run a full warehouse build."""

from functools import partial

from pyspark.sql import DataFrame

from epimart.ingest.bulk import load_raw_layer
from epimart.ingest.deliveries import IMPORTED_FILES
from epimart.operators.rows import union_all
from epimart.plans.inspection import run_checks
from epimart.plans.refresh import refresh_marts
from epimart.quality.constraints import apply_validated_change
from epimart.rules import REPORT_YEAR, FactRules
from epimart.sources.raw import TableSource
from epimart.sources.warehouse import CommitMarker, Warehouse
from epimart.star.fact import load_star
from epimart.tables import FACT, MART_TABLES, RAW_TABLES, STAR_TABLES, RawTable, Table
from epimart.vocabulary import CASES, TOTAL_CASES


def make_commit_marker(run_id: str | None) -> CommitMarker | None:
    """Return the commit marker a build records on each completed table, or None without a run id."""
    return CommitMarker("build", run_id) if run_id else None


def build_warehouse(
    warehouse: Warehouse,
    source: TableSource | None = None,
    year: int = REPORT_YEAR,
    rules: FactRules | None = None,
    run_id: str | None = None,
) -> None:
    """Load the raw layer, star schema and marts in that order, then run the quality checks.

    Reruns are idempotent: they preserve dimension ids and overwrite everything else. The star
    schema is published only if it satisfies its key constraints.

    Args:
        source: the raw tables to load. If omitted, the existing raw layer is used unchanged.
        year: the reporting year for the indicators, burden tiers and outlier check.
        rules: which years the fact table includes and whether reports are deduplicated. By default
            an existing fact table keeps its current rules.
        run_id: makes the build resumable. A rerun with the same id skips the tables that have
            already been completed.
    """
    mark = make_commit_marker(run_id)
    if source is not None:
        load_raw_layer(warehouse, source, mark=mark)
        if warehouse.exists(IMPORTED_FILES):
            # Earlier deliveries were just overwritten, so clear the import log to allow re-ingesting them.
            warehouse.rebuild(
                {IMPORTED_FILES: lambda: warehouse.read(IMPORTED_FILES).limit(0)}, mark
            )
    if not warehouse.is_done(FACT, mark):
        apply_validated_change(
            warehouse, partial(_full_load_star, rules=rules, mark=mark)
        )
    refresh_marts(warehouse, year, mark)
    run_checks(warehouse, year, mark)


def summarise_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count and, where applicable, the control total of each raw, star and mart table."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.layer}' AS layer",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"CAST({_control_total_sql(table)} AS bigint) AS count_sum",
        )
        for table in (*RAW_TABLES, *STAR_TABLES, *MART_TABLES)
    )


def _full_load_star(
    warehouse: Warehouse, rules: FactRules | None, mark: CommitMarker | None
) -> None:
    load_star(warehouse, warehouse, rules, mark)
    warehouse.annotate(FACT, last_import=warehouse.highest(IMPORTED_FILES))


def _control_total_sql(table: Table) -> str:
    if isinstance(table, RawTable):
        column = table.count
    elif table is FACT:
        column = CASES
    elif TOTAL_CASES in table.columns:
        column = TOTAL_CASES
    else:
        return "NULL"
    return f"coalesce(sum({column}), 0)"
