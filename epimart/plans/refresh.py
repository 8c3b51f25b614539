"""Refresh the marts from the stored star schema."""

from functools import partial

from pyspark.sql import DataFrame

from epimart.marts.demographic import age_mart, gender_mart
from epimart.marts.indicators import kpi_mart
from epimart.marts.regional import high_burden_mart, region_mart, aggregate_region_years
from epimart.operators.rows import sum_by, union_all
from epimart.rules import REPORT_YEAR
from epimart.runtime.concurrency import run_concurrently
from epimart.sources.warehouse import CommitMarker, Warehouse
from epimart.star.stored import read_stored_totals
from epimart.tables import (
    AGE_MART,
    BURDEN_MART,
    DIM_DEMOGRAPHY,
    DIM_REGION,
    FACT,
    GENDER_MART,
    KPI_MART,
    REGION_MART,
)
from epimart.vocabulary import MEASURES, RANK, RECOVERY_RATE, YEAR

# Each mart's id column, and the column summed as a control total to detect content changes.
_CONTROL_COLUMNS = {
    REGION_MART: ("region_id", RECOVERY_RATE),
    GENDER_MART: ("gender_id", "persentase_sembuh"),
    KPI_MART: ("kpi_id", "achievement_rate"),
    BURDEN_MART: ("burden_id", "incidence_rate"),
    AGE_MART: ("age_id", "persentase_kasus"),
}


def refresh_marts(
    warehouse: Warehouse, year: int = REPORT_YEAR, mark: CommitMarker | None = None
) -> None:
    """Rebuild all five marts in dependency order, skipping those already committed with `mark`."""
    refresh_base_marts(warehouse, mark)
    refresh_headline_marts(warehouse, year, mark)


def refresh_base_marts(warehouse: Warehouse, mark: CommitMarker | None = None) -> None:
    """Rebuild the three marts that depend only on the star schema."""
    run_concurrently(
        warehouse.spark,
        partial(refresh_region_mart, warehouse, mark),
        partial(refresh_demographic_marts, warehouse, mark),
    )


def refresh_region_mart(warehouse: Warehouse, mark: CommitMarker | None = None) -> None:
    """Rebuild the regional mart."""
    region_years = aggregate_region_years(read_stored_totals(warehouse, DIM_REGION))
    warehouse.rebuild({REGION_MART: partial(region_mart, region_years)}, mark)


def refresh_demographic_marts(
    warehouse: Warehouse, mark: CommitMarker | None = None
) -> None:
    """Rebuild the gender and age group marts."""
    totals = read_stored_totals(warehouse, DIM_DEMOGRAPHY)
    warehouse.rebuild(
        {
            GENDER_MART: partial(gender_mart, totals),
            AGE_MART: partial(age_mart, totals),
        },
        mark,
    )


def refresh_headline_marts(
    warehouse: Warehouse, year: int = REPORT_YEAR, mark: CommitMarker | None = None
) -> None:
    """Rebuild the KPI and high-burden marts, which depend on the stored regional mart."""
    region_mart_df = warehouse.read(REGION_MART)
    mart_builders = {
        KPI_MART: partial(kpi_mart, warehouse.read(FACT), region_mart_df, year),
        BURDEN_MART: partial(high_burden_mart, region_mart_df, year),
    }
    warehouse.rebuild(mart_builders, mark)


def compute_mart_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, distinct id count and control total of each stored mart."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count(DISTINCT {id_column}) AS distinct_ids",
            f"CAST(coalesce(sum({control_column}), 0) AS decimal(18,2)) AS control_total",
        )
        for table, (id_column, control_column) in _CONTROL_COLUMNS.items()
    )


def compute_yearly_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return fact row counts and measure totals per year, with the regional mart's row count and rank sum."""
    mart_ranks = warehouse.read(REGION_MART).selectExpr(
        YEAR, "1 AS mart_rows", f"{RANK} AS rank_sum"
    )
    fact_totals = read_stored_totals(warehouse).select(YEAR, "fact_rows", *MEASURES)
    return fact_totals.join(
        sum_by(mart_ranks, [YEAR], "mart_rows", "rank_sum"), YEAR, "left"
    ).fillna(0)
