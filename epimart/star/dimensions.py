"""The region, time and demography dimensions. They are append-only, so existing members keep their ids."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.operators.merge import filter_new_rows
from epimart.operators.ordering import with_row_numbers
from epimart.operators.picking import min_row_per_key
from epimart.operators.rows import create_literal_df
from epimart.rules import REPORTING_YEARS
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.scratch import stage
from epimart.sources.warehouse import CommitMarker, Warehouse
from epimart.tables import DIM_DEMOGRAPHY, DIM_REGION, DIM_TIME, Table
from epimart.vocabulary import (
    ADULT,
    AGE_GROUP,
    CHILD,
    CODE,
    FEMALE,
    MALE,
    REGION_NAME,
    PROVINCE_CODE,
    PROVINCE_NAME,
    SEX,
    YEAR,
)

# The four members of the demography dimension and their ids.
DEMOGRAPHY = (
    (1, MALE, ADULT),
    (2, FEMALE, ADULT),
    (3, MALE, CHILD),
    (4, FEMALE, CHILD),
)


def region_members(cases: DataFrame) -> DataFrame:
    """Return one row of attributes per region code that has a name in the case reports.

    If reports conflict, all attributes come from the first one, ordered by name and then province.
    """
    valid_df = cases.filter(f"{CODE} IS NOT NULL AND {REGION_NAME} IS NOT NULL")
    return min_row_per_key(
        valid_df, [CODE], [REGION_NAME, PROVINCE_CODE, PROVINCE_NAME]
    )


def time_members(
    cases: DataFrame, first_year: int = REPORTING_YEARS.first
) -> DataFrame:
    """Return one dimension member per reported year from `first_year` onward.

    The year is also the id, so a year filter prunes fact partitions without a join.
    Quarter and semester are placeholders derived from the year number and have no seasonal meaning.
    """
    years_df = cases.filter(F.col(YEAR) >= first_year).select(YEAR).distinct()
    return years_df.selectExpr(
        f"{YEAR} AS waktu_id",
        YEAR,
        f"pmod({YEAR} - 1, 4) + 1 AS kuartal",
        f"pmod({YEAR} - 1, 2) + 1 AS semester",
    )


def build_demography_members(spark: SparkSession) -> DataFrame:
    """Build one dimension member per combination of sex and age group."""
    return create_literal_df(spark, DEMOGRAPHY, DIM_DEMOGRAPHY.ddl)


def load_regions(
    warehouse: Warehouse, cases: DataFrame, mark: CommitMarker | None = None
) -> None:
    """Append the new regions in `cases`, with surrogate keys above all previously assigned ones."""
    new_df = stage(
        _filter_new_members(warehouse, DIM_REGION, region_members(cases), [CODE])
    )
    numbered_df = with_row_numbers(
        new_df, "wilayah_id", [CODE], after=warehouse.highest(DIM_REGION)
    )
    warehouse.append(DIM_REGION, numbered_df, mark)


def load_years(
    warehouse: Warehouse, cases: DataFrame, mark: CommitMarker | None = None
) -> None:
    """Append the new years in `cases` to the time dimension."""
    new_df = _filter_new_members(warehouse, DIM_TIME, time_members(cases), [YEAR])
    warehouse.append(DIM_TIME, new_df, mark)


def load_demography(warehouse: Warehouse, mark: CommitMarker | None = None) -> None:
    """Append any of the four demography members that are missing."""
    new_df = _filter_new_members(
        warehouse,
        DIM_DEMOGRAPHY,
        build_demography_members(warehouse.spark),
        [SEX, AGE_GROUP],
    )
    warehouse.append(DIM_DEMOGRAPHY, new_df.hint("rebalance"), mark)


def load_dimensions(
    warehouse: Warehouse, cases: DataFrame, mark: CommitMarker | None = None
) -> None:
    """Load all three dimensions, skipping those already committed with `mark`."""
    loaders = {
        DIM_REGION: partial(load_regions, warehouse, cases, mark),
        DIM_TIME: partial(load_years, warehouse, cases, mark),
        DIM_DEMOGRAPHY: partial(load_demography, warehouse, mark),
    }
    pending_loaders = [
        loader
        for table, loader in loaders.items()
        if not warehouse.is_done(table, mark)
    ]
    run_concurrently(warehouse.spark, *pending_loaders)


def _filter_new_members(
    warehouse: Warehouse, table: Table, members_df: DataFrame, keys: list[str]
) -> DataFrame:
    return (
        filter_new_rows(members_df, warehouse.read(table), keys)
        if warehouse.exists(table)
        else members_df
    )
