"""Marts by sex and age group. Each has only two rows per year, so plain window functions suffice."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.rates import exact_percent
from epimart.operators.rows import sum_by
from epimart.vocabulary import (
    ADULT,
    AGE_GROUP,
    CASES,
    RECOVERED,
    SEX,
    TOTAL_CASES,
    TOTAL_RECOVERED,
    YEAR,
)


def filter_adults(cells: DataFrame) -> DataFrame:
    """Filter to adult cells, the only ones with a reported sex and outcomes."""
    return cells.filter(F.col(AGE_GROUP) == ADULT)


def gender_mart(cells: DataFrame) -> DataFrame:
    """Aggregate adult cases and recoveries by sex and year.

    persentase_kasus is the share of the year's cases; persentase_sembuh is the recovery rate per sex.
    """
    shares = _compute_yearly_shares(filter_adults(cells), SEX, "gender_id")
    return shares.withColumn(
        "persentase_sembuh", exact_percent(TOTAL_RECOVERED, TOTAL_CASES)
    )


def age_mart(cells: DataFrame) -> DataFrame:
    """Compute cases and shares by age group and year. The standard fact table double-counts children."""
    return _compute_yearly_shares(cells, AGE_GROUP, "age_id").drop(TOTAL_RECOVERED)


def _compute_yearly_shares(
    cells: DataFrame, group_column: str, id_column: str
) -> DataFrame:
    totals = sum_by(
        cells.filter(F.col(CASES) > 0),
        [group_column, YEAR],
        total_kasus=CASES,
        total_sembuh=RECOVERED,
    )
    yearly_total = F.sum(TOTAL_CASES).over(Window.partitionBy(YEAR))
    numbered = totals.select(
        F.row_number().over(Window.orderBy(YEAR, group_column)).alias(id_column), "*"
    )
    return numbered.withColumn(
        "persentase_kasus", exact_percent(TOTAL_CASES, yearly_total)
    )
