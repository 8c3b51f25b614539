"""Readers, shared filters and aggregations for the raw reports."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.functions.conditions import sum_if
from epimart.functions.text import normalize_label
from epimart.operators.rows import union_all
from epimart.rules import REPORTING_YEARS, YearRange
from epimart.tables import RAW_TABLES, RawTable, Table
from epimart.vocabulary import (
    CASES,
    CATEGORY,
    CODE,
    COUNT,
    DISEASE,
    FEMALE,
    MALE,
    SEX,
    SEXES,
    TOTAL_CASES,
    YEAR,
)


class TableSource(Protocol):
    """A readable source of tables, such as an input folder or the warehouse."""

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""


@dataclass(frozen=True)
class ParquetSource:
    """A folder with one Parquet file or folder per table, named `<table>.parquet`."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.path}/{table.name}.parquet"
        )


def union_reports(
    source: TableSource, tables: Iterable[RawTable] = RAW_TABLES
) -> DataFrame:
    """Union raw tables into a common schema: table_name, id, code, year, category, count.

    Aggregating the union combines the tables in a single shuffle, whereas joins would need one
    shuffle per table.
    """
    return union_all(
        source.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "id",
            CODE,
            YEAR,
            f"CAST({table.category or 'NULL'} AS string) AS {CATEGORY}",
            f"CAST({table.count} AS bigint) AS {COUNT}",
        )
        for table in tables
    )


def filter_valid_reports(
    reports: DataFrame, count_column: str = COUNT, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Keep reports with a non-null region code, a positive count and a year within `years`."""
    return reports.filter(
        f"{CODE} IS NOT NULL AND {count_column} > 0 AND {YEAR} BETWEEN {years.first} AND {years.last}"
    )


def collect_reported_years(reports: DataFrame, years: YearRange) -> list[int]:
    """Collect the distinct report years within `years` as a sorted list."""
    distinct_years = reports.filter(F.col(YEAR).between(*years)).select(YEAR).distinct()
    return sorted(year for (year,) in distinct_years.collect())


def table_total(table: RawTable) -> Column:
    """Build an aggregate over `union_reports` that sums one table's counts (null if it has none)."""
    return F.expr(f"sum(if(table_name = '{table.name}', {COUNT}, NULL))")


def pivot_table_totals(
    source: TableSource,
    tables: Mapping[str, RawTable],
    by_sex: bool = False,
    years: YearRange = REPORTING_YEARS,
) -> DataFrame:
    """Sum valid reports by region and year into one named column per table (null where it has none).

    With `by_sex`, also group by sex and exclude reports whose sex does not exactly match one of `SEXES`.
    """
    reports = filter_valid_reports(
        union_reports(source, tables.values()), years=years
    ).withColumnRenamed(CATEGORY, SEX)
    totals = [table_total(table).alias(name) for name, table in tables.items()]
    if by_sex:
        return (
            reports.filter(F.col(SEX).isin(*SEXES))
            .groupBy(CODE, YEAR, SEX)
            .agg(*totals)
        )
    return reports.groupBy(CODE, YEAR).agg(*totals)


def aggregate_yearly_totals(
    source: TableSource, table: RawTable, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Sum one table's valid reports by region code and year, as total_kasus."""
    reports = filter_valid_reports(source.read(table), table.count, years)
    return reports.groupBy(CODE, YEAR).agg(F.sum(table.count).alias(TOTAL_CASES))


def pivot_cases_by_sex(cases: DataFrame) -> DataFrame:
    """Return male_cases and female_cases for each region and year that reports both."""
    sex = F.col(SEX)
    return (
        filter_valid_reports(cases, CASES)
        .filter(sex.isin(*SEXES))
        .groupBy(CODE, YEAR)
        .agg(
            sum_if(sex == MALE, CASES).alias("male_cases"),
            sum_if(sex == FEMALE, CASES).alias("female_cases"),
        )
        .dropna()
    )


def clean_disease_reports(
    diseases: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Keep disease reports with a non-null label, a positive count and a year within `years`.

    Adds a `disease` column with the trimmed, uppercase label.
    """
    is_valid = (
        F.col(DISEASE).isNotNull() & (F.col(CASES) > 0) & F.col(YEAR).between(*years)
    )
    return diseases.filter(is_valid).withColumn("disease", normalize_label(DISEASE))
