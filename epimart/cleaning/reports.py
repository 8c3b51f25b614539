"""Standardize and deduplicate reports so fewer are rejected or double-counted in the fact table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.text import standard_code, standard_name, standard_sex
from epimart.operators.picking import max_row_per_key
from epimart.operators.rows import sum_by
from epimart.runtime.scratch import stage
from epimart.sources.raw import TableSource, filter_valid_reports, union_reports
from epimart.tables import CARE_MEASURES, RAW_CHILDREN, RawTable, Table
from epimart.vocabulary import (
    CASES,
    CATEGORY,
    CODE,
    COUNT,
    REGION_NAME,
    SEX,
    SEXES,
    YEAR,
)

_STANDARDIZERS = {CODE: standard_code, REGION_NAME: standard_name, SEX: standard_sex}


@dataclass(frozen=True)
class StandardizedSource:
    """Table source that drops duplicate rows and standardizes the code, name and sex columns."""

    source: TableSource

    def read(self, table: Table) -> DataFrame:
        """Return the table's deduplicated, standardized rows in its declared schema."""
        exprs = {
            name: standardize(name)
            for name, standardize in _STANDARDIZERS.items()
            if name in table.columns
        }
        return self.source.read(table).distinct().withColumns(exprs)


def standardize_cases(cases: DataFrame) -> DataFrame:
    """Drop duplicate rows, standardize code, name and sex, and flag the rows that changed."""
    exprs = {name: standardize(name) for name, standardize in _STANDARDIZERS.items()}
    cleaned = (
        cases.distinct().withColumn("original", F.array(*exprs)).withColumns(exprs)
    )
    return cleaned.select(
        "id",
        *exprs,
        F.col(CASES).cast("bigint"),
        YEAR,
        (F.array(*exprs) != F.col("original")).alias("changed"),
    )


def compute_standardization_gain(cases: DataFrame) -> DataFrame:
    """Compare yearly report and case counts loadable into the fact table, `as_sent` vs. `standardized`.

    The gain is net: rows made valid by standardization increase it, and dropped duplicates reduce it.
    """
    versions = {"as_sent": cases, "standardized": stage(standardize_cases(cases))}
    before, after = (
        _count_loadable_per_year(df).toDF(YEAR, f"reports_{label}", f"cases_{label}")
        for label, df in versions.items()
    )
    comparison = before.join(after, YEAR, "full").fillna(0)
    return comparison.withColumn(
        "cases_gained", F.col("cases_standardized") - F.col("cases_as_sent")
    )


def get_latest_reports(
    source: TableSource, tables: Sequence[RawTable] = (*CARE_MEASURES, RAW_CHILDREN)
) -> DataFrame:
    """Return the latest report per table and complete key, with the number of rows it supersedes.

    The latest report has the highest id, with ties broken by the highest count. A correction is kept
    even if its count is null or negative, because it retracts the earlier value.
    """
    lacks_sex_column = F.col("table_name").isin(
        [table.name for table in tables if not table.category]
    )
    keyed_reports = (
        union_reports(source, tables)
        .withColumnRenamed(CATEGORY, SEX)
        .filter(
            F.col(CODE).isNotNull()
            & F.col(YEAR).isNotNull()
            & (lacks_sex_column | F.col(SEX).isNotNull())
        )
    )
    latest = max_row_per_key(
        keyed_reports,
        [CODE, YEAR, SEX, "table_name"],
        ["id", COUNT],
        superseded_rows=F.count("*") - 1,
    )
    return latest.select("table_name", CODE, YEAR, SEX, "id", COUNT, "superseded_rows")


def _count_loadable_per_year(cases: DataFrame) -> DataFrame:
    valid_reports = (
        filter_valid_reports(cases, CASES)
        .filter(F.col(SEX).isin(*SEXES))
        .withColumn("reports", F.lit(1))
    )
    regional_totals = sum_by(valid_reports, [CODE, YEAR], "reports", CASES)
    named_codes = cases.dropna(subset=REGION_NAME).select(CODE).distinct()
    return sum_by(
        regional_totals.join(named_codes, CODE, "left_semi"), [YEAR], "reports", CASES
    )
