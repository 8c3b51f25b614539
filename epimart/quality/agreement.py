"""Cross-table consistency checks for tables that describe the same population."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.text import normalize_label
from epimart.operators.rows import sum_by
from epimart.rules import REPORTING_YEARS
from epimart.sources.raw import (
    TableSource,
    filter_valid_reports,
    pivot_table_totals,
    union_reports,
    table_total,
)
from epimart.star.cells import (
    MEASURE_SOURCES,
    Cell,
    filter_to_dimension_members,
    aggregate_report_stats,
)
from epimart.tables import (
    FACT_SOURCES,
    RAW_CASE_TOTALS,
    RAW_CASES,
    RAW_DISEASES,
    RAW_RECOVERED,
    RAW_SUCCESSES,
    RAW_TREATED,
)
from epimart.vocabulary import CATEGORY, CODE, COUNT, SEX, SEXES, TUBERCULOSIS, YEAR

# Care cascade stages in order. No stage's count should exceed that of the previous stage.
CARE_STAGES = {
    "CASES": RAW_CASES,
    "TREATED": RAW_TREATED,
    "SUCCESSES": RAW_SUCCESSES,
    "RECOVERED": RAW_RECOVERED,
}


def reconcile_measure_totals(raw: TableSource) -> DataFrame:
    """Reconcile raw totals with the standard fact table, per source table and year.

    The baseline is the allocated fact table, which counts each loaded report exactly once. Any
    excess in the raw table, including reports without a region code, is `lost_total`. Any excess
    in the standard fact table is `overcount`.
    """
    targets_by_source = {
        table.name: (measure, [Cell(sex, age_group) for sex in SEXES])
        for age_group, sources in MEASURE_SOURCES.items()
        for measure, table in sources.items()
    }
    totals_sql = ", ".join(
        f"struct('{table_name}' AS table_name,"
        f" sum({' + '.join(cell.allocated(measure) for cell in cells)}) AS once,"
        f" sum({' + '.join(cell.replicated(measure) for cell in cells)}) AS fact_total)"
        for table_name, (measure, cells) in targets_by_source.items()
    )
    stats_by_year = filter_to_dimension_members(
        aggregate_report_stats(raw), raw
    ).groupBy(YEAR)
    fact_totals = stats_by_year.agg(
        F.expr(f"array({totals_sql}) AS tables")
    ).selectExpr(YEAR, "inline(tables)")
    in_scope = (F.col(COUNT) > 0) & F.col(YEAR).between(*REPORTING_YEARS)
    raw_totals = sum_by(
        union_reports(raw, FACT_SOURCES).filter(in_scope),
        ["table_name", YEAR],
        raw_total=COUNT,
    )
    return (
        raw_totals.join(fact_totals, ["table_name", YEAR], "left")
        .fillna(0, ["once", "fact_total"])
        .selectExpr(
            "table_name",
            YEAR,
            "raw_total",
            "raw_total - once AS lost_total",
            "fact_total",
            "fact_total - once AS overcount",
        )
    )


def find_source_mismatches(raw: TableSource) -> DataFrame:
    """Return region-years whose case totals differ between the by-sex, overall and by-disease reports."""
    sources = {
        "by_sex": RAW_CASES,
        "overall": RAW_CASE_TOTALS,
        "by_disease": RAW_DISEASES,
    }
    is_tuberculosis = (F.col("table_name") != RAW_DISEASES.name) | (
        normalize_label(CATEGORY) == TUBERCULOSIS
    )
    return (
        filter_valid_reports(union_reports(raw, sources.values()))
        .filter(is_tuberculosis)
        .groupBy(CODE, YEAR)
        .agg(*(table_total(table).alias(name) for name, table in sources.items()))
        .withColumn("spread", F.greatest(*sources) - F.least(*sources))
        .filter("spread > 0")
    )


def find_cascade_violations(raw: TableSource) -> DataFrame:
    """Find care stage counts that exceed the previous stage's, per region, year and sex. Both must be reported."""
    stage_totals = pivot_table_totals(raw, CARE_STAGES, by_sex=True)
    stage_pairs = (
        F.struct(
            F.lit(f"{later_stage} > {earlier_stage}").alias("violation"),
            F.col(later_stage).alias("later_count"),
            F.col(earlier_stage).alias("earlier_count"),
        )
        for earlier_stage, later_stage in pairwise(CARE_STAGES)
    )
    comparisons = stage_totals.select(CODE, YEAR, SEX, F.inline(F.array(*stage_pairs)))
    return comparisons.filter("later_count > earlier_count")
