"""Export the four insight reports and the pivot tables as CSV files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.insights.pivots import pivot_measures
from epimart.insights.reports import (
    build_care_cascade,
    evaluate_gender_target,
    estimate_monthly_trend,
    get_top_regions,
)
from epimart.operators.rows import union_all
from epimart.rules import REPORT_YEAR
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.scratch import stage
from epimart.sources.warehouse import Warehouse
from epimart.star.fact import read_fact_rules
from epimart.star.stored import read_stored_cells, read_stored_totals
from epimart.tables import DIM_REGION, GENDER_MART, REGION_MART, Table
from epimart.vocabulary import CODE, MEASURES, TOTAL_CASES

# The control total column of each report, which consumers can sum to verify completeness.
_CONTROL_COLUMNS = {
    "insight_top_regions": TOTAL_CASES,
    "insight_gender_target": "total_kasus_ribuan",
    "insight_care_cascade": "terdiagnosis",
    "insight_monthly_trend": "kasus_bulanan",
}


def export_reports(warehouse: Warehouse, year: int = REPORT_YEAR) -> list[Table]:
    """Write the reports for `year` to the reports layer, overwriting previous exports.

    Use `warehouse.folders` to locate each returned table's files. Reading them in filename order
    preserves the report's row order.
    """
    region_mart_df = warehouse.read(REGION_MART)
    reports = {
        "insight_top_regions": get_top_regions(region_mart_df, year),
        "insight_gender_target": evaluate_gender_target(
            warehouse.read(GENDER_MART), year
        ),
        "insight_care_cascade": build_care_cascade(read_stored_cells(warehouse), year),
        "insight_monthly_trend": estimate_monthly_trend(region_mart_df, year),
    }
    df_by_table = {
        Table(
            layer="reports", name=name, columns=dict(df.dtypes), file_format="csv"
        ): df
        for name, df in reports.items()
    }
    run_concurrently(
        warehouse.spark,
        *(partial(warehouse.replace, table, df) for table, df in df_by_table.items()),
    )
    return list(df_by_table)


def export_pivots(warehouse: Warehouse) -> tuple[DataFrame, list[Table]]:
    """Write each measure's pivot table to the reports layer, overwriting the previous export.

    Rows are sorted by region code, with the total row last. Returns the pivot DataFrame and the tables.
    """
    pivots_df = stage(
        pivot_measures(
            read_stored_totals(warehouse, DIM_REGION), read_fact_rules(warehouse).years
        )
    )

    def export_measure(measure: str) -> Table:
        measure_df = pivots_df.filter(F.col("measure") == measure).drop("measure")
        table = Table(
            layer="reports",
            name=f"pivot_{measure}",
            columns=dict(measure_df.dtypes),
            file_format="csv",
        )
        warehouse.replace(table, measure_df.orderBy(F.asc_nulls_last(CODE)))
        return table

    return pivots_df, run_concurrently(
        warehouse.spark, *(partial(export_measure, measure) for measure in MEASURES)
    )


def compute_export_control_totals(
    warehouse: Warehouse, reports: list[Table]
) -> DataFrame:
    """Read back each exported report and return its row count and control total."""
    return union_all(
        warehouse.read(report).selectExpr(
            f"'{report.name}' AS report",
            "count(*) AS row_count",
            f"CAST(coalesce(sum({_CONTROL_COLUMNS[report.name]}), 0) AS decimal(18,1))"
            " AS control_total",
        )
        for report in reports
    )
