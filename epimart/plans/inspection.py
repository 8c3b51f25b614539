"""Run the six data quality checks against the warehouse layers and persist their reports."""

from functools import partial

from pyspark.sql import DataFrame

from epimart.operators.rows import union_all
from epimart.quality import checks
from epimart.rules import REPORT_YEAR
from epimart.sources.warehouse import CommitMarker, Warehouse
from epimart.star.stored import read_stored_totals
from epimart.tables import DIM_REGION, RAW_CASES, REGION_MART, Table
from epimart.vocabulary import CODE, REGION_NAME, TOTAL_CASES


def _report_table(
    name: str, label_cols: list[str], count_cols: list[str], status_cols: list[str]
) -> Table:
    columns = {
        **dict.fromkeys(["check_type", *label_cols], "string"),
        **dict.fromkeys(count_cols, "bigint"),
        **dict.fromkeys(status_cols, "string"),
    }
    return Table(layer="quality", name=name, columns=columns)


_INVALID_RATE_COLUMNS = [
    "invalid_recovery_rate",
    "invalid_mortality_rate",
    "negative_recovery_rate",
    "negative_mortality_rate",
]

COMPLETENESS_REPORT = _report_table(
    "completeness", ["table_name"], ["total_records", "null_cases", "null_regions"], []
)
CONSISTENCY_REPORT = _report_table(
    "consistency",
    [REGION_NAME],
    ["total_cases", "total_recovered", "total_deceased", "total_outcomes"],
    ["validation_result"],
)
OUTLIER_REPORT = _report_table(
    "outliers",
    [CODE, REGION_NAME],
    [TOTAL_CASES, "avg_cases", "stddev_cases"],
    ["outlier_status"],
)
INTEGRITY_REPORT = _report_table(
    "dimension_integrity",
    ["table_name"],
    ["total_records", "unique_regions"],
    ["integrity_status"],
)
BUSINESS_RULE_REPORT = _report_table(
    "business_rules", [], ["total_regions", *_INVALID_RATE_COLUMNS], []
)
RECONCILIATION_REPORT = _report_table(
    "reconciliation",
    ["validation_aspect"],
    ["raw_regions", "staging_regions", "analytics_regions"],
    ["etl_status"],
)

# Maps each report to its check type and the SQL expression that counts its findings.
QUALITY_REPORTS = {
    COMPLETENESS_REPORT: (checks.COMPLETENESS, "sum(null_cases + null_regions)"),
    CONSISTENCY_REPORT: (checks.CONSISTENCY, "count(*)"),
    OUTLIER_REPORT: (checks.OUTLIERS, "count(*)"),
    INTEGRITY_REPORT: (checks.INTEGRITY, "sum(total_records - unique_regions)"),
    BUSINESS_RULE_REPORT: (
        checks.BUSINESS_RULES,
        f"sum({' + '.join(_INVALID_RATE_COLUMNS)})",
    ),
    RECONCILIATION_REPORT: (
        checks.RECONCILIATION,
        "sum(raw_regions - staging_regions)",
    ),
}


def run_checks(
    warehouse: Warehouse, year: int = REPORT_YEAR, mark: CommitMarker | None = None
) -> None:
    """Run each check and write its report to the quality layer. Findings do not raise errors."""
    dim_region_df = warehouse.read(DIM_REGION)
    region_mart_df = warehouse.read(REGION_MART)
    raw_cases_df = warehouse.read(RAW_CASES)
    report_builders = {
        COMPLETENESS_REPORT: partial(checks.completeness, warehouse),
        CONSISTENCY_REPORT: partial(
            checks.consistency, read_stored_totals(warehouse, DIM_REGION)
        ),
        OUTLIER_REPORT: partial(checks.outliers, region_mart_df, year),
        INTEGRITY_REPORT: partial(checks.dimension_integrity, dim_region_df),
        BUSINESS_RULE_REPORT: partial(checks.business_rules, region_mart_df),
        RECONCILIATION_REPORT: partial(
            checks.layer_reconciliation, raw_cases_df, dim_region_df, region_mart_df
        ),
    }
    warehouse.rebuild(report_builders, mark)


def summarise_checks(warehouse: Warehouse) -> DataFrame:
    """Return the number of findings in each stored report and whether the check `passed`."""
    findings_df = union_all(
        warehouse.read(table).selectExpr(
            f"'{check_type}' AS check_type", f"{count_sql} AS findings"
        )
        for table, (check_type, count_sql) in QUALITY_REPORTS.items()
    )
    return findings_df.selectExpr("*", "findings = 0 AS passed")
