"""Sensitivity of published results to double counting in the standard fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import alert_level, pushdown_barrier
from epimart.functions.rates import exact_percent
from epimart.rules import ALERT_LIMITS, MART_FIRST_YEAR, MART_MIN_CASES, AlertLimits
from epimart.sources.raw import TableSource
from epimart.star.cells import (
    Cell,
    filter_to_dimension_members,
    aggregate_report_stats,
    regional_total_sql,
)
from epimart.vocabulary import CASES, CODE, DEATHS, REGION_NAME, RECOVERED, YEAR


def find_unstable_alerts(
    raw: TableSource, limits: AlertLimits = ALERT_LIMITS
) -> DataFrame:
    """Return regional mart rows whose alert level changes when every report is counted exactly once.

    The standard fact table double-counts deaths and child cases, which raises mortality and lowers recovery.
    Each row includes both rates and the alert level under the `published` and `counted_once` methods.
    """
    counting_methods = {"published": Cell.replicated, "counted_once": Cell.allocated}
    total_exprs = (
        f"{regional_total_sql(measure, method)} AS {label}_{measure}"
        for label, method in counting_methods.items()
        for measure in (CASES, RECOVERED, DEATHS)
    )
    metrics = {}
    for label in counting_methods:
        recovery_rate = exact_percent(f"{label}_{RECOVERED}", f"{label}_{CASES}")
        mortality_rate = exact_percent(f"{label}_{DEATHS}", f"{label}_{CASES}")
        level = alert_level(
            mortality_rate > limits.max_mortality, recovery_rate < limits.min_recovery
        )
        metrics |= {
            f"{label}_recovery": recovery_rate,
            f"{label}_mortality": mortality_rate,
            f"{label}_alert": level,
        }
    changed_alerts = (
        aggregate_report_stats(raw)
        .selectExpr(CODE, YEAR, *total_exprs)
        .filter(f"{YEAR} >= {MART_FIRST_YEAR} AND published_{CASES} > {MART_MIN_CASES}")
        .withColumns(metrics)
        .withColumn(
            "changes",
            pushdown_barrier(
                F.expr("published_alert IS DISTINCT FROM counted_once_alert")
            ),
        )
        .filter("changes")
    )
    return filter_to_dimension_members(changed_alerts, raw).select(
        CODE, REGION_NAME, YEAR, *metrics
    )
