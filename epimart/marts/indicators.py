"""Warehouse-wide and province-level KPIs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.functions.rates import exact_mean, exact_percent, round_decimal
from epimart.marts.regional import TIER_NAMES, burden_tier
from epimart.operators.merge import update_where
from epimart.operators.rows import sum_exprs, with_summary
from epimart.rules import (
    BURDEN_TIERS,
    MART_FIRST_YEAR,
    MART_MIN_CASES,
    REPORT_YEAR,
    BurdenTiers,
)
from epimart.vocabulary import (
    CASES,
    DEATHS,
    MORTALITY_RATE,
    PROVINCE_CODE,
    RECOVERED,
    RECOVERY_RATE,
    TOTAL_CASES,
    YEAR,
)


class Indicator(NamedTuple):
    """A KPI definition. The status is a static label, not computed against the target."""

    name: str
    target: int
    status: str


# The four KPIs as displayed on the dashboard, in ID order.
TOTAL_CASES_KPI = Indicator("Total Kasus TB Provinsi", 0, "ACTUAL")
MEAN_RECOVERY_KPI = Indicator("Rata-rata Tingkat Kesembuhan", 85, "MONITORING")
MEAN_MORTALITY_KPI = Indicator("Rata-rata Tingkat Kematian", 5, "MONITORING")
HIGH_BURDEN_REGIONS_KPI = Indicator("Jumlah Kabupaten High Burden", 10, "ALERT")


def kpi_mart(
    facts: DataFrame,
    yearly: DataFrame,
    year: int = REPORT_YEAR,
    tiers: BurdenTiers = BURDEN_TIERS,
) -> DataFrame:
    """Return the four KPIs with their targets and achievement rates."""
    return with_achievement(compute_kpi_values(facts, yearly, year, tiers))


def build_kpi_mart_from_totals(
    totals: DataFrame, year: int = REPORT_YEAR, tiers: BurdenTiers = BURDEN_TIERS
) -> DataFrame:
    """Build the same result as `kpi_mart` in a single scan of the regional totals."""
    is_in_mart = (
        (F.col(YEAR) == year)
        & (F.col(YEAR) >= MART_FIRST_YEAR)
        & (F.col(CASES) > MART_MIN_CASES)
    )
    rates = totals.withColumn(
        TOTAL_CASES, F.when(is_in_mart, F.col(CASES))
    ).withColumns(
        {
            RECOVERY_RATE: exact_percent(RECOVERED, TOTAL_CASES),
            MORTALITY_RATE: exact_percent(DEATHS, TOTAL_CASES),
        }
    )
    return with_achievement(
        _unpivot_kpis(
            rates.agg(*_regional_kpi_aggregates(tiers), *sum_exprs(CASES)), year
        )
    )


def compute_kpi_values(
    facts: DataFrame,
    yearly: DataFrame,
    year: int = REPORT_YEAR,
    tiers: BurdenTiers = BURDEN_TIERS,
) -> DataFrame:
    """Compute the four KPIs with the achievement rate initialized to 0.

    The case total covers all years in `facts` (fact rows or cells), although its row is labelled
    with `year`. The means are unweighted averages of the rounded regional rates for that year.
    """
    regional_metrics = yearly.filter(F.col(YEAR) == year).agg(
        *_regional_kpi_aggregates(tiers)
    )
    return _unpivot_kpis(
        with_summary(regional_metrics, facts.agg(*sum_exprs(CASES))), year
    )


def _regional_kpi_aggregates(tiers: BurdenTiers) -> list[Column]:
    return [
        exact_mean(RECOVERY_RATE).alias("recovery"),
        exact_mean(MORTALITY_RATE).alias("mortality"),
        F.count_if(F.col(TOTAL_CASES) > tiers.high).alias("regions"),
    ]


def _unpivot_kpis(metrics: DataFrame, year: int) -> DataFrame:
    kpi_columns = {
        TOTAL_CASES_KPI: CASES,
        MEAN_RECOVERY_KPI: "recovery",
        MEAN_MORTALITY_KPI: "mortality",
        HIGH_BURDEN_REGIONS_KPI: "regions",
    }
    kpi_structs = [
        F.struct(
            F.lit(kpi_id).cast("bigint").alias("kpi_id"),
            F.lit(indicator.name).alias("metric_name"),
            round_decimal(F.col(column)).alias("metric_value"),
            round_decimal(F.lit(indicator.target)).alias("target_value"),
            round_decimal(F.lit(0)).alias("achievement_rate"),
            F.lit(str(year)).alias("periode"),
            F.lit(indicator.status).alias("status"),
        )
        for kpi_id, (indicator, column) in enumerate(kpi_columns.items(), 1)
    ]
    return metrics.select(F.inline(F.array(*kpi_structs)))


def with_achievement(kpis: DataFrame) -> DataFrame:
    """Set the achievement rate for KPIs that have a target.

    The rate is value / target for recovery and (target - value) / target for mortality, both as
    percentages. The latter is negative when the target is exceeded. All other KPIs score 100.
    """
    name = F.col("metric_name")
    value = F.col("metric_value")
    target = F.col("target_value")
    numerator = (
        F.when(name == MEAN_RECOVERY_KPI.name, value)
        .when(name == MEAN_MORTALITY_KPI.name, target - value)
        .otherwise(target)
    )
    return update_where(
        kpis, target > 0, {"achievement_rate": round_decimal(numerator * 100 / target)}
    )


def province_indicators(
    yearly: DataFrame, tiers: BurdenTiers = BURDEN_TIERS
) -> DataFrame:
    """Roll up `aggregate_region_years` by province and year: cases, mean rates and regions per tier."""
    tier_counts = [
        F.count_if(F.col("tier") == name).alias(
            f"tier_{name.lower().replace(' ', '_')}"
        )
        for name in TIER_NAMES
    ]
    return (
        yearly.withColumn("tier", burden_tier(tiers))
        .groupBy(PROVINCE_CODE, YEAR)
        .agg(
            F.count("*").alias("regions"),
            *sum_exprs(TOTAL_CASES),
            exact_mean(RECOVERY_RATE).alias("mean_recovery"),
            exact_mean(MORTALITY_RATE).alias("mean_mortality"),
            *tier_counts,
        )
    )
