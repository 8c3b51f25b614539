"""Risk dashboard tab: alerts, alert streaks and the worst-performing regions per year and overall."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.conditions import alert_level, pushdown_barrier, rollup_label
from epimart.functions.rates import exact_percent
from epimart.marts.demographic import filter_adults
from epimart.operators.ordering import filter_top_ranked
from epimart.operators.rows import sum_exprs
from epimart.rules import ALERT_LIMITS, AlertLimits
from epimart.runtime.scratch import stage
from epimart.vocabulary import (
    CASES,
    CODE,
    DEATHS,
    MORTALITY_RATE,
    REGION_NAME,
    RECOVERED,
    RECOVERY_RATE,
    TOTAL_CASES,
    YEAR,
)


def with_alerts(yearly: DataFrame, limits: AlertLimits = ALERT_LIMITS) -> DataFrame:
    """Add high_mortality, low_recovery and alert_level, based on the mart's rounded rates."""
    high_mortality = F.col(MORTALITY_RATE) > limits.max_mortality
    low_recovery = F.col(RECOVERY_RATE) < limits.min_recovery
    return yearly.withColumns(
        {
            "high_mortality": high_mortality,
            "low_recovery": low_recovery,
            "alert_level": alert_level(high_mortality, low_recovery),
        }
    )


def alerts(yearly: DataFrame, limits: AlertLimits = ALERT_LIMITS) -> DataFrame:
    """Return the region-years that trigger an alert, including those with no reported recoveries."""
    metrics = yearly.select(
        CODE, REGION_NAME, YEAR, TOTAL_CASES, RECOVERY_RATE, MORTALITY_RATE
    )
    flagged = with_alerts(metrics, limits).withColumn(
        "alert_level", pushdown_barrier(F.col("alert_level"))
    )
    return flagged.dropna(subset="alert_level")


def alert_streaks(alerted: DataFrame, min_years: int = 2) -> DataFrame:
    """Find streaks of consecutive years in which a region appears in `alerts`, at either level."""
    # Gaps and islands: year minus row number is constant within a run of consecutive years.
    streak_id = F.col(YEAR) - F.row_number().over(
        Window.partitionBy(CODE).orderBy(YEAR)
    )
    streaks = (
        alerted.withColumn("run", streak_id)
        .groupBy(CODE, "run")
        .agg(
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            F.count("*").cast("int").alias("streak_years"),
            F.count_if(F.col("alert_level") == "DANGER")
            .cast("int")
            .alias("danger_years"),
            *sum_exprs(TOTAL_CASES),
        )
    )
    return streaks.filter(F.col("streak_years") >= min_years).drop("run")


def extremes(yearly: DataFrame, ranks: int = 1) -> DataFrame:
    """Return each year's lowest-recovery and highest-mortality regions, including ties."""
    rates = stage(
        yearly.select(
            YEAR, CODE, REGION_NAME, TOTAL_CASES, RECOVERY_RATE, MORTALITY_RATE
        )
    )
    unpivoted = rates.selectExpr(
        "*",
        f"""stack(2,
            'LOWEST RECOVERY', {RECOVERY_RATE}, -{RECOVERY_RATE},
            'HIGHEST MORTALITY', {MORTALITY_RATE}, {MORTALITY_RATE}
        ) AS (extreme, rate, severity)""",
    )
    worst_regions = filter_top_ranked(unpivoted, "severity", [YEAR, "extreme"], ranks)
    return worst_regions.select(YEAR, "extreme", CODE, REGION_NAME, TOTAL_CASES, "rate")


def headline(cells: DataFrame, limits: AlertLimits = ALERT_LIMITS) -> DataFrame:
    """Return the regions matching the tab's three headlines, based on rounded adult rates and including ties.

    DANGER and HIGHEST MORTALITY use a region's totals across all years, while LOWEST RECOVERY uses
    individual years. `regions` is the number of distinct regions matching the row's headline.
    """
    grouped = filter_adults(cells).groupingSets(
        [[CODE, REGION_NAME], [CODE, REGION_NAME, YEAR]], CODE, REGION_NAME, YEAR
    )
    rates = stage(
        grouped.agg(*sum_exprs(RECOVERED, DEATHS, total_kasus=CASES)).select(
            CODE,
            REGION_NAME,
            rollup_label(YEAR).alias("periode"),
            TOTAL_CASES,
            exact_percent(RECOVERED, TOTAL_CASES).alias("recovery_rate"),
            exact_percent(DEATHS, TOTAL_CASES).alias("mortality_rate"),
        )
    )
    is_overall = F.col("periode") == "ALL"
    recovery = F.col("recovery_rate")
    mortality = F.col("mortality_rate")
    conditions = {
        "DANGER": is_overall
        & (mortality > limits.max_mortality)
        & (recovery < limits.min_recovery),
        "HIGHEST MORTALITY": is_overall
        & (mortality == rates.filter(is_overall).agg(F.max(mortality)).scalar()),
        "LOWEST RECOVERY": ~is_overall
        & (recovery == rates.filter(~is_overall).agg(F.min(recovery)).scalar()),
    }
    matches = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    headlines = stage(
        rates.withColumn("met", matches).select(
            F.explode("met").alias("headline"), *rates.columns
        )
    )
    region_counts = headlines.groupBy("headline").agg(
        F.count_distinct(CODE).alias("regions")
    )
    return headlines.join(F.broadcast(region_counts), "headline")
