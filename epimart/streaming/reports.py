"""Streaming queries over the raw reports: running totals, latest values and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epimart.functions.conditions import alert_level
from epimart.functions.rates import threshold_margin
from epimart.operators.rows import sum_exprs
from epimart.rules import (
    ALERT_LIMITS,
    MART_FIRST_YEAR,
    MART_MIN_CASES,
    REPORTING_YEARS,
    AlertLimits,
    YearRange,
)
from epimart.sources.raw import (
    TableSource,
    filter_valid_reports,
    clean_disease_reports,
    pivot_table_totals,
)
from epimart.star.fact import REPORT_KEY
from epimart.streaming.plumbing import StreamSink, merge_by_sum
from epimart.tables import (
    DIM_REGION,
    RAW_CASES,
    RAW_DEATHS,
    RAW_DISEASES,
    RAW_RECOVERED,
    RAW_TREATED,
    Table,
)
from epimart.vocabulary import (
    CASES,
    CODE,
    FEMALE,
    MALE,
    PROVINCE_CODE,
    SEX,
    SEXES,
    TOTAL_CASES,
    TOTAL_DEATHS,
    TOTAL_RECOVERED,
    YEAR,
)

_CASE_METRICS = ("reports", "male_cases", "female_cases", TOTAL_CASES)
_OUTCOME_SOURCES = {
    TOTAL_CASES: RAW_CASES,
    TOTAL_RECOVERED: RAW_RECOVERED,
    TOTAL_DEATHS: RAW_DEATHS,
}

REGION_TOTALS = Table(
    layer="live",
    name="region_totals",
    columns={CODE: "string", YEAR: "int", **dict.fromkeys(_CASE_METRICS, "bigint")},
    merged_by=merge_by_sum(*_CASE_METRICS),
)
LATEST_TREATED = Table(
    layer="live",
    name="latest_treated",
    columns={
        CODE: "string",
        YEAR: "int",
        SEX: "string",
        **dict.fromkeys(("id", RAW_TREATED.count, "reports"), "bigint"),
    },
    merged_by={
        **{
            name: f"max(struct(id, {RAW_TREATED.count})).{name}"
            for name in ("id", RAW_TREATED.count)
        },
        **merge_by_sum("reports"),
    },
)
RISK_ALERTS = Table(
    layer="live",
    name="risk_alerts",
    columns={
        CODE: "string",
        YEAR: "int",
        **dict.fromkeys(_OUTCOME_SOURCES, "bigint"),
        "alert_level": "string",
    },
    # Totals never decrease, so the change record with the largest totals is the latest.
    merged_by={
        **{name: f"max({name})" for name in _OUTCOME_SOURCES},
        "alert_level": f"max_by(alert_level, {' + '.join(_OUTCOME_SOURCES)})",
    },
    shown_if="alert_level IS NOT NULL",
)
DISEASE_TOTALS = Table(
    layer="live",
    name="disease_totals",
    columns={
        "known_region": "boolean",
        PROVINCE_CODE: "string",
        YEAR: "int",
        "disease": "string",
        "reports": "bigint",
        TOTAL_CASES: "bigint",
    },
    merged_by=merge_by_sum("reports", TOTAL_CASES),
)


def start_region_totals(
    source: TableSource, sink: StreamSink, last_year: int = REPORTING_YEARS.last
) -> StreamingQuery:
    """Maintain case totals per region and year, counting duplicate rows only once.

    Deduplication uses a stateful aggregation instead of `dropDuplicates`, so that duplicates are
    partially aggregated before the shuffle. A row is new if all its occurrences are in one micro-batch.
    The state stores a SHA-256 digest of the row instead of its name columns, which can be long.
    """
    years = YearRange(REPORTING_YEARS.first, last_year)
    cases_df = filter_valid_reports(source.read(RAW_CASES), CASES, years).filter(
        F.col(SEX).isin(*SEXES)
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*RAW_CASES.columns)), 256))
    deduplicated_df = (
        cases_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*REPORT_KEY, CASES, digest.alias("digest"))
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("is_new").select(
            CODE,
            YEAR,
            F.lit(1).alias("reports"),
            F.when(F.col(SEX) == MALE, F.col(CASES)).otherwise(0).alias("male_cases"),
            F.when(F.col(SEX) == FEMALE, F.col(CASES))
            .otherwise(0)
            .alias("female_cases"),
            F.col(CASES).alias(TOTAL_CASES),
        )

    return sink.maintain(REGION_TOTALS, deduplicated_df, compute_increments, "update")


def start_latest_treated(source: TableSource, sink: StreamSink) -> StreamingQuery:
    """Maintain the latest treatment report and the report count per region, year and sex.

    The latest report has the highest id, with ties broken by highest count, regardless of arrival order.
    """
    reports_df = source.read(RAW_TREATED).dropna(subset=REPORT_KEY)
    return sink.maintain(LATEST_TREATED, reports_df.withColumn("reports", F.lit(1)))


def start_risk_alerts(
    source: TableSource,
    sink: StreamSink,
    limits: AlertLimits = ALERT_LIMITS,
    last_year: int = REPORTING_YEARS.last,
) -> StreamingQuery:
    """Update risk alerts as cases, recoveries and deaths arrive, and retract cleared alerts.

    The three streams are unioned and aggregated instead of joined, so the state is one row per region
    and year. Every report is counted once, and rates are compared without rounding.
    """
    years = YearRange(MART_FIRST_YEAR, last_year)
    totals_df = pivot_table_totals(source, _OUTCOME_SOURCES, years=years).fillna(
        0, list(_OUTCOME_SOURCES)
    )
    level = alert_level(
        threshold_margin(TOTAL_DEATHS, TOTAL_CASES, limits.max_mortality) > 0,
        threshold_margin(TOTAL_RECOVERED, TOTAL_CASES, limits.min_recovery) < 0,
    )

    def evaluate_alerts(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(F.col(TOTAL_CASES) > MART_MIN_CASES).withColumn(
            "alert_level", level
        )

    return sink.maintain(RISK_ALERTS, totals_df, evaluate_alerts, "update")


def start_disease_totals(
    source: TableSource, sink: StreamSink, last_year: int = REPORTING_YEARS.last
) -> StreamingQuery:
    """Maintain disease totals per year and province, looking up provinces in the stored region dimension.

    Each micro-batch is pre-aggregated by region before the dimension join, so that a region with
    many reports does not skew the join.
    """
    regions_df = sink.warehouse.read(DIM_REGION).select(
        CODE, PROVINCE_CODE, "wilayah_id"
    )
    reports_df = clean_disease_reports(
        source.read(RAW_DISEASES), YearRange(REPORTING_YEARS.first, last_year)
    )

    def compute_increments(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(CODE, YEAR, "disease")
            .agg(F.count("*").alias("reports"), *sum_exprs(total_kasus=CASES))
            .join(regions_df, CODE, "left")
            .withColumn("known_region", F.col("wilayah_id").isNotNull())
        )

    return sink.maintain(
        DISEASE_TOTALS,
        reports_df.select(CODE, YEAR, "disease", CASES),
        compute_increments,
    )
