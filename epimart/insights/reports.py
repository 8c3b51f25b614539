"""Yearly reports: top regions by caseload, recovery by sex, care cascade and monthly trend.

`yearly` is the regional mart or the output of `aggregate_region_years`. Regions that share a name
are reported separately.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.conditions import classify, coalesce_zero
from epimart.functions.rates import (
    Ratio,
    exact_growth,
    exact_percent,
    exact_ratio,
    threshold_margin,
)
from epimart.functions.seasons import (
    SEASONAL_AMPLITUDE,
    monthly_estimate,
    explode_months,
)
from epimart.operators.rows import sum_by
from epimart.rules import CASCADE_TARGETS, REPORT_YEAR, CascadeTargets
from epimart.vocabulary import (
    CASES,
    CODE,
    MONTH,
    REGION_NAME,
    RANK,
    RECOVERED,
    RECOVERY_RATE,
    SEX,
    SUSPECTS,
    TOTAL_CASES,
    TOTAL_RECOVERED,
    TREATED,
    YEAR,
)

# The three care cascade rates, defined on the output columns of `compute_cascade_counts`.
DETECTION = Ratio("terdiagnosis", "terduga")
TREATMENT = Ratio("diobati", "terdiagnosis")
RECOVERY = Ratio("sembuh", "diobati")


def get_top_regions(
    yearly: DataFrame,
    year: int = REPORT_YEAR,
    min_cases: int = 500,
    size: int = 10,
    excellent_pct: int = 85,
    good_pct: int = 70,
) -> DataFrame:
    """Return the regions with the most cases, graded by their rounded recovery rate.

    Ties are broken by ascending region code. Ranking after the limit still gives the global rank,
    because every region with more cases is also in the result.
    """
    sort_order = (F.desc(TOTAL_CASES), F.asc(CODE))
    recovery = F.col(RECOVERY_RATE)
    grade = classify(
        {"Excellent": recovery >= excellent_pct, "Good": recovery >= good_pct},
        "Needs Improvement",
    )
    return (
        yearly.filter((F.col(YEAR) == year) & (F.col(TOTAL_CASES) > min_cases))
        .orderBy(*sort_order)
        .limit(size)
        .select(
            CODE,
            REGION_NAME,
            TOTAL_CASES,
            RECOVERY_RATE,
            F.rank()
            .over(Window.partitionBy(YEAR).orderBy(F.desc(TOTAL_CASES)))
            .alias(RANK),
            grade.alias("performance_category"),
        )
        .orderBy(*sort_order)
    )


def evaluate_gender_target(
    gender_mart: DataFrame, year: int = REPORT_YEAR, target_pct: int = 80
) -> DataFrame:
    """Check whether each sex meets the recovery target, using the unrounded rather than the displayed rate."""
    meets_target = threshold_margin(TOTAL_RECOVERED, TOTAL_CASES, target_pct) >= 0
    return (
        gender_mart.filter(F.col(YEAR) == year)
        .orderBy(F.desc(TOTAL_CASES), SEX)
        .select(
            SEX,
            exact_ratio(TOTAL_CASES, 1000, places=1).alias("total_kasus_ribuan"),
            "persentase_kasus",
            exact_percent(TOTAL_RECOVERED, TOTAL_CASES).alias("recovery_rate"),
            classify({"Target Met": meets_target}, "Below Target").alias(
                "target_status"
            ),
        )
    )


def compute_cascade_counts(
    cells: DataFrame, year: int = REPORT_YEAR, min_suspects: int = 50
) -> DataFrame:
    """Count people suspected, diagnosed, treated and recovered in each region that meets `min_suspects`."""
    screened = cells.filter((F.col(YEAR) == year) & (F.col(SUSPECTS) > 0))
    stage_columns = {
        "terduga": SUSPECTS,
        "terdiagnosis": CASES,
        "diobati": TREATED,
        "sembuh": RECOVERED,
    }
    return sum_by(screened, [CODE, REGION_NAME], **stage_columns).filter(
        F.col("terduga") >= min_suspects
    )


def build_care_cascade(
    cells: DataFrame,
    year: int = REPORT_YEAR,
    min_suspects: int = 50,
    targets: CascadeTargets = CASCADE_TARGETS,
) -> DataFrame:
    """Compute each region's care cascade rates and grade its performance on the unrounded rates.

    success_rate is the percentage of treated patients who recovered, or null if none were treated.
    """
    is_optimal = (
        (threshold_margin(*DETECTION, targets.detection) >= 0)
        & (threshold_margin(*TREATMENT, targets.treatment) >= 0)
        & (threshold_margin(*RECOVERY, targets.recovery) >= 0)
    )
    is_critical = (threshold_margin(*DETECTION, targets.critical_detection) < 0) | (
        threshold_margin(*TREATMENT, targets.critical_treatment) < 0
    )
    cascade = compute_cascade_counts(cells, year, min_suspects).withColumns(
        {
            "detection_rate": exact_percent(*DETECTION, places=1),
            "treatment_rate": exact_percent(*TREATMENT, places=1),
            "success_rate": exact_percent(*RECOVERY, places=1),
            "performance_status": classify(
                {"Optimal": is_optimal, "Critical": is_critical}, "Moderate"
            ),
        }
    )
    return cascade.orderBy(F.desc("detection_rate"), CODE)


def estimate_monthly_trend(
    yearly: DataFrame,
    year: int = REPORT_YEAR,
    min_cases: int = 1000,
    amplitude: float = SEASONAL_AMPLITUDE,
) -> DataFrame:
    """Estimate monthly cases for high-caseload regions, with a three-month moving average and monthly growth.

    The report starts in March, the first month with two preceding months. Lagged values are computed
    from the same formula, so no window function is needed.
    """
    month_lags = {"kasus_bulanan": 0, "kasus_bulan_lalu": 1, "two_months_ago": 2}
    estimates = (
        monthly_estimate(TOTAL_CASES, F.col(MONTH) - lag, amplitude).alias(name)
        for name, lag in month_lags.items()
    )
    metrics = {
        "rata_rata_3_bulan": exact_ratio(F.expr(" + ".join(month_lags)), 3, places=1),
        "pertumbuhan_bulanan": coalesce_zero(
            exact_growth("kasus_bulanan", "kasus_bulan_lalu", places=1)
        ),
    }
    return (
        yearly.filter((F.col(YEAR) == year) & (F.col(TOTAL_CASES) > min_cases))
        .withColumn(MONTH, explode_months(first=3))
        .select(CODE, REGION_NAME, MONTH, *estimates)
        .withColumns(metrics)
        .drop("two_months_ago")
        .orderBy(REGION_NAME, MONTH, CODE)
    )
