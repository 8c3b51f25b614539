"""Recommended actions for each region, based on its burden, care cascade and alerts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.dashboard.risk import with_alerts
from epimart.functions.conditions import classify
from epimart.functions.rates import threshold_margin, percent
from epimart.insights.reports import DETECTION, TREATMENT, compute_cascade_counts
from epimart.marts.regional import burden_tier, aggregate_region_years
from epimart.rules import (
    ALERT_LIMITS,
    BURDEN_TIERS,
    CASCADE_TARGETS,
    REPORT_YEAR,
    AlertLimits,
    BurdenTiers,
    CascadeTargets,
)
from epimart.runtime.scratch import stage
from epimart.vocabulary import (
    CODE,
    MORTALITY_RATE,
    REGION_NAME,
    RECOVERY_RATE,
    TOTAL_CASES,
    TOTAL_RECOVERED,
    YEAR,
)

# Recommended action for each finding.
ACTIONS = {
    "HIGH MORTALITY": "Review deaths during treatment; look for late diagnosis and drug resistance",
    "LOW RECOVERY": "Support patients through treatment and trace those lost to follow-up",
    "LOW TREATMENT": "Link diagnosed patients to treatment and check the supply of drugs",
    "LOW DETECTION": "Widen confirmatory testing of suspected cases",
    "HIGH BURDEN": "Add clinic capacity and contact tracing",
    "NO RECOVERIES REPORTED": "Obtain the outcome reports before judging the region's care",
    "NO TREATMENT REPORTED": "Obtain the treatment reports before judging the region's care",
    "NO FINDING": "Continue routine surveillance",
}


class _Rule(NamedTuple):
    applies: Column
    observed: Column
    threshold: int


def recommendations(
    cells: DataFrame,
    year: int = REPORT_YEAR,
    tiers: BurdenTiers = BURDEN_TIERS,
    limits: AlertLimits = ALERT_LIMITS,
    targets: CascadeTargets = CASCADE_TARGETS,
) -> DataFrame:
    """Return one row per finding for each region in the year's mart, with evidence and an action.

    Regions without findings get a single NO FINDING row. If a cascade stage has no reports, the action
    is to obtain them rather than intervene clinically. Priority is 1 for high-burden regions with an
    alert, 2 for other high-burden or DANGER regions, 3 for other findings and 4 for no findings.
    """
    year_cells = stage(cells.filter(F.col(YEAR) == year))
    cascade = compute_cascade_counts(year_cells, year).drop(REGION_NAME)
    regions = with_alerts(aggregate_region_years(year_cells), limits).join(
        cascade, CODE, "left"
    )

    is_high_burden = F.col(TOTAL_CASES) > tiers.high
    finding_exprs = [
        F.when(
            rule.applies,
            F.struct(
                F.lit(finding).alias("finding"),
                rule.observed.cast("double").alias("observed"),
                F.lit(float(rule.threshold)).alias("threshold"),
            ),
        )
        for finding, rule in _build_rules(tiers, limits, targets).items()
    ]
    findings = regions.select(
        "*", F.inline_outer(F.array_compact(F.array(*finding_exprs)))
    )
    priority = classify(
        {
            1: is_high_burden & F.col("alert_level").isNotNull(),
            2: is_high_burden | (F.col("alert_level") == "DANGER"),
            3: F.col("finding") != "NO FINDING",
        },
        4,
    )
    action = F.map_from_arrays(F.lit(list(ACTIONS)), F.lit(list(ACTIONS.values())))[
        F.col("finding")
    ]
    return findings.fillna("NO FINDING", "finding").select(
        CODE,
        REGION_NAME,
        YEAR,
        TOTAL_CASES,
        burden_tier(tiers).alias("burden_category"),
        priority.alias("priority"),
        "finding",
        "observed",
        "threshold",
        action.alias("action"),
    )


def _build_rules(
    tiers: BurdenTiers, limits: AlertLimits, targets: CascadeTargets
) -> dict[str, _Rule]:
    cases = F.col(TOTAL_CASES)
    recovered = F.col(TOTAL_RECOVERED)
    treated = F.col(TREATMENT.part)
    low_treatment = threshold_margin(*TREATMENT, targets.critical_treatment) < 0
    low_detection = threshold_margin(*DETECTION, targets.critical_detection) < 0
    return {
        "HIGH MORTALITY": _Rule(
            F.col("high_mortality"), F.col(MORTALITY_RATE), limits.max_mortality
        ),
        "LOW RECOVERY": _Rule(
            F.col("low_recovery") & (recovered > 0),
            F.col(RECOVERY_RATE),
            limits.min_recovery,
        ),
        "LOW TREATMENT": _Rule(
            low_treatment & (treated > 0),
            percent(*TREATMENT),
            targets.critical_treatment,
        ),
        "LOW DETECTION": _Rule(
            low_detection, percent(*DETECTION), targets.critical_detection
        ),
        "HIGH BURDEN": _Rule(cases > tiers.high, cases, tiers.high),
        "NO RECOVERIES REPORTED": _Rule(recovered == 0, recovered, 0),
        "NO TREATMENT REPORTED": _Rule(treated == 0, treated, 0),
    }
