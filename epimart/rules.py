"""Shared year ranges and thresholds, used as defaults for job parameters."""

from typing import NamedTuple


class YearRange(NamedTuple):
    """A range of calendar years, inclusive at both ends."""

    first: int
    last: int


class BurdenTiers(NamedTuple):
    """Yearly case totals that a region must exceed to be in each tier."""

    very_high: int = 5000
    high: int = 3000
    medium: int = 1000
    low: int = 100


class AlertLimits(NamedTuple):
    """Percentage thresholds that trigger an alert for a region when breached."""

    max_mortality: int = 5
    min_recovery: int = 50


class CascadeTargets(NamedTuple):
    """Targets and critical lower thresholds for the care cascade stages, as percentages."""

    detection: int = 70
    treatment: int = 90
    recovery: int = 85
    critical_detection: int = 50
    critical_treatment: int = 70


# Reports dated outside this range are treated as data entry errors and excluded from the fact table.
REPORTING_YEARS = YearRange(2010, 2025)


class FactRules(NamedTuple):
    """Load settings that are stored with the fact table and applied to every later update.

    With `allocate`, the fact table has one row per region, year, sex and age group, and counts every
    report once. The schema is the same in both modes, so all marts work with either.
    """

    last_year: int = REPORTING_YEARS.last
    allocate: bool = False

    @property
    def years(self) -> YearRange:
        """The range of reporting years to load."""
        return YearRange(REPORTING_YEARS.first, self.last_year)


# Default year for single-year reports.
REPORT_YEAR = 2019

# Holdout year, excluded from model training and used for evaluation.
HELD_OUT_YEAR = 2024

# First year of the regional mart, and the case count that must be exceeded to compute a rate.
MART_FIRST_YEAR = 2015
MART_MIN_CASES = 10

STANDARD_FACT = FactRules()
BURDEN_TIERS = BurdenTiers()
ALERT_LIMITS = AlertLimits()
CASCADE_TARGETS = CascadeTargets()
