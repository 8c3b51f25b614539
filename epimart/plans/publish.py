"""Publish editions of the dashboard tables from the stored star schema."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from epimart.dashboard import demographics, overview, regional, risk
from epimart.dashboard.filters import filter_totals, filter_cells
from epimart.dashboard.recommendations import recommendations
from epimart.insights.reports import compute_cascade_counts
from epimart.marts.indicators import province_indicators
from epimart.marts.regional import aggregate_region_years
from epimart.marts.trend import trend_mart
from epimart.operators.rows import sum_by, union_all
from epimart.rules import REPORT_YEAR
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.files import TemporaryFolder
from epimart.runtime.scratch import create_scratch_folder, stage
from epimart.sources.warehouse import Warehouse
from epimart.star.stored import read_pivoted_cells, unpivot_cells, sum_pivoted_cells
from epimart.tables import TREND_MART, Table
from epimart.vocabulary import ADULT, AGE_GROUP, CASES, MEASURES, SEX, TOTAL_CASES, YEAR

# Maps each table behind the four tabs to the control total column used to detect content changes.
TAB_TABLES = {
    "dash_overview": CASES,
    "dash_yoy_growth": "case_change",
    "dash_hotspots": "first_rank",
    "dash_regional_scorecard": "mortality_rate",
    "dash_bottleneck": "weakest_rate",
    "dash_priority_matrix": "priority",
    "dash_urban_rural": "regions",
    "dash_child_ratio": "child_cases",
    "dash_gender_risk": "recovery_rate",
    "dash_adherence_gap": "gap",
    "dash_risk_alerts": TOTAL_CASES,
    "dash_risk_extremes": "rate",
    "dash_risk_headline": TOTAL_CASES,
}


class Edition(NamedTuple):
    """A named set of filters on year, province code and region code. None disables a filter."""

    name: str = "ALL"
    years: Collection[int] | None = None
    provinces: Collection[str] | None = None
    regions: Collection[str] | None = None

    @property
    def layer(self) -> str:
        """The warehouse layer that holds the edition's tables."""
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"An edition's name has letters, digits and underscores only, not {self.name!r}"
            )
        return f"dashboard_{self.name.lower()}"


def publish_dashboard(
    warehouse: Warehouse,
    edition: Edition = Edition(),
    year: int = REPORT_YEAR,
    extras: bool = True,
) -> list[Table]:
    """Overwrite an edition's tables and return them. Other editions are unaffected.

    Filters are applied first, so shares, ranks, medians and prior-year values use only the filtered data.
    The fact table is read once and staged at region-year grain for reuse by all output tables.

    Args:
        extras: also write the tables not in `TAB_TABLES`. With no filters, this populates the trend mart.
    """
    layer, (_, *filters) = edition.layer, edition

    def write_table(name: str, build_df: Callable[[], DataFrame]) -> Table:
        df = build_df()
        is_unfiltered_trend = name == TREND_MART.name and all(
            values is None for values in filters
        )
        table = (
            TREND_MART
            if is_unfiltered_trend
            else Table(layer=layer, name=name, columns=dict(df.dtypes))
        )
        warehouse.replace(table, df)
        return table

    with create_scratch_folder(warehouse.spark) as scratch:
        filtered_df = stage(
            filter_cells(read_pivoted_cells(warehouse), *filters), scratch
        )
        builders = _get_chart_builders(filtered_df, year, scratch)
        table_names = builders if extras else TAB_TABLES
        return run_concurrently(
            warehouse.spark,
            *(partial(write_table, name, builders[name]) for name in table_names),
        )


def compute_edition_control_totals(
    warehouse: Warehouse, edition: Edition, tables: Iterable[Table]
) -> DataFrame:
    """Read back each published tab table and return its row count and control total."""
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{edition.name}' AS edition",
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"CAST(coalesce(sum({TAB_TABLES[table.name]}), 0) AS double) AS control_total",
        )
        for table in tables
        if table.name in TAB_TABLES
    )


def _get_chart_builders(
    filtered_df: DataFrame, year: int, scratch: TemporaryFolder
) -> Mapping[str, Callable[[], DataFrame]]:
    """Map each table name to a builder that reads the coarsest aggregate with the grain it needs."""
    cells_df = unpivot_cells(filtered_df)
    totals_df = sum_pivoted_cells(filtered_df)
    adult_totals_df = sum_pivoted_cells(filtered_df, ADULT)
    yearly_df, demographics_df = run_concurrently(
        filtered_df.sparkSession,
        partial(stage, aggregate_region_years(totals_df), scratch),
        partial(stage, sum_by(cells_df, [YEAR, SEX, AGE_GROUP], *MEASURES), scratch),
    )
    return {
        "dash_overview": partial(overview.headline_figures, totals_df),
        "dash_yoy_growth": partial(overview.yearly_growth, yearly_df),
        "dash_hotspots": partial(overview.hotspots, yearly_df),
        "dash_regional_scorecard": partial(regional.scorecard, adult_totals_df),
        "dash_bottleneck": partial(
            regional.bottlenecks, compute_cascade_counts(cells_df, year)
        ),
        "dash_priority_matrix": partial(regional.priority_matrix, totals_df),
        "dash_urban_rural": partial(regional.urban_rural, totals_df),
        "dash_child_ratio": partial(demographics.child_ratio, demographics_df),
        "dash_gender_risk": partial(demographics.gender_risk, demographics_df),
        "dash_adherence_gap": partial(demographics.adherence_gap, demographics_df),
        "dash_risk_alerts": partial(risk.alerts, yearly_df),
        "dash_risk_extremes": partial(risk.extremes, yearly_df),
        "dash_risk_headline": partial(risk.headline, adult_totals_df),
        "dash_alert_streaks": partial(risk.alert_streaks, risk.alerts(yearly_df)),
        "dash_recommendations": partial(recommendations, cells_df, year),
        "dash_filter_totals": partial(filter_totals, cells_df),
        "kpi_by_province": partial(province_indicators, yearly_df),
        "burden_concentration": partial(overview.concentration, yearly_df),
        TREND_MART.name: partial(trend_mart, yearly_df),
    }
