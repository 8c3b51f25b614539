"""Ad hoc dashboard queries over a directory of raw tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from epimart.dashboard import demographics, diseases, filters, overview, regional, risk
from epimart.dashboard.recommendations import recommendations
from epimart.insights.reports import compute_cascade_counts
from epimart.shortcuts import read_cells, read_region_years, read_totals
from epimart.sources.raw import ParquetSource
from epimart.sources.warehouse import Warehouse
from epimart.star.dimensions import region_members
from epimart.tables import RAW_CASES, RAW_DISEASES


def dash_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six measures and the outcome rates, per year and overall."""
    return overview.headline_figures(read_totals(spark, data_dir))


def dash_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year case growth per region."""
    return overview.yearly_growth(read_region_years(spark, data_dir))


def dash_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's first and last rank in its province, flagging top-five regions that moved up."""
    return overview.hotspots(read_region_years(spark, data_dir))


def burden_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative case shares per year, accumulated over regions by descending case count."""
    return overview.concentration(read_region_years(spark, data_dir))


def dash_regional_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's case share and care rates across all years."""
    return regional.scorecard(read_cells(spark, data_dir))


def dash_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weakest stage of each region's care cascade."""
    return regional.bottlenecks(compute_cascade_counts(read_cells(spark, data_dir)))


def dash_priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify regions into quadrants by caseload and treatment success."""
    return regional.priority_matrix(read_totals(spark, data_dir))


def dash_urban_rural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cities and regencies by year."""
    return regional.urban_rural(read_totals(spark, data_dir))


def dash_child_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare child and adult cases, per year and overall."""
    return demographics.child_ratio(read_cells(spark, data_dir))


def dash_gender_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case share, recovery rate and treatment success rate by sex."""
    return demographics.gender_risk(read_cells(spark, data_dir))


def dash_adherence_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap between treated patients and treatment successes by sex and year."""
    return demographics.adherence_gap(read_cells(spark, data_dir))


def dash_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region-years with high mortality or low recovery."""
    return risk.alerts(read_region_years(spark, data_dir))


def dash_alert_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions with alerts in consecutive years."""
    return risk.alert_streaks(dash_risk_alerts(spark, data_dir))


def dash_risk_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions with the lowest recovery and highest mortality in each year."""
    return risk.extremes(read_region_years(spark, data_dir))


def dash_risk_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize risk across all years: regions at DANGER level, highest mortality and lowest recovery."""
    return risk.headline(read_cells(spark, data_dir))


def dash_slice(
    spark: SparkSession,
    data_dir: str,
    years: Collection[int] | None = (2022, 2023, 2024),
    provinces: Collection[str] | None = ("01", "07"),
    regions: Collection[str] | None = None,
) -> DataFrame:
    """Return per-region metrics for the given filters. Pass None to skip a filter."""
    filtered_totals = filters.filter_cells(
        read_totals(spark, data_dir), years, provinces, regions
    )
    return filters.compute_selection_metrics(filtered_totals)


def dash_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the totals for every filter combination."""
    return filters.publish_filter_totals(
        Warehouse.temporary(spark), read_cells(spark, data_dir)
    )


def dash_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings and recommended actions for each region."""
    return recommendations(read_cells(spark, data_dir))


def disease_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank diseases by case count within each province and year."""
    return diseases.rank_diseases(ParquetSource(spark, data_dir).read(RAW_DISEASES))


def disease_tb_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuberculosis share of all disease cases per region and year."""
    source = ParquetSource(spark, data_dir)
    return diseases.compute_tuberculosis_share(
        source.read(RAW_DISEASES), region_members(source.read(RAW_CASES))
    )
