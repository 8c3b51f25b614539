"""Tests for the query plan properties that determine whether a job scales on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from epimart.dashboard.queries import dash_alert_streaks
from epimart.insights.queries import insight_top_regions
from epimart.marts.indicators import build_kpi_mart_from_totals
from epimart.marts.regional import high_burden_mart, region_mart
from epimart.operators.ordering import with_rank
from epimart.operators.rows import repeat_rows
from epimart.quality.keys import dropped_cases
from epimart.releases.cases import revised_cases
from epimart.releases.facts import find_keys_missing_from_fact
from epimart.rules import FactRules
from epimart.shortcuts import read_region_years, read_totals
from epimart.star.fact import adult_rows, distinct_rows, load_star
from epimart.star.stored import read_stored_cells
from epimart.tables import CASE_RELEASE, RAW_CASES
from epimart.vocabulary import (
    CASES,
    CODE,
    DEATHS,
    FEMALE,
    MALE,
    REGION_NAME,
    TREATED,
    YEAR,
)
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.making import RawReport

ROW_COUNT = 60000


@pytest.fixture
def as_if_large(configure):
    """Configure Spark to plan kilobytes of data as if they were hundreds of megabytes."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    configure("spark.sql.maxMetadataStringLength", "1000")


@pytest.fixture
def skewed_cases(spark):
    """Return case reports in which a third of the rows share the same key and case count."""
    skewed_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    overrides = {
        CODE: skewed_key,
        REGION_NAME: F.lit("KOTA"),
        RAW_CASES.category: F.lit(MALE),
        CASES: -skewed_key,
    }
    defaults = {name: F.lit(2019) for name in RAW_CASES.columns if name != "id"}
    return RAW_CASES.conform(
        spark.range(0, ROW_COUNT, 1, 12).withColumns(defaults | overrides)
    )


@pytest.mark.parametrize(
    "job",
    [
        dropped_cases,
        lambda cases_df: revised_cases(cases_df, cases_df.where("id % 300 = 2")),
        lambda cases_df: with_rank(cases_df, "rank", CASES, [YEAR]),
    ],
    ids=["dropped cases", "upsert", "rank"],
)
def test_skewed_key_is_distributed_across_tasks(as_if_large, skewed_cases, job):
    partition_ids = (
        job(skewed_cases).withColumn("task", F.spark_partition_id()).toPandas().task
    )
    assert len(partition_ids) == ROW_COUNT
    assert partition_ids.value_counts().max() < ROW_COUNT / 5


def test_yearly_report_pushes_down_year_filter_and_prunes_columns(
    spark, as_if_large, dirty_dir
):
    scans = re.findall(
        "FileScan .*", get_physical_plan(insight_top_regions(spark, dirty_dir))
    )
    measure_scans = [scan for scan in scans if REGION_NAME not in scan]
    assert len(scans) - len(measure_scans) == 1
    assert all(
        "EqualTo(tahun,2019)" in scan and "provinsi" not in scan
        for scan in measure_scans
    )


def test_seven_tables_are_combined_in_one_shuffle_and_partitioning_is_reused(
    spark, as_if_large, dirty_dir
):
    plan = get_physical_plan(dash_alert_streaks(spark, dirty_dir))
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), 8\)", plan)
    shuffle_keys = sorted(re.sub(r"#\d+", "", key) for key in shuffles)
    assert shuffle_keys == [CODE, CODE, f"{CODE}, {YEAR}", YEAR]


def test_year_filter_prunes_fact_partitions(as_if_large, source, warehouse):
    raw = source(raw_cases=[RawReport("A", 1, 2019), RawReport("A", 1, 2020)])
    load_star(warehouse, raw, FactRules(allocate=True))
    plan = get_physical_plan(read_stored_cells(warehouse).where(F.col(YEAR) == 2019))
    assert re.search(r"PartitionFilters: \[[^\]]*waktu_id[^\]]* = 2019", plan)


def test_single_fact_join_distributes_skewed_key_with_many_distinct_counts(
    as_if_large, skewed_cases, source
):
    cases_df = skewed_cases.withColumn(CASES, F.col("id") + 1)
    care_source = source(raw_deaths=[RawReport("1", 5)])
    adults_df = adult_rows(
        SimpleNamespace(
            read=lambda table: (
                cases_df if table is RAW_CASES else care_source.read(table)
            )
        )
    )
    partition_ids = adults_df.withColumn("task", F.spark_partition_id()).toPandas().task
    assert (
        len(partition_ids) == ROW_COUNT
        and partition_ids.value_counts().max() < ROW_COUNT / 5
    )
    assert (
        get_physical_plan(adults_df).count("Join"),
        get_physical_plan(adults_df).count("Exchange"),
    ) == (1, 2)


def test_only_keys_with_more_than_two_reports_are_joined(source, monkeypatch):
    raw = source(
        raw_cases=[
            RawReport("A", 9),
            RawReport("A", 8, category=FEMALE),
            RawReport("B", 7),
            RawReport("C", 6, category="L"),
        ],
        raw_treated=[
            RawReport("A", 5),
            RawReport("A", 5),
            RawReport("A", 4, category="L"),
            RawReport("A", 0),
        ],
        raw_deaths=[
            RawReport("A", 2),
            RawReport("A", 1),
            *(RawReport("B", count) for count in (1, 2, 2, 3)),
        ],
        raw_children=[RawReport("B", 3), RawReport("C", 1), RawReport("C", 2)],
    )
    joined_codes = []

    def spy_adult_rows(reports, years):
        joined_codes.extend(collect_sorted_rows(reports.read(RAW_CASES), CODE))
        return adult_rows(reports, years)

    monkeypatch.setattr("epimart.star.fact.adult_rows", spy_adult_rows)
    rows = collect_sorted_rows(
        repeat_rows(distinct_rows(raw), "copies"), CASES, TREATED, DEATHS
    )
    expected_children = [(1, 0, 0), (2, 0, 0), (3, 0, 0)] * 2
    expected_adults = (
        [(7, 0, deaths) for deaths in (1, 2, 2, 3)]
        + [(8, 0, 1), (8, 0, 2)]
        + [(9, 5, 1), (9, 5, 2)] * 2
    )
    assert rows == sorted(expected_children + expected_adults)
    assert joined_codes == [("B",)]


def test_append_prunes_fact_partitions_to_incoming_years(
    as_if_large, source, warehouse
):
    raw = source(
        raw_cases=[RawReport("A", 1, year) for year in (2018, 2019)],
        raw_cases_next=[RawReport("A", 1)],
    )
    load_star(warehouse, raw)
    plan = get_physical_plan(
        find_keys_missing_from_fact(warehouse, raw.read(CASE_RELEASE))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*waktu_id[^\]]* = 2019", plan)


@pytest.mark.parametrize("mart", [region_mart, high_burden_mart])
def test_ids_and_ranks_share_the_same_partitioning(spark, as_if_large, dirty_dir, mart):
    plan = get_physical_plan(mart(read_region_years(spark, dirty_dir)))
    assert sum(REGION_NAME in scan for scan in re.findall("FileScan .*", plan)) == 1
    assert (
        plan.count("SortMergeJoin") == 1
        and plan.count("Exchange hashpartitioning") == 5
    )


def test_kpi_mart_does_not_rescan_reports(spark, dirty_dir):
    totals_df = read_totals(spark, dirty_dir)
    assert get_physical_plan(build_kpi_mart_from_totals(totals_df)).count(
        "FileScan"
    ) == get_physical_plan(totals_df).count("FileScan")
