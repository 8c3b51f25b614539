"""Hand-calculated metrics at thresholds where a job and its SQL could have the same bug."""

from decimal import Decimal

import pytest

from epimart.dashboard import risk
from epimart.dashboard.filters import filter_cells
from epimart.dashboard.recommendations import ACTIONS, recommendations
from epimart.dashboard.regional import bottlenecks
from epimart.insights.reports import (
    build_care_cascade,
    compute_cascade_counts,
    evaluate_gender_target,
    estimate_monthly_trend,
    get_top_regions,
)
from epimart.marts.demographic import gender_mart
from epimart.marts.indicators import kpi_mart
from epimart.marts.regional import high_burden_mart, region_mart, aggregate_region_years
from epimart.marts.trend import trend_mart
from epimart.operators.rows import create_literal_df
from epimart.quality import checks
from epimart.rules import FactRules
from epimart.star.cells import build_report_cells
from epimart.star.fact import load_star
from epimart.star.stored import read_stored_cells
from epimart.vocabulary import (
    ADULT,
    AGE_GROUP,
    CODE,
    FEMALE,
    MALE,
    MEASURES,
    REGION_NAME,
    PROVINCE_CODE,
    SEX,
    YEAR,
)
from tests.comparing import collect_sorted_rows
from tests.making import RawReport

ONE_REGION = {
    "raw_cases": [RawReport("A", 60), RawReport("A", 40, category=FEMALE)],
    "raw_recovered": [RawReport("A", 30), RawReport("A", 20, category=FEMALE)],
    "raw_suspects": [RawReport("A", 200)],
    "raw_deaths": [RawReport("A", 5)],
    "raw_children": [RawReport("A", 11)],
}
OUTCOME_COLUMNS = (
    "total_kasus",
    "total_meninggal",
    "tingkat_kesembuhan",
    "tingkat_kematian",
)


def cell(
    code,
    cases,
    year=2019,
    suspects=0,
    treated=0,
    recovered=0,
    deaths=0,
    sex=MALE,
    province="01",
):
    return (
        code,
        "KOTA CONTOH",
        province,
        year,
        sex,
        ADULT,
        cases,
        suspects,
        treated,
        recovered,
        0,
        deaths,
    )


@pytest.fixture
def cells(spark):
    dimension_ddl = f"{CODE} string, {REGION_NAME} string, {PROVINCE_CODE} string, {YEAR} int, {SEX} string, {AGE_GROUP} string"
    schema = ", ".join([dimension_ddl, *(f"{measure} bigint" for measure in MEASURES)])
    return lambda *rows: create_literal_df(spark, rows, schema)


def test_standard_fact_counts_reports_without_sex_for_both_sexes(source):
    cells_df = build_report_cells(source(**ONE_REGION))
    assert collect_sorted_rows(aggregate_region_years(cells_df), *OUTCOME_COLUMNS) == [
        (122, 10, Decimal("40.98"), Decimal("8.20"))
    ]
    cascade_rows = collect_sorted_rows(
        build_care_cascade(cells_df),
        "detection_rate",
        "success_rate",
        "performance_status",
    )
    assert cascade_rows == [(25, None, "Critical")]


def test_allocated_fact_preserves_totals(source, warehouse):
    load_star(warehouse, source(**ONE_REGION), FactRules(allocate=True))
    cells_df = read_stored_cells(warehouse)
    assert collect_sorted_rows(aggregate_region_years(cells_df), *OUTCOME_COLUMNS) == [
        (111, 5, Decimal("45.05"), Decimal("4.50"))
    ]
    assert collect_sorted_rows(
        cells_df.filter(cells_df[SEX] == MALE), "jumlah_kasus", "jumlah_meninggal"
    ) == [(6, 0), (60, 3)]


def test_duplicate_join_keys_cause_fan_out(source):
    raw = source(
        raw_cases=[RawReport("A", 10), RawReport("A", 20)],
        raw_deaths=[RawReport("A", n) for n in (1, 1, 4)],
    )
    assert collect_sorted_rows(
        build_report_cells(raw), "fact_rows", "jumlah_kasus", "jumlah_meninggal"
    ) == [(6, 90, 12)]


def test_fact_excludes_invalid_reports(source):
    cases = [RawReport("A", 5, year) for year in (2009, 2010, 2025, 2026)]
    cases += [
        RawReport("A", 0),
        RawReport("A", -1),
        RawReport("A", None),
        RawReport(None, 5),
    ]
    cases += [
        RawReport("A", 5, category="laki-laki"),
        RawReport("unnamed", 5, name=None),
    ]
    raw = source(
        raw_cases=cases, raw_children=[RawReport("A", 5, 2015), RawReport("unknown", 5)]
    )
    assert collect_sorted_rows(build_report_cells(raw), CODE, YEAR) == [
        ("A", 2010),
        ("A", 2025),
    ]


def test_region_mart_ranks_only_rows_meeting_thresholds(cells):
    rows = [
        cell("A", 900),
        cell("B", 900),
        cell("C", 11),
        cell("D", 10),
        cell("E", 99, 2014),
    ]
    mart_df = region_mart(aggregate_region_years(cells(*rows, cell("F", 11, 2015))))
    codes, ranks, ids = zip(
        *collect_sorted_rows(mart_df, CODE, "rank_by_cases", "region_id")
    )
    assert dict(zip(codes, ranks)) == {"A": 1, "B": 1, "C": 3, "F": 1}
    assert sorted(ids) == [1, 2, 3, 4]


def test_burden_thresholds_are_exclusive_and_ids_are_ordered_by_cases(cells):
    totals = (3000, 3001, 3002, 5000, 5000, 5001)
    yearly_df = aggregate_region_years(
        cells(*(cell(f"{n}-{i}", n) for i, n in enumerate(totals)))
    )
    ids, codes, tiers = zip(
        *collect_sorted_rows(
            high_burden_mart(yearly_df), "burden_id", CODE, "burden_category"
        )
    )
    assert ids == (1, 2, 3, 4, 5)
    assert [code[:4] for code in codes] == ["5001", "5000", "5000", "3002", "3001"]
    assert tiers == ("VERY HIGH", "HIGH", "HIGH", "HIGH", "HIGH")


def test_kpi_values_and_achievement_rates(cells):
    cells_df = cells(cell("A", 100, recovered=68, deaths=6), cell("A", 50, 2012))
    columns = ("kpi_id", "metric_value", "achievement_rate")
    expected = [(1, 150, 0), (2, 68, 80), (3, 6, -20), (4, 0, 100)]
    assert (
        collect_sorted_rows(
            kpi_mart(cells_df, aggregate_region_years(cells_df)), *columns
        )
        == expected
    )
    expected_when_empty = [(1, None, 0), (2, None, None), (3, None, None), (4, 0, 100)]
    assert (
        collect_sorted_rows(
            kpi_mart(cells(), aggregate_region_years(cells())), *columns
        )
        == expected_when_empty
    )


def test_growth_rates_are_null_after_missing_year(cells):
    yearly_df = aggregate_region_years(
        cells(cell("A", 1200, 2018), cell("A", 2400, 2019), cell("A", 2400, 2021))
    )
    january_rows = collect_sorted_rows(
        trend_mart(yearly_df).filter("bulan = 1"),
        YEAR,
        "mom_growth_rate",
        "yoy_growth_rate",
    )
    assert january_rows == [(2018, None, None), (2019, 110, 100), (2021, None, None)]


def test_top_regions_use_rounded_rate_and_break_ties_by_code(cells):
    recoveries = {"D": 0, "C": 69994, "B": 69995, "A": 84995}
    yearly_df = aggregate_region_years(
        cells(*(cell(code, 100000, recovered=n) for code, n in recoveries.items()))
    )
    actual = [
        (row[CODE], row.performance_category)
        for row in get_top_regions(yearly_df, size=3).collect()
    ]
    assert actual == [("A", "Excellent"), ("B", "Good"), ("C", "Needs Improvement")]


def test_recovery_target_uses_unrounded_rate(cells):
    cells_df = cells(
        cell("A", 100000, recovered=79996), cell("A", 1050, recovered=840, sex=FEMALE)
    )
    report = (
        evaluate_gender_target(gender_mart(cells_df))
        .drop(SEX, "persentase_kasus")
        .collect()
    )
    assert report == [(100, 80, "Below Target"), (Decimal("1.1"), 80, "Target Met")]


def test_cascade_statuses_and_bottlenecks_at_thresholds(cells):
    cells_df = cells(
        cell("at targets", 7000, suspects=10000, treated=6300, recovered=5355),
        cell("at limits", 5000, suspects=10000, treated=3500, recovered=1750),
        cell("untreated", 40, suspects=50),
        cell("too few", 40, suspects=49),
    )
    statuses = [
        (row[CODE], row.performance_status)
        for row in build_care_cascade(cells_df).collect()
    ]
    assert statuses == [
        ("untreated", "Critical"),
        ("at targets", "Optimal"),
        ("at limits", "Moderate"),
    ]
    bottleneck_rows = collect_sorted_rows(
        bottlenecks(compute_cascade_counts(cells_df)).drop(CODE, REGION_NAME)
    )
    assert bottleneck_rows == [
        ("DETECTION", 50, 0),
        ("DETECTION", 70, -15),
        ("TREATMENT", 0, None),
    ]


def test_monthly_trend_starts_in_march_with_lookback_to_january(cells):
    report = estimate_monthly_trend(
        aggregate_region_years(
            cells(cell("A", 19636), cell("B", 1001), cell("C", 1000))
        )
    ).collect()
    assert [(row.bulan, row[CODE]) for row in report] == [
        (month, code) for month in range(3, 13) for code in "AB"
    ]
    assert report[0][3:] == (1800, 1778, Decimal("1765.3"), Decimal("1.2"))


@pytest.mark.parametrize(
    ("totals", "expected"),
    [
        ([], []),
        ([500], []),
        (
            [20, *[500] * 8, 900],
            [(20, "LOW OUTLIER (IQR Method)"), (900, "HIGH OUTLIER (IQR Method)")],
        ),
        (
            [100, *[400, 600] * 10, 900],
            [
                (100, "LOW OUTLIER (2-Sigma Method)"),
                (900, "HIGH OUTLIER (2-Sigma Method)"),
            ],
        ),
    ],
)
def test_outliers_are_classified_by_first_matching_rule(cells, totals, expected):
    yearly_df = aggregate_region_years(
        cells(*(cell(str(code), total) for code, total in enumerate(totals)))
    )
    assert (
        collect_sorted_rows(checks.outliers(yearly_df), "total_kasus", "outlier_status")
        == expected
    )


def test_duplicate_code_fails_dimension_integrity_check(cells):
    report = checks.dimension_integrity(cells(cell("A", 1), cell("A", 2))).first()
    assert report[2:] == (2, 1, "DUPLICATE REGIONS FOUND")


def test_alert_thresholds_are_exclusive_and_year_without_alert_ends_streak(cells):
    outcomes = {
        2015: (49, 6),
        2016: (50, 6),
        2017: (50, 5),
        2018: (49, 5),
        2020: (0, 0),
    }
    rows = (
        cell("A", 100, year, recovered=recovered, deaths=deaths)
        for year, (recovered, deaths) in outcomes.items()
    )
    alerts_df = risk.alerts(aggregate_region_years(cells(*rows)))
    expected_levels = {
        2015: "DANGER",
        2016: "WARNING",
        2018: "WARNING",
        2020: "WARNING",
    }
    assert dict(collect_sorted_rows(alerts_df, YEAR, "alert_level")) == expected_levels
    assert collect_sorted_rows(risk.alert_streaks(alerts_df)) == [
        ("A", 2015, 2016, 2, 1, 200)
    ]


def test_omitted_filter_matches_all_rows_and_empty_filter_matches_none(cells):
    cells_df = cells(cell("A", 1), cell("B", 1, 2020), cell("C", 1, province=None))
    assert filter_cells(cells_df).count() == 3
    assert filter_cells(cells_df, years=[]).count() == 0
    assert collect_sorted_rows(filter_cells(cells_df, [2019], ["01"]), CODE) == [("A",)]
    assert collect_sorted_rows(filter_cells(cells_df, regions=["C"]), CODE) == [("C",)]


def test_recommends_one_action_per_region_and_finding(cells):
    recommendations_df = recommendations(
        cells(
            cell("calm", 100, suspects=120, treated=95, recovered=90),
            cell("dire", 4000, suspects=9000, treated=2000, recovered=1000, deaths=400),
            cell("large", 4000, recovered=3000),
            cell("silent", 100, suspects=120),
        )
    )
    assert collect_sorted_rows(
        recommendations_df, CODE, "priority", "finding", "observed"
    ) == [
        ("calm", 4, "NO FINDING", None),
        ("dire", 1, "HIGH BURDEN", 4000),
        ("dire", 1, "HIGH MORTALITY", 10),
        ("dire", 1, "LOW DETECTION", pytest.approx(400 / 9)),
        ("dire", 1, "LOW RECOVERY", 25),
        ("dire", 1, "LOW TREATMENT", 50),
        ("large", 2, "HIGH BURDEN", 4000),
        ("silent", 3, "NO RECOVERIES REPORTED", 0),
        ("silent", 3, "NO TREATMENT REPORTED", 0),
    ]
    assert dict(collect_sorted_rows(recommendations_df, "finding", "action")) == ACTIONS
