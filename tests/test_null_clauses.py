"""Hand-calculated results for data quality checks and extracts, with a focus on null handling."""

import pytest

from epimart.dashboard import queries as dashboard
from epimart.ingest.queries import csv_file_audit
from epimart.lookups.regions import record_years, yearbook
from epimart.marts.queries import mart_high_burden
from epimart.models.queries import mortality_smoothing
from epimart.quality import queries as quality
from epimart.tables import RAW_DEATHS
from epimart.vocabulary import (
    CASES,
    CODE,
    FEMALE,
    MALE,
    REGION_NAME,
    PROVINCE_CODE,
    TOTAL_CASES,
    YEAR,
)
from tests.comparing import collect_sorted_rows
from tests.making import CsvLine, RawReport


@pytest.fixture
def run(spark, source):
    """Return a function that runs a query on input rows keyed by table name."""
    return lambda query, **rows_by_table: query(spark, source(**rows_by_table).path)


def test_null_code_reports_count_as_dropped_even_in_year_without_other_reports(run):
    cases = [
        RawReport("A", 60),
        RawReport("A", 40, category=FEMALE),
        RawReport(None, 7),
        RawReport(None, 9, 2020),
    ]
    deaths = [
        RawReport("A", 5),
        RawReport("B", 3),
        RawReport("A", -9),
        RawReport("A", 1, None),
    ]
    assert collect_sorted_rows(
        run(quality.dq_measure_totals, raw_cases=cases, raw_deaths=deaths)
    ) == [
        ("raw_cases", 2019, 107, 7, 100, 0),
        ("raw_cases", 2020, 9, 9, 0, 0),
        ("raw_deaths", 2019, 8, 3, 10, 5),
    ]


def test_orphan_check_ignores_null_keys_and_flags_unnamed_regions(run):
    cases = [
        RawReport("A", 1),
        RawReport("B", None, name=None),
        RawReport(None, 2, None, None),
    ]
    assert collect_sorted_rows(
        run(
            quality.dq_orphans,
            raw_cases=cases,
            raw_treated=[RawReport("A ", -4, 2009, "L")] * 2,
        )
    ) == [
        ("raw_cases", "dim_wilayah", "B", 1, 0),
        ("raw_treated", "dim_demografi", "L", 2, -8),
        ("raw_treated", "dim_waktu", "2009", 2, -8),
        ("raw_treated", "dim_wilayah", "A ", 2, -8),
    ]


def test_single_null_key_is_a_violation_but_absent_category_column_is_not(run):
    cases = [
        RawReport("A", 1),
        RawReport("A", 1),
        RawReport("A", None),
        RawReport("B", 2, category=None),
        RawReport("B", 2),
    ]
    deaths = [RawReport("A", 1), RawReport(None, 1), RawReport(None, 2)]
    assert collect_sorted_rows(
        run(quality.dq_key_violations, raw_cases=cases, raw_deaths=deaths)
    ) == [
        ("raw_cases", "A", 2019, MALE, "REPEATED KEY", 3, 1),
        ("raw_cases", "B", 2019, None, "NULL KEY", 1, 1),
        ("raw_deaths", None, 2019, None, "NULL KEY", 2, 2),
    ]


def test_null_count_extends_expected_years_and_only_non_negative_counts_are_valid(run):
    cases = [
        RawReport("A", 0, 2018),
        RawReport("A", None, 2020),
        RawReport(None, 5),
        RawReport("A", 5, None),
    ]
    deaths = [
        RawReport("A", 1, 2011),
        RawReport("A", -1, 2018),
        RawReport("A", 0, 2019),
    ]
    missing_years = collect_sorted_rows(
        run(quality.dq_missing_years, raw_cases=cases, raw_deaths=deaths)
    )
    assert [row for row in missing_years if row[3]] == [
        ("raw_cases", "A", 2019, 2018),
        ("raw_cases", "A", 2020, 2018),
        ("raw_deaths", "A", 2018, 2011),
        ("raw_deaths", "A", 2020, 2019),
    ]
    assert len(missing_years) == 4 + 5 * 3


def test_null_count_for_one_sex_ends_copied_year_streak(run):
    female_counts = {2015: 3, 2016: 3, 2017: 3, 2018: None, 2019: 3, 2020: 3}
    cases = [
        report
        for code in ("A", None)
        for year, count in female_counts.items()
        for report in (RawReport(code, 5, year), RawReport(code, count, year, FEMALE))
    ]
    expected = [
        ("A", 2016, 5, 3, 2015),
        ("A", 2017, 5, 3, 2015),
        ("A", 2020, 5, 3, 2019),
    ]
    assert (
        collect_sorted_rows(run(quality.dq_copied_years, raw_cases=cases)) == expected
    )


def test_source_reconciliation_includes_null_sex_and_ignores_missing_sources(run):
    mismatches_df = run(
        quality.dq_source_disagreement,
        raw_cases=[
            RawReport("A", 5),
            RawReport("A", 2, category=None),
            RawReport("B", 4),
            RawReport("C", 1),
            RawReport(None, 1),
        ],
        raw_case_totals=[RawReport("A", 7), RawReport("C", 0), RawReport(None, 2)],
        raw_diseases=[
            RawReport("B", 9, category=" tuberkulosis "),
            RawReport("A", 1, category=None),
        ],
    )
    assert collect_sorted_rows(mismatches_df) == [("B", 2019, 4, None, 9, 5)]


def test_grand_total_is_distinct_from_null_province(run):
    cases = [
        RawReport("A", 5),
        RawReport("A", 2, category=FEMALE),
        RawReport("B", 4, province=None),
    ]
    totals_df = run(dashboard.dash_filter_totals, raw_cases=cases)
    province_totals_df = totals_df.filter(
        "coalesce(string(tahun), jenis_kelamin, kategori_usia) IS NULL"
    )
    expected = [(False, "01", 1, 7), (False, None, 1, 4), (True, None, 2, 11)]
    assert (
        collect_sorted_rows(
            province_totals_df, "all_provinces", PROVINCE_CODE, "regions", CASES
        )
        == expected
    )
    assert totals_df.count() == 12 + 8 + 12


def test_regions_with_null_province_are_ranked_together(run):
    report_args = [
        ("A", 50, 2018),
        ("B", 60, 2018),
        ("A", 70, 2020),
        ("B", 70, 2020),
        ("C", 20, 2020),
    ]
    cases = [
        *(RawReport(*args, province=None) for args in report_args),
        RawReport("D", 99, 2020),
    ]
    assert collect_sorted_rows(run(dashboard.dash_hotspots, raw_cases=cases)) == [
        ("A", None, 2018, 2020, 50, 70, 2, 1, True),
        ("B", None, 2018, 2020, 60, 70, 1, 1, False),
        ("C", None, 2020, 2020, 20, 20, 3, 3, False),
        ("D", "01", 2020, 2020, 99, 99, 1, 1, False),
    ]


def test_risk_headline_keeps_ties_and_applies_exclusive_thresholds_to_rounded_rates(
    run,
):
    headline_df = run(
        dashboard.dash_risk_headline,
        raw_cases=[
            RawReport("A", 4),
            RawReport("A", 6, 2020),
            RawReport("B", 100),
            RawReport("C", 100000),
        ],
        raw_deaths=[RawReport("A", 1), RawReport("B", 10), RawReport("C", 5004)],
        raw_recovered=[RawReport("B", 50), RawReport("C", 100)],
        raw_children=[RawReport("A", 500)],
    )
    assert collect_sorted_rows(headline_df.drop(REGION_NAME)) == [
        ("DANGER", "A", "ALL", 10, 0, 10, 1),
        ("HIGHEST MORTALITY", "A", "ALL", 10, 0, 10, 2),
        ("HIGHEST MORTALITY", "B", "ALL", 100, 50, 10, 2),
        ("LOWEST RECOVERY", "A", "2019", 4, 0, 25, 1),
        ("LOWEST RECOVERY", "A", "2020", 6, 0, 0, 1),
    ]


def test_duplicate_file_requires_same_lines_in_same_positions(run):
    # Synthetic records; the last one is intentionally malformed.
    texts = [
        "\N{ZERO WIDTH NO-BREAK SPACE}" + ",".join(RAW_DEATHS.columns),
        ",,,,,,,",
        "1,2",
    ]
    files = {
        4: (texts, "raw_deaths"),
        2: (texts, "raw_deaths"),
        5: (texts[::-1], "raw_deaths"),
        6: (texts, "notes"),
    }
    lines = [
        CsvLine(text, line_no, file_id, target)
        for file_id, (file_lines, target) in files.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    expected = [
        (2, 2, 1, True, None),
        (4, 2, 1, True, 2),
        (5, 2, 1, False, None),
        (6, 2, 2, False, None),
    ]
    assert collect_sorted_rows(run(csv_file_audit, csv_lines=lines)) == expected


def test_mortality_smoothing_includes_zero_deaths_and_excludes_nulls(run):
    cases = [
        RawReport("A", 100, category=None),
        RawReport("B", 100),
        RawReport("C", 100),
    ]
    smoothed_df = run(
        mortality_smoothing,
        raw_cases=cases,
        raw_deaths=[RawReport("A", 0), RawReport("B", 20), RawReport("C", None)],
    )
    # The mean rate is 0.1 and the variance is 0.01, of which 0.001 is sampling variance, so each weight is 0.9.
    assert collect_sorted_rows(smoothed_df, CODE, "smoothed_rate") == [
        ("A", pytest.approx(1)),
        ("B", pytest.approx(19)),
    ]


def test_sorted_queries_preserve_order_on_collect(run):
    reports = [
        RawReport(f"R{i}", 3001 + i * 1237 % 4000, year)
        for i in range(12)
        for year in (2018, 2019)
    ]
    sort_keys = [
        (-row[YEAR], -row[TOTAL_CASES])
        for row in run(yearbook, raw_case_totals=reports).collect()
    ]
    assert sort_keys == sorted((-report.year, -report.count) for report in reports)
    top_totals = [
        row[TOTAL_CASES] for row in run(record_years, raw_case_totals=reports).collect()
    ]
    assert top_totals == sorted((report.count for report in reports), reverse=True)[:10]
    codes_by_cases_desc = [
        report.code
        for report in sorted(reports[1::2], key=lambda report: -report.count)
    ]
    assert [
        row[CODE] for row in run(mart_high_burden, raw_cases=reports).collect()
    ] == codes_by_cases_desc
