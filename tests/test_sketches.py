"""Tests that the approximate data quality checks stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right

import pytest

from epimart.definitions import render_definition
from epimart.quality.sketches import (
    estimate_case_quartiles,
    find_heavy_hitters,
    estimate_region_coverage,
)
from epimart.tables import RAW_DISEASES
from tests.comparing import connect_duckdb, collect_sorted_rows
from tests.making import RawReport


def test_quartiles_are_input_values_within_rank_error(source):
    rng = random.Random(5)
    counts = sorted([3] * 15000 + [rng.randint(1, 10**6) for _ in range(45000)])
    reports = [
        RawReport(None, count, category=rng.choice(["demam", "DEMAM "]))
        for count in counts
    ]
    reports += [
        RawReport("A", 0, category="DEMAM"),
        RawReport("A", 5, category=None),
        RawReport("A", 8, category=""),
    ]
    single_report_group, large_group = collect_sorted_rows(
        estimate_case_quartiles(
            source(raw_diseases=reports).read(RAW_DISEASES).repartition(4)
        )
    )
    assert single_report_group == ("", 2019, 1, 8, 8, 8)
    assert large_group[:3] == ("DEMAM", 2019, len(counts))
    tolerance = 0.001 * len(counts)
    for quantile, value in zip((0.25, 0.5, 0.75), large_group[3:]):
        min_rank = bisect_left(counts, value) + 1
        max_rank = bisect_right(counts, value)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * len(counts) <= max_rank + tolerance
        )


def test_coverage_counts_distinct_codes_across_years_and_tables(source):
    raw = source(
        raw_cases=[
            RawReport(str(code), 1, year)
            for code in range(20000)
            for year in (2019, 2020)
        ],
        raw_deaths=[RawReport(str(code), None) for code in range(15000, 30000)],
        raw_children=[RawReport(code, 1) for code in ("", "1", "1 ", None)]
        + [RawReport("2", 1, 2009)],
    )
    with connect_duckdb(raw.path) as conn:
        exact_rows = sorted(
            conn.sql(render_definition("exact_region_coverage")).fetchall()
        )
    assert collect_sorted_rows(estimate_region_coverage(raw)) == [
        (*row[:3], pytest.approx(row[3], rel=0.03)) for row in exact_rows
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(source):
    codes = ["third"] * 20000 + [""] * 600 + ["light"] * 299
    codes += [str(code) for code in range(60000 - len(codes))] + [None] * 5000
    random.Random(6).shuffle(codes)
    raw = source(
        raw_cases=[RawReport(code, 1) for code in codes],
        raw_deaths=[RawReport(str(n), 1) for n in range(300)],
    )
    assert collect_sorted_rows(find_heavy_hitters(raw)) == [
        ("raw_cases", "", pytest.approx(600, abs=60), 60000),
        ("raw_cases", "third", pytest.approx(20000, abs=60), 60000),
    ]
