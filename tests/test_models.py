"""Tests for the models: holdout accuracy, data leakage and invariants."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from epimart.models import queries
from epimart.rules import HELD_OUT_YEAR
from epimart.tables import RAW_CASES, RAW_TABLES
from epimart.vocabulary import CODE, FEMALE, MALE, SEX, YEAR
from tests.comparing import collect_sorted_rows
from tests.making import RawReport, write_tables
from tests.odd_rows import generate_edge_case_rows


@pytest.fixture(scope="module")
def sample_dir(data_root, tmp_path_factory):
    """Write sample tables large enough to measure accuracy, including edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("sample"),
        data_root / "sf0.01",
        **generate_edge_case_rows(),
    )


def write_reversed_copy(sample_dir, folder, future_count=None):
    """Copy the raw tables in reverse row order.

    If set, `future_count` replaces the held-out year's counts in every table except `raw_cases`.
    """
    for table in RAW_TABLES:
        arrow_table = pq.read_table(f"{sample_dir}/{table.name}.parquet")[::-1]
        if future_count and table is not RAW_CASES:
            is_held_out = pc.equal(arrow_table[YEAR], HELD_OUT_YEAR).fill_null(False)
            counts = pc.if_else(
                is_held_out, future_count, arrow_table[table.count]
            ).cast("int32")
            arrow_table = arrow_table.set_column(
                arrow_table.column_names.index(table.count), table.count, counts
            )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def median_relative_error(predicted, actual):
    return ((predicted - actual).abs() / actual).median()


def test_forecast_outperforms_previous_year_baseline(spark, sample_dir):
    result = queries.case_forecast(spark, sample_dir).toPandas()
    assert (
        np.isfinite(result.forecast_kasus).all() and (result.forecast_kasus >= 0).all()
    )
    baseline_error = median_relative_error(result.previous_kasus, result.actual_kasus)
    assert (
        median_relative_error(result.forecast_kasus, result.actual_kasus)
        < 0.9 * baseline_error
    )


def test_forecast_is_robust_to_data_entry_outlier(spark, source):
    constant_reports = [
        RawReport(code, 500, year) for code in "ABCDEFGH" for year in range(2012, 2021)
    ]
    raw = source(
        raw_case_totals=[
            *constant_reports,
            RawReport("A", 4500, 2020),
            RawReport("new", 70, 2020),
        ]
    )
    forecasts = dict(
        collect_sorted_rows(
            queries.case_forecast(spark, raw.path, year=2021), CODE, "forecast_kasus"
        )
    )
    assert forecasts["A"] == pytest.approx(500, rel=0.1)
    assert forecasts["new"] == pytest.approx(70)


def test_imputation_outperforms_global_ratio_baseline(spark, sample_dir):
    result = queries.treated_imputation(spark, sample_dir).toPandas()
    assert (
        np.isfinite(result.estimated_treated).all()
        and (result.estimated_treated >= 0).all()
    )
    reported = result.dropna()
    holdout = reported[reported[YEAR] == HELD_OUT_YEAR]
    train = reported[reported[YEAR] != HELD_OUT_YEAR]
    baseline = (
        holdout.total_kasus * (train.reported_treated / train.total_kasus).median()
    )
    error = median_relative_error(holdout.estimated_treated, holdout.reported_treated)
    assert error < 0.6 * median_relative_error(baseline, holdout.reported_treated)


def test_alert_prediction_exceeds_minimum_auc(spark, sample_dir):
    result = queries.risk_alert_prediction(spark, sample_dir).toPandas()
    assert result.probability.between(0, 1).all()
    positive_scores, negative_scores = (
        result.probability[result.alerted_2024.eq(label)].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.8


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (queries.case_forecast, [CODE, "forecast_kasus"]),
        (queries.treated_imputation, [CODE, YEAR, SEX, "estimated_treated"]),
        (queries.risk_alert_prediction, [CODE, "probability"]),
    ],
)
def test_predictions_are_independent_of_row_order_and_held_out_year(
    spark, sample_dir, tmp_path, model, columns
):
    modified_dir = write_reversed_copy(sample_dir, tmp_path, future_count=77)
    assert collect_sorted_rows(
        model(spark, modified_dir), *columns
    ) == collect_sorted_rows(model(spark, sample_dir), *columns)


def test_models_fall_back_without_training_data(spark, source):
    reports = [RawReport("A", 100, 2023)]
    data_dir = source(raw_cases=reports, raw_case_totals=reports).path
    assert collect_sorted_rows(queries.case_forecast(spark, data_dir)) == [
        ("A", 100, None, pytest.approx(100))
    ]
    assert collect_sorted_rows(queries.treated_imputation(spark, data_dir)) == [
        ("A", 2023, MALE, 100, None, 100)
    ]
    assert collect_sorted_rows(queries.risk_alert_prediction(spark, data_dir)) == [
        ("A", True, None, 1)
    ]


def test_region_clusters_are_compact_converged_and_deterministic(
    spark, sample_dir, tmp_path
):
    rows = collect_sorted_rows(queries.region_profile_clusters(spark, sample_dir))
    rates = np.array([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert rates.max() == 100 and set(labels) == {0, 1, 2, 3}
    points = rates / rates.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert ((points - centroids[labels]) ** 2).sum() < 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        collect_sorted_rows(
            queries.region_profile_clusters(
                spark, write_reversed_copy(sample_dir, tmp_path)
            )
        )
        == rows
    )


def test_raking_matches_iterative_proportional_fitting(spark, source):
    reported = np.array([[900.0, 1], [2, 30], [5, 5]])
    targets = np.array([3, 4000, 10])
    cases = [
        RawReport(code, int(count), category=sex)
        for code, counts in zip("ABC", reported)
        for sex, count in zip((MALE, FEMALE), counts)
    ]
    totals = [RawReport(code, int(target)) for code, target in zip("ABC", targets)]
    cases += [
        RawReport("one sex", 9),
        RawReport("no total", 9),
        RawReport("no total", 9, category=FEMALE),
    ]
    raw = source(
        raw_cases=cases,
        raw_case_totals=[*totals, RawReport("one sex", 9), RawReport("A", None)],
    )

    expected = reported.copy()
    targets_by_sex = reported.sum(axis=0) / reported.sum() * targets.sum()
    for _ in range(5000):
        expected *= targets_by_sex / expected.sum(axis=0)
        expected *= (targets / expected.sum(axis=1))[:, None]
    adjusted = [
        row[-1]
        for row in collect_sorted_rows(queries.cases_raked_to_totals(spark, raw.path))
    ]
    assert adjusted == pytest.approx(expected.ravel(), rel=1e-9)


def test_raking_preserves_yearly_sex_shares_on_dirty_data(spark, dirty_dir):
    result = queries.cases_raked_to_totals(spark, dirty_dir).toPandas()
    totals_by_sex = result.groupby([YEAR, SEX])[["reported", "adjusted"]].sum()
    shares = totals_by_sex / totals_by_sex.groupby(YEAR).transform("sum")
    assert shares.adjusted.to_numpy() == pytest.approx(
        shares.reported.to_numpy(), rel=1e-9
    )
    totals = pd.read_parquet(f"{dirty_dir}/raw_case_totals.parquet").query(
        "jumlah_kasus > 0"
    )
    adjusted_totals = result.groupby([CODE, YEAR]).adjusted.sum()
    targets = totals.groupby([CODE, YEAR]).jumlah_kasus.sum()[adjusted_totals.index]
    assert adjusted_totals.to_numpy() == pytest.approx(targets.to_numpy(), rel=1e-9)
