"""Per-region trends in yearly cases and one-year-ahead forecasts.

Both take the output of `aggregate_yearly_totals`, so each region's window or group has one row per year.
"""

from itertools import accumulate
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.numbers import clip, lookup, stable_mean
from epimart.marts.trend import previous_year_value
from epimart.rules import HELD_OUT_YEAR, REPORTING_YEARS
from epimart.runtime.scratch import stage
from epimart.vocabulary import CODE, TOTAL_CASES, YEAR

_ROUNDING_TOLERANCE = 1e-9

# All on the log scale: the residual at which a year gets half weight in a region's fit, the cap on
# year-over-year changes, and the cap on the extrapolated slope.
_RESIDUAL_SCALE = 0.15
_MAX_PLAUSIBLE_CHANGE = 0.5
_MAX_PLAUSIBLE_SLOPE = 0.3

# Ridge penalty, in squared years, that shrinks the slope towards zero.
_SLOPE_SHRINKAGE = 2.0
_REWEIGHTING_ITERATIONS = 2
_TREND_WEIGHTS = (1.0, 0.75, 0.5, 0.25, 0.0)


def fit_linear_trend(totals_df: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each region's yearly totals, with the slope in cases per year.

    r_squared is the proportion of variance explained, or null if the totals are constant.
    """
    year = F.col(YEAR) - REPORTING_YEARS.first
    total = F.col(TOTAL_CASES)
    has_variance = F.min(TOTAL_CASES) < F.max(TOTAL_CASES)
    r_squared = F.least(F.regr_r2(TOTAL_CASES, YEAR), F.lit(1.0))
    trends_df = totals_df.groupBy(CODE).agg(
        F.count("*").cast("int").alias("years_used"),
        F.avg(TOTAL_CASES).alias("mean_kasus"),
        F.try_divide(
            _scaled_covariance(year, total), _scaled_covariance(year, year)
        ).alias("slope"),
        F.when(has_variance, _snap_to_zero(r_squared)).alias("r_squared"),
    )
    return trends_df.filter(F.col("years_used") >= min_years)


def forecast(totals_df: DataFrame, year: int = HELD_OUT_YEAR) -> DataFrame:
    """Forecast `year` for each region that reported the previous year, using only earlier years.

    Log totals are modelled as a shared year effect plus a per-region linear trend. Year effects
    absorb shocks such as a year of disrupted testing. The trend uses robust regression to limit
    the influence of data entry errors and duplicate reports. It is blended with a naive forecast
    based on the last total, using a weight selected by backtesting on the previous year.

    actual_kasus is the observed total for `year`, if available, for evaluating the forecast.
    """
    observed_df = stage(totals_df.filter(F.col(YEAR) <= year))
    history_df = observed_df.filter(F.col(YEAR) < year)
    candidates_df = stage(
        _build_candidate_forecasts(
            history_df, _estimate_year_effects(history_df, year), year
        )
    )
    actuals_df = observed_df.select(
        CODE, F.col(YEAR).alias("target"), F.col(TOTAL_CASES).alias("actual_kasus")
    )
    evaluation_df = candidates_df.join(actuals_df, [CODE, "target"], "left")
    trend_weight = _select_trend_weight(
        evaluation_df.filter(F.col("target") == year - 1)
    )
    return evaluation_df.filter(F.col("target") == year).select(
        CODE,
        "previous_kasus",
        "actual_kasus",
        F.exp(_blend_forecasts(trend_weight)).alias("forecast_kasus"),
    )


def _estimate_year_effects(history_df: DataFrame, year: int) -> dict[int, float]:
    """Estimate log-scale year effects, extrapolating to `year` with the median yearly change."""
    log_change = F.log(F.col(TOTAL_CASES) / previous_year_value(TOTAL_CASES))
    changes_df = history_df.select(
        YEAR,
        clip(log_change, -_MAX_PLAUSIBLE_CHANGE, _MAX_PLAUSIBLE_CHANGE).alias("change"),
    )
    deltas = dict(changes_df.groupBy(YEAR).agg(stable_mean(F.col("change"))).collect())
    median_delta = median(
        [delta for delta in deltas.values() if delta is not None] or [0.0]
    )
    years = range(min(deltas, default=year), year + 1)
    return dict(
        zip(
            years,
            accumulate(
                median_delta if deltas.get(yr) is None else deltas[yr] for yr in years
            ),
        )
    )


def _build_candidate_forecasts(
    history_df: DataFrame, year_effects: dict[int, float], year: int
) -> DataFrame:
    """Build the log forecasts `by_line` and `by_last_total` for `target` years `year` - 1 and `year`."""
    training_df = (
        history_df.withColumn("target", F.explode(F.lit([year - 1, year])))
        .filter(F.col(YEAR) < F.col("target"))
        .withColumns(
            {
                "x": F.col(YEAR) - F.col("target"),
                "y": F.log(TOTAL_CASES) - lookup(YEAR, year_effects),
                "w": F.lit(1.0),
            }
        )
    )
    fitted_df = _with_weighted_linear_fit(training_df)
    for _ in range(_REWEIGHTING_ITERATIONS):
        residual = F.expr("y - intercept - slope * x") / _RESIDUAL_SCALE
        fitted_df = _with_weighted_linear_fit(
            fitted_df.withColumn("w", 1 / (1 + residual * residual))
        )
    year_effect = lookup("target", year_effects)
    return fitted_df.filter("x = -1").select(
        CODE,
        "target",
        F.col(TOTAL_CASES).alias("previous_kasus"),
        (F.col("intercept") + year_effect).alias("by_line"),
        (F.col("y") + year_effect).alias("by_last_total"),
    )


def _with_weighted_linear_fit(training_df: DataFrame) -> DataFrame:
    """Add the slope and intercept of y regressed on x, weighted by w, per region and target year."""
    # Order the window so that floating-point sums are deterministic across runs.
    ordered_window = Window.partitionBy(CODE, "target").orderBy("x")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    terms = {
        "sw": "w",
        "sx": "w * x",
        "sy": "w * y",
        "sxx": "w * x * x",
        "sxy": "w * x * y",
    }
    slope = F.expr(f"(sxy - sx * sy / sw) / (sxx - sx * sx / sw + {_SLOPE_SHRINKAGE})")
    return (
        training_df.withColumns(
            {
                name: F.sum(F.expr(term)).over(full_window)
                for name, term in terms.items()
            }
        )
        .withColumn("slope", clip(slope, -_MAX_PLAUSIBLE_SLOPE, _MAX_PLAUSIBLE_SLOPE))
        .withColumn("intercept", F.expr("(sy - slope * sx) / sw"))
    )


def _select_trend_weight(backtest_df: DataFrame) -> float:
    """Return the trend weight with the lowest mean clipped absolute log error in the backtest year."""
    abs_errors = (
        F.abs(_blend_forecasts(weight) - F.log("actual_kasus"))
        for weight in _TREND_WEIGHTS
    )
    losses = backtest_df.agg(
        *(stable_mean(clip(error, 0.0, _MAX_PLAUSIBLE_CHANGE)) for error in abs_errors)
    ).first()
    return _TREND_WEIGHTS[0 if None in tuple(losses) else losses.index(min(losses))]


def _blend_forecasts(trend_weight: float) -> Column:
    return F.col("by_line") * trend_weight + F.col("by_last_total") * (1 - trend_weight)


def _scaled_covariance(x: Column, y: Column) -> Column:
    """Return the covariance times the squared row count, which is exact for integer inputs."""
    return F.count("*") * F.sum(x * y) - F.sum(x) * F.sum(y)


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= _ROUNDING_TOLERANCE, 0.0).otherwise(value)
