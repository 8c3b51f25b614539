"""Next-year alert prediction for each region."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.dashboard.risk import with_alerts
from epimart.functions.numbers import clip
from epimart.rules import ALERT_LIMITS, HELD_OUT_YEAR, AlertLimits
from epimart.runtime.scratch import stage
from epimart.vocabulary import CODE, MORTALITY_RATE, RECOVERY_RATE, TOTAL_CASES, YEAR

# Round coefficients to this many decimal places to remove floating-point noise from summation order.
_COEFFICIENT_PLACES = 4


def predict_alerts(
    yearly: DataFrame, year: int = HELD_OUT_YEAR, limits: AlertLimits = ALERT_LIMITS
) -> DataFrame:
    """Predict the probability of an alert in `year` for each region present in the previous year.

    Trains a logistic regression on earlier pairs of consecutive years. The alert flags for both
    years are returned as alerted_<year>, but the flag for `year` is excluded from training.
    """
    alert_states = with_alerts(yearly.filter(F.col(YEAR) <= year), limits).withColumn(
        "alerted", F.col("alert_level").isNotNull()
    )
    region_window = Window.partitionBy(CODE).orderBy(YEAR)
    has_next_year = F.lead(YEAR).over(region_window) == F.col(YEAR) + 1
    features = _build_features(limits)
    examples = stage(
        alert_states.select(
            CODE,
            YEAR,
            "alerted",
            F.when(has_next_year, F.lead("alerted").over(region_window)).alias(
                "alerted_next"
            ),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        )
    )
    training_data = examples.filter(F.col(YEAR) < year - 1).dropna(
        subset="alerted_next"
    )
    return examples.filter(F.col(YEAR) == year - 1).select(
        CODE,
        F.col("alerted").alias(f"alerted_{year - 1}"),
        F.col("alerted_next").alias(f"alerted_{year}"),
        _fit_probability_expr(training_data, list(features)).alias("probability"),
    )


def _build_features(limits: AlertLimits) -> dict[str, Column]:
    """Build year-end features from a region's current and historical distance to the alert limits."""
    expanding_window = (
        Window.partitionBy(CODE).orderBy(YEAR).rowsBetween(Window.unboundedPreceding, 0)
    )
    # Both are 0 at the limit and positive when it is breached. Clipping guards against data entry errors.
    mortality = clip(
        F.col(MORTALITY_RATE).cast("double") / limits.max_mortality - 1, -1.0, 1.0
    )
    recovery = clip(
        2 - 2 * F.col(RECOVERY_RATE).cast("double") / limits.min_recovery, -1.0, 1.0
    )
    mean_mortality = F.avg(mortality).over(expanding_window)
    mean_recovery = F.avg(recovery).over(expanding_window)
    return {
        "alerted_now": F.col("alerted"),
        "alerted_share": F.avg(F.col("alerted").cast("int")).over(expanding_window),
        "excess_now": F.greatest(mortality, recovery),
        "usual_excess": F.greatest(mean_mortality, mean_recovery),
        "usual_mortality": mean_mortality,
        "usual_recovery": mean_recovery,
        "size": F.log(TOTAL_CASES),
    }


def _fit_probability_expr(
    training_data: DataFrame, feature_columns: list[str]
) -> Column:
    """Fit the model and return it as a column expression, so scoring stays in whole-stage codegen."""
    example_count, alert_count = training_data.agg(
        F.count("*"), F.count_if("alerted_next")
    ).first()
    if alert_count in (0, example_count):
        # Fitting needs both classes. Fall back to the region's historical alert rate.
        return F.col("alerted_share")
    labelled = training_data.withColumn("label", F.col("alerted_next").cast("double"))
    assembled = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(labelled)
    # With so few features, IRLS converges in far fewer iterations than gradient descent.
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-4).fit(
        assembled
    )
    terms = (
        F.col(name) * round(float(weight), _COEFFICIENT_PLACES)
        for name, weight in zip(feature_columns, model.coefficients.toArray())
    )
    logit = sum(terms, F.lit(round(model.intercept, _COEFFICIENT_PLACES)))
    return 1 / (1 + F.exp(-logit))
