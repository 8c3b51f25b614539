"""Imputation, smoothing and cross-source reconciliation of reported values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import coalesce_zero
from epimart.functions.numbers import clip, lookup, stable_mean
from epimart.functions.rates import percent
from epimart.rules import HELD_OUT_YEAR, REPORTING_YEARS
from epimart.runtime.scratch import stage
from epimart.sources.raw import (
    TableSource,
    pivot_cases_by_sex,
    pivot_table_totals,
    union_reports,
    table_total,
    aggregate_yearly_totals,
)
from epimart.tables import RAW_CASE_TOTALS, RAW_CASES, RAW_DEATHS, RAW_TREATED
from epimart.vocabulary import (
    CODE,
    COUNT,
    FEMALE,
    MALE,
    SEX,
    TOTAL_CASES,
    TOTAL_DEATHS,
    YEAR,
)

# A treated-to-cases ratio above this value indicates a data entry error.
_MAX_PLAUSIBLE_COVERAGE = 2.0

# Weight of the prior (overall coverage) in each region's estimate, as a pseudo-count of reports.
_PRIOR_REPORTS = 0.5

# Newton's method converges quadratically, so the error after a step this small is negligible.
_RAKING_TOLERANCE = 1e-7
_MAX_RAKING_PASSES = 200


def impute_treated(
    source: TableSource, held_out_year: int | None = HELD_OUT_YEAR
) -> DataFrame:
    """Estimate treated patients for each region, year and sex with reported cases.

    Treatment coverage differs persistently between regions. The estimate is cases times the region's
    median coverage, shrunk towards the overall coverage when it has few reports. Treatment reports
    for `held_out_year` are returned but excluded from fitting, so they can be used for evaluation.
    """
    reported = pivot_table_totals(
        source, {TOTAL_CASES: RAW_CASES, "reported_treated": RAW_TREATED}, by_sex=True
    )
    totals = stage(reported.dropna(subset=TOTAL_CASES))
    coverage = clip(
        F.col("reported_treated") / F.col(TOTAL_CASES), 0.0, _MAX_PLAUSIBLE_COVERAGE
    )
    region_stats = stage(
        totals.filter(~F.col(YEAR).eqNullSafe(held_out_year))
        .groupBy(CODE)
        .agg(F.median(coverage).alias("coverage"), F.count(coverage).alias("reports"))
    )
    prior = region_stats.agg(
        F.coalesce(stable_mean(F.col("coverage")), F.lit(1.0))
    ).scalar()
    weight = coalesce_zero(F.col("reports"))
    smoothed_coverage = (
        coalesce_zero(F.col("coverage")) * weight + prior * _PRIOR_REPORTS
    ) / (weight + _PRIOR_REPORTS)
    estimate = (F.col(TOTAL_CASES) * smoothed_coverage).alias("estimated_treated")
    return totals.join(region_stats, CODE, "left").select(*totals.columns, estimate)


def smooth_mortality(source: TableSource) -> DataFrame:
    """Shrink regional mortality towards the year's pooled rate, more so for regions with fewer cases.

    Uses Marshall's empirical Bayes estimator (1991), where the between-region variance is the
    observed variance minus the expected sampling variance.
    """
    min_valid_count = F.when(F.col("table_name") == RAW_DEATHS.name, 0).otherwise(1)
    regions = stage(
        union_reports(source, [RAW_CASES, RAW_DEATHS])
        .filter(F.col(CODE).isNotNull() & F.col(YEAR).between(*REPORTING_YEARS))
        .filter(F.col(COUNT) >= min_valid_count)
        .groupBy(CODE, YEAR)
        .agg(
            table_total(RAW_CASES).alias(TOTAL_CASES),
            table_total(RAW_DEATHS).alias(TOTAL_DEATHS),
        )
        .dropna()
    )
    cases = F.col(TOTAL_CASES)
    deaths = F.col(TOTAL_DEATHS)
    rate = deaths / cases
    pooled_rate = F.sum(deaths) / F.sum(cases)
    observed_variance = F.sum(deaths * rate) / F.sum(cases) - pooled_rate * pooled_rate
    yearly_priors = regions.groupBy(YEAR).agg(
        pooled_rate.alias("overall"),
        F.greatest(observed_variance - pooled_rate / F.avg(cases), F.lit(0.0)).alias(
            "between"
        ),
    )
    prior_mean = F.col("overall")
    prior_variance = F.col("between")
    weight = F.when(
        prior_variance > 0, prior_variance / (prior_variance + prior_mean / cases)
    ).otherwise(0.0)
    return regions.join(F.broadcast(yearly_priors), YEAR).select(
        *regions.columns,
        percent(deaths, cases).alias("raw_rate"),
        (100 * (prior_mean + weight * (rate - prior_mean))).alias("smoothed_rate"),
    )


def rake_cases(source: TableSource) -> DataFrame:
    """Scale cases by sex to sum to each region's separately reported total,
    while preserving each year's overall sex ratio.

    Standard raking (iterative proportional fitting) needs many iterations. With two sexes the
    regional factors have a closed form, leaving one unknown per year: the weight on male cases.
    """
    targets = aggregate_yearly_totals(source, RAW_CASE_TOTALS).withColumnRenamed(
        TOTAL_CASES, "target"
    )
    regions = stage(
        pivot_cases_by_sex(source.read(RAW_CASES)).join(targets, [CODE, YEAR])
    )
    male_share, female_share = _tilted_shares(_solve_tilts(regions))
    sex_structs = (
        F.struct(
            F.lit(sex).alias(SEX),
            F.col(cases_column).alias("reported"),
            (F.col("target") * share).alias("adjusted"),
        )
        for sex, cases_column, share in (
            (MALE, "male_cases", male_share),
            (FEMALE, "female_cases", female_share),
        )
    )
    return regions.select(CODE, YEAR, F.inline(F.array(*sex_structs)))


def _tilted_shares(male_weights: dict[int, float]) -> tuple[Column, Column]:
    males = F.col("male_cases") * F.coalesce(lookup(YEAR, male_weights), F.lit(1.0))
    females = F.col("female_cases")
    return males / (males + females), females / (males + females)


def _solve_tilts(regions: DataFrame) -> dict[int, float]:
    """Solve for all years' male weights with Newton's method, using one aggregation per iteration.

    The adjusted male total is increasing and concave in the weight, so the iterates converge from
    below. A step from above is clamped to keep the weight positive.
    """
    target = F.col("target")
    target_male_share = F.sum("male_cases") / (
        F.sum("male_cases") + F.sum("female_cases")
    )
    male_weights: dict[int, float] = {}
    for _ in range(_MAX_RAKING_PASSES):
        male_share, female_share = _tilted_shares(male_weights)
        residual = target_male_share * F.sum(target) - F.sum(target * male_share)
        relative_step = residual / F.sum(target * male_share * female_share)
        steps = dict(regions.groupBy(YEAR).agg(relative_step).collect())
        male_weights = {
            year: male_weights.get(year, 1.0) * max(1 + step, 0.1)
            for year, step in steps.items()
        }
        if all(abs(step) < _RAKING_TOLERANCE for step in steps.values()):
            return male_weights
    raise ArithmeticError(f"Raking has not converged in {_MAX_RAKING_PASSES} passes")
