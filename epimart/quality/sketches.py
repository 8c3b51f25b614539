"""Approximate checks. Each scans the data once and shuffles only fixed-size sketches, never the keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import rollup_label
from epimart.rules import REPORTING_YEARS, YearRange
from epimart.sources.raw import TableSource, clean_disease_reports, union_reports
from epimart.vocabulary import CASES, CODE, YEAR


def estimate_case_quartiles(
    disease_reports: DataFrame, accuracy: int = 4000
) -> DataFrame:
    """Estimate quartiles of the reported counts per disease and year.

    Each estimate is an observed value with a relative rank error of at most 1 / `accuracy`.
    """
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    estimates = F.percentile_approx(CASES, list(probabilities.values()), accuracy)
    return (
        clean_disease_reports(disease_reports)
        .groupBy("disease", YEAR)
        .agg(
            F.count("*").alias("reports"),
            *(
                estimates[index].cast("bigint").alias(name)
                for index, name in enumerate(probabilities)
            ),
        )
    )


def estimate_region_coverage(
    raw: TableSource, years: YearRange = REPORTING_YEARS, lg_config_k: int = 14
) -> DataFrame:
    """Count rows and estimate distinct regions per raw table and year, with ALL rollups over either or both.

    The default HyperLogLog size gives a standard error below 1 percent.
    """
    reports = union_reports(raw).filter(
        F.col(CODE).isNotNull() & F.col(YEAR).between(*years)
    )
    # Hash the codes first, because the sketch ignores empty strings.
    sketches = reports.groupBy("table_name", YEAR).agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64(CODE), lg_config_k).alias("codes"),
    )
    estimates = sketches.cube("table_name", YEAR).agg(
        F.sum("rows").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("codes")).alias("regions"),
    )
    return estimates.select(
        rollup_label("table_name").alias("table_name"),
        rollup_label(YEAR).alias("periode"),
        "row_count",
        "regions",
    )


def find_heavy_hitters(raw: TableSource, min_share: float = 0.01) -> DataFrame:
    """Find region codes with at least `min_share` of a raw table's rows, using a frequent-items sketch.

    The sketch is sized for an error below 10% of `min_share`, and the filter threshold is 75% of
    `min_share`. As a result, no code at `min_share` is missed, and none below half of it is reported.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(40 / min_share)
    top_codes_by_table = (
        union_reports(raw)
        .dropna(subset=CODE)
        .groupBy("table_name")
        .agg(
            F.count("*").alias("table_rows"),
            F.expr(f"approx_top_k({CODE}, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
    )
    candidates = top_codes_by_table.select(
        "table_name", F.inline("frequent").alias(CODE, "estimated_rows"), "table_rows"
    )
    return candidates.filter(
        F.col("estimated_rows") >= F.col("table_rows") * (0.75 * min_share)
    )
