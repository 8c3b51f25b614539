"""Merge a release into the stored case reports."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import coalesce_zero, sum_if
from epimart.ingest.deliveries import TABLES_WITH_LINEAGE
from epimart.operators.merge import upsert
from epimart.operators.rows import sum_by, union_all
from epimart.rules import YearRange
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.scratch import stage
from epimart.sources.raw import filter_valid_reports, collect_reported_years
from epimart.sources.warehouse import Warehouse
from epimart.star.fact import REPORT_KEY
from epimart.tables import RAW_CASES
from epimart.vocabulary import CASES, SEX, SEXES, YEAR

# Rows not affected by a release retain their lineage (source file and line).
STORED_CASES = TABLES_WITH_LINEAGE[RAW_CASES]

# Quarantine for rows of the latest release that cannot be merged because a key column is null.
NULL_KEY_RELEASE_ROWS = replace(
    RAW_CASES, layer="quarantine", name="keyless_release_rows"
)

_HAS_KEY = " AND ".join(f"{column} IS NOT NULL" for column in REPORT_KEY)


def revised_cases(cases: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert a release into the case reports, replacing all rows with the same code, year and sex."""
    return upsert(cases, release.filter(_HAS_KEY), REPORT_KEY)


def revised_years(cases: DataFrame, release: DataFrame, years: YearRange) -> list[int]:
    """Return the years within `years` in which a release changes reports that feed the fact table."""
    valid_release = release.filter(_HAS_KEY).filter(F.col(SEX).isin(*SEXES))
    keys = stage(valid_release.select(*REPORT_KEY).distinct())
    replaced_cases = cases.filter(
        F.col(YEAR).isin(collect_reported_years(keys, years))
    ).join(keys, REPORT_KEY, "left_semi")
    deltas = union_all(
        filter_valid_reports(df, CASES, years).select(
            *REPORT_KEY, CASES, F.lit(sign).alias("change")
        )
        for df, sign in ((valid_release, 1), (replaced_cases, -1))
    )
    return collect_reported_years(
        sum_by(deltas, [*REPORT_KEY, CASES], "change").filter("change != 0"), years
    )


def preview_release_changes(cases: DataFrame, release: DataFrame) -> DataFrame:
    """Summarize the changes a release would make in each year, without applying it.

    Each release key is classified as new, revised or unchanged by comparing the sum of its positive
    counts with the stored sum. case_change is the net change in the yearly total.
    """
    combined = cases.withColumn("is_new", F.lit(False)).unionByName(
        release.withColumn("is_new", F.lit(True))
    )
    totals_by_key = (
        combined.filter(_HAS_KEY)
        .withColumn(CASES, F.greatest(CASES, F.lit(0)))
        .groupBy(*REPORT_KEY)
        .agg(
            sum_if(~F.col("is_new"), CASES).alias("stored"),
            sum_if(F.col("is_new"), CASES).alias("released"),
        )
    )
    stored_total = F.col("stored")
    release_total = F.col("released")
    return (
        totals_by_key.filter(release_total.isNotNull())
        .groupBy(YEAR)
        .agg(
            F.count_if(stored_total.isNull()).alias("new_keys"),
            F.count_if(release_total != stored_total).alias("revised_keys"),
            F.count_if(release_total == stored_total).alias("unchanged_keys"),
            F.sum(release_total - coalesce_zero(stored_total)).alias("case_change"),
        )
    )


def store_revision(
    warehouse: Warehouse, revised: DataFrame, release: DataFrame
) -> None:
    """Overwrite `STORED_CASES` with the output of `revised_cases` and quarantine null-key release rows."""
    run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, STORED_CASES, revised),
        partial(
            warehouse.replace,
            NULL_KEY_RELEASE_ROWS,
            release.filter(f"NOT ({_HAS_KEY})"),
        ),
    )


def merge_release(warehouse: Warehouse, release: DataFrame) -> DataFrame:
    """Merge a release into the stored cases and return the result with an `origin` column.

    `origin` is KEPT for an untouched row, REPLACED for an overwritten key and INSERTED for a new key.
    """
    before = warehouse.read(STORED_CASES)
    store_revision(warehouse, revised_cases(before, release), release)
    after = warehouse.read(RAW_CASES)
    existing_keys = (
        before.select(*REPORT_KEY).distinct().withColumn("origin", F.lit("REPLACED"))
    )
    release_keys = release.select(*REPORT_KEY).distinct()
    origins = stage(
        release_keys.join(existing_keys, REPORT_KEY, "left").fillna(
            "INSERTED", "origin"
        )
    )
    cases_with_origin = after.join(origins, REPORT_KEY, "left").fillna("KEPT", "origin")
    return cases_with_origin.select(*after.columns, "origin")
