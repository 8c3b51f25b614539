"""Candidate strategies for loading a release, validated against the star schema's key constraints before commit."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.operators.ordering import with_row_numbers
from epimart.operators.rows import union_all
from epimart.quality.constraints import build_key_report
from epimart.releases.facts import append_new_cases
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.scratch import stage
from epimart.sources.warehouse import Draft, Warehouse
from epimart.star.dimensions import region_members, time_members
from epimart.tables import DIM_REGION, DIM_TIME
from epimart.vocabulary import CODE, YEAR


def leave_as_built(warehouse: Warehouse, release: DataFrame) -> None:
    """Leave the warehouse unchanged (no-op)."""


def insert_all_members(warehouse: Warehouse, release: DataFrame) -> None:
    """Append every region and year in the release with a new surrogate key, even if it already exists."""
    regions = stage(region_members(release))
    warehouse.append(
        DIM_REGION,
        with_row_numbers(
            regions, "wilayah_id", [CODE], after=warehouse.highest(DIM_REGION)
        ),
    )
    new_time_id = F.col("waktu_id").cast("bigint") + warehouse.highest(DIM_TIME)
    warehouse.append(
        DIM_TIME, time_members(release).withColumn("waktu_id", new_time_id)
    )


def prune_members(warehouse: Warehouse, release: DataFrame) -> None:
    """Delete regions and years that are absent from the release. Deletes do not cascade to the fact table."""
    for table, build_members, join_key in (
        (DIM_REGION, region_members, CODE),
        (DIM_TIME, time_members, YEAR),
    ):
        warehouse.replace(
            table,
            warehouse.read(table).join(build_members(release), join_key, "left_semi"),
        )


# Ordered from lowest to highest priority.
CANDIDATES = {
    "BUILD": leave_as_built,
    "INSERT ALL": insert_all_members,
    "PRUNE": prune_members,
    "APPEND": append_new_cases,
}


def evaluate_candidates(warehouse: Warehouse, release: DataFrame) -> DataFrame:
    """Run each candidate in its own draft, commit the highest-priority valid one, and return all key reports."""
    drafts = {name: Draft(warehouse) for name in CANDIDATES}

    def evaluate_candidate(name: str) -> DataFrame:
        CANDIDATES[name](drafts[name], release)
        return build_key_report(drafts[name]).select(
            F.lit(name).alias("candidate"), "*"
        )

    reports = run_concurrently(
        warehouse.spark, *(partial(evaluate_candidate, name) for name in CANDIDATES)
    )
    valid_drafts = [
        draft
        for draft, report in zip(drafts.values(), reports)
        if report.first().accepted
    ]
    if valid_drafts:
        valid_drafts[-1].commit()
    return union_all(reports)
