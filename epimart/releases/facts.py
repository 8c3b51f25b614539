"""Apply a release incrementally to the fact table and the regional mart."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.marts.regional import region_mart, aggregate_region_years
from epimart.operators.merge import filter_new_rows
from epimart.releases.cases import (
    STORED_CASES,
    revised_cases,
    revised_years,
    store_revision,
)
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.scratch import stage
from epimart.sources.raw import (
    filter_valid_reports,
    union_reports,
    collect_reported_years,
)
from epimart.sources.warehouse import Draft, Warehouse
from epimart.star.dimensions import load_dimensions
from epimart.star.fact import (
    REPORT_KEY,
    distinct_rows,
    expand_fact_rows,
    get_dimension_watermarks,
    read_fact_rules,
    with_dimension_ids,
)
from epimart.star.stored import read_stored_totals
from epimart.tables import (
    DIM_REGION,
    DIMENSION_IDS,
    FACT,
    RAW_CASES,
    RAW_CHILDREN,
    REGION_MART,
    Table,
)
from epimart.vocabulary import ADULT, AGE_GROUP, CASES, CODE, YEAR


def append_new_cases(warehouse: Warehouse, release: DataFrame) -> None:
    """Append the release's reports for regions, years and sexes that have no adult fact row yet.

    All other measures default to 0. Existing rows are not rewritten.
    """
    load_dimensions(warehouse, release)
    reports = filter_valid_reports(
        release, CASES, read_fact_rules(warehouse).years
    ).select(*REPORT_KEY, CASES)
    warehouse.append(
        FACT,
        reports.join(
            stage(find_keys_missing_from_fact(warehouse, reports)), REPORT_KEY
        ),
    )


def find_keys_missing_from_fact(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Return report keys that have no adult fact row, with their dimension ids.

    Only the fact partitions for the reported years are scanned.
    """
    keys = reports.select(*REPORT_KEY).distinct().withColumn(AGE_GROUP, F.lit(ADULT))
    id_columns = list(DIMENSION_IDS.values())
    partition_filter = F.col(FACT.partition_by).isin(
        collect_reported_years(reports, read_fact_rules(warehouse).years)
    )
    existing_keys = (
        warehouse.read(FACT).filter(partition_filter).select(*id_columns).distinct()
    )
    return filter_new_rows(
        with_dimension_ids(warehouse, keys), existing_keys, id_columns
    )


def apply_release(warehouse: Warehouse, release: DataFrame) -> list[int]:
    """Apply a release to the stored cases, fact table and regional mart, and return the rebuilt years.

    Only years with changed data are rebuilt, so reapplying a release rebuilds nothing. The case
    reports are committed last, so a retry after a failure detects the same changes and reapplies them.
    """
    cases = warehouse.read(STORED_CASES)
    merged_cases, changed_years, _ = run_concurrently(
        warehouse.spark,
        partial(revised_cases, cases, release),
        partial(revised_years, cases, release, read_fact_rules(warehouse).years),
        partial(load_dimensions, warehouse, release),
    )
    draft = Draft(warehouse)
    rebuilt_years, _ = run_concurrently(
        warehouse.spark,
        partial(rebuild_years, warehouse, changed_years, {RAW_CASES: merged_cases}),
        partial(store_revision, draft, merged_cases, release),
    )
    draft.commit()
    return rebuilt_years


def rebuild_years(
    warehouse: Warehouse,
    changed: Collection[int],
    revised: Mapping[Table, DataFrame],
    codes: DataFrame | None = None,
) -> list[int]:
    """Rebuild the affected year partitions of the fact table and regional mart, and return their years.

    Uses the rules stored with the fact table. In addition to the `changed` years, this backfills
    years with reports that were excluded until their region or year was added to a dimension. Other
    partitions are not modified. Rebuilt mart rows get new ids.

    Args:
        revised: updated raw tables that are not committed yet. Others are read from the warehouse.
        codes: the region codes whose reports have changed, if known. Unless a year is new, only fact
            rows for these regions and for new regions are recomputed. Rebuilt mart years are re-ranked.
    """
    rules = read_fact_rules(warehouse)
    fact_metadata = warehouse.notes(FACT)
    watermarks = get_dimension_watermarks(warehouse, rules)
    new_years = set(watermarks["years"]).difference(fact_metadata.get("years", ()))
    years = new_years.union(changed)
    regions = warehouse.read(DIM_REGION).select(CODE, "wilayah_id")
    new_regions = regions.filter(
        F.col("wilayah_id") > fact_metadata.get("last_region_id", 0)
    )
    if watermarks["last_region_id"] != fact_metadata.get("last_region_id"):
        reports = filter_valid_reports(
            union_reports(warehouse, [RAW_CASES, RAW_CHILDREN]), years=rules.years
        )
        backfill_keys = (
            reports.select(CODE, YEAR).distinct().join(new_regions, CODE, "left_semi")
        )
        years.update(collect_reported_years(backfill_keys, rules.years))
    if years:
        if codes is None or new_years:
            distinct_facts = distinct_rows(
                _RevisedYearsSource(warehouse, revised, years), rules
            )
            warehouse.replace_partitions(
                FACT, expand_fact_rows(warehouse, distinct_facts), years
            )
        else:
            affected_regions = stage(
                regions.join(codes, CODE, "left_semi")
                .unionByName(new_regions)
                .distinct()
            )
            distinct_facts = distinct_rows(
                _RevisedYearsSource(
                    warehouse, revised, years, affected_regions.select(CODE)
                ),
                rules,
            )
            warehouse.replace_keys(
                FACT,
                expand_fact_rows(warehouse, distinct_facts),
                affected_regions.select("wilayah_id"),
                years,
            )
            warehouse.gather(FACT)
        region_years = aggregate_region_years(
            read_stored_totals(warehouse, DIM_REGION).filter(F.col(YEAR).isin(years))
        )
        warehouse.replace_partitions(
            REGION_MART,
            region_mart(region_years, warehouse.highest(REGION_MART)),
            years,
        )
    if fact_metadata | watermarks != fact_metadata:
        warehouse.annotate(FACT, **watermarks)
    return sorted(years)


@dataclass(frozen=True)
class _RevisedYearsSource:
    """A view of the raw layer with pending revisions applied, filtered by `years` and optionally `codes`."""

    warehouse: Warehouse
    revised: Mapping[Table, DataFrame]
    years: set[int]
    codes: DataFrame | None = None

    def read(self, table: Table) -> DataFrame:
        df = (
            self.revised[table] if table in self.revised else self.warehouse.read(table)
        )
        filtered = df.filter(F.col(YEAR).isin(self.years))
        return (
            filtered
            if self.codes is None
            else filtered.join(self.codes, CODE, "left_semi")
        )
