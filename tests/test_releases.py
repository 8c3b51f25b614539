"""Tests for applying a release: updated data, unaffected data and idempotency."""

from epimart.ingest.bulk import load_raw_layer
from epimart.plans.refresh import refresh_region_mart
from epimart.releases.cases import NULL_KEY_RELEASE_ROWS, merge_release
from epimart.releases.facts import append_new_cases, apply_release
from epimart.releases.regions import rename_regions
from epimart.sources.warehouse import Draft
from epimart.star.dimensions import load_regions
from epimart.star.fact import load_star
from epimart.tables import CASE_RELEASE, DIM_REGION, FACT, RAW_CASES, REGION_MART
from epimart.vocabulary import CASES, CODE, DEATHS, REGION_NAME, RANK, TOTAL_CASES, YEAR
from tests.comparing import collect_sorted_rows
from tests.making import RawReport


def test_region_ids_are_stable_across_inserts_and_renames(source, warehouse):
    raw = source(
        raw_cases=[RawReport("B", 1, name="KOTA Z"), RawReport("B", 1, name="KOTA Y")],
        raw_cases_next=[
            RawReport("A", 1, name="KOTA A"),
            RawReport("B", 1, name="KOTA B"),
        ],
    )
    load_regions(warehouse, raw.read(RAW_CASES))
    for _ in range(2):
        load_regions(warehouse, raw.read(CASE_RELEASE))
        regions_df = warehouse.read(DIM_REGION)
        assert collect_sorted_rows(regions_df, "wilayah_id", CODE, REGION_NAME) == [
            (1, "B", "KOTA Y"),
            (2, "A", "KOTA A"),
        ]
    renamed_rows = collect_sorted_rows(
        rename_regions(warehouse, raw.read(CASE_RELEASE)),
        "wilayah_id",
        REGION_NAME,
        "previous_name",
    )
    assert renamed_rows == [(1, "KOTA B", "KOTA Y"), (2, "KOTA A", None)]


def test_merge_quarantines_null_key_rows_and_is_idempotent(source, warehouse):
    raw = source(
        raw_cases=[
            RawReport("A", 1),
            RawReport("A", 2),
            RawReport("B", 3),
            RawReport(None, 4),
        ],
        raw_cases_next=[
            RawReport("A", None),
            RawReport("C", 5),
            RawReport("C", 5),
            RawReport("B", 6, year=None),
        ],
    )
    load_raw_layer(warehouse, raw, [RAW_CASES])
    for _ in range(2):
        merge_release(warehouse, raw.read(CASE_RELEASE))
        merged_rows = collect_sorted_rows(warehouse.read(RAW_CASES), CODE, CASES)
        assert merged_rows == [("A", None), ("B", 3), ("C", 5), ("C", 5), (None, 4)]
        assert collect_sorted_rows(
            warehouse.read(NULL_KEY_RELEASE_ROWS), CODE, CASES
        ) == [("B", 6)]


def test_append_new_cases_is_idempotent(source, warehouse):
    raw = source(
        raw_cases=[RawReport("A", 10)],
        raw_deaths=[RawReport("A", 1), RawReport("B", 2, 2020)],
        raw_cases_next=[
            RawReport("A", 99),
            RawReport("B", 20, 2020),
            RawReport("B", 20, 2020),
        ],
    )
    load_star(warehouse, raw)
    for _ in range(2):
        append_new_cases(warehouse, raw.read(CASE_RELEASE))
    cases, deaths, ids = zip(
        *collect_sorted_rows(warehouse.read(FACT), CASES, DEATHS, "tb_id")
    )
    assert (cases, deaths, len(set(ids))) == ((10, 20, 20), (1, 0, 0), 3)


def test_release_rebuilds_only_affected_year_partitions(source, warehouse):
    raw = source(
        raw_cases=[
            *(RawReport("A", 50, year) for year in (2016, 2017, 2018)),
            RawReport("B", 80, 2016, name=None),
        ],
        # The release nulls out the only 2018 count, resends the 2017 count unchanged, and backfills B's missing name.
        raw_cases_next=[
            RawReport("A", None, 2018),
            RawReport("A", 50, 2017, id=2),
            RawReport("B", 1, None),
        ],
    )
    load_raw_layer(warehouse, raw)
    load_star(warehouse, raw)
    refresh_region_mart(warehouse)

    def get_2017_partition_paths():
        return [
            path
            for table in (FACT, REGION_MART)
            for path in warehouse.folders(table)
            if "=2017" in path
        ]

    original_2017_paths = get_2017_partition_paths()
    for expected_years in ([2016, 2018], []):
        paths_before = warehouse.folders(FACT), warehouse.folders(REGION_MART)
        assert apply_release(warehouse, raw.read(CASE_RELEASE)) == expected_years
        mart_rows = collect_sorted_rows(
            warehouse.read(REGION_MART), YEAR, CODE, TOTAL_CASES, RANK
        )
        assert mart_rows == [(2016, "A", 50, 2), (2016, "B", 80, 1), (2017, "A", 50, 1)]
    assert (warehouse.folders(FACT), warehouse.folders(REGION_MART)) == paths_before
    assert (
        get_2017_partition_paths() == original_2017_paths
        and len(original_2017_paths) == 2
    )
    assert len(set(collect_sorted_rows(warehouse.read(REGION_MART), "region_id"))) == 3


def test_draft_release_is_visible_only_after_commit(source, warehouse):
    raw = source(raw_cases=[RawReport("A", 50)], raw_cases_next=[RawReport("A", 60)])
    load_raw_layer(warehouse, raw)
    load_star(warehouse, raw)
    draft = Draft(warehouse)
    apply_release(draft, raw.read(CASE_RELEASE))
    assert [
        collect_sorted_rows(warehouse.read(table), CASES) for table in (RAW_CASES, FACT)
    ] == [[(50,)], [(50,)]]
    draft.commit()
    assert [
        collect_sorted_rows(warehouse.read(table), CASES) for table in (RAW_CASES, FACT)
    ] == [[(60,)], [(60,)]]
