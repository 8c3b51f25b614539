"""Tests for warehouse updates: deliveries, releases, withdrawals and rejected changes. All records are synthetic."""

import pytest
from pyspark.sql import functions as F

from epimart.cli import main
from epimart.ingest.bulk import load_raw_layer
from epimart.ingest.deliveries import import_lines, import_new_files, summarize_imports
from epimart.quality.constraints import KeyConstraintError, apply_validated_change
from epimart.releases.candidates import evaluate_candidates
from epimart.releases.cases import STORED_CASES
from epimart.releases.files import apply_deliveries
from epimart.rules import FactRules
from epimart.runtime.files import Folder
from epimart.star.fact import load_star
from epimart.tables import (
    CASE_RELEASE,
    CSV_LINES,
    DIM_REGION,
    FACT,
    RAW_CASES,
    REGION_MART,
    STAR_TABLES,
)
from epimart.vocabulary import CASES, CODE, FEMALE, RANK, TOTAL_CASES, TOTAL_DEATHS
from tests.comparing import collect_sorted_rows
from tests.making import CsvLine, RawReport

DEATHS_CSV_LINE = "1,01,P,A,KOTA A,4,ORANG,2024"
MEN = "1,01,P,A,KOTA A,LAKI-LAKI,50,ORANG,2024"
WOMEN = "2,01,P,A,KOTA A,PEREMPUAN,40,ORANG,2024"


def test_delivery_is_idempotent_and_fact_rules_persist_across_release_and_withdrawal(
    source, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    for name, record in (
        ("raw_cases/men", MEN),
        ("raw_cases/women", WOMEN),
        ("raw_deaths/all", DEATHS_CSV_LINE),
    ):
        (inbox / name).parent.mkdir(parents=True, exist_ok=True)
        (inbox / name).write_text(f"header\n{record}")
    deliver_args = ["deliver", warehouse.root, "--inbox", str(inbox)]
    release_args = [
        "release",
        warehouse.root,
        "--input",
        source(raw_cases_next=[RawReport("A", 55, 2024, id=9)]).path,
    ]

    def collect_raw_and_mart_rows():
        mart_rows = collect_sorted_rows(
            warehouse.read(REGION_MART), TOTAL_CASES, TOTAL_DEATHS
        )
        return collect_sorted_rows(warehouse.read(RAW_CASES), "id", CASES), mart_rows

    for command in (
        deliver_args,
        ["build", warehouse.root, "--allocate"],
        release_args,
        deliver_args,
    ):
        main(command)
    assert collect_raw_and_mart_rows() == ([(2, 40), (9, 55)], [(95, 4)])

    for conflicting_args in (["--no-allocate"], ["--last-year", "2030"]):
        with pytest.raises(SystemExit, match="was built with"):
            main(release_args + conflicting_args)

    women_file_id = warehouse.read(STORED_CASES).filter("id = 2").first().file_id
    main(["withdraw", warehouse.root, str(women_file_id)])
    folders_before = [
        warehouse.folders(table) for table in (RAW_CASES, FACT, REGION_MART)
    ]
    for command in (
        ["withdraw", warehouse.root, str(women_file_id)],
        deliver_args,
        ["keys", warehouse.root],
    ):
        main(command)
    assert collect_raw_and_mart_rows() == ([(9, 55)], [(55, 4)])
    assert [
        warehouse.folders(table) for table in (RAW_CASES, FACT, REGION_MART)
    ] == folders_before


@pytest.mark.parametrize("allocate", [False, True])
def test_delivery_does_not_rewrite_fact_files_of_other_regions(
    source, warehouse, allocate
):
    case_lines = [
        CsvLine(MEN, target="raw_cases"),
        CsvLine(MEN.replace(",A,", ",C,"), 3, target="raw_cases"),
    ]
    raw = source(
        raw_cases=[RawReport("B", 20, 2024)],
        csv_lines=[*case_lines, CsvLine(DEATHS_CSV_LINE, file_id=2)],
    )
    load_raw_layer(warehouse, raw)
    load_star(warehouse, raw, FactRules(allocate=allocate))
    (initial_folder,) = warehouse.folders(FACT)
    for max_file_id, deaths in ((1, 0), (2, 4)):
        assert apply_deliveries(
            warehouse, raw.read(CSV_LINES).filter(F.col("file_id") <= max_file_id)
        ) == [2024]
        assert (
            initial_folder in warehouse.folders(FACT)
            and len(warehouse.folders(FACT)) == 2
        )
        mart_rows = collect_sorted_rows(
            warehouse.read(REGION_MART), CODE, TOTAL_CASES, TOTAL_DEATHS, RANK
        )
        assert mart_rows == [("A", 50, deaths, 1), ("B", 20, 0, 3), ("C", 50, 0, 1)]
        assert len(set(collect_sorted_rows(warehouse.read(FACT), "tb_id"))) == 3


def test_duplicate_file_can_be_withdrawn_before_first_build(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    (inbox / "raw_cases").mkdir(parents=True)
    for name in ("sent", "sent again"):
        (inbox / "raw_cases" / name).write_text(f"header\n{MEN}\n{MEN}")
    main(["deliver", warehouse.root, "--inbox", str(inbox)])
    main(["withdraw", warehouse.root, "--copies-in", str(inbox)])
    assert collect_sorted_rows(warehouse.read(RAW_CASES), CASES) == [(50,), (50,)]


def test_standardize_flag_requires_input(warehouse):
    with pytest.raises(SystemExit, match="needs --input"):
        main(["build", warehouse.root, "--standardize"])


def test_interrupted_import_is_completed_by_next_run(source, warehouse):
    lines = [CsvLine(DEATHS_CSV_LINE, file_id=file_id) for file_id in (1, 2, 4)] + [
        CsvLine(MEN, file_id=3, target="raw_cases")
    ]
    lines_df = source(csv_lines=lines).read(CSV_LINES)
    original_publish = Folder.publish_text

    def fail_before_cases_commit(folder, name, text):
        if '"raw_cases"' in text:
            raise ConnectionError("the cluster went away")
        original_publish(folder, name, text)

    import_lines(warehouse, lines_df.filter("file_id = 1"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "publish_text", fail_before_cases_commit)
        import_new_files(warehouse, lines_df.filter("file_id < 4"))
    import_new_files(warehouse, lines_df)
    assert collect_sorted_rows(summarize_imports(warehouse)) == [
        ("raw_cases", 1, 0, 50),
        ("raw_deaths", 3, 0, 12),
    ]


def test_key_constraint_violation_rejects_entire_change(source, warehouse):
    load_star(warehouse, source(raw_cases=[RawReport("A", 1)]))
    folders_before = [warehouse.folders(table) for table in STAR_TABLES]

    def add_region_and_orphan_fact(draft):
        draft.append(
            DIM_REGION,
            draft.read(DIM_REGION).withColumns(
                {"wilayah_id": F.lit(2), CODE: F.lit("B")}
            ),
        )
        draft.append(FACT, draft.read(FACT).withColumn("wilayah_id", F.lit(3)))
        assert (draft.read(FACT).count(), warehouse.read(FACT).count()) == (2, 1)

    with pytest.raises(KeyConstraintError, match="'foreign_violations': 1"):
        apply_validated_change(warehouse, add_region_and_orphan_fact)
    assert [warehouse.folders(table) for table in STAR_TABLES] == folders_before


def test_only_valid_candidate_is_committed(source, warehouse):
    raw = source(
        raw_cases=[RawReport("A", 1), RawReport("B", 2, 2018), RawReport("B", 2, 2018)],
        raw_cases_next=[RawReport("A", 3, category=FEMALE), RawReport("C", 4, 2020)],
    )
    load_star(warehouse, raw)
    regions_before = collect_sorted_rows(warehouse.read(DIM_REGION))
    report_df = evaluate_candidates(warehouse, raw.read(CASE_RELEASE))
    assert collect_sorted_rows(
        report_df.filter("unique_violations + foreign_violations > 0")
    ) == [
        ("INSERT ALL", "dim_waktu", 4, 0, 2, 0, False),
        ("INSERT ALL", "dim_wilayah", 4, 0, 2, 0, False),
        ("PRUNE", FACT.name, 3, 0, 0, 2, False),
    ]
    assert collect_sorted_rows(warehouse.read(FACT), CASES) == [
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(warehouse.read(DIM_REGION))[:2] == regions_before
