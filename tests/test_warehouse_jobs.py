"""End-to-end CLI tests for the warehouse: interrupted, resumed and repeated builds, and reporting."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from epimart.cli import main
from epimart.definitions import render_definition
from epimart.plans.build import summarise_tables
from epimart.plans.publish import Edition, publish_dashboard
from epimart.quality.constraints import check_star_constraints
from epimart.runtime.files import Folder
from epimart.runtime.scratch import stage
from epimart.sources.raw import ParquetSource
from epimart.sources.warehouse import Warehouse
from epimart.star.cells import build_report_cells
from epimart.star.stored import read_stored_cells, read_stored_facts
from epimart.tables import (
    DIM_DEMOGRAPHY,
    DIM_REGION,
    DIM_TIME,
    FACT,
    GENDER_MART,
    RAW_CASES,
    REGION_MART,
    TREND_MART,
)
from tests.comparing import assert_frames_match, connect_duckdb, collect_sorted_rows

FINISHED_EARLY = (RAW_CASES, DIM_REGION, DIM_TIME)


def read_csv_records(folder):
    records = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


@pytest.fixture(scope="module")
def interrupted(spark, dirty_dir, tmp_path_factory):
    """Fail a build between the fact write and its commit; return the warehouse and the completed tables' folders."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    original_publish = Folder.publish_text

    def fail_before_fact_commit(folder, name, text):
        if f"{FACT.partition_by}=" in text:
            raise ConnectionError("the cluster went away")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "publish_text", fail_before_fact_commit)
        main(["build", warehouse.root, "--input", dirty_dir, "--run-id", "first"])
    assert not warehouse.exists(FACT) and warehouse.unused_folders(FACT)
    return warehouse, [warehouse.folders(table) for table in FINISHED_EARLY]


@pytest.fixture(scope="module")
def resumed(interrupted, dirty_dir):
    """Resume the interrupted build, then return the warehouse and the same tables' folders."""
    warehouse, _ = interrupted
    main(["build", warehouse.root, "--input", dirty_dir, "--run-id", "first"])
    return warehouse, [warehouse.folders(table) for table in FINISHED_EARLY]


@pytest.fixture
def built(resumed):
    return resumed[0]


def test_resumed_build_does_not_rewrite_completed_tables(interrupted, resumed):
    assert resumed[1] == interrupted[1]


def test_star_schema_aggregates_match_source_reports(spark, built, dirty_dir):
    assert collect_sorted_rows(read_stored_cells(built)) == collect_sorted_rows(
        build_report_cells(ParquetSource(spark, dirty_dir))
    )


def test_fact_rows_have_unique_ids_one_load_timestamp_and_matching_dimensions(built):
    ids, timestamps = zip(*collect_sorted_rows(built.read(FACT), "tb_id", "created_at"))
    assert len(set(ids)) == len(ids) == read_stored_facts(built).count()
    assert len(set(timestamps)) == 1


def test_star_constraint_check_detects_injected_violations(built):
    def read_with_violations(table):
        df = built.read(table)
        if table is DIM_TIME:
            return df.union(
                df.filter("tahun = 2019").withColumn("waktu_id", F.lit(None))
            )
        return df.filter("demografi_id < 4") if table is DIM_DEMOGRAPHY else df

    report_df = check_star_constraints(SimpleNamespace(read=read_with_violations))
    assert collect_sorted_rows(report_df.filter("violating_rows > 0")) == [
        ("dim_waktu", "PRIMARY KEY", "waktu_id", 1),
        ("dim_waktu", "UNIQUE", "tahun", 2),
        (
            FACT.name,
            "FOREIGN KEY",
            "demografi_id",
            built.read(FACT).filter("demografi_id = 4").count(),
        ),
    ]


def test_rebuild_adds_no_rows_and_preserves_surrogate_keys(built, dirty_dir):
    regions_before = collect_sorted_rows(built.read(DIM_REGION))
    main(["build", built.root, "--input", dirty_dir])
    assert collect_sorted_rows(built.read(DIM_REGION)) == regions_before
    with connect_duckdb(dirty_dir) as conn:
        assert_frames_match(
            summarise_tables(built), conn.sql(render_definition("warehouse_full_run"))
        )


def test_export_overwrites_previous_output_and_preserves_sort_order(built, capsys):
    main(["export", built.root, "--year", "2020"])
    main(["export", built.root])
    folders = dict(line.split() for line in capsys.readouterr().out.splitlines())
    records = read_csv_records(folders["insight_care_cascade"])
    rates = [float(record["detection_rate"]) for record in records]
    assert len(folders) == 4
    assert (
        len({record["kode_kabupaten_kota"] for record in records}) == len(records) > 0
    )
    assert rates == sorted(rates, reverse=True)


def test_published_dashboard_matches_sql_definitions(spark, built, dirty_dir, capsys):
    main(["publish", built.root])
    folders = dict(line.split() for line in capsys.readouterr().out.splitlines())
    with connect_duckdb(dirty_dir) as conn:
        for name in ("dash_overview", "dash_hotspots", "dash_risk_headline"):
            assert_frames_match(
                spark.read.parquet(folders[name]), conn.sql(render_definition(name))
            )
    trend_ids = collect_sorted_rows(built.read(TREND_MART), "trend_id")
    assert len(set(trend_ids)) == len(trend_ids) > 0


def test_edition_overwrites_only_its_own_tables_and_keeps_empty_tables(built):
    folders_before = {table: built.folders(table) for table in built.tables()}
    for years in ([2019], []):
        overview_table, *other_tables = publish_dashboard(
            built, Edition("CHOSEN", years), extras=False
        )
        assert (
            collect_sorted_rows(built.read(overview_table), "periode")
            == [("2019",), ("ALL",)][: 2 * len(years)]
        )
    assert len(other_tables) == 12 and all(
        table.columns and built.read(table).isEmpty() for table in other_tables
    )
    assert {table: built.folders(table) for table in folders_before} == folders_before


def test_publishing_stages_at_most_one_row_per_region_and_year(built, monkeypatch):
    row_counts = []

    def spy_stage(df, within):
        staged_df = stage(df, within)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr("epimart.plans.publish.stage", spy_stage)
    publish_dashboard(built, Edition("COUNTED", [2019]), extras=False)
    cells_df = read_stored_cells(built).filter("tahun = 2019")
    assert (
        max(row_counts)
        == cells_df.select("kode_kabupaten_kota").distinct().count()
        < cells_df.count()
    )


def test_pivot_file_ends_with_grand_total_row(built, capsys):
    main(["pivot", built.root])
    folders = dict(line.split() for line in capsys.readouterr().out.splitlines())
    *region_rows, total_row = read_csv_records(folders["pivot_jumlah_kasus"])
    assert len(folders) == 6 and total_row["kode_kabupaten_kota"] == ""
    assert sum(int(row["y2019"] or 0) for row in region_rows) == int(total_row["y2019"])


def test_sql_resolves_unqualified_and_layer_qualified_table_names(built, capsys):
    statement = """SELECT metric_name FROM analytics.tb_kpi_dashboard
        WHERE (SELECT count(*) FROM raw.kasus_tuberkulosis) = (SELECT count(*) FROM raw_cases)"""
    main(["sql", built.root, statement, "--register"])
    assert "Total Kasus TB Provinsi" in capsys.readouterr().out


def test_delivered_files_and_standardized_release_propagate_to_marts(
    warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    (inbox / "raw_cases").mkdir(parents=True)
    # Synthetic records; the second is intentionally malformed.
    lines = [
        "header",
        "1,01,P,010000001,KOTA A,LAKI-LAKI,50,ORANG,2026",
        "2,01,P,010000001",
    ]
    (inbox / "raw_cases" / "office.csv").write_text("\n".join(lines))
    (tmp_path / "raw_cases_next.csv").write_text(
        "a,b,c,d,e,f,g,h,i\n3,01,P,10000001,kota a,P,20,ORANG,2026"
    )

    for _ in range(2):
        main(["deliver", warehouse.root, "--inbox", str(inbox)])
    main(["build", warehouse.root, "--last-year", "2026"])
    main(
        [
            "release",
            warehouse.root,
            "--input",
            str(tmp_path),
            "--format",
            "csv",
            "--standardize",
            "--check-keys",
        ]
    )
    assert collect_sorted_rows(
        warehouse.read(REGION_MART), "kode_kabupaten_kota", "total_kasus"
    ) == [("010000001", 70)]
    assert collect_sorted_rows(warehouse.read(GENDER_MART), "total_kasus") == [
        (20,),
        (50,),
    ]
