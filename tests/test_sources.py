"""Tests for warehouse loads, CSV I/O and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from epimart.ingest.bulk import load_raw_layer
from epimart.operators.rows import create_literal_df
from epimart.runtime.files import Folder
from epimart.runtime.scratch import create_scratch_folder, get_shared_folder, stage
from epimart.sources.csv import CsvSource, write_csv
from epimart.sources.views import register_layers
from epimart.sources.warehouse import CommitMarker
from epimart.tables import RAW_CASES, RAW_CHILDREN, RAW_DEATHS, Table
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.making import RawReport

VISITS = Table(
    layer="test",
    name="visits",
    columns={
        "visit_id": "bigint",
        "year": "int",
        "people": "bigint",
        "created_at": "timestamp_ntz",
    },
    defaults={"people": "0"},
    partition_by="year",
    serial="visit_id",
)
HEADER = "id,kode_provinsi,nama_provinsi,kode,nama,jumlah_kasus,satuan,tahun"


def visits(spark, *years):
    return create_literal_df(spark, [(year,) for year in years], "year bigint")


def test_append_assigns_defaults_unique_ids_and_one_timestamp_per_load(
    spark, warehouse
):
    warehouse.append(VISITS, visits(spark, 2019, 2020))
    warehouse.append(VISITS, visits(spark, 2020, 2021))
    stored_df = warehouse.read(VISITS)
    ids, years, people, timestamps = zip(*collect_sorted_rows(stored_df))
    assert dict(stored_df.dtypes) == VISITS.columns
    assert len(set(ids)) == 4 and min(ids) > 0
    assert sorted(years) == [2019, 2020, 2020, 2021]
    assert set(people) == {0} and len(set(timestamps)) == 2


def test_compaction_preserves_rows_ids_and_commit_markers(spark, warehouse):
    for batch_id in "12":
        warehouse.append(VISITS, visits(spark, 2019), CommitMarker("stream", batch_id))
    rows_before = collect_sorted_rows(warehouse.read(VISITS))
    warehouse.compact(VISITS)
    assert (
        collect_sorted_rows(warehouse.read(VISITS)) == rows_before
        and len(warehouse.folders(VISITS)) == 1
    )
    assert warehouse.is_done(VISITS, CommitMarker("stream", "2"))


def test_incremental_compaction_limits_folder_count_and_write_amplification(
    spark, warehouse
):
    folder_counts = []
    for _ in range(8):
        warehouse.append(VISITS, visits(spark, 2019))
        warehouse.gather(VISITS, loads=2)
        folder_counts.append(len(warehouse.folders(VISITS)))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3, 1]
    assert len(set(collect_sorted_rows(warehouse.read(VISITS), "visit_id"))) == 8


def test_append_assigns_new_ids_without_table_scan(spark, warehouse, monkeypatch):
    stored_df = warehouse.store(VISITS, visits(spark, 2019, 2020))
    monkeypatch.setattr(warehouse, "_scan", None)
    assert (max_id := warehouse.highest(VISITS)) == max(
        collect_sorted_rows(stored_df, "visit_id")
    )[0]
    warehouse.append(VISITS, visits(spark, 2019))
    assert warehouse.highest(VISITS) > max_id


def test_conform_rejects_missing_column_without_default(spark):
    with pytest.raises(ValueError, match="year"):
        VISITS.conform(spark.range(1).toDF("visit_id"))


def test_replace_partitions_clears_partitions_without_new_rows(spark, warehouse):
    snapshot_df = warehouse.store(VISITS, visits(spark, 19, 2019, 2020))
    warehouse.replace_partitions(VISITS, visits(spark, 2020, 2020), [19, 2020])
    assert collect_sorted_rows(warehouse.read(VISITS), "year") == [
        (2019,),
        (2020,),
        (2020,),
    ]
    assert collect_sorted_rows(snapshot_df, "year") == [(19,), (2019,), (2020,)]


def test_failed_load_leaves_table_and_commit_markers_unchanged(spark, warehouse):
    warehouse.replace(VISITS, visits(spark, 2019), CommitMarker("job", "1"))
    failing_df = spark.range(100).select(
        F.when(F.col("id") < 99, 2020).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(PySparkException, match="lost"):
        warehouse.replace(
            replace(VISITS, partition_by=None),
            failing_df.toDF("year"),
            CommitMarker("job", "2"),
        )
    assert collect_sorted_rows(warehouse.read(VISITS), "year") == [(2019,)]
    assert warehouse.is_done(VISITS, CommitMarker("job", "1"))
    assert not warehouse.is_done(VISITS, CommitMarker("job", "2"))


def test_table_can_be_overwritten_from_itself_without_deleting_files(spark, warehouse):
    stored_df = warehouse.store(VISITS, visits(spark, 2019))
    assert collect_sorted_rows(
        warehouse.store(VISITS, stored_df.selectExpr("year + 1 AS year")), "year"
    ) == [(2020,)]
    (unused_folder,) = warehouse.unused_folders(VISITS)
    assert (Path(unused_folder) / "year=2019").is_dir()


def test_read_fails_for_missing_table_but_not_empty_table(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="test.visits"):
        warehouse.read(VISITS)
    empty_df = warehouse.store(VISITS, visits(spark))
    assert empty_df.isEmpty() and dict(empty_df.dtypes) == VISITS.columns


def test_registered_views_match_current_table_contents(spark, warehouse):
    empty_table = replace(VISITS, name="no_visits")
    warehouse.create(empty_table)
    warehouse.replace(VISITS, visits(spark, 2019, 2020))
    warehouse.replace_partitions(VISITS, visits(spark, 2021), [2020])
    assert [table.columns for table in warehouse.tables()] == [VISITS.columns] * 2
    assert register_layers(warehouse, "my_") == ["my_test.no_visits", "my_test.visits"]
    for table in (empty_table, VISITS):
        view_df = spark.table(f"my_test.{table.name}")
        assert (
            collect_sorted_rows(view_df) == collect_sorted_rows(warehouse.read(table))
            and dict(view_df.dtypes) == table.columns
        )


def test_published_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "second")
    assert folder.read_text("note") == "first"


def test_csv_round_trip_preserves_edge_case_strings(spark, source, tmp_path):
    # Synthetic names that exercise CSV parsing edge cases.
    names = [
        " a ",
        "a,b",
        '"',
        '""',
        'a "b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "a\\",
        '\\"',
        "#a",
        "null",
    ]
    names += ["é\N{MATHEMATICAL BOLD CAPITAL A}", "\t", "a\0b", "x" * 30000, None]
    reports = [RawReport("007 ", -9, name=name) for name in names] + [
        RawReport(*[None] * 8)
    ] * 2
    original_df = source(raw_cases=reports).read(RAW_CASES)
    write_csv(original_df, str(tmp_path / "raw_cases.csv"))
    assert collect_sorted_rows(
        CsvSource(spark, str(tmp_path)).read(RAW_CASES)
    ) == collect_sorted_rows(original_df)


def test_large_partition_is_split_into_files_for_parallel_reads(spark, tmp_path):
    notes_table = Table(
        layer="test", name="notes", columns={"id": "bigint", "note": "string"}
    )
    write_csv(
        spark.range(0, 600_000, 1, 1).withColumn("note", F.lit("two\nlines")),
        str(tmp_path / "notes.csv"),
    )
    intact_df = (
        CsvSource(spark, str(tmp_path))
        .read(notes_table)
        .filter(F.col("note") == "two\nlines")
    )
    assert intact_df.agg(F.count("*"), F.sum("id")).first() == (
        600_000,
        sum(range(600_000)),
    )
    assert collect_sorted_rows(
        intact_df.groupBy("_metadata.file_name").count(), "count"
    ) == [(100_000,), (250_000,), (250_000,)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize("split_files", [False, True])
def test_csv_columns_are_mapped_by_position(spark, tmp_path, ending, split_files):
    text = f'\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}{ending}1,01,P,0101,"KOTA, A",5,,2019{ending}'
    (tmp_path / "anak.csv").write_bytes(text.encode())
    loaded_df = CsvSource(
        spark, str(tmp_path), {"raw_children": "anak.csv"}, split_files
    ).read(RAW_CHILDREN)
    assert collect_sorted_rows(loaded_df) == [
        (1, "01", "P", "0101", "KOTA, A", 5, None, 2019)
    ]


# Synthetic malformed records.
@pytest.mark.parametrize(
    "record", ["1,01,P,0101,A,n/a,ORANG,2019", "1,01,P", '1,01,P,0101,"A"B,5,O,2019']
)
def test_malformed_record_fails_only_its_own_table(spark, warehouse, tmp_path, record):
    (tmp_path / "raw_deaths.csv").write_text(f"{HEADER}\n{record}\n")
    (tmp_path / "raw_children.csv").write_text(f"{HEADER}\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_raw_layer(
            warehouse, CsvSource(spark, str(tmp_path)), [RAW_DEATHS, RAW_CHILDREN]
        )
    assert warehouse.exists(RAW_CHILDREN) and not warehouse.exists(RAW_DEATHS)


def test_stage_writes_to_checkpoint_dir(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_large_staged_table_has_multiple_partitions(spark):
    assert (
        stage(
            spark.range(10**6).select(F.xxhash64("id").alias("hash"))
        ).rdd.getNumPartitions()
        > 1
    )


@pytest.mark.parametrize("rows", [3, 10**6])
def test_staged_table_plan_is_independent_of_size(spark, rows):
    plan = get_physical_plan(
        stage(spark.range(rows).select(F.xxhash64("id").alias("hash")))
        .groupBy("hash")
        .count()
    )
    assert plan.count("Exchange") == 1 and "Coalesce" not in plan


def test_stage_limits_file_count_when_aqe_coalescing_is_disabled(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "200")
    staged_df = stage(spark.range(5000).selectExpr("id % 1000 AS key").distinct())
    assert staged_df.count() == 1000 and len(staged_df.inputFiles()) <= max(
        6, spark.sparkContext.defaultParallelism
    )


def test_scratch_folder_cleanup_preserves_parent(spark):
    with create_scratch_folder(spark) as folder:
        assert Path(folder.path).is_dir()
    assert not Path(folder.path).exists() and Path(folder.path).parent.is_dir()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
