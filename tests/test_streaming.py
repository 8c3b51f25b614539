"""Tests for the streaming queries, covering restarts between deliveries and batch replay."""

import uuid
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from epimart.ingest.deliveries import summarize_imports
from epimart.runtime.files import Folder
from epimart.sources.views import register_layers
from epimart.star.dimensions import load_regions
from epimart.streaming import deliveries, reports
from epimart.streaming.plumbing import StreamSink, StreamSource
from epimart.tables import CSV_LINES, RAW_CASES
from epimart.vocabulary import CODE, FEMALE, MALE
from tests.comparing import collect_sorted_rows
from tests.making import INPUT_TABLES, CsvLine, RawReport, to_arrow_table


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes rows to each table's landing directory and runs a stream to completion."""
    landing_dir = tmp_path / "landing"

    def write_and_run(start_query, **rows_by_table):
        for table in INPUT_TABLES:
            (landing_dir / table.name).mkdir(parents=True, exist_ok=True)
            if table.name in rows_by_table:
                path = landing_dir / table.name / f"{uuid.uuid4().hex}.parquet"
                pq.write_table(to_arrow_table(table, rows_by_table[table.name]), path)
        start_query(
            StreamSource(spark, str(landing_dir)), StreamSink(warehouse)
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def deliver_and_crash(deliver):
    """Like `deliver`, but fail after the sink commits the batch and before Spark checkpoints the commit."""
    original_publish = Folder.publish_text

    def publish_then_fail(folder, name, text):
        original_publish(folder, name, text)
        if "stream:" in text:
            raise ConnectionError("the cluster went away")

    def run(start_query, **rows_by_table):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(Folder, "publish_text", publish_then_fail)
            deliver(start_query, **rows_by_table)

    return run


def test_totals_deduplicate_rows_across_batches_and_crash_recovery(
    deliver, deliver_and_crash, warehouse
):
    first = RawReport("A", 10, id=None)
    second = RawReport("A", 5, category=FEMALE)
    deliver(
        reports.start_region_totals, raw_cases=[first, first, RawReport("A", 7, 2011)]
    )
    deliver_and_crash(reports.start_region_totals, raw_cases=[first, second])
    deliver(reports.start_region_totals, raw_cases=[second, first._replace(id=2)])
    expected = [("A", 2011, 1, 7, 0, 7), ("A", 2019, 3, 20, 5, 25)]
    assert collect_sorted_rows(warehouse.read(reports.REGION_TOTALS)) == expected


def test_lines_are_imported_exactly_once_after_crash(
    deliver, deliver_and_crash, warehouse
):
    valid_line = CsvLine("1,01,P,0101,KOTA A,5,ORANG,2019")
    deliver_and_crash(
        deliveries.start_csv_ingest,
        csv_lines=[CsvLine("header", 1), valid_line, CsvLine("", 3)],
    )
    deliver(
        deliveries.start_csv_ingest,
        csv_lines=[valid_line._replace(file_id=2), CsvLine("x", 2, 3, "notes")],
    )
    assert collect_sorted_rows(summarize_imports(warehouse)) == [
        ("notes", 0, 1, 0),
        ("raw_deaths", 2, 1, 10),
    ]
    assert warehouse.folders(RAW_CASES) == warehouse.unused_folders(RAW_CASES) == []


def test_late_arriving_report_does_not_overwrite_newer_report(deliver, warehouse):
    deliver(
        reports.start_latest_treated,
        raw_treated=[RawReport("A", None, id=9), RawReport("B", 1, 20190)],
    )
    late_reports = [
        RawReport("A", 50, id=8),
        RawReport("A", 60, id=None),
        RawReport("B", 2, 20190),
        RawReport("C", 1, None),
    ]
    deliver(reports.start_latest_treated, raw_treated=late_reports)
    latest_df = warehouse.read(reports.LATEST_TREATED)
    assert collect_sorted_rows(latest_df) == [
        ("A", 2019, MALE, 9, None, 3),
        ("B", 20190, MALE, 1, 2, 2),
    ]


def test_small_batch_writes_only_updated_keys(spark, deliver, warehouse):
    years = range(2014, 2026)
    deliver(
        reports.start_latest_treated,
        raw_treated=[RawReport(f"R{n}", 1, year) for n in range(100) for year in years],
    )
    (initial_folder,) = warehouse.folders(reports.LATEST_TREATED)
    deliver(
        reports.start_latest_treated,
        raw_treated=[RawReport("R0", 2, year) for year in years],
    )
    existing_folder, new_folder = warehouse.folders(reports.LATEST_TREATED)
    assert (
        existing_folder == initial_folder
        and spark.read.parquet(new_folder).count() == 12
    )
    assert warehouse.read(reports.LATEST_TREATED).count() == 1200


def test_last_year_extends_accepted_year_range(deliver, warehouse):
    deliver(
        partial(reports.start_region_totals, last_year=2026),
        raw_cases=[RawReport("A", 1, y) for y in (2026, 2027)],
    )
    assert collect_sorted_rows(warehouse.read(reports.REGION_TOTALS), "tahun") == [
        (2026,)
    ]


def test_alerts_are_raised_and_cleared(deliver, warehouse):
    def get_active_alerts():
        return collect_sorted_rows(
            warehouse.read(reports.RISK_ALERTS), CODE, "alert_level"
        )

    cases = [RawReport("A", 100), RawReport("B", 100, 2020), RawReport("small", 10)]
    deliver(
        reports.start_risk_alerts,
        raw_cases=cases,
        raw_deaths=[RawReport("A", 6), RawReport("B", 5, 2020)],
    )
    assert get_active_alerts() == [("A", "DANGER"), ("B", "WARNING")]
    deliver(
        reports.start_risk_alerts,
        raw_recovered=[RawReport("A", 50), RawReport("B", 50, 2020)],
    )
    assert get_active_alerts() == [("A", "WARNING")]
    register_layers(warehouse, "alerts_")
    assert (
        collect_sorted_rows(
            warehouse.spark.table("alerts_live.risk_alerts"), CODE, "alert_level"
        )
        == get_active_alerts()
    )
    warehouse.compact(reports.RISK_ALERTS)
    assert get_active_alerts() == [("A", "WARNING")]


def test_late_delivery_is_aggregated_by_event_date(deliver, warehouse):
    january = datetime(2026, 1, 5, 23, 59, 59)
    march = datetime(2026, 3, 1)
    deliver(
        deliveries.start_delivery_monitor,
        csv_lines=[CsvLine("header", 1, sent_at=march)],
    )
    deliver(
        deliveries.start_delivery_monitor,
        csv_lines=[CsvLine("", n, 2, sent_at=january) for n in (1, 2)],
    )
    assert collect_sorted_rows(warehouse.read(deliveries.DELIVERY_MONITOR)) == [
        (date(2026, 1, 5), "raw_deaths", 1, 1, 1, january),
        (date(2026, 3, 1), "raw_deaths", 1, 0, 0, march),
    ]


def test_disease_totals_look_up_province_in_region_dimension(
    deliver, source, warehouse
):
    load_regions(
        warehouse, source(raw_cases=[RawReport("A", 1, province="07")]).read(RAW_CASES)
    )
    deliver(
        reports.start_disease_totals,
        raw_diseases=[RawReport("A", 3, category="demam ")],
    )
    deliver(
        reports.start_disease_totals,
        raw_diseases=[RawReport(code, 4, category="DEMAM") for code in ("A", None)],
    )
    expected = [(False, None, 2019, "DEMAM", 1, 4), (True, "07", 2019, "DEMAM", 2, 7)]
    assert collect_sorted_rows(warehouse.read(reports.DISEASE_TOTALS)) == expected


def test_stream_with_trigger_interval_keeps_running(spark, warehouse, tmp_path):
    (tmp_path / CSV_LINES.name).mkdir()
    sink = StreamSink(warehouse, interval="100 milliseconds")
    query = deliveries.start_delivery_monitor(StreamSource(spark, str(tmp_path)), sink)
    try:
        for file_count in (1, 2):
            # Write to a temporary path and rename, so the stream never reads a partial file.
            pq.write_table(
                to_arrow_table(CSV_LINES, [CsvLine("header", 1, file_count)]),
                tmp_path / "upload",
            )
            (tmp_path / "upload").rename(
                tmp_path / CSV_LINES.name / f"{file_count}.parquet"
            )
            # The first call may return after a directory listing that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_sorted_rows(
                warehouse.read(deliveries.DELIVERY_MONITOR), "files"
            ) == [(file_count,)]
    finally:
        query.stop()
