"""Streaming jobs that ingest and monitor the lines of delivered CSV files."""

from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from epimart.ingest.deliveries import HEADER_LINE, IMPORT_DESTINATIONS, import_lines
from epimart.sources.raw import TableSource
from epimart.streaming.plumbing import StreamSink, merge_by_sum
from epimart.tables import CSV_LINES, Table

DELIVERY_MONITOR = Table(
    layer="live",
    name="delivery_monitor",
    columns={
        "sent_day": "date",
        "target_table": "string",
        "files": "bigint",
        "data_lines": "bigint",
        "blank_lines": "bigint",
        "last_sent_at": "timestamp_ntz",
    },
    merged_by=merge_by_sum("files", "data_lines", "blank_lines")
    | {"last_sent_at": "max(last_sent_at)"},
)


def start_csv_ingest(source: TableSource, sink: StreamSink) -> StreamingQuery:
    """Append each incoming line to its raw table or to the quarantine table."""
    for table in IMPORT_DESTINATIONS:
        sink.warehouse.create(table)
    return sink.start(
        "csv_ingest", source.read(CSV_LINES), partial(import_lines, sink.warehouse)
    )


def start_delivery_monitor(source: TableSource, sink: StreamSink) -> StreamingQuery:
    """Count files and lines by target table and send date, including late-arriving data.

    The stored table has one row per day and target. Merging each micro-batch into it is cheaper
    than maintaining a state store per shuffle partition for so few rows.
    """
    is_header = F.col("line_no") == HEADER_LINE
    line_flags = {
        "files": is_header,
        "data_lines": ~is_header,
        "blank_lines": ~is_header & (F.col("line_text") == ""),
    }
    sent_at = F.col("sent_at")
    lines_df = source.read(CSV_LINES).withColumns(
        {"sent_day": sent_at, "last_sent_at": sent_at, **line_flags}
    )
    return sink.maintain(DELIVERY_MONITOR, lines_df)
