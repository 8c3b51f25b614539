"""Bulk loading of raw tables, with control totals to reconcile a load against its source."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from epimart.operators.rows import union_all
from epimart.sources.raw import TableSource
from epimart.sources.warehouse import CommitMarker, Warehouse
from epimart.tables import RAW_TABLES, RawTable
from epimart.vocabulary import CODE, REGION_NAME


def load_raw_layer(
    warehouse: Warehouse,
    source: TableSource,
    tables: Iterable[RawTable] = RAW_TABLES,
    mark: CommitMarker | None = None,
) -> None:
    """Load the source tables unchanged, skipping those already committed with `mark`."""
    warehouse.rebuild({table: partial(source.read, table) for table in tables}, mark)


def compute_control_totals(source: TableSource) -> DataFrame:
    """Compute control totals for each raw table to detect lost rows, digits or characters."""
    return union_all(
        source.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"count_if({table.count} IS NULL) AS null_counts",
            f"coalesce(sum({table.count}), 0) AS count_sum",
            f"coalesce(sum(length({CODE})), 0) AS code_chars",
            f"coalesce(sum(length({REGION_NAME})), 0) AS name_chars",
        )
        for table in RAW_TABLES
    )
