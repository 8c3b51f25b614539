"""Helpers for building small test input tables. All regions and figures are synthetic."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from epimart.tables import CASE_RELEASE, CSV_LINES, RAW_TABLES, RawTable, Table
from epimart.vocabulary import MALE

INPUT_TABLES = (*RAW_TABLES, CASE_RELEASE, CSV_LINES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class RawReport(NamedTuple):
    """A row for any raw table. `category` is ignored for tables without a category column."""

    code: str | None
    count: int | None
    year: int | None = 2019
    category: str | None = MALE
    name: str | None = "KOTA CONTOH"
    province: str | None = "01"
    id: int | None = 1
    province_name: str | None = "PROVINSI CONTOH"


class CsvLine(NamedTuple):
    """A single line of a source CSV file."""

    text: str
    number: int = 2
    file_id: int = 1
    target: str = "raw_deaths"
    sent_at: datetime = datetime(2026, 1, 5, 12, 0)


def to_arrow_table(table: Table, rows: Iterable[RawReport | CsvLine]) -> pa.Table:
    """Convert rows to an Arrow table with the schema declared by `table`."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, _fields(table, row))) for row in rows], schema
    )


def write_tables(
    folder: Path, base_dir: Path | None = None, **rows: Iterable[RawReport | CsvLine]
) -> str:
    """Write every input table as Parquet, appending the given rows to those read from `base_dir`, if set."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        file_name = f"{table.name}.parquet"
        arrow_table = to_arrow_table(table, rows.pop(table.name, ()))
        if base_dir:
            arrow_table = pa.concat_tables(
                [
                    pq.read_table(base_dir / file_name).cast(arrow_table.schema),
                    arrow_table,
                ]
            )
        pq.write_table(arrow_table, folder / file_name)
    assert not rows, f"Unknown tables: {list(rows)}"
    return str(folder)


def _fields(table: Table, row: RawReport | CsvLine) -> tuple:
    if not isinstance(table, RawTable):
        return (
            row.file_id,
            row.number,
            row.target,
            f"office/{row.file_id}.csv",
            row.sent_at,
            row.text,
        )
    category = (row.category,) if table.category else ()
    region = (row.province, row.province_name, row.code, row.name)
    return row.id, *region, *category, row.count, "ORANG", row.year
