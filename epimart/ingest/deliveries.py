"""Line-by-line import of delivered CSV files. Valid lines are loaded and invalid ones quarantined.

The input follows the `CSV_LINES` schema, one row per line, so a file of any size is distributed
across the cluster like any other table.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import classify, pushdown_barrier, coalesce_zero
from epimart.functions.csv_fields import field_text, split_record, parse_strict_integer
from epimart.operators.merge import filter_new_rows
from epimart.operators.rows import union_all
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.scratch import create_scratch_folder, stage
from epimart.sources.warehouse import CommitMarker, Warehouse
from epimart.tables import RAW_TABLES, RawTable, Table
from epimart.vocabulary import (
    CATEGORY,
    CODE,
    COUNT,
    REGION_NAME,
    PROVINCE_CODE,
    PROVINCE_NAME,
    YEAR,
)

HEADER_LINE = 1
MAX_CODE_LENGTH = 10

# Only some tables have a category, so the fields after it are indexed from the end of the line.
_LEADING_FIELDS = {"id": 1, PROVINCE_CODE: 2, PROVINCE_NAME: 3, CODE: 4, REGION_NAME: 5}
_FIELD_POSITIONS = {**_LEADING_FIELDS, CATEGORY: 6, COUNT: -3, "satuan": -2, YEAR: -1}
_NUMBER_TYPES = {"id": "bigint", COUNT: "int", YEAR: "int"}

_LINEAGE_COLUMNS = {"file_id": "bigint", "line_no": "int"}

# The raw table schemas extended with each row's source file and line. They refer to the same
# physical tables; readers using the base schema do not see the two lineage columns.
TABLES_WITH_LINEAGE = {
    table: replace(table, columns={**table.columns, **_LINEAGE_COLUMNS})
    for table in RAW_TABLES
}
IMPORTED_TABLES = tuple(TABLES_WITH_LINEAGE.values())

# Log of every imported file and its import number. Entries persist even if the file's rows are
# replaced by a release or deleted by a withdrawal.
IMPORTED_FILES = Table(
    layer="raw",
    name="imported_files",
    columns={"file_id": "bigint", "import_no": "bigint"},
    counter="import_no",
)

REJECTED_LINES = Table(
    layer="quarantine",
    name="rejected_lines",
    columns={
        **_LINEAGE_COLUMNS,
        "target_table": "string",
        "reason": "string",
        "line_text": "string",
    },
)
IMPORT_DESTINATIONS = (*IMPORTED_TABLES, REJECTED_LINES)

# Lines that failed the latest precheck, stored separately from those rejected by actual imports.
PRECHECK_REJECTED_LINES = replace(REJECTED_LINES, name="screened_out_lines")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and add a rejection `reason`, which is null for valid lines.

    The first failed check is reported: TARGET (unknown raw table), SHAPE (malformed quoting or wrong
    field count), NUMBER (not a valid integer of the column's type) or LENGTH (code too long).
    """
    split_lines = lines.withColumns(
        {"fields": split_record(F.col("line_text")), "width": _expected_field_count()}
    )
    typed_lines = _with_field_texts(split_lines).withColumns(
        {
            **{
                name: parse_strict_integer(F.col(name), sql_type)
                for name, sql_type in _NUMBER_TYPES.items()
            },
            **{f"has_{name}": F.isnotnull(name) for name in _NUMBER_TYPES},
        }
    )
    reason = classify(
        {
            "TARGET": F.isnull("width"),
            "SHAPE": ~F.array_size("fields").eqNullSafe(F.col("width")),
            "NUMBER": F.expr(
                " OR ".join(f"has_{name} AND {name} IS NULL" for name in _NUMBER_TYPES)
            ),
            "LENGTH": F.greatest(F.length(PROVINCE_CODE), F.length(CODE))
            > MAX_CODE_LENGTH,
        }
    )
    return typed_lines.select(
        *lines.columns, *_FIELD_POSITIONS, pushdown_barrier(reason).alias("reason")
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's header line, regardless of its content."""
    return lines.filter(F.col("line_no") != HEADER_LINE)


def quarantine_rejects(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Quarantine and return the invalid lines without importing anything."""
    return warehouse.store(
        PRECHECK_REJECTED_LINES, parse_lines(data_lines(lines)).dropna(subset="reason")
    )


def import_new_files(warehouse: Warehouse, lines: DataFrame) -> None:
    """Import the files that have not been imported yet. `lines` must contain complete files.

    Files are logged before loading, so an import interrupted after that is resumed by the next run.
    """
    last_import_no = warehouse.highest(IMPORTED_FILES)
    if last_import_no:
        _import_recorded_files(warehouse, lines, last_import_no)
    else:
        _backfill_imported_files(warehouse)
    new_files = stage(
        filter_new_rows(
            lines.select("file_id").distinct(),
            warehouse.read(IMPORTED_FILES),
            ["file_id"],
        )
    )
    if not new_files.isEmpty():
        warehouse.append(
            IMPORTED_FILES, new_files.withColumn("import_no", F.lit(last_import_no + 1))
        )
        warehouse.gather(IMPORTED_FILES)
        _import_recorded_files(warehouse, lines, last_import_no + 1)


def import_lines(
    warehouse: Warehouse, lines: DataFrame, mark: CommitMarker | None = None
) -> None:
    """Append each data line to its raw table or to the quarantine table.

    Lines are parsed once and partitioned by destination, so each load reads only its own partition,
    and existing tables with no new rows are left untouched. If `mark` identifies this batch, the
    import is idempotent and safe to retry after an interruption.
    """
    if warehouse.is_done(IMPORTED_FILES, mark):
        return
    is_valid = F.isnull("reason")
    routed_lines = parse_lines(data_lines(lines)).withColumns(
        {
            "destination": F.when(is_valid, F.col("target_table")).otherwise(
                REJECTED_LINES.name
            ),
            "line_text": F.when(~is_valid, F.col("line_text")),
        }
    )
    with create_scratch_folder(warehouse.spark) as folder:
        path = f"{folder.path}/lines"
        routed_lines.write.parquet(path, partitionBy="destination")
        partitioned_lines = warehouse.spark.read.schema(routed_lines.schema).parquet(
            path
        )
        partitions = folder.names("lines/destination=*")

        def load_table(table: Table) -> None:
            if f"destination={table.name}" not in partitions:
                warehouse.create(table)
            elif not warehouse.is_done(table, mark):
                rows = partitioned_lines.filter(F.col("destination") == table.name)
                warehouse.append(
                    table, rows.withColumnsRenamed(_get_column_mapping(table)), mark
                )
                warehouse.gather(table)

        run_concurrently(
            warehouse.spark,
            *(partial(load_table, table) for table in IMPORT_DESTINATIONS),
        )
    if mark:
        warehouse.annotate(IMPORTED_FILES, mark)


def read_imported_rows(warehouse: Warehouse) -> DataFrame:
    """Union all raw tables into a common schema, including each row's source file and line."""
    return union_all(
        warehouse.read(table).selectExpr(
            *_LINEAGE_COLUMNS,
            f"'{table.name}' AS target_table",
            *_LEADING_FIELDS,
            f"CAST({table.category or 'NULL'} AS string) AS {CATEGORY}",
            f"CAST({table.count} AS bigint) AS {COUNT}",
            "satuan",
            YEAR,
        )
        for table in IMPORTED_TABLES
    )


def summarize_imports(warehouse: Warehouse) -> DataFrame:
    """Count accepted and rejected lines and sum the loaded counts for each target table seen so far."""
    accepted = read_imported_rows(warehouse).select("target_table", COUNT)
    rejected = warehouse.read(REJECTED_LINES).select("target_table", "reason")
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("target_table")
        .agg(
            F.count_if(F.isnull("reason")).alias("accepted_lines"),
            F.count("reason").alias("rejected_lines"),
            coalesce_zero(F.sum(COUNT)).alias("count_sum"),
        )
    )


def _import_recorded_files(
    warehouse: Warehouse, lines: DataFrame, import_no: int
) -> None:
    files = warehouse.read(IMPORTED_FILES).filter(F.col("import_no") == import_no)
    import_lines(
        warehouse,
        lines.join(files, "file_id", "left_semi"),
        CommitMarker("files", str(import_no)),
    )


def _backfill_imported_files(warehouse: Warehouse) -> None:
    """Initialize the import log with the files that already have rows in the destination tables."""
    for table in IMPORT_DESTINATIONS:
        warehouse.create(table)
    file_ids = union_all(
        warehouse.read(table).select("file_id") for table in IMPORT_DESTINATIONS
    )
    warehouse.replace(
        IMPORTED_FILES, file_ids.dropna().distinct().withColumn("import_no", F.lit(0))
    )


def _expected_field_count() -> Column:
    when_clauses = " ".join(
        f"WHEN '{table.name}' THEN {len(table.columns)}" for table in RAW_TABLES
    )
    return F.expr(f"CASE target_table {when_clauses} END")


def _with_field_texts(split_lines: DataFrame) -> DataFrame:
    field_exprs = (
        f"try_element_at(fields, {position}) AS {name}"
        for name, position in _FIELD_POSITIONS.items()
    )
    text_columns = {name: field_text(F.col(name)) for name in _FIELD_POSITIONS}
    category = F.when(F.col("width") == len(_FIELD_POSITIONS), text_columns[CATEGORY])
    return split_lines.selectExpr("*", *field_exprs).withColumns(
        text_columns | {CATEGORY: category}
    )


def _get_column_mapping(table: Table) -> dict[str, str]:
    """Map the generic count and category columns to their names in `table`."""
    if not isinstance(table, RawTable):
        return {}
    return {COUNT: table.count, CATEGORY: table.category or CATEGORY}
