"""Ad hoc import queries over a folder containing the lines of delivered files."""

from pyspark.sql import DataFrame, SparkSession

from epimart.ingest.audit import audit_files
from epimart.ingest.deliveries import (
    import_lines,
    read_imported_rows,
    quarantine_rejects,
)
from epimart.sources.raw import ParquetSource
from epimart.sources.warehouse import Warehouse
from epimart.tables import CSV_LINES


def raw_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the delivered lines into the nine raw tables, and return the stored rows."""
    warehouse = Warehouse.temporary(spark)
    import_lines(warehouse, ParquetSource(spark, data_dir).read(CSV_LINES))
    return read_imported_rows(warehouse)


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return them with their rejection reasons."""
    lines = ParquetSource(spark, data_dir).read(CSV_LINES)
    return quarantine_rejects(Warehouse.temporary(spark), lines)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for header drift, malformed lines and duplicate delivery."""
    return audit_files(ParquetSource(spark, data_dir).read(CSV_LINES))
