"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting.

Strings round-trip unchanged, including leading and trailing whitespace and line breaks. The only
exception is the empty string, which is read back as null.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from epimart.tables import Table

# Multiline CSV files are not splittable (one task reads each), so cap the number of rows per file.
ROWS_PER_FILE = 250_000

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
    # Match columns by position because publishers use different names for the count column.
    "enforceSchema": "true",
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of CSV files. Reading them in file name order preserves row order."""
    df.write.options(**CSV_OPTIONS).csv(path)


@dataclass(frozen=True)
class CsvSource:
    """A folder with one CSV file or folder per table.

    Attributes:
        file_names: file name overrides, keyed by table name. The default is `<table>.csv`.
        split_files: split large files across tasks. This requires single-line records. When
            disabled, quoted fields may span lines and each file is read by a single task.
    """

    spark: SparkSession
    path: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    split_files: bool = False

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema. A malformed record fails the job."""
        file_name = self.file_names.get(table.name, f"{table.name}.csv")
        reader = self.spark.read.schema(table.ddl).options(**CSV_OPTIONS)
        return reader.csv(f"{self.path}/{file_name}", multiLine=not self.split_files)
