"""Column profiling and reporting gap detection for the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import sum_if
from epimart.operators.rows import create_literal_df, union_all
from epimart.rules import REPORTING_YEARS, YearRange
from epimart.sources.raw import TableSource, union_reports
from epimart.tables import FACT_SOURCES, RAW_CASES, RAW_TABLES, RawTable
from epimart.vocabulary import CODE, COUNT, YEAR


def profile_columns(raw: TableSource) -> DataFrame:
    """Return the row count, null count, exact distinct count, min and max of every raw table column.

    For string columns, min and max refer to length. All columns share one scan and one distinct
    aggregation; a separate `count_distinct` for each would replicate every row once per column.
    """
    all_columns = [
        (table.name, column) for table in RAW_TABLES for column in table.columns
    ]
    unpivoted = union_all(
        _unpivot_columns(raw.read(table), table, all_columns) for table in RAW_TABLES
    )
    value_or_length = F.coalesce("number", F.length("text"))
    profiles = (
        unpivoted.groupBy("position", "text", "number")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(value_or_length.isNull(), "count").alias("null_count"),
            F.count(value_or_length).alias("distinct_count"),
            F.min(value_or_length).alias("lowest"),
            F.max(value_or_length).alias("highest"),
        )
    )
    column_lookup = create_literal_df(
        unpivoted.sparkSession,
        [(position, *column) for position, column in enumerate(all_columns)],
        "position int, table_name string, column_name string",
    )
    labelled_profiles = column_lookup.join(profiles, "position", "left").drop(
        "position"
    )
    return labelled_profiles.fillna(0, ["row_count", "null_count", "distinct_count"])


def find_missing_years(
    raw: TableSource, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Return each region's missing reports between its first and last year in the cases table.

    A zero count is treated as reported; a null or negative count is not. `last_reported_year` is
    the most recent earlier year in which the table has a report for the region.
    """
    if years.last - years.first >= 63:
        raise ValueError("A region's reported years must fit the bits of one bigint")
    reports = union_reports(raw, FACT_SOURCES).filter(
        F.col(CODE).isNotNull() & F.col(YEAR).between(*years)
    )
    case_year = f"if(table_name = '{RAW_CASES.name}', {YEAR}, NULL)"
    # Encode each table's reported years as a bitmask, so a region of any size aggregates to one small row.
    year_bit = f"shiftleft(1L, {YEAR} - {years.first})"
    bitmask_entries_sql = ", ".join(
        f"'{table.name}', bit_or(if(table_name = '{table.name}' AND {COUNT} >= 0, {year_bit}, 0))"
        for table in FACT_SOURCES
    )
    last_reported_offset = f"length(bin(nullifzero(reported & ({year_bit} - 1)))) - 1"
    return (
        reports.groupBy(CODE)
        .agg(
            F.expr(f"sequence(min({case_year}), max({case_year})) AS expected"),
            F.expr(f"map({bitmask_entries_sql}) AS tables"),
        )
        .selectExpr(CODE, "expected", "explode(tables) AS (table_name, reported)")
        .withColumn(YEAR, F.explode("expected"))
        .filter(f"(reported & {year_bit}) = 0")
        .selectExpr(
            "table_name",
            CODE,
            YEAR,
            f"{years.first} + {last_reported_offset} AS last_reported_year",
        )
    )


def _unpivot_columns(
    df: DataFrame, table: RawTable, all_columns: list[tuple[str, str]]
) -> DataFrame:
    """Unpivot the table to (position, text, number) rows, where position is the index in `all_columns`."""
    stack_args = ", ".join(
        f"{all_columns.index((table.name, name))}, "
        + (f"{name}, NULL" if data_type == "string" else f"NULL, bigint({name})")
        for name, data_type in table.columns.items()
    )
    return df.selectExpr(
        f"stack({len(table.columns)}, {stack_args}) AS (position, text, number)"
    )
