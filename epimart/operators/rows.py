"""Helpers to create, union, sum and replicate rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epimart.runtime.session import get_cluster_parallelism

_MAX_UNSLICED_COPIES = 32


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def sum_exprs(*columns: str, **renamed: str) -> list[Column]:
    """Build sum expressions for `agg`. `columns` keep their names; `renamed` takes `alias=column` pairs."""
    column_by_alias = {name: name for name in columns} | renamed
    return [
        F.expr(f"sum({column}) AS {alias}") for alias, column in column_by_alias.items()
    ]


def sum_by(
    rows: DataFrame, key_cols: Sequence[str], *columns: str, **renamed: str
) -> DataFrame:
    """Group by `key_cols` and sum the given columns, as in `sum_exprs`."""
    return rows.groupBy(*key_cols).agg(*sum_exprs(*columns, **renamed))


def with_summary(rows: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to every row, or nulls if it is empty.

    Uses a scalar subquery to avoid joining or shuffling `rows`.
    """
    summary_struct = summary_df.select(F.struct(*summary_df.columns)).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def repeat_rows(rows: DataFrame, count_col: str, per_slice: int = 65536) -> DataFrame:
    """Replicate each row by its `count_col` value, which must be positive, and drop that column.

    Rows with high counts are first split into slices and repartitioned to avoid skew, so that
    no single task writes a large number of copies. Scans `rows` twice.
    """
    copies = F.col(count_col)
    low_count_df = rows.where(copies <= _MAX_UNSLICED_COPIES)
    high_count_df = rows.where(copies > _MAX_UNSLICED_COPIES)
    slice_starts = F.explode(F.sequence(F.lit(0), copies - 1, F.lit(per_slice)))
    slices_df = (
        high_count_df.withColumn("_start", slice_starts)
        # Set the partition count explicitly, or AQE would coalesce the tiny slices again.
        .repartition(
            get_cluster_parallelism(rows.sparkSession), *rows.columns, "_start"
        )
        .withColumn(count_col, F.least(copies - F.col("_start"), F.lit(per_slice)))
        .drop("_start")
    )
    explode_expr = F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
    return (
        low_count_df.unionByName(slices_df)
        .withColumn("_copy", explode_expr)
        .drop(count_col, "_copy")
    )
