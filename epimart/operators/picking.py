"""Select one row or value per key.

These operators use aggregates rather than windows. Partial aggregation reduces each task's rows
before the shuffle, so skewed keys do not become a bottleneck.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def min_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the key and `order` columns of each key's first row, sorted by `order` with nulls last."""
    sort_fields = ", ".join(
        f"{column} IS NULL AS _no_{column}, {column}" for column in order
    )
    min_df = df.groupBy(*key_cols).agg(F.expr(f"min(struct({sort_fields})) AS _row"))
    return min_df.selectExpr(*key_cols, *(f"_row.{column}" for column in order))


def max_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the key and `order` columns of each key's last row, sorted by `order` with nulls first.

    Any named `aggregates` are computed per key in the same pass.
    """
    max_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return max_df.select(*key_cols, "_row.*", *aggregates)


def mode_per_key(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key, breaking ties by the smallest value."""
    non_null_df = df.filter(F.col(value_col).isNotNull())
    counts_df = non_null_df.groupBy(*key_cols, value_col).agg(
        (-F.count("*")).alias("rarity")
    )
    return min_row_per_key(counts_df, key_cols, ["rarity", value_col]).drop("rarity")
