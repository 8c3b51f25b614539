"""Running sums within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epimart.operators.rows import sum_by

# Maximum number of splits across all groups. This bounds the size of the only broadcast table.
MAX_SLICES = 1 << 16

_SLICES_PER_BAND = 256


def with_offsets(
    df: DataFrame,
    output_col: str,
    weight: Column,
    group_col: str,
    order: Sequence[str],
    share: Column,
) -> DataFrame:
    """Add an exclusive running sum of `weight` per group, in an order determined only by the `order` columns.

    Each group is hash-partitioned into slices by `order`. Each slice is summed independently and offset by
    the total of the preceding slices, which is computed the same way over bands of slices. Full rows are
    read and shuffled once. Only the columns referenced here are read again to compute those totals.

    Args:
        share: the group's expected fraction of all rows. Shares must sum to at most 1 across groups.
    """
    num_slices = F.floor(share * MAX_SLICES) + 1
    sliced = df.withColumns(
        {"_slice": F.pmod(F.xxhash64(group_col, *order), num_slices), "_weight": weight}
    )
    totals = sum_by(sliced, [group_col, "_slice"], "_weight").withColumn(
        "_band", F.expr(f"_slice DIV {_SLICES_PER_BAND}")
    )
    bands = sum_by(totals, [group_col, "_band"], "_weight").withColumn(
        "_ahead", _preceding_weight([group_col], "_band")
    )
    starts = (
        totals.join(bands.drop("_weight"), [group_col, "_band"])
        .select(
            group_col,
            "_slice",
            (F.col("_ahead") + _preceding_weight([group_col, "_band"], "_slice")).alias(
                "_start"
            ),
        )
        .filter("_start > 0")
    )
    offset = F.coalesce("_start", F.lit(0)) + _preceding_weight(
        [group_col, "_slice"], *order
    )
    return sliced.join(F.broadcast(starts), [group_col, "_slice"], "left").select(
        *df.columns, offset.alias(output_col)
    )


def _preceding_weight(partition_cols: Sequence[str], *order: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_weight").over(window) - F.col("_weight")
