"""Ranks, running totals and row numbers that avoid sorting a whole group in one task.

A window partitioned by year would process each year in a single task. These operators split each
group into buckets, process the buckets in parallel, and add an offset for the preceding buckets.
Computing the offsets needs only one row per bucket, and the number of buckets is bounded.

The input is scanned more than once, so pass a stored or staged table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epimart.runtime.scratch import stage

# Values within about 0.1 percent of each other share a bucket, so 45,000 buckets cover all counts.
# The bucket for a count n holds about n / 1024 distinct values, regardless of the number of rows.
_BUCKETS_PER_LOG_UNIT = 1024

_ROW_NUMBER_BUCKETS = 4096


def histogram(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the `frequency` of each non-null value per group, with partial aggregation before the shuffle."""
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*by, value_col).agg(F.count("*").alias("frequency"))


def with_running_totals(
    distinct_df: DataFrame,
    value_col: str,
    sum_cols: Mapping[str, str],
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add running totals ordered by `value_col`, including the current row.

    Args:
        distinct_df: one row per group and numeric value, such as the output of `histogram`.
        sum_cols: maps each output column to the source column it sums.
    """
    bucketed_df = distinct_df.withColumn("_block", _value_bucket(value_col))
    direction = F.desc if descending else F.asc

    bucket_totals_df = bucketed_df.groupBy(*by, "_block").agg(
        *(F.sum(col).alias(name) for name, col in sum_cols.items())
    )
    offset_window = Window.partitionBy(*by).orderBy(direction("_block"))
    offsets_df = bucket_totals_df.select(
        *by,
        "_block",
        *(
            _exclusive_running_sum(name, offset_window).alias(f"_{name}")
            for name in sum_cols
        ),
    )

    bucket_window = Window.partitionBy(*by, "_block").orderBy(direction(value_col))
    local_sums_df = bucketed_df.withColumns(
        {name: F.sum(col).over(bucket_window) for name, col in sum_cols.items()}
    )
    return _left_join_null_safe(local_sums_df, offsets_df, by, "_block").select(
        *distinct_df.columns,
        *((F.col(name) + F.col(f"_{name}")).alias(name) for name in sum_cols),
    )


def with_rank(
    df: DataFrame, output_col: str, value_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank within its group: 1 plus the number of rows with a larger value.

    Ties share a rank and leave a gap. Null values get a null rank.
    """
    histogram_df = histogram(df, value_col, by)
    cumulative_df = with_running_totals(
        histogram_df, value_col, {"at_or_above": "frequency"}, by, descending=True
    )
    rank = F.col("at_or_above") - F.col("frequency") + 1
    return _left_join_null_safe(
        df,
        cumulative_df.select(*by, value_col, rank.cast("int").alias(output_col)),
        by,
        value_col,
    )


def with_rank_and_number(
    df: DataFrame,
    value_col: str,
    key_cols: Sequence[str],
    by: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Add `rank` as in `with_rank`, and a row `number` from `after` + 1, ordered by group and rank.

    Both share one partitioning, so the rows are shuffled once. Ties are salted with a hash of the
    unique key `key_cols`. Requires low-cardinality groups (such as years) and integer values, both non-null.
    """
    salted_cols = [*by, value_col, "_tie"]
    salted_df = df.withColumn(
        "_tie", F.pmod(F.xxhash64(*key_cols), F.lit(_ROW_NUMBER_BUCKETS))
    )
    bucketed_df = salted_df.withColumn("_block", _value_bucket(value_col))
    offset_window = Window.orderBy(*by, F.desc("_block"))
    offsets_df = (
        bucketed_df.groupBy(*by, "_block")
        .count()
        .select(
            *by,
            "_block",
            _exclusive_running_sum("count", offset_window).alias("_offset"),
        )
        .withColumn("_group_offset", F.min("_offset").over(Window.partitionBy(*by)))
    )
    bucket_window = Window.partitionBy(*by, "_block").orderBy(F.desc(value_col))
    larger_count = F.sum("count").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = _exclusive_running_sum(
        "count", bucket_window.orderBy(F.desc(value_col), "_tie")
    )
    counts_df = (
        bucketed_df.groupBy(*salted_cols, "_block")
        .count()
        .join(F.broadcast(offsets_df), [*by, "_block"])
    )
    ranks_df = counts_df.select(
        *salted_cols,
        (F.expr("_offset - _group_offset + 1") + F.coalesce(larger_count, F.lit(0)))
        .cast("int")
        .alias("rank"),
        (F.col("_offset") + preceding_count + after).alias("_before"),
    )
    row_number = F.col("_before") + F.row_number().over(
        Window.partitionBy(*salted_cols).orderBy(*key_cols)
    )
    return salted_df.join(ranks_df, salted_cols).select(
        *df.columns, "rank", row_number.alias("number")
    )


def filter_top_ranked(
    df: DataFrame, value_col: str, by: Sequence[str], max_rank: int = 1
) -> DataFrame:
    """Return each group's rows with a descending `value_col` rank of at most `max_rank`, including ties.

    The cutoff is computed over distinct values, and each task forwards only its local top values.
    """
    rank_window = Window.partitionBy(*by).orderBy(F.desc(value_col))
    ranked_df = histogram(df, value_col, by).withColumn(
        "_place", F.row_number().over(rank_window)
    )
    top_values_df = ranked_df.filter(F.col("_place") <= max_rank).select(
        *by, value_col, _exclusive_running_sum("frequency", rank_window).alias("_ahead")
    )
    return (
        _left_join_null_safe(df, stage(top_values_df), by, value_col)
        .filter(F.col("_ahead") < max_rank)
        .drop("_ahead")
    )


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    key_cols: Sequence[str],
    by: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at `after` + 1.

    The order is arbitrary but deterministic: it depends only on the unique key `key_cols`, so
    reruns and task retries assign the same numbers.
    """
    bucketed_df = df.withColumn(
        "_block", F.pmod(F.xxhash64(*key_cols), F.lit(_ROW_NUMBER_BUCKETS))
    )
    offset_window = Window.partitionBy(*by).orderBy("_block")
    offsets_df = (
        bucketed_df.groupBy(*by, "_block")
        .count()
        .select(
            *by,
            "_block",
            (_exclusive_running_sum("count", offset_window) + after).alias("_offset"),
        )
    )
    bucket_window = Window.partitionBy(*by, "_block").orderBy(*key_cols)
    numbered_df = bucketed_df.withColumn(output_col, F.row_number().over(bucket_window))
    return _left_join_null_safe(numbered_df, offsets_df, by, "_block").select(
        (F.col(output_col) + F.col("_offset")).alias(output_col), *df.columns
    )


def _value_bucket(value_col: str) -> Column:
    log_magnitude = (
        F.log1p(F.abs(F.col(value_col).cast("double"))) * _BUCKETS_PER_LOG_UNIT
    )
    return F.floor(F.signum(value_col) * log_magnitude)


def _exclusive_running_sum(column: str, order: WindowSpec) -> Column:
    return F.sum(column).over(order) - F.col(column)


def _left_join_null_safe(
    df: DataFrame, lookup_df: DataFrame, by: Sequence[str], join_key: str
) -> DataFrame:
    """Left-join `lookup_df` on `by` and `join_key`. Only the `by` columns use null-safe equality."""
    aliases = {column: f"_lookup_{column}" for column in (*by, join_key)}
    group_conditions = [
        F.col(column).eqNullSafe(F.col(aliases[column])) for column in by
    ]
    join_conditions = [*group_conditions, F.col(join_key) == F.col(aliases[join_key])]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, "left").drop(
        *aliases.values()
    )
