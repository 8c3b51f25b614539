"""Insert, update and upsert as DataFrame transformations.

Key comparison is not null-safe, so a key containing a null never matches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.runtime.scratch import stage


def filter_new_rows(
    source_df: DataFrame, target_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, for an insert-only merge."""
    return source_df.join(
        target_df.select(*key_cols), list(key_cols), "left_anti"
    ).select(*source_df.columns)


def upsert(
    target_df: DataFrame, source_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return all source rows plus the unmatched target rows. Both sides may have duplicate keys.

    Target columns missing from the source are null in the source rows.
    """
    source_keys_df = stage(source_df.select(*key_cols).distinct())
    return filter_new_rows(target_df, source_keys_df, key_cols).unionByName(
        source_df, allowMissingColumns=True
    )


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update columns in rows matching `condition`. All expressions use the pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )
