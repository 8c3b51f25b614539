"""Column expressions shared by several operators. All of them run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, content: bigint>"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """Split text on whitespace into an array of non-empty words."""
    return F.array_remove(F.split(text, r"\s"), "")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def document_key(*extra_cols: Column) -> Column:
    """Build a `key` for joining results back to a document, even if its id is null or duplicated.

    Rows have the same key if they match on doc_id, text and `extra_cols`.
    """
    content_hash = F.xxhash64(text_or_empty(), *extra_cols).alias("content")
    # Match the stored key's type exactly. Otherwise a join would add a cast and lose the partitioning.
    return F.struct("doc_id", content_hash).cast(KEY_TYPE).alias("key")


def pack_columns(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `working_cols`."""
    return df.select(F.struct("*").alias("row"), *working_cols)


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by `pack_columns` and append `result_cols`, replacing any of the same name."""
    passthrough_cols = (
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )
