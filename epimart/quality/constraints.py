"""Key constraints of the star schema. Parquet cannot enforce them, so changes are validated in a draft."""

from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import coalesce_zero
from epimart.operators.merge import filter_new_rows
from epimart.operators.rows import create_literal_df, sum_by, union_all
from epimart.sources.raw import TableSource
from epimart.sources.warehouse import Draft, Warehouse
from epimart.tables import (
    DIM_DEMOGRAPHY,
    DIM_REGION,
    DIM_TIME,
    DIMENSION_IDS,
    FACT,
    STAR_TABLES,
    Table,
)
from epimart.vocabulary import AGE_GROUP, CODE, SEX, YEAR

Result = TypeVar("Result")

_NATURAL_KEYS = {DIM_REGION: [CODE], DIM_TIME: [YEAR], DIM_DEMOGRAPHY: [SEX, AGE_GROUP]}

_VIOLATION_COLUMNS = ("primary_violations", "unique_violations", "foreign_violations")


class KeyConstraintError(ValueError):
    """Raised when a change is rejected because it would violate the star schema's key constraints."""


def find_duplicate_keys(
    df: DataFrame, key_columns: Sequence[str], primary: bool = False
) -> DataFrame:
    """Return duplicate keys with their row `count`. Keys containing a null are violations only if `primary`."""
    has_null_key = F.expr(" OR ".join(f"{column} IS NULL" for column in key_columns))
    return (
        df.groupBy(*key_columns)
        .count()
        .filter(F.when(has_null_key, primary).otherwise(F.col("count") > 1))
    )


def find_orphan_keys(
    df: DataFrame, dimension: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return keys missing from the dimension with their row `count`, ignoring keys that contain a null."""
    return filter_new_rows(
        df.dropna(subset=list(key_columns)).groupBy(*key_columns).count(),
        dimension,
        key_columns,
    )


def check_star_constraints(source: TableSource) -> DataFrame:
    """Count the rows that violate each constraint of the star schema."""
    dfs = {table: source.read(table) for table in (*DIMENSION_IDS, FACT)}
    violations = [
        (
            FACT,
            "PRIMARY KEY",
            [FACT.serial],
            find_duplicate_keys(dfs[FACT], [FACT.serial], primary=True),
        )
    ]
    for table, id_column in DIMENSION_IDS.items():
        violations += [
            (
                table,
                "PRIMARY KEY",
                [id_column],
                find_duplicate_keys(dfs[table], [id_column], primary=True),
            ),
            (
                table,
                "UNIQUE",
                _NATURAL_KEYS[table],
                find_duplicate_keys(dfs[table], _NATURAL_KEYS[table]),
            ),
            (
                FACT,
                "FOREIGN KEY",
                [id_column],
                find_orphan_keys(dfs[FACT], dfs[table], [id_column]),
            ),
        ]
    return union_all(
        violating_keys.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(constraint_type).alias("constraint_type"),
            F.lit(", ".join(key_columns)).alias("key_columns"),
            coalesce_zero(F.sum("count")).alias("violating_rows"),
        )
        for table, constraint_type, key_columns, violating_keys in violations
    )


def build_key_report(warehouse: Warehouse) -> DataFrame:
    """Count rows and primary, unique and foreign key violations for each star schema table.

    `accepted` is true only if no table has violations. All four rows are computed eagerly in one action.
    """
    dfs = {table: warehouse.read(table) for table in STAR_TABLES}
    metric_inputs = [(FACT, "foreign_violations", _find_orphan_fact_keys(dfs))]
    for table, df in dfs.items():
        primary_key = DIMENSION_IDS.get(table, FACT.serial)
        metric_inputs.append((table, "row_count", df.select(F.lit(1).alias("count"))))
        metric_inputs.append(
            (
                table,
                "primary_violations",
                find_duplicate_keys(df, [primary_key], primary=True),
            )
        )
        if table in _NATURAL_KEYS:
            metric_inputs.append(
                (
                    table,
                    "unique_violations",
                    find_duplicate_keys(df, _NATURAL_KEYS[table]),
                )
            )
    counts = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{metric}' AS figure",
            "bigint(count) AS count",
        )
        for table, metric, df in metric_inputs
    )
    totals = {
        (name, metric): total
        for name, metric, total in sum_by(counts, counts.columns[:2], "count").collect()
    }
    metrics = ("row_count", *_VIOLATION_COLUMNS)
    valid = not any(metric in _VIOLATION_COLUMNS for _, metric in totals)
    return create_literal_df(
        warehouse.spark,
        [
            (
                table.name,
                *(totals.get((table.name, metric), 0) for metric in metrics),
                valid,
            )
            for table in dfs
        ],
        f"table_name string, {', '.join(f'{metric} bigint' for metric in metrics)}, accepted boolean",
    )


def apply_validated_change(
    warehouse: Warehouse, apply_change: Callable[[Warehouse], Result]
) -> Result:
    """Apply a change to a draft and commit it only if the star schema's key constraints still hold.

    Raises:
        KeyConstraintError: If a key constraint is violated. No table is modified.
    """
    draft = Draft(warehouse)
    result = apply_change(draft)
    violations = (
        build_key_report(draft)
        .filter(" + ".join(_VIOLATION_COLUMNS) + " > 0")
        .drop("accepted")
        .collect()
    )
    if violations:
        raise KeyConstraintError(
            f"The change would break keys: {[violation.asDict() for violation in violations]}"
        )
    draft.commit()
    return result


def _find_orphan_fact_keys(dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the fact table's foreign key combinations that contain an orphan key, with their row `count`."""
    key_counts = dfs[FACT].groupBy(*DIMENSION_IDS.values()).count()
    for table, id_column in DIMENSION_IDS.items():
        dimension_keys = (
            dfs[table]
            .select(id_column)
            .distinct()
            .withColumn(f"has_{id_column}", F.lit(True))
        )
        key_counts = key_counts.join(dimension_keys, id_column, "left")
    return key_counts.filter(
        " OR ".join(
            f"{key} IS NOT NULL AND has_{key} IS NULL" for key in DIMENSION_IDS.values()
        )
    )
