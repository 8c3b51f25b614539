"""Readers for the stored star schema that resolve dimension ids to their attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.operators.rows import sum_exprs
from epimart.sources.warehouse import Warehouse
from epimart.star.cells import CELL_LABELS, CELLS, REGION_YEAR_LABELS
from epimart.tables import DIM_DEMOGRAPHY, DIM_REGION, DIMENSION_IDS, FACT, Table
from epimart.vocabulary import AGE_GROUP, CASES, MEASURES, SEX, YEAR


def read_stored_facts(warehouse: Warehouse) -> DataFrame:
    """Read all fact rows, enriched with region, year, sex and age group."""
    return _with_dimension_attributes(
        warehouse, warehouse.read(FACT), DIM_REGION, DIM_DEMOGRAPHY
    )


def read_stored_totals(warehouse: Warehouse, *dimensions: Table) -> DataFrame:
    """Return `fact_rows` and the six measures, aggregated by year and the given dimensions.

    Aggregating before the join avoids skew from regions with very many rows.
    """
    grouped = warehouse.read(FACT).groupBy(
        "waktu_id", *(DIMENSION_IDS[dimension] for dimension in dimensions)
    )
    totals_df = grouped.agg(F.count("*").alias("fact_rows"), *sum_exprs(*MEASURES))
    return _with_dimension_attributes(warehouse, totals_df, *dimensions)


def read_stored_cells(warehouse: Warehouse) -> DataFrame:
    """Aggregate the stored fact table into cells, with the same columns as `build_report_cells`."""
    totals_df = read_stored_totals(warehouse, DIM_REGION, DIM_DEMOGRAPHY)
    return totals_df.selectExpr(*CELL_LABELS, "fact_rows", *MEASURES)


def read_pivoted_cells(warehouse: Warehouse) -> DataFrame:
    """Return one row per region and year, with `<measure>_<n>` columns for each of `CELLS`.

    A cell's columns are null if it has no fact rows. The result has a quarter of the rows of
    `read_stored_cells`, and summing across cells needs no further shuffle.
    """
    when_clauses = (
        f"WHEN {SEX} = '{sex}' AND {AGE_GROUP} = '{age}' THEN {n}"
        for n, (sex, age) in enumerate(CELLS)
    )
    lookup_df = warehouse.read(DIM_DEMOGRAPHY).selectExpr(
        "demografi_id", f"CASE {' '.join(when_clauses)} END AS cell"
    )
    agg_exprs = (
        F.expr(f"sum(if(cell = {n}, {measure}, NULL)) AS {measure}_{n}")
        for n in range(len(CELLS))
        for measure in MEASURES
    )
    fact_df = warehouse.read(FACT).join(F.broadcast(lookup_df), "demografi_id")
    return _with_dimension_attributes(
        warehouse, fact_df.groupBy("waktu_id", "wilayah_id").agg(*agg_exprs), DIM_REGION
    )


def unpivot_cells(pivoted_df: DataFrame) -> DataFrame:
    """Unpivot `read_pivoted_cells` output to one row of labels and measures per non-empty cell."""
    cell_structs = (
        F.struct(
            F.lit(sex).alias(SEX),
            F.lit(age).alias(AGE_GROUP),
            *(F.col(f"{name}_{n}").alias(name) for name in MEASURES),
        )
        for n, (sex, age) in enumerate(CELLS)
    )
    return pivoted_df.select(
        *REGION_YEAR_LABELS, F.inline(F.array(*cell_structs))
    ).dropna(subset=CASES)


def sum_pivoted_cells(pivoted_df: DataFrame, age: str | None = None) -> DataFrame:
    """Sum `read_pivoted_cells` output into regional totals, optionally for a single age group.

    Rows with no data in the selected cells are dropped.
    """
    indices = [n for n, cell in enumerate(CELLS) if age in (cell.age, None)]
    non_empty_df = pivoted_df.dropna("all", subset=[f"{CASES}_{n}" for n in indices])
    total_exprs = (
        " + ".join(f"coalesce({measure}_{n}, 0)" for n in indices) + f" AS {measure}"
        for measure in MEASURES
    )
    return non_empty_df.selectExpr(
        *REGION_YEAR_LABELS, *([f"'{age}' AS {AGE_GROUP}"] if age else []), *total_exprs
    )


def _with_dimension_attributes(
    warehouse: Warehouse, df: DataFrame, *dimensions: Table
) -> DataFrame:
    for dimension in dimensions:
        df = df.join(warehouse.read(dimension), DIMENSION_IDS[dimension])
    return df.withColumn(YEAR, F.col("waktu_id").cast("int"))
