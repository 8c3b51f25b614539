"""Star schema loads as standalone queries. Each loads a folder of raw tables into a temporary warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epimart.rules import FactRules
from epimart.runtime.scratch import stage
from epimart.shortcuts import read_cases
from epimart.sources.raw import ParquetSource
from epimart.sources.warehouse import Warehouse
from epimart.star.dimensions import load_dimensions, load_regions, load_years
from epimart.star.fact import adult_rows, child_rows, expand_fact_rows, load_star
from epimart.star.stored import read_stored_facts
from epimart.tables import DIM_REGION, DIM_TIME, FACT, RAW_CASES
from epimart.vocabulary import AGE_GROUP, CODE, MEASURES, SEX, YEAR

FACT_COLUMNS = (CODE, YEAR, SEX, AGE_GROUP, *MEASURES)


def dim_region_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the region dimension."""
    warehouse = Warehouse.temporary(spark)
    load_regions(warehouse, read_cases(spark, data_dir))
    return warehouse.read(DIM_REGION)


def dim_time_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the time dimension."""
    warehouse = Warehouse.temporary(spark)
    load_years(warehouse, read_cases(spark, data_dir))
    return warehouse.read(DIM_TIME)


def fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema and return all fact rows."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, ParquetSource(spark, data_dir))
    return read_stored_facts(warehouse).select(*FACT_COLUMNS)


def fact_adult(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema with only adult fact rows and return them."""
    return _build_partial_fact(ParquetSource(spark, data_dir), adult_rows)


def fact_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema with only child fact rows and return them."""
    return _build_partial_fact(ParquetSource(spark, data_dir), child_rows)


def fact_load_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, counting each report once, and return all fact rows."""
    warehouse = Warehouse.temporary(spark)
    load_star(warehouse, ParquetSource(spark, data_dir), FactRules(allocate=True))
    return read_stored_facts(warehouse).select(*FACT_COLUMNS)


def _build_partial_fact(
    raw: ParquetSource, build_rows: Callable[[ParquetSource], DataFrame]
) -> DataFrame:
    warehouse = Warehouse.temporary(raw.spark)
    load_dimensions(warehouse, raw.read(RAW_CASES))
    warehouse.replace(FACT, expand_fact_rows(warehouse, stage(build_rows(raw))))
    return read_stored_facts(warehouse).select(*FACT_COLUMNS)
