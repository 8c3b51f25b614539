"""Load previews: each runs one load step in a temporary warehouse and returns what it would store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.ingest.bulk import load_raw_layer
from epimart.marts.demographic import gender_mart
from epimart.releases.facts import append_new_cases
from epimart.releases.queries import dim_region_insert_new
from epimart.shortcuts import read_cells
from epimart.sources.raw import ParquetSource
from epimart.sources.views import run_sql
from epimart.sources.warehouse import Warehouse
from epimart.star.dimensions import load_regions, load_years
from epimart.star.queries import FACT_COLUMNS
from epimart.star.stored import read_stored_facts
from epimart.tables import CASE_RELEASE, DIM_TIME, FACT, GENDER_MART, RAW_CASES, Table
from epimart.vocabulary import PROVINCE_CODE

_PROVINCE_REPORTS = Table(
    layer="analytics",
    name="province_reports",
    columns={PROVINCE_CODE: "string", "reports": "bigint"},
)
_REPORTS_PER_PROVINCE_SQL = """
    SELECT region.kode_provinsi, count(*) AS reports
    FROM raw_cases JOIN dim_wilayah AS region USING (kode_kabupaten_kota)
    GROUP BY region.kode_provinsi
"""


def stored_reports_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count case reports per province with SQL over the stored raw table and region dimension."""
    warehouse = Warehouse.temporary(spark)
    load_raw_layer(warehouse, ParquetSource(spark, data_dir), [RAW_CASES])
    load_regions(warehouse, warehouse.read(RAW_CASES))
    return warehouse.store(
        _PROVINCE_REPORTS, run_sql(warehouse, _REPORTS_PER_PROVINCE_SQL)
    )


def release_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the next release's cases to an empty fact table, with defaults for the other measures."""
    warehouse = Warehouse.temporary(spark)
    warehouse.create(FACT)
    append_new_cases(warehouse, ParquetSource(spark, data_dir).read(CASE_RELEASE))
    return read_stored_facts(warehouse).select(*FACT_COLUMNS)


def years_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension after loading the next release's years."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_years(warehouse, source.read(RAW_CASES))
    load_years(warehouse, source.read(CASE_RELEASE))
    return warehouse.read(DIM_TIME)


def new_region_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions inserted by the next release, with their assigned ids."""
    return dim_region_insert_new(spark, data_dir).filter("added").drop("added")


def load_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the gender mart and count its rows and distinct load timestamps (one per load)."""
    stored_mart = Warehouse.temporary(spark).store(
        GENDER_MART, gender_mart(read_cells(spark, data_dir))
    )
    return stored_mart.agg(
        F.count("created_at").alias("stamped_rows"),
        F.count_distinct("created_at").alias("loads"),
    )
