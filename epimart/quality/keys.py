"""Key checks for the raw reports. Data providers do not declare these keys and often violate them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.functions.conditions import classify, coalesce_zero
from epimart.operators.merge import filter_new_rows
from epimart.operators.rows import union_all
from epimart.rules import REPORTING_YEARS, YearRange
from epimart.runtime.scratch import stage
from epimart.sources.raw import TableSource, union_reports
from epimart.sources.warehouse import Warehouse
from epimart.star.dimensions import region_members
from epimart.tables import DIM_DEMOGRAPHY, DIM_REGION, DIM_TIME, RAW_TABLES, Table
from epimart.vocabulary import CASES, CATEGORY, CODE, COUNT, SEX, SEXES, YEAR

DROPPED_CASES = Table(
    layer="quarantine",
    name="dropped_cases",
    columns={
        "id": "bigint",
        CODE: "string",
        SEX: "string",
        YEAR: "int",
        CASES: "bigint",
        "reason": "string",
    },
)


def find_key_violations(raw: TableSource) -> DataFrame:
    """Return natural keys (code, year and category, if any) that contain a null or are duplicated.

    The fact load drops rows with a null key, and duplicate keys cause row fan-out.
    """
    has_category = F.col("table_name").isin(
        [table.name for table in RAW_TABLES if table.category]
    )
    has_null_key = F.isnull(CODE) | F.isnull(YEAR) | (has_category & F.isnull(CATEGORY))
    violation = classify({"NULL KEY": has_null_key, "REPEATED KEY": F.count("*") > 1})
    return (
        union_reports(raw)
        .groupBy("table_name", CODE, YEAR, CATEGORY)
        .agg(
            violation.alias("violation"),
            F.count("*").alias("row_count"),
            F.count_distinct(COUNT).alias("distinct_counts"),
        )
        .dropna(subset="violation")
    )


def find_orphan_values(
    raw: TableSource, regions: DataFrame, years: DataFrame, demography: DataFrame
) -> DataFrame:
    """Return raw codes, years and sexes with no matching dimension member. Nulls are ignored."""
    has_sex = F.col("table_name").isin(
        [table.name for table in RAW_TABLES if table.category == SEX]
    )
    key_references = union_reports(raw).unpivot(
        ["table_name", COUNT],
        [
            F.col(CODE).alias(DIM_REGION.name),
            F.col(YEAR).cast("string").alias(DIM_TIME.name),
            F.when(has_sex, F.col(CATEGORY)).alias(DIM_DEMOGRAPHY.name),
        ],
        "dimension",
        "key_value",
    )
    key_counts = (
        key_references.dropna(subset="key_value")
        .groupBy("table_name", "dimension", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            coalesce_zero(F.sum(COUNT)).alias("count_sum"),
        )
    )
    dimension_keys = union_all(
        df.select(
            F.lit(table.name).alias("dimension"),
            F.col(key_column).cast("string").alias("key_value"),
        )
        for table, df, key_column in (
            (DIM_REGION, regions, CODE),
            (DIM_TIME, years, YEAR),
            (DIM_DEMOGRAPHY, demography, SEX),
        )
    )
    return filter_new_rows(key_counts, dimension_keys, ["dimension", "key_value"])


def dropped_cases(cases: DataFrame, years: YearRange = REPORTING_YEARS) -> DataFrame:
    """Return the case reports dropped by the fact load, each with the first validation rule it fails."""
    named_regions = stage(
        region_members(cases).select(CODE, F.lit(True).alias("named"))
    )
    validation_rules = {
        "COUNT": F.col(CASES) > 0,
        "CODE": F.col(CODE).isNotNull(),
        "YEAR": F.col(YEAR).between(*years),
        "SEX": F.col(SEX).isin(*SEXES),
        "UNNAMED REGION": F.col("named"),
    }
    reason = classify(
        {
            rule: ~condition.eqNullSafe(True)
            for rule, condition in validation_rules.items()
        }
    )
    classified_cases = cases.join(named_regions, CODE, "left").withColumn(
        "reason", reason
    )
    return DROPPED_CASES.conform(classified_cases.dropna(subset="reason"))


def quarantine_dropped_cases(warehouse: Warehouse, cases: DataFrame) -> DataFrame:
    """Write `dropped_cases` to quarantine for data providers to correct, and return the stored table."""
    return warehouse.store(DROPPED_CASES, dropped_cases(cases))
