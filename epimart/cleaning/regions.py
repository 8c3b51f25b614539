"""Region name history and entity resolution, which the one-row-per-code dimension cannot represent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.text import normalize_label
from epimart.operators.components import connected_components
from epimart.operators.picking import mode_per_key
from epimart.rules import REPORTING_YEARS, YearRange
from epimart.runtime.scratch import stage
from epimart.vocabulary import CODE, REGION_NAME, PROVINCE_CODE, YEAR


def build_name_history(
    cases: DataFrame, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Build an SCD Type 2 name history for each region code, with versions numbered from 1.

    Each year uses its most frequently reported name. A year without reports does not close a version.
    """
    valid_cases = cases.filter(F.col(CODE).isNotNull() & F.col(YEAR).between(*years))
    code_window = Window.partitionBy(CODE).orderBy(YEAR)
    yearly_names = mode_per_key(valid_cases, [CODE, YEAR], REGION_NAME).withColumns(
        {
            "renamed": ~F.lag(REGION_NAME)
            .over(code_window)
            .eqNullSafe(F.col(REGION_NAME)),
            "is_latest": F.lead(YEAR).over(code_window).isNull(),
        }
    )
    return (
        yearly_names.withColumn(
            "version", F.count_if("renamed").over(code_window).cast("int")
        )
        .groupBy(CODE, "version", REGION_NAME)
        .agg(
            F.min(YEAR).alias("first_year"),
            F.max(YEAR).alias("last_year"),
            F.bool_or("is_latest").alias("is_current"),
        )
    )


def build_identity_groups(cases: DataFrame) -> DataFrame:
    """Group codes that refer to the same place, using the smallest code as the group key.

    Groups are connected components: two codes are linked if they were reported under the same name
    in the same province. Each code gets an edge only to the smallest code for each of its names,
    so the edge count is linear rather than quadratic in the number of codes sharing a name.
    """
    raw_aliases = (
        cases.filter(F.col(CODE).isNotNull())
        .select(CODE, PROVINCE_CODE, REGION_NAME)
        .distinct()
    )
    aliases = stage(raw_aliases.withColumn(REGION_NAME, normalize_label(REGION_NAME)))
    valid_aliases = aliases.filter(
        F.col(PROVINCE_CODE).isNotNull() & (F.col(REGION_NAME) != "")
    )
    shared_names = stage(
        valid_aliases.groupBy(PROVINCE_CODE, REGION_NAME)
        .agg(F.min(CODE).alias("first_code"), F.max(CODE).alias("last_code"))
        .filter("first_code < last_code")
    )
    components = connected_components(
        valid_aliases.join(shared_names, [PROVINCE_CODE, REGION_NAME]).select(
            CODE, "first_code"
        )
    )

    group_sizes = stage(
        components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    )
    group_members = components.join(group_sizes, "root").unionByName(
        group_sizes.withColumn("node", F.col("root"))
    )
    codes = aliases.select(CODE).distinct()
    return codes.join(
        group_members.withColumnRenamed("node", CODE), CODE, "left"
    ).select(
        CODE,
        F.coalesce("root", CODE).alias("group_code"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
