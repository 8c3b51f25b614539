"""Compare tuberculosis with other reported diseases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.functions.conditions import coalesce_zero, sum_if
from epimart.functions.rates import percent
from epimart.operators.rows import sum_by, sum_exprs
from epimart.sources.raw import clean_disease_reports
from epimart.vocabulary import (
    CASES,
    CODE,
    REGION_NAME,
    PROVINCE_CODE,
    RANK,
    TOTAL_CASES,
    TUBERCULOSIS,
    YEAR,
)


def rank_diseases(diseases: DataFrame) -> DataFrame:
    """Compute disease cases, share and rank per province and year. Window partitions have one row per disease."""
    totals = (
        clean_disease_reports(diseases)
        .filter(F.col(PROVINCE_CODE).isNotNull())
        .groupBy(PROVINCE_CODE, YEAR, "disease")
        .agg(*sum_exprs(total_kasus=CASES), F.count_distinct(CODE).alias("regions"))
    )
    province_year_window = Window.partitionBy(PROVINCE_CODE, YEAR)
    return totals.withColumns(
        {
            "case_share": percent(
                TOTAL_CASES, F.sum(TOTAL_CASES).over(province_year_window)
            ),
            RANK: F.rank().over(province_year_window.orderBy(F.desc(TOTAL_CASES))),
        }
    )


def compute_tuberculosis_share(diseases: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the tuberculosis case share and the disease with the most cases per region and year.

    Ties are broken by disease label, ascending. Codes missing from `regions` get a null name.
    """
    regional_reports = clean_disease_reports(diseases).filter(F.col(CODE).isNotNull())
    totals = (
        sum_by(regional_reports, [CODE, YEAR, "disease"], CASES)
        .groupBy(CODE, YEAR)
        .agg(
            *sum_exprs(all_cases=CASES),
            coalesce_zero(sum_if(F.col("disease") == TUBERCULOSIS, CASES)).alias(
                "tb_cases"
            ),
            F.min(F.struct(-F.col(CASES), "disease"))["disease"].alias(
                "leading_disease"
            ),
        )
    )
    return totals.join(regions.select(CODE, REGION_NAME), CODE, "left").select(
        CODE,
        REGION_NAME,
        YEAR,
        "all_cases",
        "tb_cases",
        percent("tb_cases", "all_cases").alias("tb_share"),
        "leading_disease",
    )
