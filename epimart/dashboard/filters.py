"""Dashboard year and location filters, and the pre-aggregated extract that serves them."""

from collections.abc import Collection
from itertools import combinations, product, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.functions.rates import percent
from epimart.marts.regional import OUTCOME_TOTALS
from epimart.operators.ordering import with_rank
from epimart.operators.rows import sum_by, sum_exprs
from epimart.runtime.scratch import stage
from epimart.sources.warehouse import Warehouse
from epimart.star.cells import CELLS
from epimart.tables import Table
from epimart.vocabulary import (
    ADULT,
    AGE_GROUP,
    CHILD,
    CODE,
    MEASURES,
    REGION_NAME,
    PROVINCE_CODE,
    RANK,
    SEX,
    SEXES,
    TOTAL_CASES,
    YEAR,
)

FILTER_TOTALS = Table(
    layer="analytics",
    name="dashboard_extract",
    columns={
        "all_provinces": "boolean",
        PROVINCE_CODE: "string",
        YEAR: "int",
        SEX: "string",
        AGE_GROUP: "string",
        "regions": "bigint",
        **dict.fromkeys(MEASURES, "bigint"),
    },
)


def filter_cells(
    cells: DataFrame,
    years: Collection[int] | None = None,
    provinces: Collection[str] | None = None,
    regions: Collection[str] | None = None,
) -> DataFrame:
    """Filter cells by year, province code and region code. Pass None to skip a filter."""
    for column, values in ((YEAR, years), (PROVINCE_CODE, provinces), (CODE, regions)):
        if values is not None:
            cells = cells.filter(F.col(column).isin(list(values)))
    return cells


def compute_selection_metrics(cells: DataFrame) -> DataFrame:
    """Compute each region's totals, with case share and rank relative to the given cells only."""
    regional_totals = stage(
        sum_by(cells, [CODE, REGION_NAME, PROVINCE_CODE], **OUTCOME_TOTALS)
    )
    share = percent(TOTAL_CASES, regional_totals.agg(F.sum(TOTAL_CASES)).scalar())
    return with_rank(regional_totals.withColumn("case_share", share), RANK, TOTAL_CASES)


def filter_totals(cells: DataFrame) -> DataFrame:
    """Aggregate region counts and measures for all province, year, sex and age group filter combinations.

    Unfiltered dimensions are null; all_provinces distinguishes a rollup from an unknown province.
    A cube would expand every cell into sixteen rows. Instead, cells are pre-aggregated into two
    small tables, one of measures and one of region counts, and only those are expanded.
    """
    dimensions = (YEAR, SEX, AGE_GROUP)
    staged = stage(cells.select(PROVINCE_CODE, CODE, *dimensions, *MEASURES))
    grouping_sets = [
        [PROVINCE_CODE, *subset]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    base_totals = sum_by(staged, [PROVINCE_CODE, *dimensions], *MEASURES)
    measures = base_totals.groupingSets(grouping_sets, PROVINCE_CODE, *dimensions).agg(
        *sum_exprs(*MEASURES)
    )
    per_province = measures.unionByName(
        _region_counts(staged), allowMissingColumns=True
    )

    # Each region belongs to one province, so distinct region counts are additive across provinces.
    exploded = per_province.withColumn("all_provinces", F.explode(F.lit([False, True])))
    scoped = exploded.withColumn(
        PROVINCE_CODE, F.when(~F.col("all_provinces"), F.col(PROVINCE_CODE))
    )
    return sum_by(
        scoped, ["all_provinces", PROVINCE_CODE, *dimensions], "regions", *MEASURES
    )


def publish_filter_totals(warehouse: Warehouse, cells: DataFrame) -> DataFrame:
    """Overwrite the dashboard extract with `filter_totals` and return the stored table."""
    return warehouse.store(FILTER_TOTALS, filter_totals(cells))


def _region_counts(cells: DataFrame) -> DataFrame:
    """Return partial `regions` counts that sum to the distinct count per province and filter combination.

    Each region is aggregated to a four-bit mask of its sex and age groups, per year and across all
    years. It is counted under every filter combination that includes at least one of those groups.
    """
    bits = {cell: 1 << index for index, cell in enumerate(CELLS)}
    when_clauses = " ".join(
        f"WHEN {SEX} = '{sex}' AND {AGE_GROUP} = '{age}' THEN {bits[sex, age]}"
        for sex, age in bits
    )
    masks = cells.groupingSets(
        [[PROVINCE_CODE, CODE, YEAR], [PROVINCE_CODE, CODE]], PROVINCE_CODE, CODE, YEAR
    ).agg(F.expr(f"bit_or(CASE {when_clauses} END) AS held"))
    mask_counts = masks.groupBy(PROVINCE_CODE, YEAR, "held").agg(
        F.count("*").alias("regions")
    )

    def build_filter_struct(sex: str | None, age: str | None) -> Column:
        filter_mask = sum(
            bit
            for cell, bit in bits.items()
            if sex in (cell.sex, None) and age in (cell.age, None)
        )
        return F.struct(
            F.lit(sex).alias(SEX),
            F.lit(age).alias(AGE_GROUP),
            F.lit(filter_mask).alias("chosen"),
        )

    filter_structs = F.array(
        *starmap(build_filter_struct, product((*SEXES, None), (ADULT, CHILD, None)))
    )
    return (
        mask_counts.select("*", F.inline(filter_structs))
        .filter("(held & chosen) != 0")
        .drop("held", "chosen")
    )
