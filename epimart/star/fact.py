"""The fact table: adult rows with six measures, and child rows with cases only."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.operators.rows import repeat_rows
from epimart.rules import REPORTING_YEARS, STANDARD_FACT, FactRules, YearRange
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.scratch import stage
from epimart.sources.raw import TableSource, filter_valid_reports, union_reports
from epimart.sources.warehouse import CommitMarker, Warehouse
from epimart.star.cells import (
    build_allocated_rows,
    aggregate_report_min_max,
    expand_min_max_to_fact_rows,
)
from epimart.star.dimensions import load_dimensions
from epimart.tables import (
    CARE_MEASURES,
    DIM_DEMOGRAPHY,
    DIM_REGION,
    DIM_TIME,
    FACT,
    RAW_CASES,
    RAW_CHILDREN,
    RawTable,
    Table,
)
from epimart.vocabulary import (
    ADULT,
    AGE_GROUP,
    CASES,
    CATEGORY,
    CHILD,
    CODE,
    COUNT,
    FEMALE,
    MALE,
    MEASURES,
    SEX,
    SEXES,
    YEAR,
)

REPORT_KEY = [CODE, YEAR, SEX]


def load_star(
    warehouse: Warehouse,
    raw: TableSource,
    rules: FactRules | None = None,
    mark: CommitMarker | None = None,
) -> None:
    """Load the dimensions, then overwrite the fact table. Skip tables already committed with `mark`.

    `rules` is saved in the fact table's metadata. If omitted, the previous load's rules are reused.
    """
    if warehouse.is_done(FACT, mark):
        return
    rules = rules or read_fact_rules(warehouse)

    def update_dimensions() -> dict[str, object]:
        load_dimensions(warehouse, raw.read(RAW_CASES), mark)
        return get_dimension_watermarks(warehouse, rules)

    distinct_df, watermarks = run_concurrently(
        warehouse.spark, partial(distinct_rows, raw, rules), update_dimensions
    )
    warehouse.replace(
        FACT,
        expand_fact_rows(warehouse, distinct_df),
        mark,
        rules=rules._asdict(),
        **watermarks,
    )


def read_fact_rules(warehouse: Warehouse) -> FactRules:
    """Return the rules used to load the fact table, or the standard rules if none are stored."""
    return FactRules(**warehouse.notes(FACT).get("rules", {}))


def get_dimension_watermarks(
    warehouse: Warehouse, rules: FactRules
) -> dict[str, object]:
    """Return the max region id and loaded years, saved as fact metadata so updates can detect new members."""
    years = (
        warehouse.read(DIM_TIME)
        .filter(F.col(YEAR).between(*rules.years))
        .select(YEAR)
        .collect()
    )
    return {
        "last_region_id": warehouse.highest(DIM_REGION),
        "years": sorted(year for (year,) in years),
    }


def distinct_rows(raw: TableSource, rules: FactRules = STANDARD_FACT) -> DataFrame:
    """Build fact rows without dimension ids, collapsing large groups of duplicates into a `copies` count.

    A single aggregation handles every region and year with at most two reports per table and sex.
    Only the remaining keys' reports are collected into arrays and joined, which takes three shuffles.
    """
    if rules.allocate:
        # Not staged: when `copies` is constant, Spark optimizes away the second scan in `expand_fact_rows`.
        return build_allocated_rows(raw, rules.years).withColumn("copies", F.lit(1))
    min_max_df = stage(aggregate_report_min_max(raw, rules.years))
    overflow_source = _KeyFilteredSource(
        raw, stage(min_max_df.filter("crowded").select(CODE, YEAR))
    )
    overflow_df = stage(
        adult_rows(overflow_source, rules.years).unionByName(
            child_rows(overflow_source, rules.years)
        )
    )
    return (
        expand_min_max_to_fact_rows(min_max_df)
        .withColumn("copies", F.lit(1))
        .unionByName(overflow_df)
    )


def adult_rows(raw: TableSource, years: YearRange = REPORTING_YEARS) -> DataFrame:
    """Return the distinct adult rows, with each row's frequency in `copies`.

    Each case report produces one row per combination of matching reports in the five care tables,
    defaulting to 0 when there is no match. Suspects and deaths are not reported by sex, so they
    count in full for both sexes.

    The care tables are first aggregated to one row per region and year with an array of their
    distinct counts, so the cases need only one join. Both sides are materialized, which lets
    adaptive query execution split keys with very many case counts under its default settings.
    """
    cases_df, care_df = run_concurrently(
        raw.read(RAW_CASES).sparkSession,
        lambda: stage(_compute_case_frequencies(raw, RAW_CASES, years)),
        lambda: stage(_compute_care_frequencies(raw, years)),
    )
    # Avoid a broadcast join: the care data is as large as the case data, even if it is small on disk.
    joined_df = cases_df.join(care_df.hint("merge"), [CODE, YEAR], "left")
    for table, measure in CARE_MEASURES.items():
        feed_sql = f"if({SEX} = '{MALE}', {_feed_index(table, MALE)}, {_feed_index(table, FEMALE)})"
        joined_df = joined_df.selectExpr(
            "*",
            f"explode_outer(filter(care, each -> each.feed = {feed_sql})) AS {measure}",
        )
    return joined_df.selectExpr(
        *REPORT_KEY,
        f"'{ADULT}' AS {AGE_GROUP}",
        CASES,
        *(
            f"coalesce({measure}.{COUNT}, 0) AS {measure}"
            for measure in CARE_MEASURES.values()
        ),
        "".join(
            f"coalesce({measure}.copies, 1) * " for measure in CARE_MEASURES.values()
        )
        + "copies AS copies",
    )


def child_rows(raw: TableSource, years: YearRange = REPORTING_YEARS) -> DataFrame:
    """Return the distinct child rows, with each row's frequency in `copies`.

    Children are not reported by sex, so each sex gets a row with the full count. Outcome measures are 0.
    """
    return _compute_case_frequencies(raw, RAW_CHILDREN, years).selectExpr(
        *REPORT_KEY,
        f"'{CHILD}' AS {AGE_GROUP}",
        *(measure if measure == CASES else f"0 AS {measure}" for measure in MEASURES),
        "copies",
    )


def expand_fact_rows(warehouse: Warehouse, distinct_df: DataFrame) -> DataFrame:
    """Look up the three dimension ids and repeat each row `copies` times. Unmatched rows are dropped."""
    return repeat_rows(
        with_dimension_ids(warehouse, distinct_df).drop(*REPORT_KEY, AGE_GROUP),
        "copies",
    )


def with_dimension_ids(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add the dimension ids for code, year, sex and age group. Unmatched rows are dropped.

    The region dimension grows with the data, so Spark decides whether to broadcast it.
    """
    return (
        df.join(warehouse.read(DIM_TIME).select(YEAR, "waktu_id"), YEAR)
        .join(warehouse.read(DIM_DEMOGRAPHY), [SEX, AGE_GROUP])
        .join(warehouse.read(DIM_REGION).select(CODE, "wilayah_id"), CODE)
    )


@dataclass(frozen=True)
class _KeyFilteredSource:
    """A table source filtered to the given (region code, year) keys."""

    raw: TableSource
    keys: DataFrame

    def read(self, table: Table) -> DataFrame:
        return self.raw.read(table).join(self.keys, [CODE, YEAR], "left_semi")


def _compute_case_frequencies(
    raw: TableSource, table: RawTable, years: YearRange
) -> DataFrame:
    """Compute the frequency of each reported case count per code, year and sex."""
    reports_df = filter_valid_reports(
        raw.read(table), table.count, years
    ).withColumnRenamed(table.count, CASES)
    copies_expr = F.expr("count(*) AS copies")
    if table.category:
        return (
            reports_df.filter(F.col(SEX).isin(*SEXES))
            .groupBy(*REPORT_KEY, CASES)
            .agg(copies_expr)
        )
    exploded_sexes = F.explode(F.lit(list(SEXES)))
    return (
        reports_df.groupBy(CODE, YEAR, CASES)
        .agg(copies_expr)
        .withColumn(SEX, exploded_sexes)
    )


def _compute_care_frequencies(raw: TableSource, years: YearRange) -> DataFrame:
    """Collect each feed's distinct counts and their frequencies into a `care` array per code and year.

    Duplicates are aggregated first, so array size depends on the number of distinct counts, not of reports.
    """
    when_clauses = (
        f"WHEN table_name = '{table.name}' AND {f'{CATEGORY} = {sex!r}' if table.category else 'true'}"
        f" THEN {_feed_index(table, sex)}"
        for table in CARE_MEASURES
        for sex in SEXES
    )
    return (
        filter_valid_reports(union_reports(raw, CARE_MEASURES), years=years)
        .groupBy(
            CODE, YEAR, COUNT, F.expr(f"CASE {' '.join(when_clauses)} END AS feed")
        )
        .agg(F.expr("count(*) AS copies"))
        .groupBy(CODE, YEAR)
        .agg(F.expr(f"collect_list(struct(feed, {COUNT}, copies)) AS care"))
    )


def _feed_index(table: RawTable, sex: str) -> int:
    """Return the index of a feed: the reports in a care table that apply to one sex."""
    return len(SEXES) * list(CARE_MEASURES).index(table) + (
        SEXES.index(sex) if table.category else 0
    )
