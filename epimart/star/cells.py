"""Fact aggregates computed directly from the raw reports, without materializing the fact table.

Marts and dashboard tables are built from *cells* (facts aggregated by region, year, sex and age
group) or from *regional totals* (facts aggregated by region and year). `epimart.star.stored`
produces the same results from a stored star schema.

The fact table has a row for every combination of matching reports, so duplicate keys fan out. Its
totals can be derived without that join: a report's count appears once for each combination of the
other tables' reports. Only the row count and sum of each table's reports are needed, and a single
aggregation over the union of the seven tables computes them all. Map-side partial aggregation
handles skewed keys.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.operators.rows import sum_by
from epimart.rules import REPORTING_YEARS, YearRange
from epimart.sources.raw import TableSource, filter_valid_reports, union_reports
from epimart.star.dimensions import region_members
from epimart.tables import (
    CARE_MEASURES,
    FACT_SOURCES,
    RAW_CASES,
    RAW_CHILDREN,
    RawTable,
)
from epimart.vocabulary import (
    ADULT,
    AGE_GROUP,
    CASES,
    CATEGORY,
    CHILD,
    CODE,
    COUNT,
    MALE,
    MEASURES,
    REGION_NAME,
    PROVINCE_CODE,
    SEX,
    SEXES,
    YEAR,
)

REGION_YEAR_LABELS = (CODE, REGION_NAME, PROVINCE_CODE, YEAR)
CELL_LABELS = (*REGION_YEAR_LABELS, SEX, AGE_GROUP)

# Source table of each available measure, by age group.
MEASURE_SOURCES = {
    ADULT: {CASES: RAW_CASES}
    | {measure: table for table, measure in CARE_MEASURES.items()},
    CHILD: {CASES: RAW_CHILDREN},
}


class Cell(NamedTuple):
    """A sex and age group pair. Its methods build SQL expressions over `aggregate_report_stats` output."""

    sex: str
    age: str

    def combinations(self, without: str | None = None) -> str:
        """Return SQL for the fact row count, or for the fan-out per report of the measure `without`."""
        tables = (
            table
            for measure, table in MEASURE_SOURCES[self.age].items()
            if measure != without
        )
        return (
            " * ".join(f"reports_{_feed_name(table, self.sex)}" for table in tables)
            or "1"
        )

    def replicated(self, measure: str) -> str:
        """Return SQL for the measure's total in the standard fact table, including fan-out."""
        table = MEASURE_SOURCES[self.age].get(measure)
        return (
            f"{_feed_name(table, self.sex)} * {self.combinations(without=measure)}"
            if table
            else "0L"
        )

    def allocated(self, measure: str) -> str:
        """Return SQL for the measure, counting each report once. Males get the remainder of a halved count."""
        sources = MEASURE_SOURCES[self.age]
        if measure not in sources:
            return "0L"
        has_cases = {
            sex: f"reports_{_feed_name(sources[CASES], sex)} > 0" for sex in SEXES
        }
        total_sql = _feed_name(sources[measure], self.sex)
        if not sources[measure].category:
            half_sql = f"({total_sql} + {int(self.sex == MALE)}) DIV 2"
            total_sql = (
                f"if({' AND '.join(has_cases.values())}, {half_sql}, {total_sql})"
            )
        return f"if({has_cases[self.sex]}, {total_sql}, 0L)"


CELLS = tuple(Cell(sex, age) for age in MEASURE_SOURCES for sex in SEXES)


def build_report_cells(
    raw: TableSource, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Build the cells of the standard fact table, with their labels, `fact_rows` and the six measures.

    Suspects, deaths and children are not reported by sex, so they count in full for both sexes.
    """
    stats_df = filter_to_dimension_members(
        aggregate_report_stats(raw, years), raw, years
    )
    return _unpivot_to_cells(stats_df, REGION_YEAR_LABELS, Cell.replicated)


def build_allocated_rows(
    raw: TableSource, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Build one row per code, year, sex and age group, counting each report once to preserve totals.

    Duplicate keys are summed instead of fanning out. Counts not reported by sex are split evenly
    between the sexes, so those per-sex values are allocations, not observations.
    """
    return _unpivot_to_cells(
        aggregate_report_stats(raw, years), (CODE, YEAR), Cell.allocated
    ).drop("fact_rows")


def regional_total_sql(
    measure: str, cell_total_fn: Callable[[Cell, str], str] = Cell.replicated
) -> str:
    """Return SQL for a measure's regional total over a row of `aggregate_report_stats`."""
    return " + ".join(cell_total_fn(cell, measure) for cell in CELLS)


def build_report_totals(
    raw: TableSource, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Build the regional totals of the standard fact table. This is cheaper than aggregating its cells."""
    total_exprs = (
        f"{regional_total_sql(measure)} AS {measure}" for measure in MEASURES
    )
    totals_df = (
        aggregate_report_stats(raw, years)
        .selectExpr(CODE, YEAR, *total_exprs)
        .filter(f"{CASES} > 0")
    )
    return filter_to_dimension_members(totals_df, raw, years).selectExpr(
        *REGION_YEAR_LABELS, *MEASURES
    )


def aggregate_regional_totals(cells_df: DataFrame) -> DataFrame:
    """Sum cells by region and year. Input already at that grain is returned unchanged."""
    return (
        sum_by(cells_df, REGION_YEAR_LABELS, *MEASURES)
        if SEX in cells_df.columns
        else cells_df
    )


def aggregate_report_stats(
    raw: TableSource, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Count and sum the reports of each table and sex, grouped by region code and year.

    A care table with no reports is treated as having one report of 0, as in the fact table.
    """
    agg_exprs = []
    for feed_index, (feed, (table, _)) in enumerate(_get_feeds().items()):
        agg_exprs += [
            f"greatest(sum(if(slot = {feed_index}, 1L, 0L)), {int(table in CARE_MEASURES)}) AS reports_{feed}",
            f"coalesce(sum(if(slot = {feed_index}, {COUNT}, 0L)), 0) AS {feed}",
        ]
    return (
        _index_reports_by_feed(raw, years)
        .groupBy(CODE, YEAR)
        .agg(*map(F.expr, agg_exprs))
    )


def aggregate_report_min_max(
    raw: TableSource, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Compute the min and max reported count of each table and sex, grouped by region code and year.

    The max is null unless there are multiple reports. The two values cover all of a key's reports
    unless it is flagged `crowded`, meaning some table has more than two reports for one sex.
    """
    min_max_exprs, count_exprs = [], []
    for feed_index, feed in enumerate(_get_feeds()):
        value = f"if(slot = {feed_index}, {COUNT}, NULL)"
        count_exprs.append(f"count({value})")
        min_max_exprs += [
            f"min({value}) AS low_{feed}",
            f"if(count({value}) > 1, max({value}), NULL) AS high_{feed}",
        ]
    overflow_expr = f"greatest({', '.join(count_exprs)}) > 2 AS crowded"
    return (
        _index_reports_by_feed(raw, years)
        .groupBy(CODE, YEAR)
        .agg(*map(F.expr, [*min_max_exprs, overflow_expr]))
    )


def expand_min_max_to_fact_rows(min_max_df: DataFrame) -> DataFrame:
    """Expand `aggregate_report_min_max` output into standard fact rows, including duplicates.

    Keys flagged `crowded` are skipped.
    """

    def cell_bound_sql(bound: str, measure: str) -> str:
        sources = ((MEASURE_SOURCES[age].get(measure), sex) for sex, age in CELLS)
        return _select_by_index_sql(
            "cell",
            [
                f"{bound}_{_feed_name(table, sex)}" if table else "NULL"
                for table, sex in sources
            ],
        )

    exploded_df = min_max_df.filter("NOT crowded").withColumn(
        "cell", F.explode(F.lit(list(range(len(CELLS)))))
    )
    bound_exprs = (
        f"{cell_bound_sql(bound, measure)} AS {bound}_{measure}"
        for measure in MEASURES
        for bound in ("low", "high")
    )
    cells_df = exploded_df.selectExpr(CODE, YEAR, "cell", *bound_exprs).filter(
        f"low_{CASES} IS NOT NULL"
    )
    # Encode each report combination as a bitmask: a measure's bit is set if its second report is used.
    bits = {measure: 1 << position for position, measure in enumerate(MEASURES)}
    bitmask_sql = " + ".join(
        f"if(high_{measure} IS NULL, 0, {bit})" for measure, bit in bits.items()
    )
    combinations_df = (
        cells_df.selectExpr("*", f"{bitmask_sql} AS seconds")
        .selectExpr("*", "explode(sequence(0, seconds)) AS taken")
        .filter("(taken & seconds) = taken")
    )
    return combinations_df.selectExpr(
        CODE,
        YEAR,
        f"{_select_by_index_sql('cell', [repr(cell.sex) for cell in CELLS])} AS {SEX}",
        f"{_select_by_index_sql('cell', [repr(cell.age) for cell in CELLS])} AS {AGE_GROUP}",
        *(
            f"if((taken & {bit}) > 0, high_{name}, coalesce(low_{name}, 0)) AS {name}"
            for name, bit in bits.items()
        ),
    )


def filter_to_dimension_members(
    df: DataFrame, raw: TableSource, years: YearRange = REPORTING_YEARS
) -> DataFrame:
    """Keep rows whose region and year would be in the dimensions, and add the region attributes."""
    cases_df = raw.read(RAW_CASES)
    years_df = (
        cases_df.filter(f"{YEAR} BETWEEN {years.first} AND {years.last}")
        .select(YEAR)
        .distinct()
    )
    # Safe to broadcast: at most one row per year in `years`, regardless of table size.
    return df.join(F.broadcast(years_df), YEAR).join(region_members(cases_df), CODE)


def _index_reports_by_feed(raw: TableSource, years: YearRange) -> DataFrame:
    """Return the valid reports from all sources, with their index in `_get_feeds` as `slot`.

    Strings are compared once per row to find the index, so the aggregates only compare integers.
    """
    when_clauses = []
    for feed_index, (table, sex) in enumerate(_get_feeds().values()):
        sex_filter = f" AND {CATEGORY} = '{sex}'" if table.category else ""
        when_clauses.append(
            f"WHEN table_name = '{table.name}'{sex_filter} THEN {feed_index}"
        )
    reports_df = filter_valid_reports(union_reports(raw, FACT_SOURCES), years=years)
    return reports_df.selectExpr(
        CODE, YEAR, COUNT, f"CASE {' '.join(when_clauses)} ELSE -1 END AS slot"
    )


def _unpivot_to_cells(
    stats_df: DataFrame,
    labels: Sequence[str],
    cell_total_fn: Callable[[Cell, str], str],
) -> DataFrame:
    """Unpivot to one row per cell that has cases. Separate columns let Spark prune unused aggregates."""
    exprs_by_column = {
        SEX: [f"'{cell.sex}'" for cell in CELLS],
        AGE_GROUP: [f"'{cell.age}'" for cell in CELLS],
        "fact_rows": [cell.combinations() for cell in CELLS],
        **{
            measure: [cell_total_fn(cell, measure) for cell in CELLS]
            for measure in MEASURES
        },
    }
    select_exprs = (
        f"{_select_by_index_sql('cell', exprs)} AS {name}"
        for name, exprs in exprs_by_column.items()
    )
    exploded_df = stats_df.selectExpr(
        "*", f"explode(sequence(0, {len(CELLS) - 1})) AS cell"
    )
    return exploded_df.selectExpr(*labels, *select_exprs).filter("fact_rows > 0")


def _select_by_index_sql(index_column: str, exprs: Sequence[str]) -> str:
    """Return a CASE expression that selects the element of `exprs` at the position in `index_column`."""
    when_clauses = " ".join(
        f"WHEN {position} THEN {expr}" for position, expr in enumerate(exprs)
    )
    return f"CASE {index_column} {when_clauses} END"


def _get_feeds() -> dict[str, tuple[RawTable, str]]:
    return {
        _feed_name(table, sex): (table, sex) for table in FACT_SOURCES for sex in SEXES
    }


def _feed_name(table: RawTable, sex: str) -> str:
    """Return the name of a feed: the reports in `table` that apply to one sex."""
    return f"{table.name}_{SEXES.index(sex)}" if table.category else table.name
