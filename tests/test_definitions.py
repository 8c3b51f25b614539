"""Every query that SQL can state, against its definition, on the sample tables plus odd rows."""

import importlib
import inspect
import re
from pathlib import Path

import pytest

import epimart
from epimart.definitions import render_definition
from tests.comparing import (
    assert_frames_match,
    connect_duckdb,
    get_physical_plan,
    submit_selected_checks,
)

# Definitions that are not named after their query, because others build on them.
QUERY_ALIASES = {
    "dim_region_load": "region_members",
    "dim_time_load": "time_members",
    "fact_load": "fact_rows",
    "fact_load_allocated": "allocated_fact_rows",
    "numbered_case_totals": "yearly_case_totals",
    "yearbook": "yearly_case_totals",
}

# Estimates, fitted models and free-form reports. Every other query must have a definition.
TESTED_ELSEWHERE = {
    "approx_case_quartiles",
    "approx_heavy_reporters",
    "approx_region_coverage",
    "case_forecast",
    "cases_raked_to_totals",
    "dash_recommendations",
    "dq_star_constraints",
    "region_profile_clusters",
    "risk_alert_prediction",
    "treated_imputation",
}


def list_warehouse_queries() -> list:
    """The warehouse's queries. The optional text package has tests of its own."""
    library = Path(epimart.__file__).parent
    files = sorted(
        path for path in library.glob("*/[a-z]*.py") if path.parent.name != "llm"
    )
    names = (f"epimart.{path.parent.name}.{path.stem}" for path in files)
    return [
        function
        for module in map(importlib.import_module, names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
        and not name.startswith(("_", "read_"))
    ]


@pytest.fixture(scope="module")
def comparisons(request, spark, dirty_dir):
    def compare(query) -> None:
        statement = render_definition(QUERY_ALIASES.get(query.__name__, query.__name__))
        with connect_duckdb(dirty_dir) as database:
            expected = database.sql(statement)
            assert len(expected) > 0, "The input does not exercise this query"
            result = query(spark, dirty_dir)
            assert_frames_match(result, expected)
        assert not re.findall(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
        )

    yield from submit_selected_checks(request, spark, compare)


@pytest.mark.parametrize(
    "query",
    [
        query
        for query in list_warehouse_queries()
        if query.__name__ not in TESTED_ELSEWHERE
    ],
)
def test_query_matches_its_definition(query, comparisons):
    comparisons[query].result()
