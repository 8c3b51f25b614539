"""The command line: one subcommand for each job on a warehouse."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from epimart.cleaning.reports import StandardizedSource
from epimart.ingest.audit import repeated_files
from epimart.ingest.deliveries import import_new_files, summarize_imports
from epimart.ingest.inbox import read_delivered_lines
from epimart.operators.rows import create_literal_df
from epimart.plans.build import build_warehouse, summarise_tables
from epimart.plans.export import export_pivots, export_reports
from epimart.plans.inspection import summarise_checks, run_checks
from epimart.plans.publish import Edition, publish_dashboard
from epimart.plans.refresh import (
    compute_mart_control_totals,
    refresh_demographic_marts,
    refresh_headline_marts,
    refresh_marts,
)
from epimart.quality.constraints import apply_validated_change, build_key_report
from epimart.releases.facts import apply_release
from epimart.releases.files import apply_deliveries, withdraw_files
from epimart.rules import REPORT_YEAR, STANDARD_FACT, FactRules
from epimart.runtime.session import build_session
from epimart.sources.csv import CsvSource
from epimart.sources.raw import ParquetSource, TableSource
from epimart.sources.views import register_layers, run_sql
from epimart.sources.warehouse import Warehouse
from epimart.star.fact import read_fact_rules
from epimart.streaming import deliveries, reports
from epimart.streaming.plumbing import StreamSink, StreamSource
from epimart.tables import CASE_RELEASE, FACT, Table

Options = argparse.Namespace

STREAMS = {
    "csv-ingest": deliveries.start_csv_ingest,
    "delivery-monitor": deliveries.start_delivery_monitor,
    "region-totals": reports.start_region_totals,
    "latest-treated": reports.start_latest_treated,
    "risk-alerts": reports.start_risk_alerts,
    "disease-totals": reports.start_disease_totals,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the subcommand that `arguments`, or the process's own, name."""
    options = _build_parser().parse_args(arguments)
    options.run(Warehouse(build_session(), options.warehouse), options)


def build(warehouse: Warehouse, options: Options) -> None:
    """Build the raw layer, star and marts, then run the quality checks."""
    if options.standardize and not options.input:
        raise SystemExit(
            "--standardize repairs reports on their way in, so it needs --input"
        )
    source = _build_source(warehouse, options) if options.input else None
    build_warehouse(
        warehouse,
        source,
        options.year,
        _resolve_fact_rules(warehouse, options),
        options.run_id,
    )
    summarise_tables(warehouse).show(truncate=False)
    summarise_checks(warehouse).show(truncate=False)


def deliver(warehouse: Warehouse, options: Options) -> None:
    """Import newly delivered CSV files, setting damaged lines aside, and update a built warehouse."""
    lines = read_delivered_lines(warehouse.spark, options.inbox)
    if warehouse.exists(FACT):
        _refresh_downstream_marts(
            warehouse, options, apply_deliveries(warehouse, lines)
        )
    else:
        import_new_files(warehouse, lines)
    summarize_imports(warehouse).show(truncate=False)


def withdraw(warehouse: Warehouse, options: Options) -> None:
    """Take the rows of wrongly imported files out of the raw layer, the fact and the marts."""
    files = create_literal_df(warehouse.spark, zip(options.file_ids), "file_id bigint")
    if options.copies_in:
        files = files.union(
            repeated_files(read_delivered_lines(warehouse.spark, options.copies_in))
        )
    _refresh_downstream_marts(warehouse, options, withdraw_files(warehouse, files))


def release(warehouse: Warehouse, options: Options) -> None:
    """Apply a new release of the case reports, rebuilding only the years it changes."""
    if _resolve_fact_rules(warehouse, options) != read_fact_rules(warehouse):
        raise SystemExit(
            f"The fact was built with {read_fact_rules(warehouse)}. Only a build can change that."
        )
    apply = partial(
        apply_release, release=_build_source(warehouse, options).read(CASE_RELEASE)
    )
    _refresh_downstream_marts(
        warehouse,
        options,
        (
            apply_validated_change(warehouse, apply)
            if options.check_keys
            else apply(warehouse)
        ),
    )


def refresh(warehouse: Warehouse, options: Options) -> None:
    """Refresh the marts from the stored star."""
    refresh_marts(warehouse, options.year)
    compute_mart_control_totals(warehouse).show(truncate=False)


def check(warehouse: Warehouse, options: Options) -> None:
    """Run the quality checks and store their reports, then check the star's keys."""
    run_checks(warehouse, options.year)
    summarise_checks(warehouse).show(truncate=False)
    keys(warehouse, options)


def keys(warehouse: Warehouse, options: Options) -> None:
    """Check the star's primary, unique and foreign keys, and fail if one is broken."""
    report = build_key_report(warehouse)
    report.show(truncate=False)
    if not report.first().accepted:
        raise SystemExit("The star's keys are broken")


def export(warehouse: Warehouse, options: Options) -> None:
    """Write the insight reports as CSV files."""
    _print_folders(warehouse, export_reports(warehouse, options.year))


def pivot(warehouse: Warehouse, options: Options) -> None:
    """Write each measure as a CSV table of regions by years."""
    _, tables = export_pivots(warehouse)
    _print_folders(warehouse, tables)


def publish(warehouse: Warehouse, options: Options) -> None:
    """Store an edition of the dashboard's tables, for all years and places or for a selection."""
    edition = Edition(
        options.edition, options.years, options.provinces, options.regions
    )
    if edition.name == Edition().name and edition != Edition():
        raise SystemExit(
            "Name the selection with --edition, so that it does not replace the whole dashboard"
        )
    _print_folders(warehouse, publish_dashboard(warehouse, edition, options.year))


def stream(warehouse: Warehouse, options: Options) -> None:
    """Keep a table current from files that arrive in a landing folder."""
    source = StreamSource(warehouse.spark, options.landing, options.files_per_batch)
    start = STREAMS[options.name]
    if options.last_year:
        if "last_year" not in inspect.signature(start).parameters:
            raise SystemExit(
                f"{options.name} takes all years, so it has no --last-year"
            )
        start = partial(start, last_year=options.last_year)
    start(source, StreamSink(warehouse, options.interval)).awaitTermination()


def sql(warehouse: Warehouse, options: Options) -> None:
    """Query the stored tables by name."""
    if options.register:
        register_layers(warehouse, options.prefix)
    run_sql(warehouse, options.statement).show(options.rows, truncate=False)


def register(warehouse: Warehouse, options: Options) -> None:
    """Enter the stored tables in the catalog, for dashboards and SQL clients."""
    print(*register_layers(warehouse, options.prefix), sep="\n")


def compact(warehouse: Warehouse, options: Options) -> None:
    """Rewrite the tables that many appends have scattered. Stop their writers first."""
    for table in warehouse.tables():
        if len(warehouse.folders(table)) > options.max_folders:
            warehouse.compact(table)
            print(table.name)


def unused(warehouse: Warehouse, options: Options) -> None:
    """List the folders of loads that no table uses now."""
    for table in warehouse.tables():
        for folder in warehouse.unused_folders(table):
            print(folder)


def _build_source(warehouse: Warehouse, options: Options) -> TableSource:
    if options.format == "csv":
        file_names = dict(entry.split("=", 1) for entry in options.file)
        source = CsvSource(
            warehouse.spark, options.input, file_names, options.split_files
        )
    else:
        source = ParquetSource(warehouse.spark, options.input)
    return StandardizedSource(source) if options.standardize else source


def _resolve_fact_rules(warehouse: Warehouse, options: Options) -> FactRules:
    """The stored fact's rules, but for those that the command names."""
    named = {
        rule: getattr(options, rule)
        for rule in FactRules._fields
        if getattr(options, rule) is not None
    }
    return read_fact_rules(warehouse)._replace(**named)


def _refresh_downstream_marts(
    warehouse: Warehouse, options: Options, rebuilt_years: list[int]
) -> None:
    """Refresh the marts that an update of the fact and the regional mart leaves behind."""
    if warehouse.exists(FACT):
        refresh_demographic_marts(warehouse)
        refresh_headline_marts(warehouse, options.year)
        print("Rebuilt years:", *rebuilt_years)


def _print_folders(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    for table in tables:
        print(table.name, *warehouse.folders(table))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epimart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands: dict[Callable, argparse.ArgumentParser] = {}
    jobs = (
        build,
        deliver,
        withdraw,
        release,
        refresh,
        check,
        keys,
        export,
        pivot,
        publish,
        stream,
    )
    for run in (*jobs, sql, register, compact, unused):
        commands[run] = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        commands[run].add_argument("warehouse", help="the warehouse's root folder")
        commands[run].set_defaults(run=run)

    def option(
        users: Iterable[Callable], name: str, purpose: str, **settings: object
    ) -> None:
        for run in users:
            commands[run].add_argument(name, help=purpose, **settings)

    loads = (build, release)
    yearly = (build, deliver, withdraw, release, refresh, check, export, publish)
    option(
        [build],
        "--input",
        "folder of raw tables; by default the stored raw layer is used",
    )
    option([release], "--input", "folder that holds raw_cases_next", required=True)
    option(
        [deliver],
        "--inbox",
        "folder with a subfolder of CSV files per raw table",
        required=True,
    )
    option(
        loads,
        "--format",
        "format of the input",
        choices=("parquet", "csv"),
        default="parquet",
    )
    option(
        loads,
        "--file",
        "TABLE=NAME, for a CSV file of another name",
        action="append",
        default=[],
    )
    option(
        loads, "--split-files", "no CSV field holds a line break", action="store_true"
    )
    option([build], "--run-id", "repeat a run's id to resume it")
    option(
        loads,
        "--allocate",
        "count every report once in the fact",
        action=argparse.BooleanOptionalAction,
    )
    option(
        [*loads, stream],
        "--last-year",
        f"take in years after {STANDARD_FACT.last_year}",
        type=int,
    )
    option(
        loads,
        "--standardize",
        "drop copied rows and repair spellings first",
        action="store_true",
    )
    option(yearly, "--year", "the year to report on", type=int, default=REPORT_YEAR)
    option(
        [withdraw],
        "file_ids",
        "the files, as the raw tables name them",
        type=int,
        nargs="*",
    )
    option(
        [withdraw],
        "--copies-in",
        "an inbox of which to withdraw every file that came twice",
    )
    option(
        [release],
        "--check-keys",
        "refuse the release if it would break the star's keys",
        action="store_true",
    )
    option(
        [publish],
        "--edition",
        "the name under which to publish",
        default=Edition().name,
    )
    option([publish], "--years", "only these years", type=int, nargs="+")
    option([publish], "--provinces", "only these province codes", nargs="+")
    option([publish], "--regions", "only these region codes", nargs="+")
    option([stream], "name", "the stream to run", choices=STREAMS)
    option(
        [stream],
        "--landing",
        "folder with a subfolder of Parquet files per table",
        required=True,
    )
    option([stream], "--interval", "keep running at this pace, such as '5 minutes'")
    option(
        [stream], "--files-per-batch", "the most files that one batch takes", type=int
    )
    option([sql], "statement", "a Spark SQL query")
    option([sql], "--rows", "how many rows to print", type=int, default=50)
    option(
        [sql],
        "--register",
        "register first, to allow <layer>.<table> names",
        action="store_true",
    )
    option(
        [sql, register],
        "--prefix",
        "put before the layers' names in the catalog",
        default="",
    )
    option(
        [compact],
        "--max-folders",
        "leave tables with no more than this",
        type=int,
        default=32,
    )
    return parser
