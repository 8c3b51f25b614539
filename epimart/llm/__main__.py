"""Run one text query over a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from epimart.llm import queries
from epimart.runtime.session import build_session

QUERIES = (
    queries.page_texts,
    queries.archived_pages,
    queries.document_quality,
    queries.document_licences,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.source_mixture,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m epimart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "tables", help="the folder with documents.parquet, pages.parquet and so on"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
