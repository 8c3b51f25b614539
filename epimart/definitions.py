"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package keeps its definitions in its `sql` folder. They favor clarity over scalability, and
the tests validate the Spark jobs against them. A file can reference others as tables by declaring
them in a line such as `-- uses: fact_rows, region_members`. A placeholder such as `${mart_region}`
inlines a definition as a subquery instead, so that it reads any tables the enclosing file redefines.
"""

import re
from pathlib import Path

_DEFINITIONS_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"
_SUBQUERY = re.compile(r"\$\{(\w+)\}")


def render_definition(name: str, *extra_roots: Path) -> str:
    """Render the named definition as a single SQL statement, with its dependencies as CTEs."""
    sql_files = {
        path.stem: path
        for root in (_DEFINITIONS_DIR, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_PREFIX):
                for dependency in line.removeprefix(_USES_PREFIX).split(","):
                    add_cte(dependency.strip())
        ctes[cte_name] = _SUBQUERY.sub(
            lambda match: f"({render_definition(match[1], *extra_roots)})", sql
        )

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
