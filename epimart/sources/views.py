"""Expose warehouse tables as Spark SQL views."""

from pyspark.sql import DataFrame

from epimart.sources.warehouse import Warehouse
from epimart.tables import LOCAL_NAMES, Table


def run_sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a query on unqualified table names in an isolated session, leaving the caller's unchanged."""
    isolated_warehouse = Warehouse(warehouse.spark.newSession(), warehouse.root)
    for table in isolated_warehouse.tables():
        isolated_warehouse.read(table).createOrReplaceTempView(table.name)
    return isolated_warehouse.spark.sql(statement)


def register_layers(warehouse: Warehouse, prefix: str = "") -> list[str]:
    """Register the Parquet tables in the session catalog as views named `<prefix><layer>.<table>`.

    With a shared metastore, this exposes them to dashboards and SQL clients. Raw tables get a
    second view under their Indonesian name. Each view points to the table's current snapshot, so
    register again after later loads. Returns the view names.
    """
    view_queries = {}
    for table in warehouse.tables():
        if table.file_format == "parquet":
            for name in (table.name, LOCAL_NAMES.get(table.name, table.name)):
                view_queries[f"{prefix}{table.layer}.{name}"] = _scan(
                    table, warehouse.folders(table)
                )
    for schema in {view.partition(".")[0] for view in view_queries}:
        warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for view, query in view_queries.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")
    return list(view_queries)


def _scan(table: Table, folders: list[str]) -> str:
    """Build the SQL that reads `folders`. Partition values are literals, so partition pruning still works."""

    def build_select(literals: dict[str | None, str]) -> str:
        columns = table.columns.items()
        return "SELECT " + ", ".join(
            f"CAST({literals.get(c, c)} AS {data_type}) AS {c}"
            for c, data_type in columns
        )

    folder_queries = (
        f"{build_select({table.partition_by: folder.rpartition('=')[2]})} FROM parquet.`{folder}`"
        for folder in folders
    )
    union_query = (
        " UNION ALL ".join(folder_queries)
        or f"{build_select(dict.fromkeys(table.columns, 'NULL'))} WHERE false"
    )
    if not table.merged_by:
        return union_query
    merge_exprs = ", ".join(
        f"{table.merged_by.get(name, name)} AS {name}" for name in table.columns
    )
    return f"SELECT * FROM (SELECT {merge_exprs} FROM ({union_query}) GROUP BY ALL) WHERE {table.shown_if}"
