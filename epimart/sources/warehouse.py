"""Parquet table storage with atomic loads.

Each load writes a new folder, `<layer>/<table>/load=<name>`, then commits by publishing a small
manifest that lists the table's current folders. A failed load therefore leaves the previous
version readable, partial writes are never read, and a job can overwrite the table it reads from.
This module never deletes files. Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, fields, replace
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from epimart.operators.rows import create_literal_df
from epimart.runtime.concurrency import run_concurrently
from epimart.runtime.files import Folder
from epimart.runtime.scratch import create_scratch_folder
from epimart.sources.csv import CSV_OPTIONS
from epimart.tables import Table

_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}

# Name suffix of an appended load, repeated once more for each round of tiered compaction.
_GENERATION = "-g"


class CommitMarker(NamedTuple):
    """Identifies the unit of work that produced a load, such as a build run or a micro-batch.

    A table records each writer's latest marker, so a restarted job can skip committed work.
    """

    writer: str
    step: str


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: list[str] = field(default_factory=list)
    marks: dict[str, str] = field(default_factory=dict)
    declaration: dict[str, object] = field(default_factory=dict)
    last_id: int | None = None
    notes: dict[str, object] = field(default_factory=dict)


class Warehouse:
    """Reads and writes the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch space, which lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark).path)

    def tables(self) -> list[Table]:
        """Return the definition of each stored table from its latest manifest."""
        manifests = (
            self._manifest(Table(layer=layer, name=name, columns={}))
            for layer in Folder(self.spark, self.root).names("*")
            for name in Folder(self.spark, f"{self.root}/{layer}").names("*")
        )
        return [
            Table(**manifest.declaration)
            for manifest in manifests
            if manifest.version > 0
        ]

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest(table).version > 0

    def is_done(self, table: Table, mark: CommitMarker | None) -> bool:
        """Return whether `mark` is its writer's latest commit to the table."""
        return (
            mark is not None
            and self._manifest(table).marks.get(mark.writer) == mark.step
        )

    def folders(self, table: Table) -> list[str]:
        """Return the paths of the table's current data folders."""
        manifest = self._manifest(table)
        if manifest.version == 0:
            raise FileNotFoundError(
                f"{table.layer}.{table.name} is not stored in {self.root}"
            )
        return [f"{self._home(table)}/{folder}" for folder in manifest.folders]

    def unused_folders(self, table: Table) -> list[str]:
        """List the folders of replaced, failed or in-progress loads, for a retention job to review."""
        active_loads = {
            folder.split("/")[0] for folder in self._manifest(table).folders
        }
        table_dir = self._home(table)
        return [
            f"{table_dir}/{name}"
            for name in Folder(self.spark, table_dir).names("load=*")
            if name not in active_loads
        ]

    def read(self, table: Table) -> DataFrame:
        """Read the table's current snapshot. Later loads do not affect the returned DataFrame."""
        df = self._scan(table, self.folders(table))
        return table.merge(df).filter(table.shown_if) if table.merged_by else df

    def highest(self, table: Table) -> int:
        """Return the high-water mark of the table's serial or counter column, or 0 if there is none."""
        return self._highest(table, self._manifest(table))

    def notes(self, table: Table) -> dict[str, object]:
        """Return the metadata recorded by the table's loads."""
        return self._manifest(table).notes

    def annotate(
        self, table: Table, mark: CommitMarker | None = None, **notes: object
    ) -> None:
        """Record a commit marker or metadata without changing the table's data."""
        self._publish(table, self._manifest(table), mark, notes)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.annotate(table)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        mark: CommitMarker | None = None,
        **notes: object,
    ) -> None:
        """Overwrite the table with `rows`."""
        empty_manifest = replace(self._manifest(table), folders=[])
        self._publish(
            table, self._with_load(table, empty_manifest, rows, last_id=0), mark, notes
        )

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        self.replace(table, rows)
        return self.read(table)

    def rebuild(
        self,
        builders: Mapping[Table, Callable[[], DataFrame]],
        mark: CommitMarker | None = None,
    ) -> None:
        """Recompute and overwrite tables concurrently, skipping those already committed with `mark`.

        A table that fails keeps its previous contents and does not block the others.
        """

        def rebuild_table(table: Table) -> None:
            if not self.is_done(table, mark):
                self.replace(table, builders[table](), mark)

        run_concurrently(
            self.spark, *(partial(rebuild_table, table) for table in builders)
        )

    def append(
        self, table: Table, rows: DataFrame, mark: CommitMarker | None = None
    ) -> None:
        """Append `rows` without rewriting existing data."""
        self._extend(table, rows, (), mark, _GENERATION)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[int],
        mark: CommitMarker | None = None,
    ) -> None:
        """Drop the given partitions and append `rows`.

        A listed partition with no data in `rows` ends up empty.
        """
        self._extend(
            table,
            rows,
            tuple(f"/{table.partition_by}={value}" for value in partitions),
            mark,
        )

    def replace_keys(
        self,
        table: Table,
        rows: DataFrame,
        keys_df: DataFrame,
        partitions: Collection[int],
    ) -> None:
        """Delete rows matching the staged `keys_df` from the given partitions, and insert `rows`.

        Only folders that contain a matching row are rewritten, so for new keys this is an append.
        """
        folder_expr = f"concat('load=', load, '/{table.partition_by}=', {table.partition_by}) AS folder"
        stale_folders = []
        if folders := self.folders(table):
            existing_df = self._scan(table, folders, folder_expr).filter(
                F.col(table.partition_by).isin(list(partitions))
            )
            matched_df = existing_df.join(keys_df, keys_df.columns, "left_semi")
            stale_folders = [
                row.folder for row in matched_df.select("folder").distinct().collect()
            ]
        affected_df = self._scan(
            table, [f"{self._home(table)}/{folder}" for folder in stale_folders]
        )
        new_df = table.conform(
            rows.withColumn(table.serial, F.lit(None)) if table.serial else rows
        )
        merged_df = new_df.unionByName(
            affected_df.join(keys_df, keys_df.columns, "left_anti")
        )
        self._extend(table, merged_df, tuple(stale_folders), None, _GENERATION)

    def compact(self, table: Table) -> None:
        """Compact the table into one load of well-sized files, preserving rows, ids and commit markers."""
        self._rewrite(table, self._manifest(table).folders)

    def gather(self, table: Table, loads: int = 8) -> None:
        """Run tiered compaction: once a generation has `loads` loads, merge them into one of the next.

        When called after each append, this keeps both the folder count and the write amplification
        logarithmic in the number of appends. Only appended loads are compacted.
        """
        for generation in count(1):
            candidates = [
                folder
                for folder in self._manifest(table).folders
                if folder.count(_GENERATION) == generation
            ]
            if len({folder.split("/")[0] for folder in candidates}) < loads:
                return
            self._rewrite(table, candidates, _GENERATION * (generation + 1))

    def _extend(
        self,
        table: Table,
        rows: DataFrame,
        drop_suffixes: tuple[str, ...],
        mark: CommitMarker | None,
        suffix: str = "",
    ) -> None:
        manifest = self._manifest(table)
        retained_folders = [
            folder for folder in manifest.folders if not folder.endswith(drop_suffixes)
        ]
        base_manifest = replace(
            manifest, folders=retained_folders, last_id=self._highest(table, manifest)
        )
        self._publish(
            table,
            self._with_load(table, base_manifest, rows, base_manifest.last_id, suffix),
            mark,
        )

    def _scan(self, table: Table, folders: list[str], *extra_exprs: str) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], table.ddl)
        reader = self.spark.read.schema(table.ddl).options(
            **_FORMAT_OPTIONS[table.file_format]
        )
        return reader.load(
            folders, table.file_format, basePath=self._home(table)
        ).selectExpr(*table.columns, *extra_exprs)

    def _highest(self, table: Table, manifest: _Manifest) -> int:
        id_column = table.serial or table.counter
        if manifest.last_id is None and manifest.folders and id_column:
            # Legacy manifests do not record the last id, so compute it from the data.
            return self.read(table).agg(F.max(id_column)).first()[0] or 0
        return manifest.last_id or 0

    def _rewrite(self, table: Table, folders: list[str], suffix: str = "") -> None:
        manifest = self._manifest(table)
        merged_df = table.merge(
            self._scan(table, [f"{self._home(table)}/{folder}" for folder in folders])
        )
        base_manifest = replace(
            manifest,
            folders=[folder for folder in manifest.folders if folder not in folders],
        )
        self._publish(
            table,
            self._with_load(
                table, base_manifest, merged_df.hint("rebalance"), None, suffix
            ),
        )

    def _with_load(
        self,
        table: Table,
        manifest: _Manifest,
        rows: DataFrame,
        last_id: int | None,
        suffix: str = "",
    ) -> _Manifest:
        """Write a load and return `manifest` with it added. Assign serial ids above `last_id` unless it is None."""
        load_dir = f"load=v{manifest.version + 1}-{uuid.uuid4().hex[:8]}{suffix}"
        path = f"{self._home(table)}/{load_dir}"
        if table.partition_by:
            rows = rows.hint("rebalance", table.partition_by)
        if table.serial and last_id is not None:
            # Generate ids after the last shuffle, so a retried task cannot duplicate another task's ids.
            rows = rows.withColumn(
                table.serial, F.monotonically_increasing_id() + last_id + 1
            )
        rows = table.conform(rows)
        observation = Observation()
        id_column = table.serial or table.counter
        if id_column:
            rows = rows.observe(observation, F.max(id_column).alias("highest"))
        writer = rows.write.options(**_FORMAT_OPTIONS[table.file_format])
        writer.save(path, table.file_format, partitionBy=table.partition_by)
        folders = [load_dir]
        if table.partition_by:
            folders = [
                f"{load_dir}/{name}"
                for name in Folder(self.spark, path).names(f"{table.partition_by}=*")
            ]
        max_id = (
            max(manifest.last_id or 0, observation.get["highest"] or 0)
            if id_column
            else manifest.last_id
        )
        return replace(manifest, folders=manifest.folders + folders, last_id=max_id)

    def _publish(
        self,
        table: Table,
        manifest: _Manifest,
        mark: CommitMarker | None = None,
        notes: Mapping | None = None,
    ) -> None:
        new_manifest = replace(
            manifest,
            version=manifest.version + 1,
            marks=manifest.marks | ({mark.writer: mark.step} if mark else {}),
            declaration={
                attr.name: getattr(table, attr.name) for attr in fields(Table)
            },
            notes={**manifest.notes, **(notes or {})},
        )
        self._save(table, new_manifest)

    def _save(self, table: Table, manifest: _Manifest) -> None:
        self._manifests(table).publish_text(
            f"{manifest.version:010d}.json", json.dumps(asdict(manifest))
        )

    def _manifest(self, table: Table) -> _Manifest:
        manifest_dir = self._manifests(table)
        latest_file = manifest_dir.last_name("*.json")
        return (
            _Manifest(**json.loads(manifest_dir.read_text(latest_file)))
            if latest_file
            else _Manifest()
        )

    def _manifests(self, table: Table) -> Folder:
        return Folder(self.spark, f"{self._home(table)}/_manifests")

    def _home(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"


class Draft(Warehouse):
    """A warehouse whose loads are invisible to other readers until `commit`. Discarding it changes no table."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self._base = warehouse
        self._pending: dict[str, tuple[Table, _Manifest]] = {}

    def commit(self) -> None:
        """Publish the pending manifests one table at a time, in order of last modification."""
        for table, manifest in self._pending.values():
            self._base._save(table, manifest)
        self._pending.clear()

    def _save(self, table: Table, manifest: _Manifest) -> None:
        _, pending_manifest = self._pending.pop(self._home(table), (table, manifest))
        self._pending[self._home(table)] = table, replace(
            manifest, version=pending_manifest.version
        )

    def _manifest(self, table: Table) -> _Manifest:
        pending = self._pending.get(self._home(table))
        return pending[1] if pending else self._base._manifest(table)
