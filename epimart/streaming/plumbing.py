"""The streaming file source, and sinks that write each micro-batch to the warehouse exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from epimart.sources.warehouse import CommitMarker, Warehouse
from epimart.tables import Table


@dataclass(frozen=True)
class StreamSource:
    """Streams Parquet files from a landing folder with one subfolder per table."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self, table: Table) -> DataFrame:
        """Read the table's incoming files as a streaming DataFrame with its declared schema."""
        reader = self.spark.readStream.schema(table.ddl).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.path}/{table.name}")


@dataclass(frozen=True)
class StreamSink:
    """Writes streams to a warehouse.

    With a trigger `interval` such as "5 minutes", a query runs until stopped. Without one, it
    processes the available data and terminates. Checkpoints are stored in the warehouse, alongside
    the tables whose state they track.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, CommitMarker], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` with each micro-batch and a commit marker to detect replays."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.warehouse.root}/streams/{name}")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, CommitMarker(f"stream:{name}", str(batch_id))
                )
            )
            .start()
        )

    def maintain(
        self,
        table: Table,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Append each micro-batch to a changelog table, applying `transform` first if given.

        Each batch writes one row per affected key without reading existing data. The changelog is
        merged on read and compacted by `Warehouse.gather`.
        """
        self.warehouse.create(table)

        def write_batch(batch_df: DataFrame, mark: CommitMarker) -> None:
            if self.warehouse.is_done(table, mark):
                # A replayed batch must still be evaluated so that Spark commits its state store updates.
                batch_df.write.format("noop").mode("append").save()
                return
            self.warehouse.append(
                table,
                table.merge(
                    table.conform(transform(batch_df) if transform else batch_df)
                ),
                mark,
            )
            self.warehouse.gather(table)

        return self.start(table.name, stream_df, write_batch, output_mode)


def merge_by_sum(*columns: str) -> dict[str, str]:
    """Return `Table.merged_by` expressions that sum the deltas in each column."""
    return {name: f"sum({name})" for name in columns}
