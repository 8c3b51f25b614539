"""Stage intermediate tables in shared storage so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from epimart.runtime.files import TemporaryFolder
from epimart.runtime.session import get_cluster_parallelism

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

# Shuffle partitions are sized for a job's input, but staged tables are usually much smaller.
_PARTITIONS_PER_FILE = 32


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is used for intermediate data.

    If none is configured, falls back to the system temporary directory in local mode only.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder under the shared folder."""
    return TemporaryFolder(spark, get_shared_folder(spark))


def stage(rows: DataFrame, within: TemporaryFolder | None = None) -> DataFrame:
    """Materialize `rows` to Parquet and return a DataFrame that scans the result.

    This truncates the lineage of a result that is read several times. It also gives Spark accurate
    size statistics and lets adaptive query execution (AQE) split skewed partitions in a join with
    the result, which it cannot do while that side of the join ends in an aggregation.

    The data is kept until the `within` folder is removed or, by default, until the application ends.
    """
    spark = rows.sparkSession
    path = f"{(within or create_scratch_folder(spark)).path}/rows-{uuid.uuid4().hex}"
    _compact_partitions(rows).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _compact_partitions(rows: DataFrame) -> DataFrame:
    """Repartition to avoid writing many small files when AQE partition coalescing is disabled."""
    spark = rows.sparkSession
    if all(spark.conf.get(setting).lower() == "true" for setting in _COALESCE_SETTINGS):
        return rows
    return rows.repartition(
        max(
            get_cluster_parallelism(spark) // _PARTITIONS_PER_FILE,
            spark.sparkContext.defaultParallelism,
        )
    )
