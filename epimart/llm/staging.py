"""Stage intermediate tables for corpus-scale jobs."""

from pyspark.sql import DataFrame

from epimart.runtime.files import TemporaryFolder
from epimart.runtime.scratch import stage

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_and_free_shuffle(
    df: DataFrame, scratch: TemporaryFolder | None = None
) -> DataFrame:
    """Stage `df` in the shared folder and clean up the shuffle files used to compute it.

    Those files are never needed again, but Spark would otherwise keep them until garbage collection
    triggers a cleanup. This way a multi-step job needs only enough disk for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLE_FILES)
    conf.set(_FREE_SHUFFLE_FILES, True)
    try:
        return stage(df, scratch)
    finally:
        conf.set(_FREE_SHUFFLE_FILES, previous_value)
