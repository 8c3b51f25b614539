"""Update names in the region dimension from a release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.operators.merge import update_where
from epimart.operators.picking import mode_per_key
from epimart.sources.warehouse import Warehouse
from epimart.tables import DIM_REGION
from epimart.vocabulary import CODE, REGION_NAME


def rename_regions(warehouse: Warehouse, release: DataFrame) -> DataFrame:
    """Rename each existing region to its most frequent name in the release, preserving ids and provinces.

    Returns the dimension with a previous_name column, which is null for unchanged rows.
    """
    before = warehouse.read(DIM_REGION)
    release_names = mode_per_key(release, [CODE], REGION_NAME).withColumnRenamed(
        REGION_NAME, "release_name"
    )
    new_name = F.col("release_name")
    updated = update_where(
        before.join(release_names, CODE, "left"),
        new_name.isNotNull(),
        {REGION_NAME: new_name},
    )
    after = warehouse.store(DIM_REGION, updated)
    previous_names = before.select(
        "wilayah_id", F.col(REGION_NAME).alias("previous_name")
    )
    return after.join(previous_names, "wilayah_id").withColumn(
        "previous_name", F.nullif(F.col("previous_name"), F.col(REGION_NAME))
    )
