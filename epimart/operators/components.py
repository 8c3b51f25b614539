"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows logarithmically with path length and the edge count never increases. Each node's neighbours
are aggregated to their minimum, so adjacency lists are never materialised.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.runtime.files import TemporaryFolder
from epimart.runtime.scratch import create_scratch_folder, stage


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the smallest node in its component.

    Root nodes have no row of their own in the output.
    """
    endpoint_cols = pairs_df.columns
    oriented_df = pairs_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    scratch = create_scratch_folder(pairs_df.sparkSession)
    edges_df = stage(oriented_df.filter("high > low").distinct(), scratch)
    while not _is_star_forest(edges_df):
        with scratch as prev_scratch:
            scratch = create_scratch_folder(pairs_df.sparkSession)
            large_star_df = stage(_large_star(edges_df, prev_scratch), prev_scratch)
            edges_df = stage(_small_star(large_star_df, prev_scratch), scratch)
    return edges_df.toDF("node", "root")


def _large_star(edges_df: DataFrame, scratch: TemporaryFolder) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours_df = _find_min_neighbours(edges_df, scratch).withColumnRenamed(
        "high", "low"
    )
    joined_df = edges_df.join(min_neighbours_df, "low", "left")
    return joined_df.select(
        "high", F.coalesce("smallest", "low").alias("low")
    ).distinct()


def _small_star(edges_df: DataFrame, scratch: TemporaryFolder) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = edges_df.join(_find_min_neighbours(edges_df, scratch), "high")
    return joined_df.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _find_min_neighbours(edges_df: DataFrame, scratch: TemporaryFolder) -> DataFrame:
    return stage(edges_df.groupBy("high").agg(F.min("low").alias("smallest")), scratch)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "side", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("side") == "high").alias("has_smaller"),
    )
    return degrees_df.filter("has_smaller AND edges > 1").isEmpty()
