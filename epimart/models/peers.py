"""Clustering of regions into peer groups by quality of care."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimart.dashboard.regional import CARE_RATES, compute_care_rates
from epimart.operators.clustering import with_clusters
from epimart.runtime.scratch import stage
from epimart.vocabulary import CODE


def cluster_peer_regions(cells: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster regions that have all four care rates. Rates above 100 are data errors and are capped."""
    complete_rates = compute_care_rates(cells).dropna(subset=list(CARE_RATES))
    capped_rates = (F.least(rate, F.lit(100.0)).alias(rate) for rate in CARE_RATES)
    return with_clusters(
        stage(complete_rates.select(CODE, *capped_rates)),
        "cluster_id",
        list(CARE_RATES),
        num_clusters,
    )
