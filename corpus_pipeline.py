"""Build a sharded training mixture from raw documents: filter, deduplicate, decontaminate, mix, shard.

Each stage consumes the full output of the previous stage. Null and empty texts fail the quality
rules, repeated rows are treated as duplicates, and source and language are nullable. Extra columns
pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimart.llm.decontamination import drop_contaminated
from epimart.llm.mixing import materialize_mixture
from epimart.llm.quality import drop_low_quality, build_language_references
from epimart.llm.queries import SHARDS, read_table, plan_cyclic_weight_mixture
from epimart.llm.sharding import assign_shards
from epimart.llm.simhash import drop_near_duplicates
from epimart.llm.staging import stage_and_free_shuffle
from epimart.runtime.scratch import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or too far from their language reference."""
    return drop_low_quality(docs, build_language_references(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mixture plan, emitting each zero to three times."""
    nested_docs = docs.select(
        F.struct("*").alias("document"), "doc_id", "text", "source"
    )
    return materialize_mixture(nested_docs, plan_cyclic_weight_mixture(docs)).select(
        "document.*"
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within that shard."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`.

    Each stage's output is written to shared storage as Parquet and read back, so executor loss never
    recomputes an earlier stage. Each output is deleted as soon as the next one is written.
    """
    docs = read_table(spark, sf_dir)
    scratch_folder = create_scratch_folder(spark)
    for _, stage_fn in STAGES:
        with scratch_folder:
            scratch_folder = create_scratch_folder(spark)
            docs = stage_and_free_shuffle(stage_fn(spark, docs, sf_dir), scratch_folder)
    return docs
