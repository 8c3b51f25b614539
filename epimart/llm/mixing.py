"""Mix sources to target weights and shard the result using a multivariate hypergeometric tree.

Each source's documents are put in a seeded random order and repeated until the source
reaches its target word count. That stream is split into blocks of equal length, so each source has an
exact block quota. A binary tree over the shards splits the quotas recursively: every node samples, without
replacement, how many blocks of each source go to its left subtree. This is equivalent to
a global shuffle of all blocks, but each shard can compute its contents independently from the seed.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epimart.llm.batches import segment_ids, concat_ranges
from epimart.llm.columns import (
    document_key,
    pack_columns,
    text_or_empty,
    unpack_columns,
    words_of,
)
from epimart.llm.offsets import with_offsets
from epimart.llm.staging import stage_and_free_shuffle
from epimart.operators.rows import create_literal_df
from epimart.runtime.session import get_cluster_parallelism

Source = str | None

# Weights are configured manually, so few sources are expected. Exceeding this limit is treated as an error.
MAX_SOURCES = 100_000

# NumPy's sampler requires fewer than 10^9 items, so larger mixtures use longer blocks.
_MAX_BLOCKS = 900_000_000


class MixtureConfig(NamedTuple):
    """Sampling and sharding settings for a mixture.

    Attributes:
        share: the mixture size, as a multiple of the total word count of all sources.
        max_epochs: the maximum number of passes over a source. Any shortfall is redistributed to the others.
        shard_words, min_shards: the approximate number of words per shard, and the minimum shard count.
        whole_documents: if false, each source is truncated at the exact word that meets its target.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    shard_words: int = 1 << 24
    min_shards: int = 256
    seed: int = 0
    whole_documents: bool = True


class MixturePlan(NamedTuple):
    """A sampling plan containing metadata only, without document text.

    Attributes:
        offered: for each input row, its key, source, size, source_size, target, and `start` offset
            within its source.
        drawn: the same columns for each sampled copy, plus its epoch, shard, position and
            sampled word count (`taken`).
    """

    offered: DataFrame
    drawn: DataFrame


def measure(documents: DataFrame) -> DataFrame:
    """Stage a table of each row's key, source and size in words. Null text counts as zero words."""
    size = F.array_size(words_of(text_or_empty())).cast("bigint").alias("size")
    return stage_and_free_shuffle(
        documents.select(_source_document_key(), F.col("source").cast("string"), size)
    )


def collect_source_totals(doc_sizes: DataFrame) -> dict[Source, tuple[int, int]]:
    """Collect word and row counts per source, sorted by source in code point order with null last."""
    totals = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mixture takes at most {MAX_SOURCES} sources; group them first"
        )
    sorted_totals = sorted(totals, key=lambda row: (row.source is None, row.source))
    return {source: (words, rows) for source, words, rows in sorted_totals}


def plan_mixture(
    doc_sizes: DataFrame,
    weights: Mapping[Source, float],
    config: MixtureConfig = MixtureConfig(),
) -> MixturePlan:
    """Deterministically plan how often each document is sampled, and the shard and position of each copy.

    A whole document is sampled if its midpoint falls within the target, so a source deviates from its target by
    at most half of its longest document. If the config allows truncating a source's last copy, it deviates
    by at most half a word. Either way, copy counts of documents within a source differ by at most one.

    Null is treated as a regular source, and sources without a weight contribute nothing. Documents without
    words are never sampled. Duplicate rows and null ids count like other rows. Empty input produces an empty plan.
    """
    spark = doc_sizes.sparkSession
    totals = collect_source_totals(doc_sizes)
    sizes = [words for words, _ in totals.values()]
    targets = compute_capped_targets(
        sizes, [weights.get(source, 0) for source in totals], config
    )
    block_words = max(config.block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
    num_shards = max(config.min_shards, math.ceil(sum(targets) / config.shard_words))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)

    total_rows = sum(rows for _, rows in totals.values())
    sources = create_literal_df(
        spark,
        [
            (name, i, words, targets[i], rows / total_rows)
            for i, (name, (words, rows)) in enumerate(totals.items())
        ],
        "name string, stream bigint, source_size bigint, target double, row_share double",
    )
    enriched = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    )
    hashed = enriched.withColumn("lot", F.xxhash64(F.lit(config.seed), "key"))
    doc_offsets = with_offsets(
        hashed, "start", F.col("size"), "stream", ["lot", "key"], F.col("row_share")
    )
    candidates = stage_and_free_shuffle(doc_offsets.drop("name", "row_share", "lot"))

    if config.whole_documents:
        sampled_words = F.expr("if(given + size / 2 < target, size, 0)")
    else:
        sampled_words = F.expr("least(size, bigint(round(target)) - given)")
    copies = (
        candidates.filter("size > 0")
        .withColumn("epoch", F.expr("explode(sequence(0, int(target / source_size)))"))
        .withColumn("given", F.expr("epoch * source_size + start"))
        .withColumn("taken", sampled_words)
        .filter("taken > 0")
        .withColumn("block", F.floor(F.expr("given + taken / 2") / block_words))
    )
    sharded = copies.join(
        _assign_blocks_to_shards(spark, quotas, num_shards, config.seed),
        ["stream", "block"],
    )
    copy_key = ("stream", "epoch", "start")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), *copy_key), *copy_key
    )
    position = (F.row_number().over(shard_window) - 1).alias("position")
    columns = candidates.drop("stream").columns
    return MixturePlan(
        candidates.select(*columns),
        sharded.select(*columns, "epoch", "shard", position, "taken"),
    )


def summarize_sampling(plan: MixturePlan) -> DataFrame:
    """Return doc_id, source, size, source_size, target, `taken` (sampled words) and `copies` for each input row."""
    columns = plan.offered.columns
    copy_totals = plan.drawn.groupBy("key", "start").agg(
        F.sum("taken").alias("taken"), F.count("*").alias("copies")
    )
    summary = plan.offered.join(copy_totals, ["key", "start"], "left").fillna(
        0, ["taken", "copies"]
    )
    summary_columns = (name for name in columns if name not in ("key", "start"))
    return summary.select("key.doc_id", *summary_columns, "taken", "copies")


def materialize_mixture(documents: DataFrame, plan: MixturePlan) -> DataFrame:
    """Return one row per sampled copy, adding or overwriting the epoch, shard and position columns.

    Each shard is sorted within a single partition. Rows with the same id, text and source are treated
    as interchangeable. A partial copy has its text truncated and its other columns unchanged.
    """
    assignments = plan.drawn.select(
        "key", "epoch", "shard", "position", "size", "taken"
    )
    copies = (
        pack_columns(documents, _source_document_key())
        .dropDuplicates(["key"])
        .join(assignments, "key")
    )
    text = F.col("row.text")
    truncated_text = F.regexp_substr(
        text, F.format_string(r"(?:\s*+\S++){%d}+", "taken")
    )
    sampled_row = F.col("row").withField(
        "text", F.when(F.expr("taken < size"), truncated_text).otherwise(text)
    )
    sorted_df = (
        copies.withColumn("row", sampled_row)
        .repartition("shard")
        .sortWithinPartitions("shard", "position")
    )
    return unpack_columns(sorted_df, "epoch", "shard", "position")


def compute_capped_targets(
    sizes: list[int], weights: list[float], config: MixtureConfig
) -> list[float]:
    """Allocate target word counts by weight, redistributing any excess above a source's cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights cannot be negative")
    active_sources = [source for source, weight in enumerate(weights) if weight > 0]
    targets = [0.0] * len(sizes)
    remaining_words = config.share * sum(sizes)
    remaining_weight = sum(weights)
    # Sources reach their caps in this order, so a single pass is enough.
    for source in sorted(active_sources, key=lambda i: sizes[i] / weights[i]):
        uncapped_target = (
            remaining_words * weights[source] / max(remaining_weight, weights[source])
        )
        targets[source] = float(min(uncapped_target, config.max_epochs * sizes[source]))
        if targets[source] < uncapped_target:
            remaining_words -= targets[source]
            remaining_weight -= weights[source]
    return targets


def compute_shard_quotas(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the tree from the root to one shard and return its block offset and block count for each source."""
    offsets = np.zeros_like(quotas)
    low = 0
    high = num_shards
    while high - low > 1 and quotas.any():
        middle = (low + high) // 2
        num_left_blocks = int(quotas.sum()) * (middle - low) // (high - low)
        left_quotas = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(quotas, num_left_blocks)
        if shard < middle:
            quotas, high = left_quotas, middle
        else:
            offsets = offsets + left_quotas
            quotas = quotas - left_quotas
            low = middle
    return offsets, quotas


def _source_document_key() -> Column:
    return document_key(F.col("source").cast("string"))


def _assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, num_shards: int, seed: int
) -> DataFrame:
    """Assign each block to a shard. Each source's blocks are permuted using a stride coprime with its quota."""
    strides, shifts = np.random.default_rng(seed).integers(1, 1 << 30, (2, len(quotas)))
    while (not_coprime := np.gcd(strides, np.maximum(quotas, 1)) > 1).any():
        strides += not_coprime

    def assign_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                offsets, counts = compute_shard_quotas(quotas, num_shards, shard, seed)
                stream = segment_ids(counts)
                block = (
                    concat_ranges(offsets, counts) * strides[stream] + shifts[stream]
                ) % quotas[stream]
                yield pa.record_batch(
                    {
                        "stream": stream,
                        "block": block,
                        "shard": np.full(len(block), shard, np.int32),
                    }
                )

    shard_ids = spark.range(
        num_shards, numPartitions=min(num_shards, get_cluster_parallelism(spark))
    )
    # Spark underestimates the output as one row per shard, so hint a sort-merge join to prevent a broadcast.
    return shard_ids.mapInArrow(
        assign_blocks, "stream bigint, block bigint, shard int"
    ).hint("merge")
