"""Find all pairs of 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, so that the thresholds sum
to distance - m + 1. Two fingerprints within the distance are then within the threshold of at least one
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Every such allocation gives exact
results, so each fingerprint uses the one that minimises its estimated number of candidates.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.llm.staging import stage_and_free_shuffle
from epimart.runtime.files import TemporaryFolder

BITS = 64

# Candidate counts are estimated from exact histograms over sub-partitions of at most this many bits.
_PIECE_BITS = 11

# Number of fingerprints to generate probes for at a time, which bounds task memory.
_PROBING_ROWS = 1024


class BitPartition(NamedTuple):
    """A set of bit positions and the distribution of fingerprints over them.

    Attributes:
        nearby: one lookup table per sub-partition, giving the fraction of all fingerprints at
            Hamming distance exactly 0, 1, 2, ... from each value of that sub-partition.
    """

    bits: list[int]
    nearby: list[np.ndarray]


def find_hamming_pairs(
    fingerprints: DataFrame,
    distance: int,
    scratch: TemporaryFolder,
    num_parts: int = 2,
    max_bucket_size: int = 64,
) -> DataFrame:
    """Return every pair `low` < `high` that differs in at most `distance` bits. Pairs may be duplicated.

    Args:
        fingerprints: a materialised table with a unique `fingerprint` per row.
        num_parts: number of bit partitions. Two of 32 bits keep the buckets small for tens of
            billions of fingerprints. More partitions need fewer probes and suit larger distances.
        max_bucket_size: probes are compared with all members of a bucket up to this size. Larger
            buckets use a meet-in-the-middle search, where both sides flip some of their remaining
            bits. This finds the same pairs at a cost linear rather than quadratic in bucket size.
    """
    total, correlations = compute_bit_correlations(fingerprints)
    bit_partitions = _with_histograms(
        fingerprints, group_bits(correlations, num_parts), distance
    )
    fingerprint = F.col("fingerprint")

    def generate_probe_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for offset in range(0, len(values), _PROBING_ROWS):
                yield from _generate_probes(
                    values[offset : offset + _PROBING_ROWS],
                    bit_partitions,
                    total,
                    distance,
                )

    probes = fingerprints.select(fingerprint).mapInArrow(
        generate_probe_batches, "fingerprint bigint, part int, moved bigint"
    )
    members = fingerprints.select(
        fingerprint,
        F.explode(F.lit(list(range(num_parts)))).alias("part"),
        fingerprint.alias("moved"),
    )
    masks = _long_array_literal([_bit_mask(part.bits) for part in bit_partitions])
    bucket = F.col("moved").bitwiseAND(masks[F.col("part")]).alias("bucket")
    bucket_sizes = members.groupBy("part", bucket).count()
    skewed_buckets = stage_and_free_shuffle(
        bucket_sizes.filter(F.col("count") > max_bucket_size), scratch
    )

    # Flip masks over the bits outside each partition, indexed by partition and Hamming radius.
    half_distance = distance // 2
    other_bits = (
        [bit for bit in range(BITS) if bit not in part.bits] for part in bit_partitions
    )
    radii = range(distance - half_distance + 1)
    flip_masks = F.array(
        *(
            F.array(
                *(_long_array_literal(_flip_masks(bits, radius)) for radius in radii)
            )
            for bits in other_bits
        )
    )

    def explode_join_keys(df: DataFrame, radius: Column, output_col: str) -> DataFrame:
        is_skewed = F.col("count").isNotNull()
        neighbours = F.transform(
            flip_masks[F.col("part")][radius],
            lambda mask: mask.bitwiseXOR(F.col("moved")),
        )
        join_keys = F.explode(
            F.when(is_skewed, neighbours).otherwise(F.array("bucket"))
        )
        bucketed = df.select("*", bucket).join(
            skewed_buckets, ["part", "bucket"], "left"
        )
        return bucketed.select(
            fingerprint.alias(output_col),
            "part",
            is_skewed.alias("crowded"),
            join_keys.alias("point"),
        )

    probe_radius = F.greatest(
        distance - half_distance - F.bit_count(fingerprint.bitwiseXOR(F.col("moved"))),
        F.lit(0),
    )
    # Avoid a broadcast join: Spark estimates both sides from file size, but each fingerprint expands to dozens of probes.
    candidates = explode_join_keys(probes, probe_radius, "low").join(
        explode_join_keys(members, F.lit(half_distance), "high").hint("merge"),
        ["part", "crowded", "point"],
    )
    return candidates.filter(
        f"low < high AND bit_count(low ^ high) <= {distance}"
    ).select("low", "high")


def compute_bit_correlations(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the matrix of absolute pairwise bit correlations."""

    def count_cooccurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), BITS + 1))
            bits[:, :BITS] = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS) & 1
            )
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(cooccurrences.size), "count": cooccurrences.ravel()}
        )

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_cooccurrences, "cell bigint, count double"
    )
    cooccurrences = _sum_partial_counts(partial_counts, (BITS + 1) ** 2).reshape(
        BITS + 1, -1
    )
    total = int(cooccurrences[BITS, BITS])
    joint_probs = cooccurrences[:BITS, :BITS] / max(total, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return total, np.abs(covariance) / np.outer(stddev, stddev)


def group_bits(correlations: np.ndarray, num_parts: int) -> list[list[int]]:
    """Split the bits into groups of near-equal size, greedily adding the bit most correlated with each group."""
    unassigned = list(range(len(correlations)))
    groups = []
    for remaining_parts in range(num_parts, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_parts):
            affinity = correlations[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(affinity.argmax()))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost partition thresholds for each fingerprint by dynamic programming.

    Args:
        costs: indexed by partition, fingerprint and threshold + 1, for thresholds from -1 to the distance.
    """
    num_parts, num_rows, num_thresholds = costs.shape
    # A partition with threshold t uses t + 1 units of a budget of distance + 1, which must be fully allocated.
    min_costs, allocations = costs[0], [
        np.tile(np.arange(num_thresholds), (num_rows, 1))
    ]
    for part_costs in costs[1:]:
        candidate_costs = [
            part_costs[:, : budget + 1] + min_costs[:, budget::-1]
            for budget in range(num_thresholds)
        ]
        min_costs = np.stack([cost.min(axis=1) for cost in candidate_costs], axis=1)
        allocations.append(
            np.stack([cost.argmin(axis=1) for cost in candidate_costs], axis=1)
        )
    thresholds, budget = np.empty((num_parts, num_rows), int), np.full(
        num_rows, num_thresholds - 1
    )
    for part_id in reversed(range(num_parts)):
        thresholds[part_id] = allocations[part_id][np.arange(num_rows), budget] - 1
        budget = budget - thresholds[part_id] - 1
    return thresholds


def _generate_probes(
    values: np.ndarray, bit_partitions: list[BitPartition], total: int, distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a probe value (`moved`) for every bucket within each fingerprint's threshold for a partition."""
    thresholds = allocate_thresholds(
        np.stack(
            [_estimate_costs(values, part, total, distance) for part in bit_partitions]
        )
    )
    for part_id, part in enumerate(bit_partitions):
        for threshold in np.setdiff1d(thresholds[part_id], [-1]):
            queries = values[thresholds[part_id] == threshold]
            masks = _flip_masks(part.bits, threshold)
            probes = (queries[:, None] ^ masks).ravel()
            part_ids = np.full(len(probes), part_id, np.int32)
            yield pa.record_batch(
                {
                    "fingerprint": queries.repeat(len(masks)),
                    "part": part_ids,
                    "moved": probes,
                }
            )


def _estimate_costs(
    values: np.ndarray, part: BitPartition, total: int, distance: int
) -> np.ndarray:
    """Estimate probes plus candidates for each threshold from -1 up, assuming independent sub-partitions."""
    distance_probs = np.tile(np.eye(1, distance + 1), (len(values), 1))
    for subpartition, table in zip(_pieces(part.bits), part.nearby):
        sub_probs = table[_extract_bits(values, subpartition)]
        convolved = (
            (distance_probs[:, : d + 1] * sub_probs[:, d::-1]).sum(axis=1)
            for d in range(distance + 1)
        )
        distance_probs = np.stack(list(convolved), axis=1)
    probe_counts = [
        comb(len(part.bits), num_flips) for num_flips in range(distance + 1)
    ]
    return np.pad(
        np.cumsum(total * distance_probs + probe_counts, axis=1), ((0, 0), (1, 0))
    )


def _with_histograms(
    fingerprints: DataFrame, groups: list[list[int]], distance: int
) -> list[BitPartition]:
    subpartitions = [sub_bits for bits in groups for sub_bits in _pieces(bits)]
    num_bins = 1 << _PIECE_BITS

    def count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(subpartitions), num_bins))
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            counts += [
                np.bincount(_extract_bits(values, sub_bits), minlength=num_bins)
                for sub_bits in subpartitions
            ]
        yield pa.record_batch({"cell": np.arange(counts.size), "count": counts.ravel()})

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        count_values, "cell bigint, count double"
    )
    counts = _sum_partial_counts(partial_counts, len(subpartitions) * num_bins).reshape(
        len(subpartitions), num_bins
    )
    frequencies = counts / max(counts[0].sum(), 1)
    hamming_balls = (
        np.arange(num_bins)[:, None] ^ _flip_masks(range(_PIECE_BITS), radius)
        for radius in range(distance + 1)
    )
    tables = iter(
        np.diff(
            np.stack(
                [frequencies[:, ball].sum(axis=2) for ball in hamming_balls], axis=2
            ),
            prepend=0,
        )
    )
    return [
        BitPartition(bits, [next(tables) for _ in _pieces(bits)]) for bits in groups
    ]


def _sum_partial_counts(partial_counts: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task counts into a single array of length `size`."""
    sums = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["count"].to_numpy(), size)


def _pieces(bits: list[int]) -> list[list[int]]:
    return [
        bits[offset : offset + _PIECE_BITS]
        for offset in range(0, len(bits), _PIECE_BITS)
    ]


def _extract_bits(values: np.ndarray, bits: list[int]) -> np.ndarray:
    """Extract the given bits from each value and pack them into the low bits of an integer."""
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _flip_masks(bits: Sequence[int], max_flips: int) -> np.ndarray:
    """Return every mask with at most `max_flips` of the given bits set."""
    return np.array(
        [
            _bit_mask(subset)
            for size in range(max_flips + 1)
            for subset in combinations(bits, size)
        ]
    )


def _bit_mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)


def _long_array_literal(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
