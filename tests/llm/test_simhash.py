"""Test SimHash fingerprints, Hamming pairs and clusters against brute-force pairwise comparison."""

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from epimart.llm.pigeonhole import (
    allocate_thresholds,
    compute_bit_correlations,
    find_hamming_pairs,
    group_bits,
)
from epimart.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from epimart.operators.rows import create_literal_df
from epimart.runtime.scratch import create_scratch_folder, stage
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    sort_rows,
    lower,
    prose,
    build_rows_with_edge_cases,
    words,
)


def fingerprint(text):
    tokens = words(lower(text))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def brute_force_clusters(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    for (doc_id, _), simhash, group in zip(rows, fingerprints, groups):
        yield doc_id, f"{simhash:016x}", min(
            {rows[i][0] for i in group} - {None}, default=None
        )


@pytest.fixture(scope="module")
def rows():
    """Build rows with incrementally edited versions of a text, so distant versions match only transitively."""
    tokens = words(prose(0, 1500))
    versions = [" ".join(tokens[start:]) for start in range(0, 120, 2)]
    return build_rows_with_edge_cases(
        [
            *versions,
            *[prose(1, 30)] * 40,
            prose(1, 30).upper(),
            "two words",
            prose(2, 30000),
        ]
    )


def test_groups_match_brute_force(spark, rows):
    expected = sort_rows(brute_force_clusters(rows))
    assert len({simhash for _, simhash, group_id in expected if group_id == 0}) > 3
    assert (
        collect_sorted_rows(find_near_duplicate_groups(documents(spark, rows)))
        == expected
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    rows = [
        (5, "a b c"),
        (3, "A  B C"),
        (3, "A  B C"),
        (None, "a b c"),
        (8, None),
        (9, ""),
        (None, "other"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        documents(spark, [(3, "A  B C"), (8, None), (None, "other")])
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("distance", "parts", "bucket_size"),
    [(2, 2, 10**6), (2, 2, 3), (2, 3, 3), (3, 4, 5), (1, 2, 0), (0, 2, 3)],
)
def test_finds_all_hamming_pairs_in_dense_cluster(spark, distance, parts, bucket_size):
    rng = random.Random(1)
    centres = [0, rng.getrandbits(64)]
    variable_bits = [63, *rng.sample(range(63), 15)]
    neighbours = {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, n % 5))
        for centre in centres
        for n in range(250)
    }
    fingerprints = sorted(
        (value + 2**63) % 2**64 - 2**63
        for value in neighbours | {rng.getrandbits(64) for _ in range(200)}
    )
    expected = {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    with create_scratch_folder(spark) as scratch:
        fingerprints_df = create_literal_df(
            spark, zip(fingerprints), "fingerprint bigint"
        )
        assert (
            set(
                collect_sorted_rows(
                    find_hamming_pairs(
                        fingerprints_df, distance, scratch, parts, bucket_size
                    )
                )
            )
            == expected
        )


def test_candidates_are_not_broadcast_when_no_bucket_is_oversized(spark):
    with create_scratch_folder(spark) as scratch:
        fingerprints_df = stage(
            spark.range(2000).selectExpr(
                "xxhash64(id DIV 2) ^ (id % 2) AS fingerprint"
            ),
            scratch,
        )
        pairs_df = find_hamming_pairs(fingerprints_df, 2, scratch)
        assert len(set(pairs_df.collect())) == 1000
        final_plan, _ = get_physical_plan(pairs_df).split("== Initial Plan ==")
        joins = [
            line
            for line in final_plan.splitlines()
            if "Join" in line and "point" in line
        ]
        assert len(joins) == 1 and "Broadcast" not in joins[0]


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.cumsum(np.random.default_rng(0).exponential(size=(3, 50, 5)), axis=2)
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        feasible = (
            allocation
            for allocation in product(range(-1, 4), repeat=3)
            if sum(allocation) == 3 - 3 + 1
        )
        assert tuple(thresholds) == min(
            feasible,
            key=lambda allocation: costs[range(3), row, np.add(allocation, 1)].sum(),
        )


def test_correlated_bits_are_grouped_together(spark):
    even_mask = int("01" * 32, 2)
    total, correlations = compute_bit_correlations(
        create_literal_df(
            spark, zip([0, even_mask, ~even_mask, -1]), "fingerprint bigint"
        )
    )
    assert total == 4
    assert sorted(map(sorted, group_bits(correlations, 2))) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]
