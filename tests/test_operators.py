"""Tests for generic operators against brute-force results, using multi-partition input."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from epimart.operators.clustering import with_clusters
from epimart.operators.components import connected_components
from epimart.operators.merge import filter_new_rows, update_where, upsert
from epimart.operators.ordering import (
    filter_top_ranked,
    with_rank,
    with_rank_and_number,
    with_row_numbers,
)
from epimart.operators.picking import max_row_per_key, mode_per_key, min_row_per_key
from epimart.operators.quantiles import exact_quantiles
from epimart.operators.rows import create_literal_df, repeat_rows, with_summary
from epimart.runtime.scratch import get_shared_folder
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def scores():
    """Return (key, team, value) rows: one third tied, some null, some equal at double precision."""
    rng = random.Random(3)
    values = [7] * 200 + [None, 0, -1, 2**62, 2**62 + 1, -(2**63)]
    values += [rng.randint(-50, 50) for _ in range(200)] + [
        10**6 + rng.randrange(3000) for _ in range(200)
    ]
    return [
        (key, rng.choice(["a", "b", None]), value) for key, value in enumerate(values)
    ]


@pytest.fixture(scope="module")
def frame(spark, scores):
    return create_literal_df(
        spark, scores, "key int, team string, value bigint"
    ).repartition(5)


def brute_force_rank(scores, team, value):
    if value is None:
        return None
    return 1 + sum(
        other_team == team and other_value is not None and other_value > value
        for _, other_team, other_value in scores
    )


def test_rank_counts_greater_values_within_group(frame, scores):
    expected = [
        (key, brute_force_rank(scores, team, value)) for key, team, value in scores
    ]
    assert (
        collect_sorted_rows(with_rank(frame, "rank", "value", ["team"]), "key", "rank")
        == expected
    )


@pytest.mark.parametrize("ranks", [1, 120])
def test_top_ranked_keeps_all_ties(frame, scores, ranks):
    key_ranks = (
        (key, brute_force_rank(scores, team, value)) for key, team, value in scores
    )
    expected = [(key,) for key, rank in key_ranks if rank and rank <= ranks]
    assert (
        collect_sorted_rows(filter_top_ranked(frame, "value", ["team"], ranks), "key")
        == expected
    )


def test_with_rank_and_number_assigns_row_numbers_in_rank_order(frame, scores):
    non_null_rows = [row for row in scores if None not in row]
    ranked_df = with_rank_and_number(frame.dropna(), "value", ["key"], ["team"], 10)
    actual = collect_sorted_rows(ranked_df, "number", "team", "rank", "key")
    assert [row[0] for row in actual] == list(range(11, 11 + len(non_null_rows)))
    assert [row[1:3] for row in actual] == sorted(row[1:3] for row in actual)
    assert {row[1:] for row in actual} == {
        (team, brute_force_rank(non_null_rows, team, value), key)
        for key, team, value in non_null_rows
    }


def test_row_numbers_are_consecutive_and_independent_of_partitioning(frame, scores):
    numbered_rows = collect_sorted_rows(
        with_row_numbers(frame, "n", ["key"], after=10), "n", "key"
    )
    assert [n for n, _ in numbered_rows] == list(range(11, 11 + len(scores)))
    assert (
        collect_sorted_rows(
            with_row_numbers(frame.repartition(2), "n", ["key"], after=10), "n", "key"
        )
        == numbered_rows
    )


def test_row_numbers_restart_in_each_group(frame, scores):
    group_sizes = Counter(team for _, team, _ in scores)
    numbered_rows = collect_sorted_rows(
        with_row_numbers(frame, "n", ["key"], by=["team"]), "team", "n"
    )
    assert set(numbered_rows) == {
        (team, n + 1) for team, size in group_sizes.items() for n in range(size)
    }


def test_quantiles_interpolate_like_numpy(frame, scores):
    probabilities = (0, 0.1, 0.25, 0.5, 0.75, 0.9, 1)
    expected = np.quantile(
        [float(value) for *_, value in scores if value is not None], probabilities
    )
    assert exact_quantiles(frame, "value", *probabilities) == pytest.approx(
        expected, rel=1e-12
    )
    assert exact_quantiles(frame.filter("value IS NULL"), "value", 0.5) == (None,)


def test_quantiles_are_exact_for_densely_clustered_values(spark):
    values = [90 + step * 2**-46 for step in range(1000)] + [
        -1e300,
        0.0,
        5e-324,
        1e-9,
        1e12,
        1e300,
    ]
    df = create_literal_df(
        spark, [(value,) for value in values], "rate double"
    ).repartition(3)
    probabilities = (0.002, 0.25, 0.5, 0.997)
    expected = np.quantile(values, probabilities)
    assert exact_quantiles(df, "rate", *probabilities) == pytest.approx(
        expected, rel=1e-15, abs=1e-20
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    df = create_literal_df(
        spark, [("one", 1), ("few", 3), ("flood", 10007)], "label string, copies bigint"
    )
    repeated_df = repeat_rows(df, "copies", per_slice=100).withColumn(
        "task", F.spark_partition_id()
    )
    rows = repeated_df.collect()
    assert Counter(row.label for row in rows) == {"one": 1, "few": 3, "flood": 10007}
    assert max(Counter(row.task for row in rows).values()) < 3000


def test_with_summary_adds_aggregates_to_every_row(spark):
    df = spark.range(3)
    summary_df = df.agg(F.max("id").alias("top"), F.count("*").alias("n"))
    assert collect_sorted_rows(with_summary(df, summary_df)) == [
        (0, 2, 3),
        (1, 2, 3),
        (2, 2, 3),
    ]


def test_min_max_and_mode_per_key_handle_nulls_and_ties(spark):
    rows = [
        (1, "b", None),
        (1, "b", 2),
        (1, "c", 1),
        (1, "c", None),
        (1, None, 0),
        (2, None, None),
    ]
    df = create_literal_df(spark, rows, "key int, text string, n int")
    assert collect_sorted_rows(min_row_per_key(df, ["key"], ["text", "n"])) == [
        (1, "b", 2),
        (2, None, None),
    ]
    assert collect_sorted_rows(max_row_per_key(df, ["key"], ["text", "n"])) == [
        (1, "c", 1),
        (2, None, None),
    ]
    assert collect_sorted_rows(mode_per_key(df, ["key"], "text")) == [(1, "b")]


def test_insert_and_upsert_never_match_null_keys(spark):
    existing_df = create_literal_df(
        spark, [(1, "old"), (1, "old"), (2, "old"), (None, "old")], "key int, v string"
    )
    incoming_df = create_literal_df(
        spark, [(1, "new"), (3, "new"), (None, "new")], "key int, v string"
    )
    assert collect_sorted_rows(filter_new_rows(incoming_df, existing_df, ["key"])) == [
        (3, "new"),
        (None, "new"),
    ]
    expected = [(1, "new"), (2, "old"), (3, "new"), (None, "new"), (None, "old")]
    assert collect_sorted_rows(upsert(existing_df, incoming_df, ["key"])) == expected


def test_update_where_uses_original_values_and_skips_unmatched_rows(spark):
    df = create_literal_df(spark, [(1, 2), (4, 3), (None, 5)], "a int, b int")
    swapped_df = update_where(
        df, F.col("a") > F.col("b"), {"a": F.col("b"), "b": F.col("a")}
    )
    assert collect_sorted_rows(swapped_df) == [(1, 2), (3, 4), (None, 5)]


def test_connected_components_handles_long_paths_cycles_and_stars(spark):
    path_nodes = random.Random(4).sample(range(40), 40)
    edges = [*zip(path_nodes, path_nodes[1:]), (50, 51), (51, 52), (52, 50), (60, 60)]
    edges += [(999, leaf) for leaf in range(100, 130)]
    expected_roots = {
        **dict.fromkeys(range(1, 40), 0),
        51: 50,
        52: 50,
        **dict.fromkeys([*range(101, 130), 999], 100),
    }
    scratch_dir = Path(get_shared_folder(spark))
    entries_before = set(scratch_dir.iterdir())
    assert collect_sorted_rows(
        connected_components(create_literal_df(spark, edges, "a int, b int"))
    ) == sorted(expected_roots.items())
    assert len(set(scratch_dir.iterdir()) - entries_before) == 1


@pytest.mark.parametrize(
    ("points", "used"),
    [
        ([0.0, 0.001, 0.002, 100.0] * 3, 4),
        ([0.1, 0.7, 0.7], 2),
        ([0.1] * 3, 1),
        ([], 0),
    ],
)
def test_no_cluster_is_empty_given_enough_distinct_points(spark, points, used):
    df = create_literal_df(
        spark, [(x, 0.3) for x in points], "x double, constant double"
    )
    assignments = set(
        collect_sorted_rows(
            with_clusters(df, "cluster", ["x", "constant"], 4), "x", "cluster"
        )
    )
    assert len(assignments) == len(set(points))
    assert {cluster for _, cluster in assignments} == set(range(used))


def test_clustering_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled after 2 passes"):
        with_clusters(spark.range(50), "cluster", ["id"], 3, tolerance=-1, max_passes=2)
