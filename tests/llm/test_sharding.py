"""Test sharding against the published jump consistent hash algorithm."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from epimart.llm.sharding import assign_shards, jump_hash, shard_of
from epimart.operators.rows import create_literal_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import documents, sort_rows, prose, build_rows_with_edge_cases


def published(key, num_buckets):
    key, bucket, next_bucket = key % 2**64, -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


@pytest.mark.parametrize("shards", [1, 2, 7, 40, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(20000)),
    ]
    actual_df = create_literal_df(spark, zip(keys), "key bigint").select(
        "key", jump_hash(F.col("key"), shards)
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (key, published(key, shards)) for key in keys
    )


def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard(spark):
    pairs = collect_sorted_rows(
        spark.range(41000).select(shard_of(F.col("id"), 40), shard_of(F.col("id"), 41))
    )
    assert {after for before, after in pairs if before != after} == {40}
    assert all(
        850 < size < 1150 for size in Counter(after for _, after in pairs).values()
    )


def test_assigns_contiguous_slots_and_preserves_input_columns(spark):
    rows = build_rows_with_edge_cases(["same"] * 300 + [prose(0, 50000)])
    sharded_df = assign_shards(documents(spark, rows), 5)
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_sorted_rows(sharded_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(5)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == sort_rows(rows)
    assert set(collect_sorted_rows(sharded_df, "key", "row", "`a.b`")) == {
        ("theirs",) * 3
    }
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)


def test_slot_assignment_for_skewed_key_is_distributed_and_deterministic(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS host", "map('a', id) AS notes"
    )
    sharded_df = assign_shards(skewed_df, 5, key="host")
    assignments = collect_sorted_rows(
        sharded_df.withColumn("task", F.spark_partition_id()),
        "shard",
        "slot",
        "host",
        "task",
    )
    hot_key_rows = [
        (shard, task) for shard, _, host, task in assignments if host is None
    ]
    assert (
        len({shard for shard, _ in hot_key_rows}) == 1
        and max(Counter(hot_key_rows).values()) < len(hot_key_rows) / 5
    )
    shard_sizes = sorted(Counter(shard for shard, *_ in assignments).items())
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard, size in shard_sizes for slot in range(size)
    ]
    assert collect_sorted_rows(
        assign_shards(skewed_df.repartition(3), 5, key="host"), "id", "slot"
    ) == collect_sorted_rows(sharded_df, "id", "slot")


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        assign_shards(documents(spark, []), 0)
