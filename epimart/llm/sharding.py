"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using only native Spark expressions.

Each key seeds a random generator that yields the shard counts at which the key jumps to the newest
shard. The key is assigned to its last jump below the actual count. No hash ring has to be stored,
and growing from n to n + 1 shards moves 1 / (n + 1) of the rows, all to the new shard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimart.llm.columns import bind_once, pack_columns, unpack_columns
from epimart.llm.offsets import with_offsets

# Multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757

_HALF = 32
_LOW_BITS = (1 << _HALF) - 1


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within that shard to each row.

    The shard depends only on the key and the shard count, so duplicate texts are distributed like
    any other rows. Null is a valid key. Slots are ordered by a hash of the whole row, so they are
    deterministic, and the rows of a hot key are numbered by many tasks even though they share a
    shard. Identical rows get adjacent slots. Existing shard and slot columns are replaced, other
    columns are preserved, and empty input gives empty output. The input is scanned twice and shuffled once.
    """
    # Cast to string because Spark cannot hash map columns.
    row_hash = F.xxhash64(F.col("row").cast("string"))
    sharded = pack_columns(
        df, shard_of(F.col(key), num_shards).alias("shard")
    ).withColumn("content", row_hash)
    numbered = with_offsets(
        sharded, "slot", F.lit(1), "shard", ["content"], share=F.lit(1 / num_shards)
    )
    return unpack_columns(numbered, "shard", "slot")


def shard_of(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type."""
    return jump_hash(F.xxhash64(key), num_shards)


def jump_hash(seed: Column, num_shards: int) -> Column:
    """Return the shard for a 64-bit integer, exactly matching the reference implementation."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(
            f"The number of shards must be a positive int, not {num_shards}"
        )

    def apply_jumps(state: Column, max_jumps: Column) -> Column:
        steps = F.array_repeat(F.lit(True), max_jumps.cast("int"))
        return F.aggregate(
            steps,
            state,
            lambda acc, _: F.when(acc.next < num_shards, _jump_step(acc)).otherwise(
                acc
            ),
        )

    zero = F.lit(0).cast("bigint")
    initial_state = _jump_state(
        F.shiftrightunsigned(seed, _HALF), seed.bitwiseAND(_LOW_BITS), zero, zero
    )
    # A key jumps about ln(num_shards) times. The rare key that needs more steps jumps at most once per shard.
    first_pass_state = apply_jumps(initial_state, F.lit(2 * num_shards.bit_length()))
    return bind_once(
        first_pass_state,
        lambda state: apply_jumps(
            state, F.greatest(num_shards - state.next, zero)
        ).shard.cast("int"),
    )


def _jump_step(state: Column) -> Column:
    """Jump to the next shard, advance the generator and compute the next jump target.

    Spark raises on overflow, so the product modulo 2^64 is computed in 32-bit halves. The
    multiplier's low half is made negative, which keeps every partial product within 63 bits.
    """
    high_factor = (_MULTIPLIER >> _HALF) + 1
    low_factor = (_MULTIPLIER & _LOW_BITS) - (1 << _HALF)
    low = state.low * low_factor + 1
    cross_terms = (state.high * low_factor).bitwiseAND(
        _LOW_BITS
    ) + state.low * high_factor
    high = (cross_terms + F.shiftright(low, _HALF)).bitwiseAND(_LOW_BITS)
    next_shard = F.floor(
        (state.next + 1) * (float(1 << 31) / (F.shiftright(high, 1) + 1))
    )
    return _jump_state(high, low.bitwiseAND(_LOW_BITS), state.next, next_shard)


def _jump_state(high: Column, low: Column, shard: Column, next_shard: Column) -> Column:
    return F.struct(
        high.alias("high"),
        low.alias("low"),
        shard.alias("shard"),
        next_shard.alias("next"),
    )
