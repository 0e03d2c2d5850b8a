"""Jump consistent hashing (Lamping and Veach, 2014), implemented entirely in SQL expressions.

A key's shard depends only on the key and the shard count, with no hash ring or lookup table. Going from n to n + 1
shards moves 1 / (n + 1) of the rows, all of them into the new shard.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.core import column, evaluate_once
from tablewright.llm.support.frames import columns_except
from tablewright.operators.relational.ordering import with_row_number
from tablewright.session import materialize

# The multiplier of the algorithm's 64-bit linear congruential generator (LCG).
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = (1 << 32) - 1

# A key takes about ln(shards) jumps. Even with 2**31 shards, the probability of exceeding this limit is below 1e-30.
_MAX_JUMPS = 96


def _advance_lcg(high: Column, low: Column) -> tuple[Column, Column]:
    """Compute ``state * _MULTIPLIER + 1`` modulo 2**64, using 32-bit halves to avoid overflow in ANSI mode."""
    upper = round(_MULTIPLIER / (1 << 32))
    lower = _MULTIPLIER - (upper << 32)
    product = low * lower + 1
    high_sum = (
        shiftright(product, 32)
        + (high * lower).bitwiseAND(_LOW_32_MASK)
        + (low * upper).bitwiseAND(_LOW_32_MASK)
    )
    return high_sum.bitwiseAND(_LOW_32_MASK), product.bitwiseAND(_LOW_32_MASK)


def jump_hash(key: Column, shard_count: int) -> Column:
    """Return the zero-based shard of a 64-bit key. The result matches other implementations of the algorithm."""
    if not 0 < shard_count < 1 << 31:
        raise ValueError(f"shard_count must be from 1 to 2**31 - 1, not {shard_count}")

    def next_state(high: Column, low: Column, shard: Column) -> Column:
        high, low = _advance_lcg(high, low)
        target = floor((shard + 1) * (float(1 << 31) / (shiftright(high, 1) + 1)))
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            target.alias("target"),
        )

    def jump(acc: Column, _: Column) -> Column:
        return when(
            acc["target"] < shard_count,
            next_state(acc["high"], acc["low"], acc["target"]),
        ).otherwise(acc)

    initial_state = next_state(
        shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), lit(0).cast("long")
    )
    iterations = array_repeat(lit(0), min(shard_count - 1, _MAX_JUMPS))
    return aggregate(
        iterations, initial_state, jump, lambda acc: acc["shard"].cast("int")
    )


def shard_for_key(key: str, shard_count: int) -> Column:
    """Return the shard for a key column of any type. Keys are hashed as strings, so integer widening moves no rows."""
    return jump_hash(xxhash64(column(key).cast("string")), shard_count)


def assign_shards(df: DataFrame, key: str, shard_count: int) -> DataFrame:
    """Add a ``shard`` column without a shuffle. Rows with equal keys, including null keys, share a shard."""
    return df.withColumn("shard", evaluate_once(shard_for_key(key, shard_count)))


def rows_to_move(
    df: DataFrame, key: str, shard_count: int, new_shard_count: int
) -> DataFrame:
    """Return the rows that are reassigned when shards are added, with their new ``shard``."""
    return assign_shards(df, key, new_shard_count).filter(col("shard") >= shard_count)


def with_slots(sharded_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``slot``, a gapless zero-based row number within each shard, ordered by ``order_by`` with nulls first.

    Tied rows get consecutive slots. Numbering is split evenly across tasks, even within a shard or a group of ties.
    The rows are materialized once, so select only the columns you need.
    """
    keys = {f"key_{i}": column(name) for i, name in enumerate(order_by)} | {
        "tie": monotonically_increasing_id()
    }
    row = struct(*columns_except(sharded_df, ["slot"])).alias("row")
    materialized = materialize(
        sharded_df.select(
            "shard", row, *[value.alias(name) for name, value in keys.items()]
        )
    )
    return with_row_number(materialized, ["shard"], list(keys), "slot").select(
        "row.*", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned into ``shard=N`` directories. Large shards are split across multiple tasks."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
