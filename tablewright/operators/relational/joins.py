"""Join helpers that select a strategy from measured data sizes and handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tablewright.functions.core import column, columns_of_type
from tablewright.session import repartition_by_keys, materialize

BROADCAST_BYTES = 32 << 20
PAIR_TILE_ROWS = 512


def hint_join_strategy(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, else a sort-merge join so AQE can handle skew."""
    return broadcast(df) if size_bytes <= BROADCAST_BYTES else df.hint("merge")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    variable_width_cols = columns_of_type(
        df, StringType, ArrayType, MapType, StructType
    )
    lengths = [
        coalesce(octet_length(column(name).cast("string")), lit(0))
        for name in variable_width_cols
    ]
    return sum(lengths, lit(8 * (len(df.columns) + 1)).cast("long"))


def measure_and_hint_join(materialized_df: DataFrame) -> DataFrame:
    return hint_join_strategy(
        materialized_df,
        materialized_df.agg(F.sum(estimate_row_bytes(materialized_df))).first()[0] or 0,
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize the right side of downstream joins and add a join hint based on its measured size.

    Spark's size estimate ignores ``explode``, so it can mistake an arbitrarily large index for a small table.
    """
    return measure_and_hint_join(materialize(df))


def join_per_key(
    rows: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join per-key aggregates onto ``rows`` using null-safe equality.

    This replaces a window partitioned by the key, which would send all rows of a hot key to one task.
    Null-safe join keys also force a dedicated shuffle on both sides, without which adaptive query
    execution (AQE) cannot split a skewed join against an aggregate.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(
        aggregates_df.withColumnsRenamed(aliases), join_conditions, how
    ).drop(*aliases.values())


def self_join_by_key(
    df: DataFrame, key: str, member_col: str, partner_col: str
) -> DataFrame:
    """Self-join on ``key`` to return all ordered pairs of different members.

    Intended for cases where the pairs themselves are the required output. Keys with many members are
    split into tiles so that no task emits more than about ``PAIR_TILE_ROWS`` squared pairs per key at once.
    """
    key_counts = df.groupBy(key).count().filter(col("count") > 1)
    tile_counts = key_counts.select(
        key, ceil(col("count") / PAIR_TILE_ROWS).alias("_tiles")
    )
    tiled = join_per_key(df, tile_counts, [key], "inner")
    assigned_tile = pmod(xxhash64(member_col), col("_tiles"))
    all_tiles = explode(sequence(lit(0), col("_tiles") - 1))
    left = tiled.select(
        key, member_col, assigned_tile.alias("_row"), all_tiles.alias("_column")
    )
    right = tiled.select(
        key,
        col(member_col).alias(partner_col),
        all_tiles.alias("_row"),
        assigned_tile.alias("_column"),
    )
    join_keys = [key, "_row", "_column"]
    return (
        repartition_by_keys(left, *join_keys)
        .join(repartition_by_keys(right, *join_keys).hint("merge"), join_keys)
        .filter(col(member_col) != col(partner_col))
        .select(key, member_col, partner_col)
    )
