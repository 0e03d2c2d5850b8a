"""Helpers that add columns to a corpus by running a kernel over its texts or joining on a content fingerprint."""

import pickle
from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tablewright.functions.core import column
from tablewright.llm.support.arrays import chunk_by_cost
from tablewright.operators.relational.joins import materialize_lookup

BLOCK_BYTES = 1 << 19
BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps a block of values to one NumPy array, Arrow array or list per output column.
Kernel = Callable[[pa.Array], Sequence]


class _CodeShippingWrapper:
    """Serialises a value with cloudpickle to include the library code it needs. Unpickles as the wrapped value."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size. Each Python worker deserialises it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_CodeShippingWrapper(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def text_of(name: str) -> Column:
    """Prepare a text column for the kernels, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def fingerprint(content: Column) -> Column:
    """Return a 128-bit content hash of a text or vector."""
    return struct(
        xxhash64(lit(1), content).alias("high"), xxhash64(lit(2), content).alias("low")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {col_name.lower() for col_name in df.columns}
    while name in existing:
        name += "_"
    return name


def columns_except(df: DataFrame, names: Sequence[str]) -> list[Column]:
    return [
        column(col_name) for col_name in df.columns if col_name.lower() not in names
    ]


def with_kernel_columns(
    df: DataFrame,
    source: Column,
    kernel: Kernel,
    ddl: str,
    block_bytes: int | None = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``kernel`` to ``source``, without a shuffle.

    The kernel receives strings or binaries in blocks of about ``block_bytes``, or whole Arrow batches if that is None.
    The size of a struct is taken from its first field.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_type(schema))
    broadcast_kernel = share(df.sparkSession, kernel)

    def process_block(block: pa.Array) -> pa.Array:
        results = zip(broadcast_kernel.value(block), fields, strict=True)
        return pa.StructArray.from_arrays(
            [pa.array(values, field.type) for values, field in results], fields=fields
        )

    @arrow_udf(schema)
    def apply_kernel(batch: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        if block_bytes is None:
            return process_block(batch)
        sizes = pc.binary_length(
            batch.field(0) if pa.types.is_struct(batch.type) else batch
        ).to_numpy()
        return pa.concat_arrays(
            [process_block(batch[chunk]) for chunk in chunk_by_cost(sizes, block_bytes)]
        )

    # Catalyst doesn't copy expressions out of a generator, so filters on the results don't rerun the kernel.
    return df.select(
        *columns_except(df, schema.names), inline(array(apply_kernel(source)))
    )


def join_by_fingerprint(
    df: DataFrame,
    content: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on the ``fingerprint`` of each row's content and add columns derived from the match.

    ``derive_columns`` receives the matching row as a struct, or null if there is none. The lookup table is broadcast
    if its measured size is small; otherwise adaptive execution handles the skew from heavily duplicated content.
    """
    join_key = unique_column_name(df, "_fingerprint")
    match_col = unique_column_name(df, "_facts")
    payload = struct(*columns_except(lookup_df, ["fingerprint"]))
    keyed_lookup = materialize_lookup(
        lookup_df.select(col("fingerprint").alias(join_key), payload.alias(match_col))
    )
    joined = df.withColumn(join_key, fingerprint(content)).join(
        keyed_lookup, join_key, "left"
    )
    return joined.withColumns(dict(derive_columns(col(match_col)))).drop(
        join_key, match_col
    )
