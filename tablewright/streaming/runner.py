"""Read tables as streams and run streaming queries until all available data is processed."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tablewright.session import SHUFFLE_PARTITIONS, get_parallelism, session_settings
from tablewright.sources.outputs import OutputFolder, escape_glob
from tablewright.sources.tables import SCHEMAS, table_path
from tablewright.streaming.sinks import UpsertTable

MAX_BYTES_PER_BATCH = 64 << 30

# Duplicates can arrive arbitrarily late, so IDs stay in state without a watermark. RocksDB keeps that state off-heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema, in micro-batches of bounded size."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    # The file source requires a plain path to be a directory, whereas a glob can also match a single file.
    pattern = (
        escape_glob(table_path(data_dir, name)).removesuffix(".parquet") + ".{parquet}"
    )
    return spark.readStream.schema(SCHEMAS[name]).options(**rate_limit).parquet(pattern)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, assuming rows with the same key are identical.

    Streaming ``dropDuplicates`` shuffles every row for a key to one task, so each Arrow batch is
    deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def run_available_now(writer: DataStreamWriter, folder: OutputFolder) -> None:
    """Process all available data, then stop. The next run on the same folder resumes from the checkpoint."""
    settings = {
        key: folder.spark.conf.get(key, default)
        for key, default in _STATE_STORE_CONFIG.items()
    }
    settings[SHUFFLE_PARTITIONS] = str(get_parallelism(folder.spark))
    with session_settings(folder.spark, settings):
        query = (
            writer.option("checkpointLocation", f"{folder.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregates(
    aggregates_df: DataFrame, keys: Sequence[str], folder: OutputFolder, name: str
) -> DataFrame:
    """Upsert a streaming aggregation's updates into a table, and return it once all available data is processed."""
    table = UpsertTable(
        folder,
        name,
        aggregates_df.withColumn("_batch", lit(0).cast("long")).schema,
        keys,
        ["_batch"],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            batch_df.withColumn("_batch", lit(batch_id).cast("long")), batch_id
        )

    run_available_now(
        aggregates_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        folder,
    )
    return table.read().drop("_batch")
