"""SparkSession defaults and execution helpers shared by all jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_MIN_ROWS_PER_TASK = 20_000


def build_session(
    master: str | None = None, settings: dict[str, Any] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. Jobs also accept any existing session."""
    builder = SparkSession.builder.appName("tablewright").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, get_parallelism(spark))
    return spark


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory (``spark.checkpoint.dir``), setting it on the SparkContext if needed.

    All executors must be able to access it. If none is configured, a local session uses a subdirectory of its
    temporary directory, which Spark deletes on shutdown.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"{SparkFiles.getRootDirectory()}/shared"
    if (
        urlparse(checkpoint_dir).path.rstrip("/") + "/"
        not in f"{sc.getCheckpointDir()}/"
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks per stage. Local mode ignores Spark's default of 200, which is too high."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count that uses the whole cluster and limits each task to about ``rows_per_task`` rows."""
    return max(get_parallelism(spark), math.ceil(row_count / rows_per_task))


def repartition_small_scan(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Repartition a scan with few input splits across the available cores.

    If ``row_count`` is given, the partition count is capped to avoid tiny tasks. Large inputs are not shuffled.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    if row_count is not None:
        num_partitions = min(num_partitions, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    return (
        df.repartition(num_partitions)
        if num_partitions > 1
        and 2 * df.select(lit(0)).rdd.getNumPartitions() <= num_partitions
        else df
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before an explode, so that grouping the exploded rows by that key needs no shuffle."""
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def coalesce_splits(df: DataFrame) -> DataFrame:
    """Coalesce input splits so that the number of partial sketches to merge scales with cluster size, not data size."""
    return df.coalesce(4 * get_parallelism(df.sparkSession))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list:
    """Collect ``df`` to the driver, raising ValueError rather than truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows} {description}")
    return rows


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )
