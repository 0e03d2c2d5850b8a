"""Versioned storage for job outputs.

Each write goes to a new version directory, ``<root>/<name>/v000001``, and is committed once its
``_SUCCESS`` marker exists. Readers use the latest committed version, so reruns never duplicate
rows, partial outputs are never read, and nothing is overwritten or deleted.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lower, md5, regexp_replace, when

from tablewright.functions.core import column
from tablewright.session import get_parallelism, run_concurrently, get_checkpoint_dir

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
_RECORD_FILE = "record.json"
_DOCUMENT_FILE = "part-00000.txt"

# The directory name that Spark reads as a null partition value.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def _create_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _write_to_mounted_dir(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the ``text`` of consecutive rows with the same ``document`` to one file.

    Each file is written under a hidden temporary name and renamed when complete, so task retries are safe.
    """
    sections = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    temp_name = f".{uuid.uuid4().hex}"
    for document, document_sections in groupby(sections, itemgetter(0)):
        temp_path = Path(
            folder, f"document={document or _DEFAULT_PARTITION}", temp_name
        )
        temp_path.parent.mkdir(exist_ok=True)
        with temp_path.open("wb") as file:
            file.writelines((text or b"") + b"\n" for _, text in document_sections)
        temp_path.replace(temp_path.with_name(_DOCUMENT_FILE))
    yield from ()


def write_record(spark: SparkSession, folder: str, record: Any) -> None:
    """Write a small JSON value, such as a report or a fitted encoding, followed by the ``_SUCCESS`` marker."""
    _create_file(
        spark, f"{folder}/{_RECORD_FILE}", json.dumps(record, indent=2, default=str)
    )
    _create_file(spark, f"{folder}/{_SUCCESS_MARKER}", "")


def read_record(spark: SparkSession, folder: str) -> Any:
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{_RECORD_FILE}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class OutputFolder:
    """The named, versioned outputs of one job. Only one run may write to a directory at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def for_job(
        cls, spark: SparkSession, job: str, root: str | None = None
    ) -> "OutputFolder":
        """Return the output folder at ``root``, defaulting to a new one under the shared checkpoint directory."""
        folder = cls(
            spark,
            root or f"{get_checkpoint_dir(spark)}/tablewright/{job}-{uuid.uuid4().hex}",
        )
        logger.info("%s writes to %s", job, folder.root)
        return folder

    def new_version(self, name: str) -> str:
        """Return the path for the next version of an output, without creating it."""
        versions = _glob(self.spark, f"{escape_glob(self.root)}/{name}/v[0-9]*")
        latest_version = int(versions[-1].rsplit("/v", 1)[1]) if versions else 0
        return f"{self.root}/{name}/v{latest_version + 1:06d}"

    def finished(self, pattern: str) -> dict[str, str]:
        """Map each output name matching the glob to the path of its latest committed version, sorted by name."""
        markers = _glob(
            self.spark, f"{escape_glob(self.root)}/{pattern}/v[0-9]*/{_SUCCESS_MARKER}"
        )
        return {
            name: f"{self.root}/{name}/{version}"
            for *_, name, version, _ in (m.split("/") for m in markers)
        }

    def inside(self, version_dir: str, pattern: str) -> list[str]:
        """List the paths in a version directory that match the glob."""
        return _glob(self.spark, f"{escape_glob(version_dir)}/{pattern}")

    def latest(self, name: str) -> str:
        path = self.finished(name).get(name)
        if path is None:
            raise FileNotFoundError(f"No finished output {name!r} in {self.root}")
        return path

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps don't recompute it."""
        path = self.new_version(name)
        df.write.partitionBy(*partition_by).parquet(path)
        if partition_by and not self.inside(path, "*=*"):
            # An empty partitioned write produces no data files, so add an empty file to preserve the schema.
            df.limit(0).write.mode("append").parquet(path)
        return (
            self.spark.read.schema(df.schema)
            .parquet(escape_glob(path))
            .select(*map(column, df.columns))
        )

    def write_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently with ``write_table``."""
        return run_concurrently(
            self.spark,
            *[partial(self.write_table, name, df) for name, df in tables.items()],
        )

    def read_table(self, name: str) -> DataFrame:
        """Read the latest version of a table, inferring the schema and column metadata from its files."""
        return self.spark.read.parquet(escape_glob(self.latest(name)))

    def write_json(self, name: str, df: DataFrame) -> None:
        """Write JSON Lines with one document per row, including null fields."""
        df.write.json(self.new_version(name), ignoreNullFields=False)

    def read_json(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.json(
            escape_glob(self.latest(name)), ddl, mode="FAILFAST"
        )

    def write_documents(
        self, name: str, sections_df: DataFrame, title_col: str
    ) -> None:
        """Write one text file per value of ``title_col``, containing its ``text`` rows ordered by ``position``.

        Sections stream through a sort that can spill, so a document never has to fit in memory. Titles
        that are not safe directory names are sanitized and given a hash suffix to avoid collisions.

        On a mounted file system, tasks write the files directly, because Spark's writer would spawn several
        processes per file and have the driver rename each one. All other file systems use Spark's writer.
        """
        sanitized_title = regexp_replace(lower(title_col), "[^a-z0-9_]", "_").substr(
            1, 100
        )
        is_safe = (sanitized_title == col(title_col)) & (sanitized_title != "")
        document = when(is_safe, sanitized_title).otherwise(
            concat_ws("-", sanitized_title, md5(title_col))
        )
        sorted_df = (
            sections_df.select(document.alias("document"), "position", "text")
            .repartition(get_parallelism(self.spark), "document")
            .sortWithinPartitions("document", "position")
            .select("document", "text")
        )
        path = self.new_version(name)
        fs, hadoop_path = _get_filesystem_and_path(self.spark, path)
        if fs.getUri().getScheme() != "file":
            sorted_df.write.partitionBy("document").text(path)
            return
        fs.mkdirs(hadoop_path)
        write_partition = partial(
            _write_to_mounted_dir, fs.makeQualified(hadoop_path).toUri().getPath()
        )
        sorted_df.withColumn("text", col("text").cast("binary")).mapInArrow(
            write_partition, "document string"
        ).collect()
        _create_file(self.spark, f"{path}/{_SUCCESS_MARKER}", "")

    def write_record(self, name: str, record: Any) -> None:
        write_record(self.spark, self.new_version(name), record)

    def read_record(self, name: str) -> Any:
        return read_record(self.spark, self.latest(name))

    def report(self, name: str, metrics: Any) -> None:
        """Log summary metrics and save them with the outputs."""
        logger.info("%s: %s", name, metrics)
        self.write_record(name, metrics)
