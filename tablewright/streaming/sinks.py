"""Idempotent Parquet sinks for ``foreachBatch``.

Each micro-batch is a separate output, named by its batch ID. A replay writes a new version of that
output, and readers see only the latest committed version of each batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablewright.operators.relational.ordering import get_latest_per_key
from tablewright.sources.outputs import OutputFolder, escape_glob


def batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


class AppendTable:
    """An append-only table of micro-batches, each optionally partitioned by the ``partition`` column."""

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: StructType | str,
        partition: str | None = None,
    ):
        self.batches = OutputFolder(folder.spark, f"{folder.root}/{name}")
        self.schema = schema
        self.partition = partition

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(
            self.batches.new_version(batch_name(batch_id)), partitionBy=self.partition
        )

    def versions(self) -> dict[int, str]:
        return {
            int(name.removeprefix("batch-")): path
            for name, path in self.batches.finished("batch-*").items()
        }

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self.batches.spark.read.schema(self.schema)
        return reader.parquet(*map(escape_glob, paths), recursiveFileLookup=True)

    def read(self) -> DataFrame:
        return self._read(list(self.versions().values()))

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing or scanning the others."""
        pattern = f"{self.partition}={{{','.join(values)}}}"
        return self._read(
            [
                path
                for batch_dir in self.versions().values()
                for path in self.batches.inside(batch_dir, pattern)
            ]
        )


class UpsertTable(AppendTable):
    """A table that keeps the latest row per key across all batches, as ranked by ``order_by``.

    Each batch stores only its changes, except that every ``snapshot_every``-th batch stores a full
    snapshot. This bounds the number of batches merged on read.
    """

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        order_by: Sequence[str],
        snapshot_every: int = 16,
    ):
        super().__init__(folder, name, schema)
        self.keys = keys
        self.newest = order_by
        self.snapshot_every = snapshot_every

    def _since_snapshot(self, versions: dict[int, str]) -> DataFrame:
        snapshot_id = max(
            (batch_id for batch_id in versions if batch_id % self.snapshot_every == 0),
            default=0,
        )
        return self._read(
            [path for batch_id, path in versions.items() if batch_id >= snapshot_id]
        )

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.snapshot_every == 0:
            existing_df = self._since_snapshot(
                {
                    stored_id: path
                    for stored_id, path in self.versions().items()
                    if stored_id < batch_id
                }
            )
            changes_df = get_latest_per_key(
                changes_df.unionByName(existing_df), self.keys, self.newest
            )
        self.append(changes_df, batch_id)

    def read(self) -> DataFrame:
        return get_latest_per_key(
            self._since_snapshot(self.versions()), self.keys, self.newest
        )
