"""Co-partition data so that per-group operations shuffle once by group instead of by a finer key at every step.

Rows are partitioned by tile before they are exploded, while the data is still small. Downstream joins, aggregations
and windows that include ``TILE_COL`` in their keys then need no further shuffle. Large groups are salted across
several tiles, and the task count scales with the row count, so the work per task does not grow with the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    nvl,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tablewright.operators.relational.joins import (
    join_per_key,
    estimate_row_bytes,
    hint_join_strategy,
)
from tablewright.session import materialize, estimate_task_count

TILE_COL = "_tile"
TILE_ROWS = 512
_TILES_PER_TASK = 32
_JOIN_TILE_ROWS = 1 << 14
_HASH_ROW_BYTES = 16


def tile_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by tile and ``keys``. A leading hash short-circuits most sort comparisons."""
    return Window.partitionBy(xxhash64(TILE_COL, *keys), TILE_COL, *keys)


def tile_key(rows: DataFrame) -> list[str]:
    """Return ``[TILE_COL]`` if present, else ``[]``, so steps that accept tiled or untiled input can preserve it."""
    return [TILE_COL] if TILE_COL in rows.columns else []


@dataclass(frozen=True)
class Tiling:
    """A partitioning scheme that assigns each row a tile from its ``group`` column, salted by its ``member`` column.

    ``cut`` lists the groups split across several tiles, if any, and ``present`` holds the hash of every group.
    """

    group: str
    member: str
    cut: DataFrame | None
    tasks: int
    present: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_col: str,
        member_col: str,
        tile_rows: int | None = None,
    ) -> "Tiling":
        """Build a tiling with about ``tile_rows`` rows per tile. The default suits rows that explode into dozens."""
        tile_rows = tile_rows or TILE_ROWS
        sizes = materialize(rows.groupBy(group_col).agg(count("*").alias("_rows")))
        is_split = col("_rows") > tile_rows
        totals = sizes.agg(
            count("*"), F.sum("_rows"), F.sum(when(is_split, estimate_row_bytes(sizes)))
        )
        group_count, row_count, tile_counts_bytes = totals.first()
        tile_counts = sizes.filter(is_split).select(
            group_col, ceil(col("_rows") / tile_rows).cast("int").alias("_tiles")
        )
        num_tasks = estimate_task_count(
            rows.sparkSession, row_count or 0, tile_rows * _TILES_PER_TASK
        )
        group_hashes = hint_join_strategy(
            sizes.select(F.hash(group_col).alias("_present")),
            group_count * _HASH_ROW_BYTES,
        )
        return cls(
            group_col,
            member_col,
            (
                hint_join_strategy(tile_counts, tile_counts_bytes)
                if tile_counts_bytes
                else None
            ),
            num_tasks,
            group_hashes,
        )

    def _with_range(self, rows: DataFrame) -> DataFrame:
        """Add the group's first tile ID and its tile count, ``_tiles``."""
        tiled = rows.withColumn(TILE_COL, shiftrightunsigned(F.hash(self.group), 2))
        return (
            tiled.withColumn("_tiles", lit(1))
            if self.cut is None
            else join_per_key(tiled, self.cut, [self.group])
        )

    def with_tile(self, rows: DataFrame) -> DataFrame:
        """Add ``TILE_COL`` if it is not already present."""
        if TILE_COL in rows.columns:
            return rows
        tile_id = col(TILE_COL) + pmod(F.hash(self.member), nvl("_tiles", lit(1)))
        return self._with_range(rows).withColumn(TILE_COL, tile_id).drop("_tiles")

    def _with_every_tile(self, rows: DataFrame) -> DataFrame:
        tile_ids = explode(
            sequence(col(TILE_COL), col(TILE_COL) + nvl("_tiles", lit(1)) - 1)
        )
        return self._with_range(rows).withColumn(TILE_COL, tile_ids).drop("_tiles")

    def place(self, rows: DataFrame) -> DataFrame:
        """Repartition by ``TILE_COL``, adding the column if it is missing."""
        return self.with_tile(rows).repartitionById(self.tasks, TILE_COL)

    def share(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every tile of its group and repartition by tile."""
        return self.place(self._with_every_tile(rows))

    def place_once(self, rows: DataFrame) -> DataFrame:
        """Like ``place``, but reuse one shuffle when a query references the result several times.

        Column pruning and filter pushdown would otherwise give each reference its own shuffle. Catalyst pushes
        neither through a generator, so rows packed into a struct are shuffled once and the exchange is reused.
        """
        row_struct = struct(*[name for name in rows.columns if name != TILE_COL])
        packed = self.with_tile(rows).select(
            coalesce(TILE_COL, lit(0)).alias(TILE_COL), row_struct.alias("_row")
        )
        return self.place(packed).select(TILE_COL, inline(array("_row")))

    def share_once(self, rows: DataFrame) -> DataFrame:
        """Like ``share``, but reuse one shuffle across references. Groups absent from the tiling may be dropped."""
        filtered = rows.join(
            self.present, F.hash(self.group) == col("_present"), "left_semi"
        )
        return self.place_once(self._with_every_tile(filtered))

    def join(
        self,
        placed: DataFrame,
        index: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join on the group and ``keys``. Only ``index`` is shuffled, and only if it lacks ``TILE_COL``."""
        tiled_index = index if TILE_COL in index.columns else self.share(index)
        join_keys = [TILE_COL, *keys, self.group]
        left_types = dict(placed.dtypes)
        right_types = dict(tiled_index.dtypes)
        # A leading hash short-circuits most sort comparisons on both sides. Equal keys only have equal hashes
        # when their data types match.
        key_hash = xxhash64(
            *[key for key in join_keys if left_types[key] == right_types[key]]
        )
        left, right = [
            side.withColumn("_digest", key_hash) for side in (placed, tiled_index)
        ]
        return left.join(right.hint("merge"), ["_digest", *join_keys], how).drop(
            "_digest"
        )

    def attach(
        self,
        placed: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "left",
    ) -> DataFrame:
        """Join two co-partitioned DataFrames on the group and ``keys`` with null-safe equality and no shuffle."""
        aliases = {key: f"_own_{key}" for key in (*keys, self.group, TILE_COL)}
        conditions = [
            col(key).eqNullSafe(col(aliases[key])) for key in (*keys, self.group)
        ]
        renamed = lookup.withColumnsRenamed(aliases).hint("merge")
        return placed.join(
            renamed, [*conditions, col(TILE_COL) == col(aliases[TILE_COL])], how
        ).drop(*aliases.values())


def join_in_tiles(
    left: DataFrame, right: DataFrame, group_col: str, key: str, distinct: bool = False
) -> DataFrame:
    """Inner join on ``group_col`` and ``key``, sizing tiles from ``right``. ``distinct`` deduplicates each side first.

    A group's rows are shuffled together and so compress well, whereas partitioning by both keys would scatter them.
    """
    tiling = Tiling.of(right, group_col, key, _JOIN_TILE_ROWS)
    left, right = [
        tiling.place(side).distinct() if distinct else tiling.place(side)
        for side in (left, right)
    ]
    return left.join(right.hint("merge"), [TILE_COL, key, group_col]).drop(TILE_COL)
