"""An LSH similarity self-join that produces clusters and link counts without materialising a table of pairs.

1. Identical contents are deduplicated into one node, whose sketch has one key per hash table.
2. Nodes that share a key fall into the same bucket. Large buckets are split into blocks, and each pair of blocks
   forms a tile that any task can process, so buckets are never truncated and no task must hold a whole bucket.
3. Each pair is assigned to the first table in which it collides, and is screened in its tile using only sketches.
4. Contents are shuffled only to tiles where they have a remaining candidate pair, and are compared exactly there.
5. Each tile emits per-node link counts and a spanning forest, from which the clusters are computed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tablewright.llm.similarity.components import connected_components, find_local_roots
from tablewright.llm.support.arrays import (
    lengths_to_run_ids,
    concat_ranges,
    run_sums,
    chunk_by_cost,
)
from tablewright.llm.support.frames import fingerprint, with_kernel_columns
from tablewright.llm.support.texts import TextBlock
from tablewright.operators.relational.joins import materialize_lookup, join_per_key
from tablewright.session import materialize

BLOCK_SIZE = 512
_BLOCK_LOAD = 1 << 18
_CHUNK_ROWS = 2048
_CHUNK_PAIRS = 4096

# A node's side in a tile: its block is paired with itself, or is the lower or the upper of two blocks.
_ALONE, _LOWER, _UPPER = range(3)
_ASSIGNMENT_SCHEMA = "bucket long, tile long, side int, table int, node long"
_ASSIGNMENT_COLUMNS = [field.split()[0] for field in _ASSIGNMENT_SCHEMA.split(",")]


class Similarity(Protocol):
    """The interface that the join requires of a similarity measure with a threshold."""

    tables: int
    key_type: np.dtype
    block_bytes: int | None

    def sketch(self, contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of hash keys and a load for each item.

        The load is the number of values that ``verify`` processes. Items with load 0 are never paired.
        """

    def screen(self, left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
        """Return the indices of the pairs that may reach the threshold."""

    def verify(
        self, contents: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair reaches the threshold. Pairs arrive sorted by ``left``, with ``left < right``."""


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    bucket = batch["bucket"].to_numpy()
    tile = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.concatenate(
            [[True], (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1]), [True]]
        )
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries, so that each batch holds many small tiles or a few large ones."""
    pending = []
    for chunk in (
        batch.slice(i, _CHUNK_ROWS)
        for batch in batches
        for i in range(0, len(batch), _CHUNK_ROWS)
    ):
        buffered = pa.concat_batches([*pending, chunk])
        if last_tile_start := _tile_offsets(buffered)[-2]:
            yield buffered.slice(0, last_tile_start)
        pending = [buffered.slice(last_tile_start)]
    yield from pending


def _find_candidate_pairs(similarity: Similarity, batch: pa.RecordBatch) -> np.ndarray:
    """Return the pairs that first collide in their tile and pass screening, as a (2, n) array of row indices."""
    offsets = _tile_offsets(batch)
    side = batch["side"].to_numpy()
    table = batch["table"].to_numpy()
    keys = (
        TextBlock.of(batch["sketch"])
        .data.view(similarity.key_type)
        .reshape(len(batch), -1)
    )
    tile = lengths_to_run_ids(np.diff(offsets))
    ends = offsets[tile + 1]
    upper_counts = run_sums(side == _UPPER, offsets)[tile]
    n_pairs = np.select(
        [side == _ALONE, side == _LOWER],
        [ends - np.arange(len(batch)) - 1, upper_counts],
    )
    candidates = []
    for chunk in chunk_by_cost(n_pairs, _CHUNK_PAIRS):
        pairs = np.stack(
            [
                chunk.start + lengths_to_run_ids(n_pairs[chunk]),
                concat_ranges((ends - n_pairs)[chunk], n_pairs[chunk]),
            ]
        )
        left_keys, right_keys = keys.take(pairs, axis=0)
        assigned = np.flatnonzero(
            (left_keys == right_keys).argmax(axis=1) == table[pairs[0]]
        )
        candidates.append(
            pairs[
                :,
                assigned[similarity.screen(left_keys[assigned], right_keys[assigned])],
            ]
        )
    return np.concatenate(candidates, axis=1)


def _screen_tiles(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        yield batch.select(_ASSIGNMENT_COLUMNS).take(
            np.flatnonzero(
                np.bincount(_find_candidate_pairs(similarity, batch).ravel())
            )
        )


def _verify_tiles(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        pairs = _find_candidate_pairs(similarity, batch)
        edges = pairs[:, similarity.verify(batch["content"], *pairs)]
        nodes, local_ids = np.unique(batch["node"].to_numpy(), return_inverse=True)
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(
            link_counts,
            local_ids[edges].ravel(),
            batch["copies"].to_numpy()[edges[::-1]].ravel(),
        )
        parents = nodes[find_local_roots(len(nodes), *local_ids[edges])]
        yield pa.record_batch(
            {"node": nodes, "parent": parents, "links": link_counts}
        ).filter(link_counts > 0)


def _build_nodes(df: DataFrame, similarity: Similarity) -> DataFrame:
    def compute_sketches(contents: pa.Array) -> tuple[pa.Array, np.ndarray]:
        keys, loads = similarity.sketch(contents)
        return (
            TextBlock(
                keys.ravel().view(np.uint8), np.arange(len(keys) + 1) * keys[0].nbytes
            ).to_arrow(),
            loads,
        )

    keyed_df = df.withColumn("fingerprint", fingerprint(col("content")))
    return materialize(
        with_kernel_columns(
            keyed_df,
            col("content"),
            compute_sketches,
            "sketch binary, load long",
            similarity.block_bytes,
        )
        .groupBy("fingerprint", "sketch", "load")
        .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )


def _assign_tiles(
    nodes: DataFrame, similarity: Similarity, block_members: int
) -> DataFrame:
    """Return one row per (node, tile) assignment, skipping single-node buckets."""
    table = col("table")
    width = similarity.key_type.itemsize
    bucket = xxhash64(table, substring("sketch", table * width + 1, width))
    entries = (
        nodes.filter(col("load") > 0)
        .withColumn("table", explode(sequence(lit(0), lit(similarity.tables - 1))))
        .select("node", "load", table, bucket.alias("bucket"))
    )
    n_blocks = ceil(
        greatest(
            count("*") / block_members, F.sum(least(col("load") / _BLOCK_LOAD, lit(1)))
        )
    )
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(when(count("*") > 1, n_blocks).alias("blocks"))
        .dropna()
    )
    block = pmod(xxhash64("node"), "blocks")
    other_block = col("other")
    tile = least(block, other_block) * col("blocks") + greatest(block, other_block)
    return (
        entries.join(materialize_lookup(shared_buckets), "bucket")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "tile": tile,
                "side": when(block < other_block, _LOWER)
                .when(block > other_block, _UPPER)
                .otherwise(_ALONE),
            }
        )
        .select(*_ASSIGNMENT_COLUMNS)
    )


def _repartition_by_tile(assignments: DataFrame) -> DataFrame:
    return assignments.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile", "side"
    )


def _find_tile_links(
    df: DataFrame, nodes: DataFrame, similarity: Similarity, block_members: int
) -> DataFrame:
    with_sketches = _assign_tiles(nodes, similarity, block_members).join(
        nodes.select("node", "sketch").hint("merge"), "node"
    )
    assignments = materialize(
        _repartition_by_tile(with_sketches).mapInArrow(
            partial(_screen_tiles, similarity), _ASSIGNMENT_SCHEMA
        )
    )
    candidate_nodes = materialize_lookup(
        nodes.join(assignments.hint("merge"), "node", "left_semi")
    )
    contents = (
        df.withColumn("fingerprint", fingerprint(col("content")))
        .join(candidate_nodes, "fingerprint")
        .filter(col("id").eqNullSafe(col("first_id")))
        .select("node", "sketch", "copies", "content")
        .dropDuplicates(["node"])
    )
    with_contents = _repartition_by_tile(
        assignments.join(contents.hint("merge"), "node")
    )
    return materialize(
        with_contents.mapInArrow(
            partial(_verify_tiles, similarity), "node long, parent long, links long"
        )
    )


def link_contents(
    df: DataFrame, similarity: Similarity, block_members: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster (``id``, ``content``) rows and return one row per content ``fingerprint`` with a duplicate or a link.

    ``n_links`` counts the other rows linked to a row with this content, including exact duplicates. ``class_id``
    is the smallest ID in the cluster (connected component), and ``first_id`` is the smallest ID with this content.
    ``leads`` flags the one canonical content of each cluster: the one that has the cluster's ID.
    """
    nodes = _build_nodes(df, similarity)
    tile_links = _find_tile_links(df, nodes, similarity, block_members)
    roots = connected_components(tile_links.filter(col("node") != col("parent")))
    members = materialize(
        nodes.select("node", "fingerprint", "first_id", "copies")
        .join(
            tile_links.groupBy("node").agg(F.sum("links").alias("links")).hint("merge"),
            "node",
            "left",
        )
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
        .join(roots.hint("merge"), "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    sort_key = struct(isnull("first_id"), "first_id", "fingerprint")
    canonical = members.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return join_per_key(members, canonical.hint("merge"), ["root"]).select(
        "fingerprint",
        "first_id",
        "copies",
        "n_links",
        col("leader.first_id").alias("class_id"),
        (col("leader.fingerprint") == col("fingerprint")).alias("leads"),
    )
