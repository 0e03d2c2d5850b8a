"""Near-duplicate vector detection using iterative quantisation (ITQ; Gong and Lazebnik, 2011) and multi-index hashing.

Vectors are centred, projected onto their principal components and rotated to minimise quantisation error; their
signs then form balanced binary codes. Each code is split into substrings, and each substring is the key for one
hash table (Norouzi, Punjani and Fleet, 2012). Pairs that collide in a table and lie within a Hamming radius are
verified by the cosine similarity of their original vectors, in double precision.

Substring length grows with the row count to keep buckets small. The number of substrings is derived from the
target recall for pairs exactly at the threshold. Recall is higher for more similar pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from tablewright.functions.core import all_finite, column
from tablewright.llm.similarity.linking import BLOCK_SIZE, link_contents
from tablewright.llm.support.frames import join_by_fingerprint

_MAX_DIMENSIONS = 128
_ROTATION_STEPS = 20
_BUCKET_SIZE = 8
_CHUNK_PAIRS = 2048

# With fewer dimensions, all rotations converge to the same few directions, so they are left random.
_MIN_TRAINING_DIMENSIONS = 16

# Centring widens the angles between vectors. With the centroid norm capped at this value, they at most double.
_MAX_CENTROID_NORM = 0.5


def valid_vector_or_null(vector: Column) -> Column:
    """Return the vector, or null if it is null, empty, all zero, or contains a null or non-finite component."""
    return when(
        all_finite(vector) & ((array_min(vector) != 0) | (array_max(vector) != 0)),
        vector,
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.maximum(
        np.abs(matrix).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _to_unit_vectors(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert vectors to an L2-normalised double-precision matrix, padding shorter vectors with zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return _l2_normalize(matrix)


def learn_rotation(
    points: np.ndarray, rng: np.random.Generator, steps: int = _ROTATION_STEPS
) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating between binarising the points and refitting it."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1], points.shape[1])))
    for _ in range(steps):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def _estimate_bit_flip_rate(
    holdout: np.ndarray, centre: np.ndarray, projection: np.ndarray, threshold: float
) -> float:
    """Estimate the bit flip rate at the threshold from held-out vectors, floored at the random-projection rate."""
    orthogonal = np.roll(holdout, 1, axis=0)
    orthogonal = _l2_normalize(
        orthogonal - holdout * (orthogonal * holdout).sum(axis=1, keepdims=True)
    )
    neighbours = threshold * holdout + math.sqrt(1 - threshold**2) * orthogonal
    flipped = ((holdout - centre) @ projection > 0) != (
        (neighbours - centre) @ projection > 0
    )
    return max(flipped.sum() / max(flipped.size, 1), math.acos(threshold) / math.pi)


@dataclass(frozen=True)
class BinaryCodes:
    """A fitted index for cosine similarity >= ``threshold``. Each code has ``tables`` substrings of ``bits`` bits."""

    threshold: float
    centre: np.ndarray
    projection: np.ndarray
    tables: int
    bits: int
    radius: int

    block_bytes = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vector: str = "embedding",
        threshold: float = 0.9,
        recall: float = 0.99,
        sample_rows: int = 4096,
    ) -> "BinaryCodes":
        """Fit on at most ``sample_rows`` distinct vectors, holding out a quarter of them to size the index."""
        if not 0 < threshold < 1 or not 0 < recall < 1:
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        row_count = max(df.count(), 1)
        bucket = pmod(xxhash64(column(vector)), lit(row_count))
        sample_df = (
            df.filter(bucket < sample_rows)
            .select(valid_vector_or_null(column(vector)).alias("vector"))
            .dropna()
            .distinct()
        )
        sample = (
            sample_df.orderBy(xxhash64(lit(0), "vector"))
            .limit(sample_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        holdout, train = np.split(_to_unit_vectors(sample), [len(sample) // 4])

        centre = train.sum(axis=0) / max(len(train), 1)
        centre *= _MAX_CENTROID_NORM / max(np.linalg.norm(centre), _MAX_CENTROID_NORM)
        axes = np.linalg.eigh((train - centre).T @ (train - centre)).eigenvectors[
            :, -_MAX_DIMENSIONS:
        ]
        steps = (
            _ROTATION_STEPS
            if len(train) >= axes.shape[1] >= _MIN_TRAINING_DIMENSIONS
            else 0
        )
        projected = (train - centre) @ axes
        rng = np.random.default_rng(0)
        rotations = [learn_rotation(projected, rng, steps)]

        flip_rate = _estimate_bit_flip_rate(
            holdout, centre, axes @ rotations[0], threshold
        )
        bits = min(max(round(math.log2(row_count / _BUCKET_SIZE)), 4), 32)
        tables = math.ceil(math.log1p(-recall) / math.log1p(-((1 - flip_rate) ** bits)))
        while len(rotations) * axes.shape[1] < tables * bits:
            rotations.append(learn_rotation(projected, rng, steps))
        expected_flips = flip_rate * tables * bits
        radius = math.ceil(expected_flips + 4 * math.sqrt(expected_flips))
        return cls(
            threshold,
            centre,
            axes @ np.hstack(rotations)[:, : tables * bits],
            tables,
            bits,
            radius,
        )

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.bits) - 1)

    def sketch(self, vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        width = len(self.centre)
        centred = _to_unit_vectors(vectors, width)[:, :width] - self.centre
        bit_weights = 1 << np.arange(self.bits)
        substrings = [
            (centred @ planes > 0) @ bit_weights
            for planes in np.hsplit(self.projection, self.tables)
        ]
        return (
            np.column_stack(substrings).astype(self.key_type),
            vectors.value_lengths().to_numpy(),
        )

    def screen(self, left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            np.bitwise_count(left_keys ^ right_keys).sum(axis=1, dtype=np.int32)
            <= self.radius
        )

    def verify(
        self, vectors: pa.ListArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        normed = _to_unit_vectors(vectors)
        lengths = vectors.value_lengths().to_numpy()
        similar = lengths[left] == lengths[right]
        for chunk in (
            slice(i, i + _CHUNK_PAIRS) for i in range(0, len(left), _CHUNK_PAIRS)
        ):
            similar[chunk] &= (
                np.einsum("ij,ij->i", normed[left[chunk]], normed[right[chunk]])
                >= self.threshold
            )
        return similar


def with_vector_components(
    df: DataFrame,
    codes: BinaryCodes,
    key: str = "vec_id",
    vector: str = "embedding",
    block_members: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``n_links`` (count of directly linked rows) and ``component_id`` (smallest key in the connected component).

    Every row is indexed. Vectors rejected by ``valid_vector_or_null`` have no links, and vectors of different
    dimensions never link. Duplicate rows are linked to each other. A null key is used as the component ID only if
    the component has no other key.
    """
    content = valid_vector_or_null(column(vector))
    valid_df = df.select(column(key).alias("id"), content.alias("content")).filter(
        isnotnull("content")
    )

    def derive_columns(link_info: Column) -> dict[str, Column]:
        component_id = coalesce(link_info["class_id"], column(key))
        return {
            "n_links": coalesce(link_info["n_links"], lit(0)),
            "component_id": component_id,
        }

    return join_by_fingerprint(
        df, content, link_contents(valid_df, codes, block_members), derive_columns
    )


def measure_recall(
    linked_df: DataFrame,
    threshold: float,
    vector: str = "embedding",
    queries: int = 2048,
) -> float | None:
    """Estimate link recall for the output of ``with_vector_components``, using at most ``queries`` rows.

    Query rows are sampled by vector hash and compared with all rows by brute force, one block at a time.
    Returns None if the sampled rows have no true links.
    """
    valid_df = linked_df.select(
        valid_vector_or_null(column(vector)).alias("vector"), "n_links"
    ).dropna()
    sample = valid_df.orderBy(xxhash64("vector")).limit(queries).toArrow()
    query_vectors = sample["vector"].combine_chunks()

    def count_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[0][i : i + _CHUNK_PAIRS]
            for batch in batches
            for i in range(0, len(batch), _CHUNK_PAIRS)
        ):
            left, right = np.split(
                _to_unit_vectors(
                    pa.concat_arrays([query_vectors, block.cast(query_vectors.type)])
                ),
                [len(query_vectors)],
            )
            same_length = (
                query_vectors.value_lengths().to_numpy()[:, None]
                == block.value_lengths().to_numpy()
            )
            yield pa.record_batch(
                {
                    "close": [
                        np.count_nonzero(same_length & (left @ right.T >= threshold))
                    ]
                }
            )

    (matches,) = (
        valid_df.select("vector")
        .mapInArrow(count_matches, "close long")
        .agg(zeroifnull(F.sum("close")))
        .first()
    )
    return (
        sum(sample["n_links"].to_pylist()) / (matches - len(sample))
        if matches > len(sample)
        else None
    )
