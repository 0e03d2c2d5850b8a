"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into slightly overlapping chunks that are pre-tokenised by separate tasks. The overlap gives
each chunk enough context to find the same pre-token boundaries as the full text, so everything between its first
and last boundary can be encoded independently. The remaining head and tail bytes are concatenated with those of
adjacent chunks to rebuild the pre-token that spans each chunk boundary, regardless of its length. Texts that fit in
a single chunk are encoded without a shuffle.

Token ids are stored in the format training loaders read: one binary value of little-endian unsigned 32-bit integers.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
)

from tablewright.functions.core import column
from tablewright.llm.support.arrays import lengths_to_offsets, concat_ranges
from tablewright.llm.support.frames import (
    columns_except,
    fingerprint,
    text_of,
    with_kernel_columns,
)
from tablewright.llm.support.texts import TextBlock
from tablewright.llm.tokens.pretokens import CONTEXT_CHARS, pretoken_bounds
from tablewright.llm.tokens.vocabulary import Vocabulary
from tablewright.operators.relational.joins import join_per_key

ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 1 << 20
_LONGEST_CHARACTER = 4
_OVERLAP_BYTES = _LONGEST_CHARACTER * (CONTEXT_CHARS + 1)


def _packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return TextBlock(
        ids.astype(ID_TYPE).view(np.uint8), offsets * ID_TYPE.itemsize
    ).to_arrow()


def _encode_whole_texts(vocabulary: Vocabulary, texts: pa.Array) -> list[pa.Array]:
    block = TextBlock.of(texts)
    bounds = pretoken_bounds(block, vocabulary.classes)
    ids, counts = vocabulary.encode(TextBlock(block.data, bounds).to_arrow())
    return [
        _packed(ids, lengths_to_offsets(counts)[np.searchsorted(bounds, block.offsets)])
    ]


def _split_into_chunks(chunk_bytes: int, texts: pa.Array) -> list[list]:
    """Split texts on UTF-8 character boundaries, returning each chunk's index, bytes and non-overlapping range."""

    def iter_chunks(data: bytes):
        def align_to_char(offset: int) -> int:
            while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
                offset += 1
            return min(max(offset, 0), len(data))

        for chunk_idx, offset in enumerate(range(0, len(data), chunk_bytes)):
            start = align_to_char(offset)
            end = align_to_char(offset + chunk_bytes)
            base = align_to_char(start - _OVERLAP_BYTES)
            yield chunk_idx, data[
                base : align_to_char(end + _OVERLAP_BYTES)
            ], start - base, end - base

    return [
        [list(iter_chunks(data)) for data in texts.cast(pa.large_binary()).to_pylist()]
    ]


def _encode_chunks(vocabulary: Vocabulary, chunks: pa.StructArray) -> tuple:
    """Return each chunk's head bytes, encoded body and tail bytes, excluding the overlap.

    The body runs from the first pre-token boundary to the last. The tail is None if the chunk has no boundary.
    """
    block = TextBlock.of(chunks.field("data"))
    starts, ends = (
        block.offsets[:-1] + chunks.field(name).to_numpy() for name in ("start", "end")
    )
    bounds = pretoken_bounds(block, vocabulary.classes)
    first = np.searchsorted(bounds, starts)
    last = np.searchsorted(bounds, ends, "right") - 1
    n_pretokens = np.maximum(last - first, 0)
    ids, counts = vocabulary.encode(
        TextBlock(block.data, bounds).to_arrow().take(concat_ranges(first, n_pretokens))
    )
    heads = [
        block.data[start:end].tobytes()
        for start, end in zip(starts, np.minimum(bounds[first], ends), strict=True)
    ]
    tails = [
        block.data[bound:end].tobytes() if bound >= start else None
        for start, bound, end in zip(starts, bounds[last], ends, strict=True)
    ]
    return (
        heads,
        _packed(ids, lengths_to_offsets(counts)[lengths_to_offsets(n_pretokens)]),
        tails,
    )


def _merge_encoded_chunks(
    vocabulary: Vocabulary, texts: pa.ListArray
) -> list[pa.Array]:
    """Concatenate each text's encoded chunks, inserting the ids of the pre-tokens that span chunk boundaries."""
    merged_texts = []
    for chunks in texts.to_pylist():
        boundary_pretokens, bodies, fragments = [], [], []
        for chunk in chunks:
            fragments.append(chunk["head"])
            if chunk["tail"] is not None:
                boundary_pretokens.append(b"".join(fragments))
                bodies.append(chunk["body"])
                fragments = [chunk["tail"]]
        ids, counts = vocabulary.encode(pa.array(boundary_pretokens, pa.large_binary()))
        prefixes = _packed(ids, lengths_to_offsets(counts)).to_pylist()
        merged_texts.append(
            b"".join(
                prefix + body for prefix, body in zip(prefixes, bodies, strict=True)
            )
        )
    return [pa.array(merged_texts, pa.large_binary())]


def _decode(vocabulary: Vocabulary, packed: pa.Array) -> list[pa.Array]:
    block = TextBlock.of(packed)
    return [
        vocabulary.decode(
            block.data.view(ID_TYPE), block.offsets // ID_TYPE.itemsize
        ).to_arrow()
    ]


def _with_token_ids(
    df: DataFrame,
    source: Column,
    encode: Callable,
    vocabulary: Vocabulary,
    decode: bool,
) -> DataFrame:
    def encode_batch(values: pa.Array) -> list[pa.Array]:
        (ids,) = encode(vocabulary, values)
        return [ids, *_decode(vocabulary, ids)] if decode else [ids]

    ddl = "token_ids binary, decoded binary" if decode else "token_ids binary"
    return with_kernel_columns(
        df,
        source,
        encode_batch,
        ddl,
        _BLOCK_BYTES if encode is _encode_whole_texts else None,
    )


def _encode_in_chunks(
    docs: DataFrame, vocabulary: Vocabulary, text: str, chunk_bytes: int, decode: bool
) -> DataFrame:
    texts = docs.select(
        fingerprint(text_of(text)).alias("fingerprint"), text_of(text).alias("text")
    )
    ddl = "chunks array<struct<place: int, data: binary, start: int, end: int>>"
    chunked = with_kernel_columns(
        texts, col("text"), partial(_split_into_chunks, chunk_bytes), ddl
    )
    # One shuffle both deduplicates chunks of identical texts and spreads each text's chunks across partitions.
    chunks = chunked.select("fingerprint", inline("chunks")).distinct()
    ddl = "head binary, body binary, tail binary"
    parts = (
        with_kernel_columns(
            chunks,
            struct("data", "start", "end"),
            partial(_encode_chunks, vocabulary),
            ddl,
            None,
        )
        .groupBy("fingerprint")
        .agg(
            sort_array(collect_list(struct("place", "head", "body", "tail"))).alias(
                "parts"
            )
        )
    )
    encoded = _with_token_ids(
        parts, col("parts"), _merge_encoded_chunks, vocabulary, decode
    ).drop("parts")
    _, *new_cols = encoded.columns
    rows = docs.select(
        fingerprint(text_of(text)), struct(*columns_except(docs, new_cols))
    ).toDF("fingerprint", "row")
    return join_per_key(rows, encoded.hint("merge"), ["fingerprint"]).select(
        "row.*", *new_cols
    )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    chunk_bytes: int = 1 << 16,
    decode: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``. Null or empty texts have no ids; special tokens are encoded as plain text.

    The ids do not depend on ``chunk_bytes``. Only longer texts are shuffled, each distinct text once.
    ``decode`` also adds the output of ``decode_ids``, avoiding the second Python worker per task that a separate
    call would need.
    """
    is_long = coalesce(octet_length(column(text)), lit(0)) > chunk_bytes
    encoded_short = _with_token_ids(
        docs.filter(~is_long), text_of(text), _encode_whole_texts, vocabulary, decode
    )
    encoded = encoded_short.union(
        _encode_in_chunks(docs.filter(is_long), vocabulary, text, chunk_bytes, decode)
    )
    return encoded.withColumn(
        "n_tokens", (octet_length("token_ids") / ID_TYPE.itemsize).cast("long")
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``: the tokens' raw bytes, which may not be valid UTF-8. Null ids decode to empty bytes."""
    return with_kernel_columns(
        df,
        coalesce(column(ids), lit(b"")),
        partial(_decode, vocabulary),
        "decoded binary",
    )
