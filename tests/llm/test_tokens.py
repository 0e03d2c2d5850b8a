"""Tests for pre-tokenization, token counts and token IDs against the reference tokenizer libraries."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tablewright.llm import jobs
from tablewright.llm.support.texts import TextBlock
from tablewright.llm.tokens.counting import count_tokens
from tablewright.llm.tokens.encoding import decode_ids, encode_texts
from tablewright.llm.tokens.pretokens import pretoken_bounds
from tablewright.llm.tokens.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    collect_sorted_by_id,
    create_edge_case_df,
    collect_edge_case_results,
    create_texts_df,
)
from tests.tables import read_rows

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"''stdl  \n  \x85\x1c\0!1²é中😀",
    "re",
    "ll",
    "the",
    "<|endoftext|>",
    "ab" * 60,
    " " * 40,
]


def generate_edge_case_texts(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, resolve_tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(
    texts: list[str | None], name: str = jobs.RANKS_FILE
) -> list[bytes]:
    encoding = reference_encoding(name)
    return [
        np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()
        for text in texts
    ]


def reference_token_counts(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.TOKENIZER_FILE)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def ranks():
    return Vocabulary.from_ranks(resolve_tokenizer_path(jobs.RANKS_FILE))


@pytest.fixture(scope="module")
def merges():
    return Vocabulary.from_json(resolve_tokenizer_path(jobs.TOKENIZER_FILE))


def test_pretokens_match_reference_regex(ranks):
    texts = generate_edge_case_texts(5000, 12)
    block = TextBlock.of(pa.array(texts))
    pretokens = (
        TextBlock(block.data, pretoken_bounds(block, ranks.classes))
        .to_arrow()
        .to_pylist()
    )
    assert pretokens == [
        pretoken.encode()
        for text in texts
        for pretoken in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("table_entries", "cache_entries"), [(0, 1), (20, 7), (1 << 16, 1 << 16)]
)
def test_token_counts_are_independent_of_table_and_cache_sizes(
    spark, merges, table_entries, cache_entries
):
    texts = generate_edge_case_texts(400, 30)
    counts_df = count_tokens(
        create_texts_df(spark, texts), merges, "text", table_entries, cache_entries
    )
    assert (
        collect_sorted_by_id(counts_df, "n_tokens")
        == collect_sorted_by_id(counts_df, "n_tokens")
        == reference_token_counts(texts)
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("chunk_bytes", [3, 50])
def test_chunked_encoding_matches_full_text_encoding(spark, ranks, chunk_bytes):
    texts = generate_edge_case_texts(150, 30)
    decoded_df = decode_ids(
        encode_texts(create_texts_df(spark, texts), ranks, chunk_bytes=chunk_bytes),
        ranks,
    )
    rows = sorted(decoded_df.collect())
    assert [row.token_ids for row in rows] == reference_token_ids(texts)
    assert [row.decoded.decode() for row in rows] == texts


def test_supports_other_rank_files_and_rejects_non_byte_level_tokenizers(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    texts = [*generate_edge_case_texts(100, 20), "中文" * 300]
    encoded_df = encode_texts(
        create_texts_df(spark, texts),
        Vocabulary.from_ranks(resolve_tokenizer_path(name)),
    )
    assert collect_sorted_by_id(encoded_df, "token_ids") == reference_token_ids(
        texts, name
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_json(resolve_tokenizer_path("word_bpe_49k.json"))


def test_counting_and_encoding_handle_edge_cases(spark, ranks, merges):
    docs_df = create_edge_case_df(spark, "it's 12").withColumns(
        {"n_tokens": lit("old"), "token_ids": lit(0)}
    )
    texts = collect_edge_case_results(docs_df, "text")
    assert collect_edge_case_results(
        count_tokens(docs_df, merges), "n_tokens"
    ) == reference_token_counts(texts)
    assert collect_edge_case_results(
        encode_texts(docs_df, ranks), "token_ids"
    ) == reference_token_ids(texts)


def test_jobs_match_reference_tokenizers(spark, corpus_dir):
    docs = read_rows(corpus_dir, "documents")
    doc_ids = docs["doc_id"].to_pylist()
    texts = docs["text"].fill_null("").to_pylist()
    expected_counts = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": count,
            "over_limit": count > 512,
        }
        for doc_id, text, count in zip(doc_ids, texts, reference_token_counts(texts))
    ]
    assert_same_rows(jobs.token_counts(spark, corpus_dir), expected_counts)
    expected_digests = [
        {
            "doc_id": doc_id,
            "n_tokens": len(token_ids) // 4,
            "ids_sha256": hashlib.sha256(token_ids).hexdigest(),
        }
        | {"decoded_sha256": hashlib.sha256(text.encode()).hexdigest()}
        for doc_id, text, token_ids in zip(doc_ids, texts, reference_token_ids(texts))
    ]
    assert_same_rows(jobs.token_round_trip(spark, corpus_dir), expected_digests)
