"""One job per corpus operator. Each processes the full table in ``data_dir`` and returns a result for every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tablewright.llm.decontamination import with_overlaps
from tablewright.llm.language import LanguageIdentifier, with_language
from tablewright.llm.pii.detection import fit_default_model, with_pii_spans
from tablewright.llm.pii.rules import RULE_ENTITY_TYPES
from tablewright.llm.scoring.context_mixing import ContextMixer
from tablewright.llm.scoring.unigrams import UnigramModel
from tablewright.llm.sharding import assign_shards, shard_for_key, with_slots
from tablewright.llm.similarity.embeddings import BinaryCodes, with_vector_components
from tablewright.llm.similarity.jaccard import (
    ShingleSimilarity,
    with_similarity_clusters,
)
from tablewright.llm.tokens.counting import count_tokens
from tablewright.llm.tokens.encoding import encode_texts
from tablewright.llm.tokens.vocabulary import Vocabulary, resolve_tokenizer_path
from tablewright.llm.toxicity.model import ToxicityModel, with_toxicity
from tablewright.operators.relational.joins import materialize_lookup
from tablewright.session import repartition_small_scan
from tablewright.sources.tables import read_with_inferred_schema

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_small_scan(
        read_with_inferred_schema(spark, data_dir, "documents").select(
            "doc_id", "text", *columns
        )
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _format_structs(structs: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields with colons and elements with commas."""
    return array_join(
        transform(
            structs, lambda struct: concat_ws(":", *[struct[name] for name in fields])
        ),
        ",",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the overlaps as item_id:start:end word ranges."""
    docs = with_overlaps(
        _read_documents(spark, data_dir),
        read_with_inferred_schema(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id",
        (size("overlaps") > 0).alias("contaminated"),
        size("overlaps").alias("n_items"),
        _format_structs("overlaps", "item_id", "start", "end").alias("overlaps"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, shard_count: int = 8
) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if the shard count grew by one."""
    manifest_df = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = with_slots(
        assign_shards(manifest_df, "doc_id", shard_count),
        ["doc_id", "size", "text_crc32"],
    )
    return sharded_df.withColumn(
        "grown_shard", shard_for_key("doc_id", shard_count + 1)
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    vocabulary = Vocabulary.from_json(
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    counts_df = count_tokens(_read_documents(spark, data_dir), vocabulary)
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def similar_documents(
    spark: SparkSession, data_dir: str, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near duplicates by word shingles, returning each document's cluster id and number of linked documents."""
    clustered_df = with_similarity_clusters(
        _read_documents(spark, data_dir), ShingleSimilarity(words, threshold)
    )
    return clustered_df.select("doc_id", "class_id", "n_links")


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Find each vector's cosine-similarity link count and connected component, marking the smallest id as kept."""
    vectors_df = read_with_inferred_schema(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    components_df = with_vector_components(
        vectors_df, BinaryCodes.fit(vectors_df, threshold=threshold)
    )
    is_representative = col("vec_id").eqNullSafe(col("component_id"))
    return components_df.select(
        "vec_id", "n_links", "component_id", is_representative.alias("kept")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _in_fold(3, 1)
    )
    model = LanguageIdentifier.fit(docs.filter(~col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability with context mixing and a unigram baseline, holding out a tenth."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(10, 0))
    train_df = docs.filter(~col("held_out"))
    baseline = UnigramModel.fit(train_df)
    mixer = ContextMixer.fit(train_df)
    train_tokens = lit(baseline.total).cast("long").alias("train_tokens")
    return baseline.score(docs, keep=["doc_id", "held_out"], rival=mixer).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "bits_per_byte",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = Vocabulary.from_ranks(
        resolve_tokenizer_path(RANKS_FILE, tokenizer_dir)
    )
    return encode_texts(
        _read_documents(spark, data_dir), vocabulary, decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels table, holding out a fifth of the documents."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(5, 0))
    labels_df = (
        read_with_inferred_schema(spark, data_dir, "labels")
        .filter(~_in_fold(5, 0))
        .select("doc_id", "toxic")
        .distinct()
    )
    scored_df = with_toxicity(
        docs, ToxicityModel.fit(docs.join(materialize_lookup(labels_df), "doc_id"))
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a digest of the rule-based matches."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return with_pii_spans(_read_documents(spark, data_dir), fit_default_model()).select(
        "doc_id",
        *map(count_rule_spans, RULE_ENTITY_TYPES),
        sha2(_format_structs(rule_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs("spans", "kind", "start", "end").alias("spans"),
    )
