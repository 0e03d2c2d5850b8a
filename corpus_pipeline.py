"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the full output of the previous one. Outputs are written to Parquet and read back, so losing
an executor recomputes at most part of one stage, and intermediate results can be inspected afterwards. All stages
except the last preserve their input columns, and all of them accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.jobs import RANKS_FILE
from tablewright.llm.language import LanguageIdentifier, filter_by_language
from tablewright.llm.pii.detection import fit_default_model, redact
from tablewright.llm.similarity.jaccard import drop_near_duplicates
from tablewright.llm.tokens.encoding import encode_texts
from tablewright.llm.tokens.vocabulary import Vocabulary, resolve_tokenizer_path
from tablewright.session import repartition_small_scan
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import read_with_inferred_schema


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from ``lang``."""
    return filter_by_language(docs, LanguageIdentifier.fit(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact(docs, fit_default_model()).withColumn(
        "n_chars", length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` (empty for null); ``round_trips`` flags whether decoding restores it."""
    vocabulary = Vocabulary.from_ranks(resolve_tokenizer_path(RANKS_FILE))
    tokenized_df = encode_texts(docs, vocabulary, decode=True)
    round_trips = col("decoded") == coalesce("text", lit("")).cast("binary")
    return tokenized_df.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Without ``output_dir``, write under the shared output folder."""
    output_folder = OutputFolder.for_job(spark, "corpus_pipeline", output_dir)
    docs = repartition_small_scan(read_with_inferred_schema(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = output_folder.write_table(name, stage(spark, docs, sf_dir))
    return docs
