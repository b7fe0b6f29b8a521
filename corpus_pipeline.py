"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, mask, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, regardless of name. Null and empty texts
are handled as each operator defines, and an empty input produces an empty result.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import bpe, mixing, near_duplicates, pii, quality
from lapsewatch.llm.queries import (
    QUALITY_HOLDOUT,
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    read_table,
    read_training_labels,
)
from lapsewatch.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _preserve_columns(stage: Stage) -> Stage:
    """Wrap a stage to return only its input columns, temporarily renaming extra columns to avoid collisions."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in DOCUMENT_COLUMNS else f"carried_{i}"
            for i, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


@_preserve_columns
def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and drop documents that score below the threshold."""
    model = quality.fit_quality_network(
        docs, read_training_labels(spark, sf_dir, "quality", QUALITY_HOLDOUT)
    )
    return quality.score_quality(docs, model).filter(
        F.col("score") >= QUALITY_THRESHOLD
    )


@_preserve_columns
def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return near_duplicates.drop_near_duplicates(docs)


@_preserve_columns
def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with its type, and update `n_chars` for modified texts."""
    masked_df = pii.mask_spans(pii.find_spans(docs, pii.fit_span_model(docs)))
    return masked_df.withColumn(
        "n_chars",
        F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars")),
    )


@_preserve_columns
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count."""
    mixed_df = mixing.mix_sources(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        size=mixing.word_count(F.col("text")),
        quality=mixing.prose_quality_weight(F.col("text")),
        identity=F.xxhash64("doc_id", "text"),
    )
    return mixing.explode_epochs(mixed_df)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row of the mixed corpus and return (doc_id, lang, source, n_tokens, token_ids)."""
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return bpe.encode(docs).select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
