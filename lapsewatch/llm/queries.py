"""Queries that run each corpus operator with its production settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`pages` (page_id, url) and `embeddings` (vec_id, embedding). Results are narrow reports with one row per input
row; texts and token ids are replaced by their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import (
    bpe,
    fertility,
    mixing,
    near_duplicates,
    neighbours,
    pii,
    quality,
    toxicity,
    url_rules,
)
from lapsewatch.llm.columns import create_literal_df
from lapsewatch.llm.labelled import in_fold
from lapsewatch.llm.transducers import ID_BYTES
from lapsewatch.sources.scratch import materialize

# Site policy as (verdict, host, path).
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

# For each classifier: (number of folds, held-out fold) and the decision threshold.
QUALITY_HOLDOUT, QUALITY_THRESHOLD = (4, 2), 0.7
TOXICITY_HOLDOUT, TOXICITY_THRESHOLD = (5, 0), 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, folder: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    """Read one column of the labels table as (doc_id, label), excluding the held-out fold."""
    return (
        read_table(spark, folder, "labels")
        .filter(~in_fold(*holdout))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, folder, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        (F.length("packed_ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by site policy, falling back to unwanted-content patterns if no site rule matches."""
    site_rules_df = url_rules.compile_site_rules(
        create_literal_df(spark, SITE_RULES, "verdict string, host string, path string")
    )
    rules_df = site_rules_df.unionByName(url_rules.unwanted_content_rules(spark))
    verdicts_df = url_rules.apply_url_rules(
        read_table(spark, folder, "pages"), rules_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "pattern")


def fertility_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each document as kept or rejected based on length, repetition and tokeniser fertility."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts_df = fertility.apply_quality_rules(read_table(spark, folder, "documents"))
    reasons = F.array_join("out_of_band", ",").alias("out_of_band")
    return verdicts_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "script", reasons
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a digest for `pii.CERTAIN_KINDS`."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(kinds: tuple[str, ...]) -> Column:
        spans_by_kind = F.concat(*map(filter_by_kind, kinds))
        return F.array_join(
            F.transform(
                spans_by_kind,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return pii.find_spans(docs, pii.fit_span_model(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.CERTAIN_KINDS
        ),
        F.sha2(format_spans(pii.CERTAIN_KINDS), 256).alias("base_sha256"),
        format_spans(pii.KIND_NAMES).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, using at most three epochs."""
    docs = read_table(spark, folder, "documents")
    text = F.col("text")
    metrics = {
        "size": mixing.word_count(text),
        "quality": mixing.prose_quality_weight(text),
        "identity": F.xxhash64("doc_id", text),
    }
    metrics_df = materialize(
        docs.withColumns(metrics).select("doc_id", "source", *metrics)
    )
    weights = mixing.assign_round_robin_weights(metrics_df, SOURCE_WEIGHTS)
    mixed_df = mixing.mix_sources(
        metrics_df, weights, **{name: F.col(name) for name in metrics}
    )
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, flagging those held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, folder, "toxic", TOXICITY_HOLDOUT)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), TOXICITY_HOLDOUT, TOXICITY_THRESHOLD
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=2
    ).drop("text_hash")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality, flagging those held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    network = quality.fit_quality_network(
        docs, read_training_labels(spark, folder, "quality", QUALITY_HOLDOUT)
    )
    return _select_predictions(
        quality.score_quality(docs, network), QUALITY_HOLDOUT, QUALITY_THRESHOLD
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each vector whose id is divisible by 20."""
    vectors_df = read_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def _select_predictions(
    scored_df: DataFrame, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        in_fold(*holdout).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
