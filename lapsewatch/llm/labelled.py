"""Bounded, reproducible document samples for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.columns import text_or_empty
from lapsewatch.sources.scratch import materialize


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_labelled: int, max_unlabelled: int = 0
) -> DataFrame:
    """Return a materialized (text, label) training sample.

    Samples by id hash up to `max_labelled` labelled documents, plus up to `max_unlabelled` from all documents.
    `labels` holds (doc_id, label); rows whose label is neither 0 nor 1 are ignored. Each id contributes
    one text, and duplicate texts are merged into one row with the mean of their labels.
    """

    def sample_by_hash(df: DataFrame, salt: str, max_rows: int) -> DataFrame:
        return df.orderBy(F.xxhash64(F.lit(salt), "doc_id"), "doc_id").limit(max_rows)

    ids = docs.select("doc_id").dropna().distinct()
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    labelled = sample_by_hash(
        valid_labels.join(ids, "doc_id"), "labelled", max_labelled
    )
    sampled = labelled.unionByName(
        sample_by_hash(ids, "any", max_unlabelled), allowMissingColumns=True
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    deduped = texts.groupBy("doc_id").agg(
        F.max(text_or_empty("text")).alias("text"), F.max("label").alias("label")
    )
    return materialize(deduped.groupBy("text").agg(F.avg("label").alias("label")))
