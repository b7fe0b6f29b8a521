"""Document quality scoring with a byte-level convolutional network.

The network is trained on a bounded sample and shipped to the tasks, which score each full text in a single pass.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.byte_cnn import ByteNetwork, train
from lapsewatch.llm.columns import text_or_empty
from lapsewatch.llm.labelled import sample_training_texts
from lapsewatch.llm.workers import with_computed_columns


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 8_000,
    max_bytes: int = 64 << 20,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on full texts from `docs` using `labels` (doc_id, label), where 1 means high quality.

    Collects at most `max_documents` texts, totalling at most `max_bytes`. If the labels contain only one
    class, the network always predicts that class. With no labels, it always predicts high quality.
    Null labels and null ids are ignored, and conflicting labels for the same text are averaged.
    """
    sample_df = sample_training_texts(docs, labels, max_documents).withColumn(
        "draw", F.xxhash64("text")
    )
    sample_df = sample_df.filter(F.octet_length("text") <= max_bytes)
    lengths_df = sample_df.select("draw", F.octet_length("text").alias("bytes"))
    cumulative_df = lengths_df.withColumn(
        "filled", F.sum("bytes").over(Window.orderBy("draw"))
    )
    hash_cutoff = (
        cumulative_df.filter(F.col("filled") <= max_bytes).agg(F.max("draw")).first()[0]
    )
    rows = (
        sample_df.filter(F.col("draw") <= F.lit(hash_cutoff)).toArrow().sort_by("draw")
    )
    return train(rows["text"].combine_chunks(), np.asarray(rows["label"]), steps, seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add or replace `score`, the probability that the full `text` is high quality.

    Null or empty text is scored as one padding chunk. All rows are preserved, and identical texts get the same score.
    """
    text = text_or_empty("text")
    return with_computed_columns(
        docs,
        text,
        lambda texts: {"score": network.probabilities(texts)},
        "score double",
    )
