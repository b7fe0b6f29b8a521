"""Toxicity scoring with weak supervision.

Lexicons and patterns act as labelling functions (voters) on every document. A generative label model learns
their accuracies and correlations from vote pattern counts, and a linear classifier over terms is trained on its
posteriors. Manual labels are optional: they are used to learn extra lexicons and to anchor the label model.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import Adam, to_list_array, sigmoid
from lapsewatch.llm.columns import text_or_empty
from lapsewatch.llm.label_model import LabelModel, fit_label_model
from lapsewatch.llm.labelled import sample_training_texts
from lapsewatch.llm.minhash import build_shingle_sets
from lapsewatch.llm.toxicity_voters import (
    LEXICONS,
    PATTERNS,
    compute_votes,
    find_features,
    extract_terms,
)
from lapsewatch.llm.workers import slices, with_computed_columns
from lapsewatch.sources.package import ship_package
from lapsewatch.sources.scratch import materialize, create_small_dataframe

# Terms learned from manual labels are assigned round-robin to this many voters.
# The total number of voters bounds the number of vote patterns collected to the driver.
LEARNED_LEXICONS = 4

# A term is predictive if its precision on toxic texts and its log-likelihood ratio against the base rate
# pass these thresholds.
_MIN_PRECISION, _MIN_EVIDENCE = 0.6, 12.0

_SHINGLE_WORDS = 4
_STEPS, _LEARNING_RATE, _PENALTY = 400, 0.3, 0.01

# Fraction of features randomly dropped at each step, so that a term's weight does not rely on co-occurring terms.
_DROPOUT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, their label model and a linear classifier (one weight per pattern and term, plus a bias)."""

    voters: tuple[str, ...]
    label_model: LabelModel
    vocabulary: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic. Features are binary and not normalized by text length."""
        text_idx, feature_idx = find_features(texts, self.vocabulary)
        return sigmoid(
            np.bincount(text_idx, self.weights[feature_idx], len(texts)) + self.bias
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 20_000,
    max_unlabelled: int = 10_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs` and `labels` (doc_id, label). `labels` may be empty; label 1 means toxic.

    The label model is fitted on the votes of all documents. The learned lexicons and the classifier are
    fitted on at most `max_labelled` labelled and `max_unlabelled` additional texts, and each adds at most
    `max_terms` terms. Feature indices are collected to the driver, never the texts. Null labels and null ids
    are excluded from training, and conflicting labels for the same text are averaged.
    """
    ship_package(docs.sparkSession)
    sample_df = _drop_near_duplicates(
        sample_training_texts(docs, labels, max_labelled, max_unlabelled)
    )
    lexicons = {name: terms.split() for name, terms in LEXICONS.items()}
    seed_terms = {term for terms in lexicons.values() for term in terms}
    learned_terms = [
        term
        for term in _select_predictive_terms(sample_df.dropna(), "label", max_terms)
        if term not in seed_terms
    ]
    lexicons |= {
        f"learned_{i + 1}": learned_terms[i::LEARNED_LEXICONS]
        for i in range(LEARNED_LEXICONS)
    }
    voters = (*PATTERNS, *lexicons)

    sample_df = materialize(_with_votes(sample_df, lexicons))
    label_model = _fit_weighted_label_model(
        _with_votes(docs.select("text"), lexicons), sample_df.dropna(), len(voters)
    )

    sample_df = _with_posteriors(sample_df, label_model).select(
        "text", F.coalesce("label", "posterior").alias("target")
    )
    vocabulary = tuple(
        sorted(
            seed_terms | set(_select_predictive_terms(sample_df, "target", max_terms))
        )
    )
    return ToxicityModel(
        voters, label_model, vocabulary, *_fit_classifier(sample_df, vocabulary)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that the whole `text` is toxic.

    Null and empty texts score like texts with no matches. All rows are kept, and identical texts get identical scores.
    """
    text = text_or_empty("text")
    return with_computed_columns(
        docs, text, lambda texts: {"score": model.probabilities(texts)}, "score double"
    )


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Deduplicate texts by label and minimum shingle.

    Otherwise many copies of one toxic text would make all of its rare words look predictive.
    """

    def compute_min_shingles(texts: pa.Array) -> dict:
        return {
            "least": [
                shingles[:1].tobytes()
                for shingles in build_shingle_sets(texts, _SHINGLE_WORDS)
            ]
        }

    keyed_df = with_computed_columns(
        sample_df, F.col("text"), compute_min_shingles, "least binary"
    )
    return materialize(
        keyed_df.groupBy("least", "label")
        .agg(F.max("text").alias("text"))
        .drop("least")
    )


def _with_votes(docs: DataFrame, lexicons: Mapping[str, Sequence[str]]) -> DataFrame:
    text = text_or_empty("text")
    return with_computed_columns(
        docs,
        text,
        lambda texts: {"votes": compute_votes(texts, lexicons)},
        "votes long",
    )


def _unpack_votes(votes: np.ndarray, num_voters: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(num_voters) & 1).astype(bool)


def _fit_weighted_label_model(
    corpus_df: DataFrame, labelled_df: DataFrame, num_voters: int
) -> LabelModel:
    """Fit the label model, giving labelled rows the same total weight as the corpus so they anchor it at any size."""
    votes_df = corpus_df.select("votes").unionByName(
        labelled_df.select("votes", "label"), allowMissingColumns=True
    )
    patterns = (
        votes_df.groupBy(*votes_df.columns)
        .count()
        .toArrow()
        .sort_by([(name, "ascending") for name in votes_df.columns])
    )
    labels = np.asarray(patterns["label"].fill_null(np.nan))
    counts = np.asarray(patterns["count"]).astype(float)
    is_labelled = ~np.isnan(labels)
    counts[is_labelled] *= counts[~is_labelled].sum() / max(
        counts[is_labelled].sum(), 1
    )
    return fit_label_model(
        _unpack_votes(np.asarray(patterns["votes"]), num_voters), counts, labels
    )


def _with_posteriors(sample_df: DataFrame, model: LabelModel) -> DataFrame:
    """Add `posterior`. Distinct vote patterns are collected and broadcast; the sample size bounds their number."""
    patterns = np.asarray(sample_df.select("votes").distinct().toArrow()["votes"])
    rows = zip(
        patterns.tolist(),
        model.posterior(_unpack_votes(patterns, len(model.parents))).tolist(),
        strict=True,
    )
    return sample_df.join(
        F.broadcast(
            create_small_dataframe(
                sample_df.sparkSession, rows, "votes long, posterior double"
            )
        ),
        "votes",
    )


def _select_predictive_terms(
    sample_df: DataFrame, target_col: str, max_terms: int
) -> list[str]:
    """Return the terms strongly associated with toxic texts, by descending log-likelihood ratio."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy()
            for texts in slices(batch["text"]):
                terms = extract_terms(texts)
                slice_labels = labels[: len(texts)]
                labels = labels[len(texts) :]
                doc_freq = np.bincount(terms.index, minlength=len(terms.distinct))
                toxic_freq = np.bincount(
                    terms.index, slice_labels[terms.text], len(doc_freq)
                ).astype(np.int64)
                yield pa.record_batch(
                    {"term": terms.distinct, "texts": doc_freq, "toxic": toxic_freq}
                ).filter(doc_freq > 0)

    binarized_df = sample_df.select(
        "text", (F.col(target_col) >= 0.5).cast("int").alias("toxic")
    )
    base_rate = binarized_df.agg(F.avg("toxic")).first()[0]
    if not base_rate or base_rate == 1:
        return []
    counts_df = binarized_df.mapInArrow(
        count_terms, "term string, texts long, toxic long"
    )
    counts_df = counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    num_toxic = F.col("toxic")
    num_clean = F.col("texts") - F.col("toxic")
    precision = F.col("toxic") / F.col("texts")
    llr = num_toxic * F.log(precision / base_rate) + F.coalesce(
        num_clean * F.log((1 - precision) / (1 - base_rate)), F.lit(0)
    )
    predictive_df = counts_df.filter(
        (precision > max(_MIN_PRECISION, base_rate)) & (llr >= _MIN_EVIDENCE)
    )
    return [
        row.term
        for row in predictive_df.orderBy(llr.desc(), "term").limit(max_terms).collect()
    ]


def _fit_classifier(
    sample_df: DataFrame, vocabulary: Sequence[str]
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft targets. Weights are non-negative, so padding a text cannot lower its score."""

    def extract_features(texts: pa.Array) -> dict:
        text_idx, feature_idx = find_features(texts, vocabulary)
        return {
            "features": to_list_array(
                feature_idx, np.bincount(text_idx, minlength=len(texts))
            )
        }

    # Decimal sums and a fixed order make the fit independent of partitioning.
    target_sum = (
        F.sum(F.col("target").cast("decimal(12, 9)")).cast("double").alias("toxic")
    )
    features_df = with_computed_columns(
        sample_df, F.col("text"), extract_features, "features array<long>"
    )
    grouped_df = features_df.groupBy("features").agg(
        F.count("*").alias("texts"), target_sum
    )
    table = (
        grouped_df.withColumn("order", F.xxhash64("features"))
        .toArrow()
        .sort_by("order")
    )
    feature_lists = table["features"].combine_chunks()
    counts = np.asarray(table["texts"])
    target_sum = np.asarray(table["toxic"])
    row_idx = np.asarray(pc.list_parent_indices(feature_lists))
    feature_idx = np.asarray(feature_lists.flatten())

    weights = np.zeros(len(PATTERNS) + len(vocabulary))
    bias = np.array([-3.0])
    optimiser = Adam(weights, bias)
    rng = np.random.default_rng(0)
    for step in range(_STEPS):
        keep_mask = rng.random(len(feature_idx)) >= _DROPOUT
        errors = (
            counts
            * sigmoid(
                np.bincount(row_idx, weights[feature_idx] * keep_mask, len(counts))
                + bias
            )
            - target_sum
        )
        gradients = (
            np.bincount(feature_idx, errors[row_idx] * keep_mask, len(weights))
            + _PENALTY * weights
        )
        optimiser.step(
            _LEARNING_RATE * (1 - step / _STEPS), gradients, errors.sum(keepdims=True)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
