"""Tests for toxicity scoring on held-out documents and the label model on simulated votes. Toxic text is synthetic."""

import random
import zlib

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.label_model import fit_label_model
from lapsewatch.llm.toxicity import fit_toxicity_model, score_toxicity
from lapsewatch.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    make_documents,
    prose,
    write_corpus,
)

LISTED_TERMS = ["idiot", "Moron,", "SCUM!!", "pathetic", "loser", "shut up"]
UNLISTED_TERMS = ["zorblat", "quaxim", "vrünk"]


def make_labelled_corpus(
    toxic_terms: list[str], least: int
) -> tuple[list[str], list[int]]:
    rng = random.Random(11)
    y_true = [int(rng.random() < 0.15) for _ in range(800)]
    texts = [
        " ".join(
            [prose(rng, 40), *rng.sample(toxic_terms, label * rng.randint(least, 3))]
        )
        for label in y_true
    ]
    long_text = prose(rng, 20_000)
    return [*texts, long_text, f"{long_text} idiot scum", *EDGE_CASE_TEXTS], [
        *y_true,
        0,
        1,
        *[0] * len(EDGE_CASE_TEXTS),
    ]


def test_held_out_predictions_ignore_flipped_labels(spark, tmp_path):
    texts, y_true = make_labelled_corpus(LISTED_TERMS + UNLISTED_TERMS, least=1)
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(len(texts))
    ]
    labels = [
        (doc_id, None, y_true[doc_id] ^ held_out[doc_id]) for doc_id in range(600)
    ]
    rows = [*make_documents(texts), *[make_document(None, "zorblat", None, None)] * 2]
    labels += [*labels[:9], (None, 1, 1), (700, 1, None), (10**6, 1, 1)]
    result = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=rows, labels=labels)
    ).collect()
    assert [row.held_out for row in result] == [*held_out, False, False]
    assert [row.predicted for row in result] == [*y_true, 1, 1]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )


def test_trains_classifier_from_weak_supervision_only(spark):
    texts, y_true = make_labelled_corpus(LISTED_TERMS, least=2)
    docs = make_dataframe(spark, make_documents(texts), clashing="score label votes")
    model = fit_toxicity_model(
        docs, create_small_dataframe(spark, [], "doc_id long, label int")
    )
    rows = score_toxicity(docs, model).collect()
    assert (
        np.mean(
            [
                (row.score >= 0.5) == label
                for row, label in zip(rows, y_true, strict=True)
            ]
        )
        > 0.98
    )
    assert {(row.label, row.votes) for row in rows} == {("mine", "mine")}


def test_label_model_recovers_precisions_without_double_counting_correlated_votes():
    rng = np.random.default_rng(12)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.where(
        y_true[:, None],
        [0.7, 0.6, 0.6, 0.5, 0.5, 0.1],
        [0.01, 0.02, 0.01, 0.02, 0.05, 0.1],
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 4] & (rng.random(len(y_true)) < 0.9)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.positive_share == pytest.approx(0.2, abs=0.02)
    assert model.precisions == pytest.approx(
        [y_true[fired].mean() for fired in votes.T], abs=0.04
    )
    assert [
        sorted(pair) for pair in enumerate(model.parents) if pair[0] != pair[1]
    ] == [[4, 6]]
    single_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0, 0], [0, 0, 0, 0, 1, 0, 1]], bool)
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.03)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.toxicity_scores(spark, write_corpus(tmp_path)).collect() == []
