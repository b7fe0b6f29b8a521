"""Tests for the byte-level quality classifier: full-text coverage and accuracy on held-out documents."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    junk,
    make_documents,
    prose,
    write_corpus,
)


def test_held_out_predictions_ignore_flipped_labels(spark, tmp_path):
    rng = random.Random(14)
    y_true = [int(rng.random() < 0.8) for _ in range(600)]
    texts = [(prose if label else junk)(rng, rng.randint(40, 300)) for label in y_true]
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(texts))
    ]
    labels = [
        (doc_id, label ^ held_out[doc_id], None) for doc_id, label in enumerate(y_true)
    ]
    long_texts = [prose(rng, 50_000), prose(rng, 2_000) + " CLICK!! HERE!!" * 20_000]
    rows = [
        *make_documents([*texts, *long_texts, *EDGE_CASE_TEXTS]),
        *[make_document(None, texts[0], None, None)] * 2,
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[*labels, *labels[:9], (None, 0, 0), (600, None, 0)],
    )
    result = queries.quality_scores(spark, data_dir).collect()

    assert [row.held_out for row in result[:600]] == held_out
    assert (
        np.mean(
            [
                row.predicted == y_true[row.doc_id]
                for row in result[:600]
                if row.held_out
            ]
        )
        > 0.98
    )
    assert [row.predicted for row in result[600:602]] == [1, 0]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in result
    )
    assert (
        result[0].score == result[-1].score and result[602].score == result[603].score
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.quality_scores(spark, write_corpus(tmp_path)).collect() == []
