"""End-to-end tests for the corpus pipeline, from documents to tokens. The email address is synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from lapsewatch.llm import bpe
from lapsewatch.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    junk,
    make_documents,
    prose,
    split_words,
    write_corpus,
)


def run_all_stages(spark, docs, data_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [
        *(result.collect() for result in results[1:-1]),
        bpe.decode(results[-1]).collect(),
    ]


def test_applies_each_stage_and_preserves_extra_columns(spark, tmp_path):
    rng = random.Random(22)
    clean_docs = [
        make_document(doc_id, prose(rng, 150), source="ab"[doc_id % 3 == 0])
        for doc_id in range(200)
    ]
    pii_doc = make_document(200, f"{prose(rng, 150)} jo@example.com", source="b")
    duplicates = [
        make_document(201, clean_docs[5][1]),
        make_document(202, f"{clean_docs[6][1]} more"),
        clean_docs[7],
    ]
    low_quality_docs = make_documents([junk(rng, 150) for _ in range(80)], 300)
    labels = [
        (doc_id, int(doc_id < 300), 0) for doc_id, *_ in clean_docs + low_quality_docs
    ]
    docs = make_dataframe(
        spark,
        [*clean_docs, pii_doc, *duplicates, *low_quality_docs],
        clashing="score kept spans copies token_ids",
    )
    filtered, deduplicated, masked, mixed, encoded = run_all_stages(
        spark, docs, write_corpus(tmp_path, labels=labels)
    )

    assert sorted(row.doc_id for row in filtered) == sorted([*range(203), 7])
    assert sorted(row.doc_id for row in deduplicated) == list(range(201))
    redacted_doc = make_document(
        200, pii_doc[1].replace("jo@example.com", "[EMAIL]"), source="b"
    )
    assert sorted(row[:5] for row in masked) == [*clean_docs, redacted_doc]
    word_counts = Counter(row.source for row in mixed for _ in split_words(row.text))
    assert (word_counts["a"], word_counts["b"]) == pytest.approx(
        (10_050, 20_100), abs=76
    )
    assert {row[5:] for row in mixed} == {("mine",) * 5}
    assert Counter((row.doc_id, row.decoded) for row in encoded) == Counter(
        (row.doc_id, row.text) for row in mixed
    )


def test_edge_case_rows_pass_through_all_stages(spark, tmp_path):
    rows = [
        make_document(doc_id, text, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    ]
    encoded = bpe.decode(
        corpus_pipeline.run(spark, write_corpus(tmp_path, documents=rows))
    ).collect()
    assert Counter((row.doc_id, row.decoded) for row in encoded) == Counter(
        (row[0], row[1] or "") for row in rows
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
