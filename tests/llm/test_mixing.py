"""Tests for source mixing against pure-Python reference implementations of water-filling and sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import mixing, queries
from lapsewatch.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents,
    split_words,
    write_corpus,
)
from tests.support import settings

COLUMNS = {"size": "words", "quality": "quality", "identity": "id"}


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        level = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * level > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * level for source, weight in weights.items()
            }
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def test_sources_reach_their_capped_targets(spark, tmp_path):
    rng = random.Random(10)
    counts = {
        "hot": 900,
        "a": 300,
        "B": 4,
        "é": 120,
        "\uffff": 250,
        "🙂": 60,
        "": 200,
        None: 150,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        make_document(i, "w " * rng.randint(1, 40), source=source)
        for i, source in enumerate(sources)
    ]
    rows += [
        *make_documents(EDGE_CASE_TEXTS, 5_000),
        make_document(6_000, None, source="blank"),
        *[make_document(None, "a b")] * 2,
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = queries.source_mix(
            spark, write_corpus(tmp_path, documents=rows)
        ).collect()

    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    rows_by_source = defaultdict(list)
    for row in result:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )
    assert {row.copies for row in rows_by_source["B"]} == {3}


def test_sample_is_quality_weighted_prefix_of_key_order_regardless_of_partitioning(
    spark,
):
    docs_df = spark.range(6_000).selectExpr(
        "id",
        "if(id < 10, 'unlisted', 'web') AS source",
        "if(id = 11, NULL, 1 + id % 7) AS words",
        "CASE WHEN id < 20 THEN double('nan') WHEN id < 30 THEN NULL ELSE 1 + 3 * (id % 2) END AS quality",
        *(f"'mine' AS {name}" for name in ("key", "_last_key", "target", "copies")),
    )
    weights_df = create_small_dataframe(
        spark, [("web", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    columns = {role: F.col(name) for role, name in COLUMNS.items()}
    sampled = mixing.explode_epochs(
        mixing.mix_sources(docs_df.repartition(7), weights_df, **columns, share=0.1)
    ).collect()

    sorted_rows = (
        docs_df.filter("source = 'web'")
        .orderBy(mixing.log_sampling_key(F.col("id"), F.col("quality"), seed=0))
        .collect()
    )
    remaining_words, expected = sampled[0].target, []
    for row in sorted_rows:
        if (row.words or 0) >= 2 * remaining_words:
            break
        remaining_words -= row.words or 0
        expected.append(row.id)
    assert sorted(row.id for row in sampled) == sorted(expected) and min(expected) >= 30
    assert 0.74 < sum(row.quality == 4 for row in sampled) / len(sampled) < 0.84
    assert {(row.key, row["_last_key"], row.epoch) for row in sampled} == {
        ("mine", "mine", 1)
    }


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no_rows", "no_words"])
def test_source_mix_handles_empty_input(spark, tmp_path, texts):
    result_df = queries.source_mix(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    )
    assert [row[1:5] for row in result_df.collect()] == [(0, 0, 0.0, 0)] * len(texts)
