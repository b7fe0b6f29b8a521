"""Tests for approximate nearest neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.hash_forest import HashForest
from lapsewatch.llm.neighbours import find_nearest_neighbours
from tests.llm.corpus import make_dataframe, write_corpus


def find_exact_neighbours(vectors: np.ndarray, query_id: int, k: int) -> list[int]:
    ranked_ids = np.argsort(-(vectors * vectors[query_id]).sum(axis=1), kind="stable")
    return ranked_ids[ranked_ids != query_id][:k].tolist()


def test_recall_with_unnormalized_and_duplicate_vectors(spark, tmp_path):
    rng = np.random.default_rng(20)
    vectors = (
        (rng.standard_normal((3_000, 32)) * rng.uniform(0.5, 2, (3_000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    data_dir = write_corpus(tmp_path, embeddings=enumerate(vectors.tolist()))
    result = (
        queries.embedding_neighbours(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["query_id", "rank"])
    )

    dot_products = (vectors[result.query_id] * vectors[result.vec_id]).sum(axis=1)
    np.testing.assert_allclose(result.score, dot_products, rtol=1e-12)
    assert list(result["rank"]) == list(range(1, 21)) * 150
    assert result.equals(
        result.sort_values(
            ["query_id", "score", "vec_id"], ascending=[True, False, True]
        )
    )
    hits = [
        np.isin(find_exact_neighbours(vectors, query_id, 20), group.vec_id)
        for query_id, group in result.groupby("query_id")
    ]
    assert np.mean(hits) >= 0.95


def test_hash_forest_scores_few_candidates_on_clustered_vectors():
    rng = np.random.default_rng(21)
    vectors = rng.standard_normal((100, 64)).repeat(
        40, axis=0
    ) + 0.4 * rng.standard_normal((4_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = HashForest(np.arange(4_000), vectors, trees=64, seed=0)
    query_ids = range(0, 4_000, 100)
    hits = [
        np.isin(
            find_exact_neighbours(vectors, query_id, 10),
            forest.search(query_id, vectors[query_id], keys, 10, 0.95)[0],
        )
        for query_id, keys in zip(
            query_ids, forest.keys(vectors[query_ids]), strict=True
        )
    ]
    assert np.mean(hits) >= 0.95 and forest.vectors_scored < 0.05 * len(
        query_ids
    ) * len(vectors)


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (5, [1.0, 0.0]),
        (3, [1.0]),
        (4, [-1.0, -1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 1.0],
        [-float("inf"), 1.0],
    ]
    df = make_dataframe(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [5.0, 5.0])],
        "embeddings",
        clashing="shard score rank",
    )
    result = find_nearest_neighbours(
        df, df.where("vec_id = 0 OR vec_id >= 10"), k=20
    ).collect()
    assert sorted(map(tuple, result)) == [
        (0, 1, 3, 1.0),
        (0, 2, 5, 1.0),
        (0, 3, 4, -3.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, tmp_path, rows):
    assert (
        queries.embedding_neighbours(
            spark, write_corpus(tmp_path, embeddings=rows)
        ).collect()
        == []
    )
