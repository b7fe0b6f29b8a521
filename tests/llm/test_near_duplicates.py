"""Tests for near-duplicate detection and connected components against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import lookup, prefix_join, queries
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.lsh_forest import NODE_ROWS, dense_node_depths
from lapsewatch.llm.minhash import (
    SYMBOL_BITS,
    TREE_DEPTH,
    signatures,
    find_similar_pairs,
)
from lapsewatch.llm.near_duplicates import BLOCK_DOCUMENTS, drop_near_duplicates
from lapsewatch.sources.scratch import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document,
    make_dataframe,
    make_documents,
    prose,
    write_corpus,
)
from tests.support import settings


def make_shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    shingles = [make_shingles(text, 2) for text in texts]
    pairs = ((a, b) for a, b in combinations(range(len(shingles)), 2) if shingles[a])
    edges = (
        (a, b)
        for a, b in pairs
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    )
    return [
        (i, len(shingles[i]), root, i == root)
        for i, root in find_connected_components(range(len(shingles)), edges).items()
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def test_duplicate_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(17)
    base_text = prose(rng, 100)
    passage = prose(rng, 60)
    chain = [prose(rng, 100)]
    variants = [
        apply_random_edits(rng, base_text, rng.randint(1, 7)) for _ in range(400)
    ]
    for _ in range(150):
        chain.append(apply_random_edits(rng, chain[-1], 5))
    texts = [
        *variants,
        *(apply_random_edits(rng, text, 5) for text in variants[:60]),
        *chain,
        *(f"{passage} {prose(rng, rng.randint(3, 40))}" for _ in range(150)),
        *[prose(rng, 30)] * 300,
        *(
            apply_random_edits(rng, text, n_edits)
            for text in [prose(rng, 20_000)]
            for n_edits in (0, 500)
        ),
        *[
            "a b c d e f",
            "a b c d e",
            "A B  c\td E F",
            "g h i j k",
            "g h i j",
            "É",
            "é",
            "Word",
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)

    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
    }
    with settings(spark, small_batch_conf):
        result = queries.near_duplicate_groups(
            spark, write_corpus(tmp_path, documents=make_documents(texts))
        ).collect()
    assert sorted(map(tuple, result)) == brute_force_duplicate_groups(texts)


def test_keeps_all_edges_when_unmatched_cluster_documents_exceed_block_size(
    spark, tmp_path
):
    rng = random.Random(20)
    template = prose(rng, 60)
    pages = [
        f"{template} {prose(rng, rng.randint(8, 10))}"
        for _ in range(BLOCK_DOCUMENTS + 400)
    ]
    texts = [
        *pages,
        *(apply_random_edits(rng, page, rng.randint(1, 4)) for page in pages[:100]),
        f"{template} {prose(rng, 6)}",
    ]
    rng.shuffle(texts)
    result = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    ).collect()
    assert sorted(map(tuple, result)) == brute_force_duplicate_groups(texts)


def test_finds_short_near_duplicates_among_many_longer_documents_with_shared_passage(
    spark, tmp_path
):
    def make_page(page_id: int, n_unique_words: int) -> str:
        return " ".join([passage, *(f"p{page_id}w{i}" for i in range(n_unique_words))])

    passage = " ".join(f"shared{i}" for i in range(101))
    texts = [
        make_page(0, 10),
        make_page(1, 10),
        make_page(2, 15),
        make_page(3, 16),
        *(make_page(i, 60) for i in range(4, 100_004)),
    ]
    result_df = queries.near_duplicate_groups(
        spark, write_corpus(tmp_path, documents=make_documents(texts))
    )
    assert result_df.count() == len(texts)
    assert sorted(map(tuple, result_df.filter("NOT kept").collect())) == [
        (1, 110, 0, False),
        (2, 115, 0, False),
    ]


@pytest.mark.parametrize(
    ("cell_rows", "broadcast_bytes"),
    [(prefix_join.CELL_ROWS, lookup.BROADCAST_BYTES), (3, 0)],
)
def test_prefix_join_alone_connects_all_similar_pairs(
    spark, monkeypatch, cell_rows, broadcast_bytes
):
    monkeypatch.setattr(prefix_join, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(22)
    passages = [prose(rng, 41) for _ in range(30)]
    texts = [
        *(f"{passage} {prose(rng, rng.randint(3, 11))}" for passage in passages * 10),
        "a b c d e f",
        "a b c d e",
    ]
    doc_signatures = signatures(pa.array(texts), 2)
    ids = range(len(texts))
    cluster_ids = [i % len(passages) if i < 3 * len(passages) else i for i in ids]
    rows = zip(
        ids,
        cluster_ids,
        doc_signatures["n_shingles"],
        doc_signatures["sketch"],
        texts,
        strict=True,
    )
    docs_df = create_small_dataframe(
        spark,
        rows,
        "doc_id long, family long, n_shingles long, sketch binary, text string",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        edges = prefix_join.find_prefix_edges(docs_df, 2, 80).collect()
    components = find_connected_components(ids, [*edges, *enumerate(cluster_ids)])
    assert all(
        components[doc_id] == components[root]
        for doc_id, _, root, _ in brute_force_duplicate_groups(texts)
    )
    assert len(set(components.values())) > 2 * len(passages)


@pytest.mark.parametrize(
    ("count", "probes"), [(1, 1), (2, 2), (5, 0), (300, 40), (300, 300)]
)
@pytest.mark.parametrize("min_percent", [20, 35, 100])
def test_jaccard_similarity_is_exact_for_rare_and_frequent_shingles(
    count, probes, min_percent
):
    samples = np.random.default_rng(21).zipf(1.4, (count, 40)).astype(np.uint64)
    shingles = [set(sample) for sample in samples.tolist()]
    pairs = product(range(probes), range(count))
    expected = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= min_percent * len(shingles[a] | shingles[b])
    ]
    assert (
        list(
            zip(
                *find_similar_pairs(list(map(np.unique, samples)), probes, min_percent),
                strict=True,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(18)
    first, second, third = (prose(rng, 200) for _ in range(3))
    expected_rows = [
        make_document(-5, first),
        make_document(1, second),
        make_document(1, third),
        make_document(None, first),
    ]
    expected_rows += make_documents([None, ""], 7)
    duplicate_rows = [
        make_document(2, apply_random_edits(rng, first, 2)),
        make_document(3, first.upper()),
        make_document(1, second),
        make_document(4, third),
    ]
    deduplicated_df = drop_near_duplicates(
        make_dataframe(
            spark,
            duplicate_rows + expected_rows,
            clashing="kept text_hash _text_hash digest",
        )
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(
        (*row, *["mine"] * 4) for row in expected_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.near_duplicate_groups(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("rows", [1, NODE_ROWS, NODE_ROWS + 1, 900])
def test_finds_deepest_dense_node_for_each_row(rows):
    symbols = np.random.default_rng(19).geometric(0.7, (rows, TREE_DEPTH))
    keys = np.sort(symbols @ (1 << SYMBOL_BITS * np.arange(TREE_DEPTH)))

    def compute_expected_depth(key: int) -> int:
        node_sizes = [
            ((keys ^ key) >> SYMBOL_BITS * suffix_len == 0).sum()
            for suffix_len in range(TREE_DEPTH)
        ]
        return sum(size > NODE_ROWS for size in node_sizes)

    assert dense_node_depths(keys).tolist() == list(map(compute_expected_depth, keys))


def test_contraction_finds_components_of_chain_and_star_graphs(spark):
    edges = [
        *((node, node + 1) for node in range(100)),
        *((500, leaf) for leaf in range(200, 400)),
        (-1, 900),
        (7, 6),
    ]
    components_df = connected_components(
        create_small_dataframe(
            spark, [*edges, (1_000, 1_000), (1, None)], "a long, b long"
        ),
        task_edges=30,
    )
    assert dict(components_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
