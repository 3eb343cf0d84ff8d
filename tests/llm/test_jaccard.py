"""Tests for the Jaccard similarity join and its connected components against a brute-force reference."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from larder.llm import jaccard, queries, shingle_sets
from larder.llm.components import find_component_roots
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, run_duckdb_sql, collect_tuples


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts, width=5, threshold=Fraction(3, 4)):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    doc_shingles = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    pairs = combinations(enumerate(doc_shingles), 2)
    edges = [
        (src, dst)
        for (src, a), (dst, b) in pairs
        if a and len(a & b) >= threshold * len(a | b)
    ]
    roots = reference_connected_components(range(len(doc_shingles)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in enumerate(doc_shingles)
    ]


@pytest.fixture
def tangled(rng):
    """Generate clusters of incrementally edited texts, texts dominated by a shared passage, and exact threshold ties."""
    texts = [generate_words(rng, rng.randrange(1, 120)) for _ in range(25)]
    for _ in range(250):
        words = list(rng.choice(texts))
        position = rng.randrange(100)
        words[position : position + rng.randrange(2)] = generate_words(
            rng, rng.randrange(3)
        )
        texts.append(words)
    passage = generate_words(rng, 60)
    unique_words = [f"w{i}" for i in range(30)]
    texts += [
        generate_words(rng, rng.randrange(12))
        + passage
        + generate_words(rng, rng.randrange(12))
        for _ in range(60)
    ]
    texts += [unique_words[i : i + 11] for i in range(20)]
    rng.shuffle(texts)
    return [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É b",
        "é b",
        "x " * 9,
        "x\n" * 5,
        "x x x x",
    ]


@pytest.mark.parametrize("group_tokens", [jaccard.GROUP_TOKENS, 400])
def test_components_match_brute_force(spark, tangled, monkeypatch, group_tokens):
    if group_tokens < jaccard.GROUP_TOKENS:
        monkeypatch.setattr(shingle_sets, "_MOST_BUCKET_BYTES", 20_000)
        monkeypatch.setattr(jaccard, "_PASS_GROWTH", 4)
        monkeypatch.setattr(shingle_sets, "_MOST_TASKS", 2)
    actual = jaccard.near_duplicates(
        create_documents(spark, tangled).repartition(4), group_tokens=group_tokens
    )
    assert collect_tuples(actual) == [row[:3] for row in brute_force_clusters(tangled)]


@pytest.mark.usefixtures("large_table_plans")
def test_counts_edges_with_custom_width_and_threshold(spark, tangled):
    actual = jaccard.near_duplicates(
        create_documents(spark, tangled), 3, 0.6, count_links=True, group_tokens=1_000
    )
    assert collect_tuples(actual) == brute_force_clusters(tangled, 3, Fraction(3, 5))


def test_large_cluster_avoids_all_pairs_comparison(spark, rng, monkeypatch):
    base_words = generate_words(rng, 300)
    original_compare = jaccard.TokenGroupMatrix._compare
    pair_counts = []

    def compare_spy(matrix, blocks):
        pair_counts.append(
            blocks.selectExpr("sum(size(queries) * size(members))").first()[0] or 0
        )
        return original_compare(matrix, blocks)

    monkeypatch.setattr(jaccard.TokenGroupMatrix, "_compare", compare_spy)
    texts = [
        " ".join([*base_words[: i % 300], f"edit{i}", *base_words[i % 300 :]])
        for i in range(3_000)
    ]
    actual = jaccard.near_duplicates(create_documents(spark, texts), group_tokens=8_000)
    assert (
        set(collect_tuples(actual, "component_id")) == {(0,)}
        and sum(pair_counts) < len(texts) ** 2 / 20
    )


def test_deduplication_keeps_one_id_per_cluster_and_preserves_columns(spark, rng):
    long_text = " ".join(generate_words(rng, 800_000))
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (None, "a"),
        (7, "a"),
        (7, "a"),
        (8, "A"),
        (8, "A"),
        (1, None),
        (2, ""),
    ]
    corpus = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
        )
    )
    deduplicated = jaccard.drop_near_duplicates(corpus)
    assert (
        collect_tuples(deduplicated, "doc_id")
        == [(None,), (1,), (2,), (3,), (7,), (7,)]
        and deduplicated.dtypes == corpus.dtypes
    )
    assert_conflicting_columns_preserved(deduplicated)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_corpus_and_empty_texts(spark, texts):
    assert collect_tuples(jaccard.near_duplicates(create_documents(spark, texts))) == [
        (doc_id, 0, doc_id) for doc_id in range(len(texts))
    ]


def test_finds_components_of_chain_and_star_graphs_across_tasks(spark, rng):
    chain = rng.sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        *((0, leaf) for leaf in range(50)),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = find_component_roots(
        create_df(spark, "node long, root long", edges), links_per_task=120
    )
    assert collect_tuples(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_sql(
        queries.get_reference_sql("near_duplicate_classes"), data_dir
    )
    assert_same_rows(queries.near_duplicate_classes(spark, data_dir), expected)
