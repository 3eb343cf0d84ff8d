"""Tests comparing multi-index nearest-neighbor search with brute-force search."""

import math

import numpy as np
import pytest

from larder.llm import queries
from larder.llm.multi_index import Codebooks, MultiIndex
from larder.queries.tables import table
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf, 1.0],
    [1.0, 2.0, 3.0],
]


def recall(results_df, vectors):
    """Validate each query's ranks and scores, and return the mean recall@10."""
    recalls = []
    for query_id, neighbors in (
        results_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert neighbors["score"].tolist() == pytest.approx(
            distances[neighbors["vec_id"]], abs=1e-12
        )
        assert neighbors.sort_values(["score", "vec_id"])["rank"].tolist() == list(
            range(1, 11)
        )
        recalls.append(
            neighbors["vec_id"].isin(np.argsort(distances, kind="stable")[:10]).mean()
        )
    return np.mean(recalls)


def test_traversal_visits_each_cell_once_in_summed_distance_order():
    vectors = np.random.default_rng(0).normal(size=(500, 7))
    codebooks = Codebooks.fit(vectors, 9)
    cells = list(codebooks.traverse(vectors[0]))
    assert (
        cells
        == np.argsort(np.add.outer(*codebooks.distances(vectors[0])).ravel()).tolist()
    )
    assert cells[0] == codebooks.cells(vectors)[0]


def test_clustered_vectors_need_few_candidates(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(60, 16))[rng.integers(60, size=6_000)]
        + rng.normal(size=(6_000, 16)) / 5
    )
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = MultiIndex.build(vectors_df, training_rows=2_000)
    queries_df = vectors_df.where("vec_id % 30 = 0")
    num_candidates = index.candidates_for(queries_df, audited=50)
    assert index.entries.count() == 6_000 and num_candidates < 300
    assert recall(index.search(queries_df, candidates=num_candidates), vectors) >= 0.9


@pytest.mark.usefixtures("large_table_plans")
def test_skewed_cell_is_sharded_and_ties_break_by_lowest_id(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 5))
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    results_df = MultiIndex.build(vectors_df, shard_rows=50).search(
        vectors_df.where("vec_id % 20 = 0"), candidates=600, block_queries=8
    )
    assert recall(results_df, vectors) == 1


def test_ignores_invalid_and_duplicate_rows(spark):
    base_rows = [
        (1, [3.0, 4.0]),
        (2, [3.0, 0.0]),
        (2, [3.0, 0.0]),
        (3, [0.0, 4.0]),
        (None, [3.0, 4.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_df(
            spark, VECTOR_SCHEMA, base_rows + list(enumerate(INVALID_VECTORS, 10))
        )
    )
    assert collect_tuples(MultiIndex.build(vectors_df).search(vectors_df)) == [
        (1, 1, 3, 3.0),
        (1, 2, 2, 4.0),
        (2, 1, 1, 4.0),
        (2, 2, 3, 5.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, 5.0),
    ]


@pytest.mark.parametrize("vectors", [[], [(1, [2.0])]])
def test_search_returns_no_rows_without_neighbors(spark, vectors):
    assert (
        MultiIndex.build(create_df(spark, VECTOR_SCHEMA, vectors))
        .search(create_df(spark, VECTOR_SCHEMA, [(1, [2.0])]))
        .isEmpty()
    )


def test_nearest_embeddings_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = np.array(
        [
            vector
            for _, vector in collect_tuples(
                table(spark, data_dir, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    results_df = queries.nearest_embeddings(spark, data_dir).checkpoint()
    assert (
        results_df.count() == len(vectors) // 10 and recall(results_df, vectors) >= 0.9
    )
