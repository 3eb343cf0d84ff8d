"""Tests that compare each query with its brute-force reference SQL on tables containing edge-case rows."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.operators.seeds import as_seeds
from larder.operators.similarity import ingredient_vectors, nearest_products
from larder.queries.registry import all_queries, has_reference_sql, load_reference_sql
from tests.odd_tables import write_truncated_tables
from tests.support import assert_same_rows, physical_plan, run_duckdb_sql

QUERIES = all_queries()

# Together, these queries cover every salted join, join-based match, search pass and chunked window.
SIZE_DEPENDENT_QUERIES = [
    "keyword_search",
    "faceted_search",
    "advanced_search",
    "sustainability_search",
    "recipe_recommend",
    "recipe_weighted",
    "recipe_shopping_list",
    "healthier_alternatives",
    "recommend_by_strategy",
    "shared_attribute",
    "healthier_ladder",
    "market_scorecard",
    "one_hot_categories",
    "filter_values",
    "catalog_load_resume",
    "basket_healthier_swaps",
    "resolve_identifier",
    "text_index_build",
]


def assert_scalable(df):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", physical_plan(df)
    )


@pytest.fixture(autouse=True)
def check_intermediate_plans(spark, monkeypatch):
    """Check the plan before each checkpoint, since checkpointing truncates the lineage shown in the final plan."""
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def validate_and_checkpoint(df):
        assert_scalable(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_class, "checkpoint", validate_and_checkpoint)


def assert_query_matches_sql(spark, name, data_dir):
    result = QUERIES[name](spark, str(data_dir))
    assert_scalable(result)
    assert_same_rows(result, run_duckdb_sql(load_reference_sql(name), data_dir))


@pytest.mark.parametrize("name", [name for name in QUERIES if has_reference_sql(name)])
def test_query_matches_reference_sql(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_plan_matches_reference_sql(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.usefixtures("compiled_code")
@pytest.mark.parametrize(
    "name",
    ["recipe_recommend", "faceted_search", "engineered_features", "nutriscore_compute"],
)
def test_query_with_codegen_matches_reference_sql(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "catalog_stats",
        "coverage_stats",
        "data_quality",
        "packaging_analysis",
        "load_reconciliation",
        "feature_quality_report",
        "scaled_features",
        "similar_products",
        "recipe_recommend",
    ],
)
def test_empty_tables(spark, data_root, tmp_path, name):
    write_truncated_tables(data_root / "sf0.001", tmp_path, default=0)
    assert_query_matches_sql(spark, name, tmp_path)


@pytest.mark.parametrize(
    "name", ["serving_model_build", "content_similar", "hybrid_recommend"]
)
def test_catalog_too_small_for_serving_model(spark, data_root, tmp_path, name):
    write_truncated_tables(data_root / "sf0.001", tmp_path, products=99)
    assert_query_matches_sql(spark, name, tmp_path)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("recommend_by_strategy", "recommend_requests"),
        ("keyword_search", "search_requests"),
    ],
)
def test_max_results_accepts_int32_max(spark, data_root, tmp_path, name, table):
    write_truncated_tables(data_root / "sf0.001", tmp_path)
    requests = pq.read_table(tmp_path / f"{table}.parquet").drop_columns("max_results")
    max_results = pa.array([2**31 - 1] * len(requests), pa.int32())
    pq.write_table(
        requests.append_column("max_results", max_results),
        tmp_path / f"{table}.parquet",
    )
    assert_query_matches_sql(spark, name, tmp_path)


@pytest.mark.parametrize("name", ["content_tfidf", "fulltext_search"])
def test_large_stop_word_table(spark, data_root, tmp_path, name):
    write_truncated_tables(data_root / "sf0.001", tmp_path)
    words = ["sugar", "and", "organic", *(f"filler{i}" for i in range(12_000))]
    pq.write_table(pa.table({"word": words}), tmp_path / "stop_words.parquet")
    assert_query_matches_sql(spark, name, tmp_path)


def test_neighbor_limit_can_exceed_catalog_size(products, stop_words):
    seeds = as_seeds(products.filter("code = '7'"), 10**9)
    assert (
        nearest_products(seeds, ingredient_vectors(products, stop_words)).count()
        == products.count() - 1
    )
