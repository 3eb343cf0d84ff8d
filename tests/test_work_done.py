"""Tests for the number of candidate pairs searches generate, which result comparisons alone cannot verify."""

import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, when

from larder.operators import browse, fulltext, recipes, related, search
from larder.operators.content import ContentIndex
from larder.operators.seeds import as_seeds
from larder.operators.vectors import ServingModel
from larder.queries import tables
from larder.scale import settings
from larder.scale.batch import RequestBatch
from larder.schema import PRODUCT_SCHEMA, RECIPE_REQUEST_SCHEMA, SEARCH_REQUEST_SCHEMA
from tests.support import create_df, physical_plan, session_settings, collect_tuples

UNLIMITED_RESULTS = 2**31 - 1


@pytest.fixture(scope="module")
def shelf(spark):
    rng = random.Random(1)
    common_fields = {
        "ingredients_text": "milk",
        "allergens": "en:milk",
        "countries_tags": ["en:spain"],
        "main_category": "x",
    }
    rows = [
        {
            **common_fields,
            "code": f"{i:03d}",
            "nutriscore_grade": rng.choice("bcd"),
            "fat_100g": 1.0 + i,
            "packaging": "box",
        }
        for i in range(300)
    ]
    return create_df(spark, PRODUCT_SCHEMA, rows)


@pytest.fixture
def pair_counts(monkeypatch):
    counts = []
    pair_through = RequestBatch.pair_through

    def record_pair_count(*args):
        pairs_df = pair_through(*args)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(RequestBatch, "pair_through", record_pair_count)
    return counts


def with_index(operator):
    return lambda requests_df, products_df: operator(
        requests_df, products_df, fulltext.TextIndex.build(products_df, [])
    )


NO_MATCH_RECIPE_FILTERS = [
    {"grades": ["z"]},
    {"diets": ["vegan"]},
    {"exclude_allergens": ["milk"]},
    {"packaging_preference": "tin"},
]
NO_MATCH_CASES = {
    "faceted": (
        with_index(fulltext.faceted_search),
        [{"grade": "z"}, {"max_fat": "0.5"}, {"min_proteins": "0"}],
    ),
    "fulltext": (
        with_index(fulltext.fulltext_search),
        [{"grade": "z", "query_text": "milk"}],
    ),
    "advanced": (
        search.advanced_search,
        [{"grades": ["z"]}, {"min_grade": "a"}, {"packaging_preference": "tin"}],
    ),
    "weighted": (recipes.recommend_weighted, NO_MATCH_RECIPE_FILTERS),
    "recipe": (recipes.recommend, NO_MATCH_RECIPE_FILTERS),
}


@pytest.mark.parametrize("name", NO_MATCH_CASES)
def test_filters_with_no_matches_generate_no_candidate_pairs(
    spark, shelf, pair_counts, name
):
    operator, filter_sets = NO_MATCH_CASES[name]
    countries = ["en:spain"[start:end] for start in (0, 1) for end in range(3, 9)]
    queries = [
        {**filters, "country": country, "ingredients": ["milk"]}
        for filters in filter_sets
        for country in countries
    ]
    rows = [{**query, "request_id": i} for i, query in enumerate(queries)]
    if name == "fulltext":
        rows = [{**row, "grade": row["country"]} for row in rows]
    schema = (
        RECIPE_REQUEST_SCHEMA
        if filter_sets is NO_MATCH_RECIPE_FILTERS
        else SEARCH_REQUEST_SCHEMA
    )
    assert operator(
        create_df(spark, schema, rows), shelf
    ).isEmpty() and pair_counts == [0]


def test_unlimited_request_preserves_limit_pushdown_for_other_requests(spark, shelf):
    rows = [
        {"request_id": 1, "country": "spain", "max_results": UNLIMITED_RESULTS},
        {"request_id": 2, "country": "en:"},
    ]
    result_df = browse.browse_by_country(
        create_df(spark, SEARCH_REQUEST_SCHEMA, rows), shelf
    )
    assert re.search(r"WindowGroupLimit.*, 50, Partial", physical_plan(result_df))
    assert collect_tuples(result_df.groupBy("request_id").count()) == [
        (1, 300),
        (2, 50),
    ]


def test_unlimited_category_seed_does_not_increase_join_fanout_for_other_seeds(
    shelf, monkeypatch
):
    joined_dfs, join_sized = [], related.join_sized
    monkeypatch.setattr(
        related,
        "join_sized",
        lambda *args: joined_dfs.append(join_sized(*args)) or joined_dfs[-1],
    )
    seeds_df = as_seeds(shelf, 2).withColumn(
        "max_results", when(col("seed_code") == "007", UNLIMITED_RESULTS).otherwise(2)
    )
    assert (
        related.same_category(seeds_df, shelf).count() == 299 + 299 * 2
        and joined_dfs[-1].count() == 300 + 299 * 3
    )


@pytest.mark.usefixtures("compiled_code")
def test_cells_scanned_per_seed_grow_sublinearly_with_catalog_size(
    spark, data_root, stop_words, monkeypatch
):
    probe_counts = []
    score_cells = ContentIndex._scored

    def record_probe_count(index, cells_df, *args):
        probe_counts.append(cells_df.select(explode("blocks")).count())
        return score_cells(index, cells_df, *args)

    monkeypatch.setattr(ContentIndex, "_scored", record_probe_count)
    cells_per_seed = []
    for scale_factor in ("sf0.01", "sf0.1"):
        products_df = tables.products(spark, str(data_root / scale_factor))
        seeds_df = as_seeds(products_df.orderBy(F.hash("code")).limit(100), 10)
        with session_settings(spark, {settings.CELL_ROWS.key: 32}):
            ContentIndex.build(
                products_df, ServingModel.fit(products_df, stop_words)
            ).nearest(seeds_df)
        cells_per_seed.append(sum(probe_counts[-2:]) / 100)
    assert (
        cells_per_seed[1] < 5 * cells_per_seed[0]
        and cells_per_seed[1] * 32 < 0.15 * products_df.count()
    )
