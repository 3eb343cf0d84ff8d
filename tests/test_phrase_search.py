"""Tests for stemmed search with phrases and negation, using a catalog small enough to verify by hand."""

import pytest

from larder.operators.fulltext import TextIndex, phrase_search
from larder.queries.search import phrase_request_search, stemmed_phrase_search
from larder.schema import PRODUCT_SCHEMA, SEARCH_REQUEST_SCHEMA
from tests.support import create_df, collect_tuples

SAMPLE_PRODUCTS = [
    {
        "code": "1",
        "product_name": "Dark chocolate cookies",
        "ingredients_text": "flour, roasted nuts, sugar, butter",
    },
    {"code": "2", "product_name": "Chocolate cookie", "ingredients_text": "dark sugar"},
    {
        "code": "3",
        "product_name": "CRÈME brûlée",
        "ingredients_text": "eggs, sugar-free syrup",
    },
    {"code": "4", "product_name": "Very dark", "ingredients_text": "chocolate"},
    {"code": "5"},
]
# Maps each query to its expected product codes, concatenated in rank order.
EXPECTED = {
    "cookie": "21",
    "COOKIES": "21",
    "roasting": "1",
    "cremes": "3",
    "brûlée": "3",
    "egg nut": "31",
    '"dark chocolate"': "1",
    "“dark chocolate”": "1",
    '"creme brulee" chocolate': "3",
    '"dark chocolate" "dark sugar"': "",
    "chocolate -nut": "42",
    'chocolate -"dark sugar"': "41",
    "sugar-free": "321",
    '"unclosed cookie': "21",
    "-chocolate": "",
    "the": "",
    None: "",
}


@pytest.fixture(scope="module")
def found(spark):
    products = create_df(spark, PRODUCT_SCHEMA, SAMPLE_PRODUCTS)
    requests = [
        {"request_id": i, "query_text": query} for i, query in enumerate(EXPECTED)
    ]
    index = TextIndex.build(products, ["the", "very"], stemmed=True)
    results = collect_tuples(
        phrase_search(
            create_df(spark, SEARCH_REQUEST_SCHEMA, requests), products, index
        )
    )
    return {
        query: "".join(code for request_id, _, code, _ in results if request_id == i)
        for i, query in enumerate(EXPECTED)
    }


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_ranking(found, query):
    assert found[query] == EXPECTED[query]


@pytest.mark.parametrize("query", [stemmed_phrase_search, phrase_request_search])
def test_results_are_ranked_without_gaps(spark, odd_dir, query):
    results = query(spark, odd_dir).toPandas().sort_values("rank")
    assert len(results) > 0
    for _, hits in results.groupby("request_id"):
        assert hits["rank"].tolist() == list(range(1, len(hits) + 1))
        assert hits["code"].is_unique and hits["score"].round(9).is_monotonic_decreasing
