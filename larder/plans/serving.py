"""Serve recommendations and search results from saved artifacts, without fitting models or building indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from larder.operators import filters, fulltext
from larder.operators.related import same_category
from larder.operators.seeds import as_seeds
from larder.operators.views import detail_view, display_columns, with_view
from larder.plans.models import load_content_index, load_text_index
from larder.scale.workspace import checkpoint
from larder.schema import SEARCH_REQUEST_SCHEMA
from larder.sources.files import create_request_df


def recommend(seeds: DataFrame, products: DataFrame, model_path: str) -> DataFrame:
    """Return each seed's nearest neighbours in the saved index, or same-category products if it has no vector.

    The ``source`` column is ``model`` or ``category`` accordingly. Products loaded after training have no
    vector, so they never affect model-based recommendations.
    """
    index = load_content_index(products.sparkSession, model_path)

    def recommend_by_category(fallback_seeds: DataFrame) -> DataFrame:
        fallback_cols = {
            "source": lit("category"),
            "similarity": lit(None).cast("double"),
        }
        return same_category(fallback_seeds, products).withColumns(fallback_cols)

    if index is None:
        results = recommend_by_category(seeds)
    else:
        indexed_seeds = index.look_up(seeds)
        # Without a checkpoint, Spark overestimates the seed count and scans the catalog to build a Bloom filter.
        unindexed_seeds = checkpoint(
            seeds.join(indexed_seeds.requests, "seed_code", "left_anti")
        )
        results = (
            index.search(indexed_seeds)
            .withColumn("source", lit("model"))
            .unionByName(recommend_by_category(unindexed_seeds))
        )
    enriched_df = with_view(
        checkpoint(results), products, display_columns("product_name")
    )
    return enriched_df.select(
        "seed_code", "rank", "code", "product_name", "source", "similarity"
    )


def recommend_one(
    products: DataFrame, model_path: str, code: str, max_results: int = 10
) -> DataFrame:
    """Run :func:`recommend` for a single product. Returns no rows if the code is unknown."""
    seed = as_seeds(products.filter(filters.has_code(code)), max_results)
    return recommend(seed, products, model_path).drop("seed_code").orderBy("rank")


def search(requests: DataFrame, products: DataFrame, index_path: str) -> DataFrame:
    """Run quick search requests against the saved full-text index and add product names to the results."""
    results = fulltext.fulltext_search(
        requests, products, load_text_index(products.sparkSession, index_path)
    )
    enriched_df = with_view(checkpoint(results), products, [col("product_name")])
    return enriched_df.select("request_id", "rank", "code", "product_name", "score")


def search_one(
    products: DataFrame, index_path: str, query_text: str, **fields: object
) -> DataFrame:
    """Run :func:`search` for a single query, optionally with a ``grade``, ``category``, ``brand`` or ``max_results``."""
    request = create_request_df(
        products.sparkSession, SEARCH_REQUEST_SCHEMA, query_text=query_text, **fields
    )
    return search(request, products, index_path).drop("request_id").orderBy("rank")


def get_product_details(products: DataFrame, code: str) -> DataFrame:
    """Return the detail view of a single product, or no rows if the code is unknown."""
    return products.filter(filters.has_code(code)).select("code", *detail_view())
