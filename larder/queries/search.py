"""Product search and lookup queries."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import browse, fulltext, lookups, search
from larder.operators.fulltext import TextIndex
from larder.operators.tfidf import english_stop_words
from larder.plans.models import build_text_index
from larder.queries import tables
from larder.scale.workspace import new_scratch_path
from larder.sources.files import write_json


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.load_with_products(spark, data_dir, "search_requests")


def text_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the search index over name, ingredients, categories and brands, and return its postings."""
    products = tables.products(spark, data_dir)
    stop_words = tables.stop_words(spark, data_dir)
    return build_text_index(
        products, stop_words, new_scratch_path(spark, "text-index")
    ).postings


def fulltext_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most relevant products for each full-text search request."""
    requests, products = _load_inputs(spark, data_dir)
    return fulltext.fulltext_search(
        requests,
        products,
        TextIndex.build(products, tables.stop_words(spark, data_dir)),
    )


def stemmed_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run full-text search with stemming, accent folding, quoted phrases and negation."""
    requests, products = _load_inputs(spark, data_dir)
    return fulltext.phrase_search(
        requests,
        products,
        TextIndex.build(products, english_stop_words(), stemmed=True),
    )


def phrase_request_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the requests that use phrase search syntax against a persisted stemmed index."""
    requests, products = tables.load_with_products(spark, data_dir, "phrase_requests")
    index = build_text_index(
        products,
        tables.stop_words(spark, data_dir),
        new_scratch_path(spark, "stems"),
        stemmed=True,
    )
    return fulltext.phrase_search(requests, products, index)


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter products by each request's facets and nutrient ranges, ranking by relevance if it has query text."""
    requests, products = _load_inputs(spark, data_dir)
    return fulltext.faceted_search(
        requests,
        products,
        TextIndex.build(products, tables.stop_words(spark, data_dir)),
    )


def weighted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a phrase search that weights name matches above brand, category or ingredient matches."""
    return search.weighted_search(*_load_inputs(spark, data_dir))


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by keyword matches in name, category and brand, plus completeness."""
    return search.keyword_search(*_load_inputs(spark, data_dir))


def advanced_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter products by phrase, country, grades, allergens, packaging and category, without relevance ranking."""
    return search.advanced_search(*_load_inputs(spark, data_dir))


def sustainability_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most sustainable products for each request's origin and packaging preference."""
    return browse.sustainability_search(*_load_inputs(spark, data_dir))


def category_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in each requested main category."""
    return browse.browse_by_category(*_load_inputs(spark, data_dir))


def country_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products sold in each requested country."""
    return browse.browse_by_country(*_load_inputs(spark, data_dir))


def category_top_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-graded products in each requested category."""
    return browse.top_graded_by_category(*_load_inputs(spark, data_dir))


def category_top_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with the most complete data in each requested category."""
    return browse.most_complete_by_category(*_load_inputs(spark, data_dir))


def resolve_identifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each lookup's code, number, store id or alternative id to a product."""
    return lookups.resolve_identifiers(
        *tables.load_with_products(spark, data_dir, "product_lookups")
    )


def product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up product details by exact code and write them as JSON records."""
    details = lookups.product_details(
        *tables.load_with_products(spark, data_dir, "product_lookups")
    )
    return write_json(details, new_scratch_path(spark, "product-details"))
