"""Streaming queries that replay a full table in micro-batches, with a restart in between."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.operators.loading import SUMMARY_FIELDS
from larder.operators.tfidf import INGREDIENT_TFIDF_SETTINGS, TfidfModel
from larder.plans import serving
from larder.plans.models import build_text_index, load_model, save_model
from larder.queries import tables
from larder.scale.workspace import new_scratch_path
from larder.schema import FEED_SCHEMA, LOOKUP_SCHEMA, RECIPE_REQUEST_SCHEMA
from larder.streaming import feed, requests
from larder.streaming.runner import replay

_SCHEMAS = {
    "product_feed": FEED_SCHEMA,
    "product_lookups": LOOKUP_SCHEMA,
    "recipe_requests": RECIPE_REQUEST_SCHEMA,
}


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    job: Callable[..., DataFrame],
    against: object,
) -> DataFrame:
    work_dir = new_scratch_path(spark, name)
    source_df = tables.table(spark, data_dir, name)
    return replay(
        source_df,
        _SCHEMAS[name],
        f"{work_dir}/inbox",
        lambda stream: job(stream, against, work_dir),
    )


def stream_catalog_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new products from the feed into the catalog exactly once, and return the inserted rows."""
    inserted = _replay_table(
        spark,
        data_dir,
        "product_feed",
        feed.insert_new_products,
        tables.create_catalog_copy(spark, data_dir),
    )
    return inserted.select(
        "code", "feed_id", "sent_at", *SUMMARY_FIELDS, "countries_tags"
    )


def stream_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a persisted text index from the feed, then run the search requests against it."""
    catalog = tables.create_catalog_copy(spark, data_dir)
    index_path = new_scratch_path(spark, "text-index")
    build_text_index(catalog.products(), tables.stop_words(spark, data_dir), index_path)
    merged = _replay_table(
        spark,
        data_dir,
        "product_feed",
        partial(feed.merge_and_index, index_path=index_path),
        catalog,
    )
    return serving.search(
        tables.table(spark, data_dir, "search_requests"), merged, index_path
    )


def stream_dimension_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update category and brand counts as the feed adds products."""
    return _replay_table(
        spark,
        data_dir,
        "product_feed",
        feed.count_dimensions,
        tables.products(spark, data_dir),
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of feed messages, missing codes, existing codes and unparseable energy values."""
    return _replay_table(
        spark,
        data_dir,
        "product_feed",
        feed.monitor_load,
        tables.products(spark, data_dir),
    )


def stream_vectorize_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingredient vectors for incoming products using a saved TF-IDF model fitted on the catalog."""
    model_path = new_scratch_path(spark, "ingredient-model")
    model = INGREDIENT_TFIDF_SETTINGS.fit(
        tables.products(spark, data_dir), tables.stop_words(spark, data_dir)
    )
    save_model(spark, model, model_path)
    return _replay_table(
        spark,
        data_dir,
        "product_feed",
        feed.vectorize_messages,
        load_model(spark, TfidfModel, model_path),
    )


def stream_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup count, miss count and most requested missing identifier for each hour."""
    return _replay_table(
        spark,
        data_dir,
        "product_lookups",
        requests.watch_lookup_misses,
        tables.products(spark, data_dir),
    )


def stream_recipe_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products to recipe requests as they arrive."""
    results = _replay_table(
        spark,
        data_dir,
        "recipe_requests",
        requests.answer_recipes,
        tables.products(spark, data_dir),
    )
    return results.select(
        "request_id", "rank", "code", "match_score", "relevance_score"
    )
