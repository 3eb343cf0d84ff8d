"""Jobs that fit a model, save it to a directory and write its output for every product.

A model directory contains ``model.json``, ``manifest.json`` and Parquet tables. Model size is bounded by
the vocabulary size, regardless of the size of the catalog.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from larder import __version__
from larder.functions.text import fill_null_text
from larder.operators.content import ContentIndex
from larder.operators.features import usable_products
from larder.operators.fulltext import TextIndex
from larder.operators.search import keyword_diversity
from larder.operators.tfidf import EXPORT_TFIDF_SETTINGS, TfidfModel
from larder.operators.vectors import ContentModel, ServingModel
from larder.plans.features import (
    MANIFEST_FILENAME,
    read_manifest,
    read_products,
    write_manifest,
)
from larder.scale.workspace import checkpoint, repartition_small_input
from larder.sources import files, storage
from larder.sources.keyed_table import KeyedTable

logger = logging.getLogger(__name__)

Model = TypeVar("Model", TfidfModel, ContentModel, ServingModel)
_MODEL_LOAD_ERRORS = (
    OSError,
    ValueError,
    KeyError,
    TypeError,
    AnalysisException,
    Py4JJavaError,
)
# Explicit schemas avoid a schema inference job when reading the search index tables.
_INDEX_SCHEMAS = {
    "postings": "term string, code string, term_count int, product_length int, df long",
    "lengths": "code string, product_length int",
}


def save_model(spark: SparkSession, model: Model, model_path: str) -> None:
    """Save a model under ``model_path``, overwriting any existing one."""
    storage.write_json_document(spark, f"{model_path}/model.json", asdict(model))


def load_model(spark: SparkSession, model_class: type[Model], model_path: str) -> Model:
    """Load the model saved under ``model_path``."""
    return model_class.from_dict(
        storage.read_json_document(spark, f"{model_path}/model.json")
    )


def train_content_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    stop_words: Sequence[str],
    fallback_path: str | None = None,
) -> DataFrame:
    """Fit the content model on the usable products, then write and return their vectors, one row per code."""
    products = usable_products(read_products(spark, input_path, fallback_path))
    save_model(spark, ContentModel.fit(products, stop_words), model_path)
    # Compute the vectors from the saved model so that any later job that loads it can reproduce them.
    model = load_model(spark, ContentModel, model_path)
    vectors = files.write_parquet(
        model.features(products), f"{model_path}/features.parquet"
    )
    write_manifest(
        spark,
        model_path,
        version=__version__,
        products=model.text.document_count,
        vocabulary_size=len(model.text.terms),
        feature_blocks=ContentModel.BLOCKS,
        mean_completeness=products.select(avg("completeness")).first()[0],
    )
    logger.info(
        "content model %s is ready", read_manifest(spark, model_path)["version"]
    )
    return vectors


def load_or_build_serving_model(
    products: DataFrame, stop_words: Sequence[str], model_path: str
) -> ServingModel | None:
    """Load the saved serving model, or fit and save a new one if it is missing or unreadable."""
    spark = products.sparkSession
    try:
        return load_model(spark, ServingModel, model_path)
    except _MODEL_LOAD_ERRORS as error:
        logger.info("building the serving model, as none could be loaded: %s", error)
    model = ServingModel.fit(products, stop_words)
    if model:
        save_model(spark, model, model_path)
    return model


def build_serving_features(
    products: DataFrame, stop_words: Sequence[str], model_path: str
) -> DataFrame:
    """Write and return each product's serving vector. Returns no rows if the catalog is too small to fit a model."""
    model = load_or_build_serving_model(products, stop_words, model_path)
    if model is None:
        return files.create_local_df(
            products.sparkSession, [], "code string, features map<string, double>"
        )
    return files.write_parquet(
        model.features(products), f"{model_path}/features.parquet"
    )


def load_content_index(spark: SparkSession, model_path: str) -> ContentIndex | None:
    """Load the vector index saved with a serving model, or return ``None`` if it does not exist."""
    if not storage.exists(spark, f"{model_path}/cells.json"):
        return None
    vectors, cells = (
        files.read_parquet(spark, f"{model_path}/{name}.parquet")
        for name in ("vectors", "cells")
    )
    return ContentIndex(
        vectors, cells, **storage.read_json_document(spark, f"{model_path}/cells.json")
    )


def build_content_index(
    products: DataFrame, stop_words: Sequence[str], model_path: str
) -> None:
    """Rebuild the saved vector index from ``products``. Writes nothing if there are too few to fit a model."""
    is_new_model = not storage.exists(products.sparkSession, f"{model_path}/model.json")
    if model := load_or_build_serving_model(products, stop_words, model_path):
        # Only reuse the document count of a new model; a saved one may have been fitted on different products.
        product_count = model.text.document_count if is_new_model else None
        index_attrs = vars(ContentIndex.build(products, model, product_count)).copy()
        metadata_path = f"{model_path}/cells.json"
        # Invalidate the metadata while the tables are rewritten so that an interrupted build is never served.
        storage.write_json_document(products.sparkSession, metadata_path, {})
        for name in ("vectors", "cells"):
            files.write_parquet(index_attrs.pop(name), f"{model_path}/{name}.parquet")
        storage.write_json_document(products.sparkSession, metadata_path, index_attrs)


def ensure_content_index(
    products: DataFrame, stop_words: Sequence[str], model_path: str
) -> None:
    """Run :func:`build_content_index` only if the saved index is missing or unreadable."""
    try:
        if load_content_index(products.sparkSession, model_path):
            return
    except _MODEL_LOAD_ERRORS as error:
        logger.info("the saved vectors are unreadable: %s", error)
    build_content_index(products, stop_words, model_path)


def export_text_model(
    products: DataFrame, stop_words: Sequence[str], model_path: str
) -> tuple[DataFrame, DataFrame]:
    """Fit and save a unigram model on the usable products. Returns the written feature and lookup tables."""
    usable_df = usable_products(products)
    model = EXPORT_TFIDF_SETTINGS.fit(usable_df, stop_words)
    save_model(products.sparkSession, model, model_path)
    features = model.transform(repartition_small_input(usable_df)).select(
        "code", model.weighted_terms().alias("features")
    )
    lookup = usable_df.select(
        "code",
        *(
            fill_null_text(name).alias(name)
            for name in ("product_name", "main_category")
        ),
    )
    return (
        files.write_parquet(features, f"{model_path}/features.parquet"),
        files.write_parquet(lookup, f"{model_path}/lookup.parquet"),
    )


def evaluate_keyword_search(products: DataFrame, model_path: str) -> DataFrame:
    """Measure the diversity of keyword search results and record the mean in the model's manifest."""
    spark = products.sparkSession
    diversity = checkpoint(keyword_diversity(products))
    manifest = (
        read_manifest(spark, model_path)
        if storage.exists(spark, f"{model_path}/{MANIFEST_FILENAME}")
        else {}
    )
    manifest["mean_diversity"] = diversity.select(F.max("mean_diversity")).first()[0]
    write_manifest(spark, model_path, **manifest)
    return diversity


def build_text_index(
    products: DataFrame,
    stop_words: Sequence[str],
    index_path: str,
    stemmed: bool = False,
) -> TextIndex:
    """Rebuild the saved search index, with postings sorted by term, and return it."""
    spark = products.sparkSession
    index = TextIndex.build(products, stop_words, stemmed)
    files.write_sorted(
        index.with_frequencies(), f"{index_path}/postings.parquet", "term", "code"
    )
    files.write_parquet(index.lengths, f"{index_path}/lengths.parquet")
    metadata = {
        name: value
        for name, value in vars(index).items()
        if not isinstance(value, DataFrame)
    }
    storage.write_json_document(spark, f"{index_path}/index.json", metadata)
    if (changes := _index_changes_table(spark, index_path)).exists():
        changes.replace(changes.read().limit(0))
    return _load_base_index(spark, index_path)


def update_text_index(products: DataFrame, index_path: str) -> None:
    """Upsert only the given new or updated products into the search index. The operation is idempotent."""
    spark = products.sparkSession
    changes = _index_changes_table(spark, index_path)
    changes.upsert(_load_base_index(spark, index_path).changes_for(products))
    changes.compact_if_scattered()


def load_text_index(spark: SparkSession, index_path: str) -> TextIndex:
    """Load the saved search index with all incremental updates applied, for use with ``operators.fulltext``."""
    index = _load_base_index(spark, index_path)
    changes = _index_changes_table(spark, index_path)
    return index.with_changes(changes.read()) if changes.exists() else index


def _load_base_index(spark: SparkSession, index_path: str) -> TextIndex:
    postings, lengths = (
        spark.read.schema(schema).parquet(
            storage.first_existing(spark, f"{index_path}/{name}.parquet")
        )
        for name, schema in _INDEX_SCHEMAS.items()
    )
    return TextIndex(
        postings,
        lengths,
        **storage.read_json_document(spark, f"{index_path}/index.json"),
    )


def _index_changes_table(spark: SparkSession, index_path: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{index_path}/changes", ["code"], "code string, tokens array<string>"
    )
