"""Queries that train and apply text, vector, clustering and classification models on the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from larder.functions.arrays import array_sum, l2_norm
from larder.operators import learning, segments, tfidf
from larder.operators.features import usable_products
from larder.operators.learning import Classifier
from larder.operators.vectors import explode_features
from larder.plans import models as jobs
from larder.plans.features import preprocess_ingredients
from larder.queries import tables
from larder.scale.workspace import new_scratch_path


def ingredient_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the dump's English ingredients and summarise each row's TF-IDF vector."""
    scratch_dir = new_scratch_path(spark, "ingredients")
    dump_path = tables.table_path(data_dir, "product_dump")
    stop_words = tables.stop_words(spark, data_dir)
    return preprocess_ingredients(
        spark, dump_path, f"{scratch_dir}/processed.parquet", scratch_dir, stop_words
    ).select(
        "code",
        "product_name",
        "nutriscore_grade",
        "categories_list",
        "ingredients_doc",
        size("term_weights").alias("term_count"),
        array_sum("term_weights").alias("weight_sum"),
        l2_norm("term_weights").alias("weight_norm"),
    )


def content_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a unit vector of text, nutrition, label and allergen features for each usable product."""
    path = tables.table_path(data_dir, "products")
    stop_words = tables.stop_words(spark, data_dir)
    return explode_features(
        jobs.train_content_model(
            spark, path, new_scratch_path(spark, "content-model"), stop_words
        )
    )


def serving_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's serving vector: unigram and bigram TF-IDF, and six scaled nutrition values."""
    products = tables.products(spark, data_dir)
    stop_words = tables.stop_words(spark, data_dir)
    return explode_features(
        jobs.build_serving_features(
            products, stop_words, new_scratch_path(spark, "serving-model")
        )
    )


def text_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return each usable product's unigram weights, with its name and category."""
    products = tables.products(spark, data_dir)
    stop_words = tables.stop_words(spark, data_dir)
    features, lookup = jobs.export_text_model(
        products, stop_words, new_scratch_path(spark, "text-model")
    )
    return features.join(lookup, "code").select(
        "code",
        explode("features").alias("term", "weight"),
        "product_name",
        "main_category",
    )


def content_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content model's 2,000 terms with their counts and inverse document frequencies."""
    usable_df = usable_products(tables.products(spark, data_dir))
    return tfidf.CONTENT_TFIDF_SETTINGS.fit(
        usable_df, tables.stop_words(spark, data_dir)
    ).vocabulary(spark)


def content_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each usable product's unnormalised TF-IDF weights over the content model's vocabulary."""
    usable_df = usable_products(tables.products(spark, data_dir))
    return tfidf.term_weights(
        usable_df,
        tfidf.CONTENT_TFIDF_SETTINGS.fit(usable_df, tables.stop_words(spark, data_dir)),
    )


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF using feature hashing with 2,000 buckets, so no vocabulary is needed."""
    return tfidf.hashed_tfidf(
        tables.products(spark, data_dir), tables.stop_words(spark, data_dir)
    )


def nutrition_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to one of eight nutrition segments."""
    return segments.nutrition_segments(tables.products(spark, data_dir))


def _save_and_reload(spark: SparkSession, classifier: Classifier) -> Classifier:
    """Save and reload the classifier so that its predictions match those of any later job that loads it."""
    path = new_scratch_path(spark, "classifier")
    classifier.save(spark, path)
    return Classifier.load(spark, path)


def grade_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's grade from its nutrients."""
    products = tables.products(spark, data_dir)
    return learning.predict_grades(
        products, _save_and_reload(spark, learning.fit_grade_classifier(products))
    )


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product into one of the 20 largest categories using its name and ingredients."""
    products = tables.products(spark, data_dir)
    return learning.predict_categories(
        products, _save_and_reload(spark, learning.fit_category_classifier(products))
    )


def allergen_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probabilities of nine allergens for each product, using packaging checks as training labels."""
    checks, products = tables.load_with_products(spark, data_dir, "allergen_checks")
    return learning.predict_allergens(
        products,
        _save_and_reload(spark, learning.fit_allergen_classifier(checks, products)),
    )
