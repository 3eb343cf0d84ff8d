"""Jobs that export feature tables and samples, each with a JSON manifest."""

import logging
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from larder.functions.text import split_list
from larder.operators import cleaning, features, numeric, quality
from larder.operators.tfidf import INGREDIENT_TFIDF_SETTINGS, english_stop_words
from larder.scale.ranking import with_running_total
from larder.scale.workspace import repartition_small_input
from larder.schema import string_schema
from larder.sources import files, storage

logger = logging.getLogger(__name__)

MANIFEST_FILENAME = "manifest.json"
PREVIEW_ROWS = 50_000
# Dump columns used as input to ingredient preprocessing.
PREPROCESSED_FIELDS = (
    "code",
    "product_name",
    "categories_en",
    "ingredients_text_en",
    "nutriscore_grade",
)


def read_products(
    spark: SparkSession, path: str, fallback_path: str | None = None
) -> DataFrame:
    """Read a product table from Parquet or CSV and conform it to the catalog schema."""
    return cleaning.conform_to_product_schema(
        files.read_table(spark, path, fallback_path)
    )


def write_manifest(spark: SparkSession, directory: str, **entries: object) -> None:
    """Log a job's output metadata and write it to a timestamped manifest in ``directory``."""
    logger.info("%s: %s", directory, entries)
    manifest = {
        **entries,
        "processing_date": datetime.now(UTC).isoformat(timespec="seconds"),
    }
    storage.write_json_document(spark, f"{directory}/{MANIFEST_FILENAME}", manifest)


def read_manifest(spark: SparkSession, directory: str) -> dict:
    """Read the manifest written by :func:`write_manifest`."""
    return storage.read_json_document(spark, f"{directory}/{MANIFEST_FILENAME}")


def export_feature_table(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the engineered features to ``features.csv`` under ``output_path`` and return them."""
    storage.validate_output_path(spark, input_path, f"{output_path}/features.csv")
    products = read_products(spark, input_path)
    features_df = features.engineered_features(products)
    files.write_csv(features_df, f"{output_path}/features.csv")
    write_manifest(
        spark,
        output_path,
        rows=products.count(),
        columns=len(features_df.columns),
        features=features_df.columns,
    )
    return features_df


def export_scaled_features(
    products: DataFrame, output_path: str, preview_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return scaled features for all products and write the first ``preview_rows`` by code to ``preview.csv``."""
    features_df = numeric.scaled_features(products)
    preview = features_df
    total_rows = features_df.count()
    feature_cols = features_df.drop("code").columns
    if total_rows > preview_rows:
        # Filter on a cutoff code: limit() would send up to preview_rows rows from every partition to a single task.
        first_codes = with_running_total(
            features_df.select("code"), [], ["code"]
        ).filter(f"running_total <= {preview_rows}")
        preview = features_df.filter(
            col("code") <= first_codes.select(F.max("code")).first()[0]
        )
    files.write_csv(preview.orderBy("code"), f"{output_path}/preview.csv")
    write_manifest(
        products.sparkSession,
        output_path,
        total_rows=total_rows,
        total_features=len(feature_cols),
        new_features=feature_cols,
    )
    return features_df


def preprocess_ingredients(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    model_path: str,
    stop_words: tuple[str, ...] | None = None,
) -> DataFrame:
    """Overwrite a Parquet table with the dump's English ingredient tokens, category lists and TF-IDF vectors.

    The vocabulary is saved to ``model.json`` under ``model_path``, along with a manifest that records
    the input's null counts. Returns the written table.
    """
    storage.validate_output_path(spark, input_path, output_path)
    input_df = cleaning.select_columns(
        files.read_parquet(spark, input_path), PREPROCESSED_FIELDS
    )
    null_counts = quality.null_report(input_df)
    cleaned_df = (
        input_df.transform(
            cleaning.drop_incomplete, ["product_name", "ingredients_text_en"]
        )
        .transform(cleaning.conform, string_schema(PREPROCESSED_FIELDS))
        .transform(cleaning.rename_aliases)
        .transform(cleaning.lowercase_text)
        .transform(cleaning.fill_defaults, ["nutriscore_grade"])
    )
    model = INGREDIENT_TFIDF_SETTINGS.fit(
        cleaned_df, english_stop_words() if stop_words is None else stop_words
    )
    processed_df = model.transform(repartition_small_input(cleaned_df)).withColumns(
        {
            "categories_list": split_list("categories"),
            "ingredients_doc": array_join("tokens", " "),
        }
    )
    output_df = files.write_parquet(processed_df, output_path)
    storage.write_json_document(spark, f"{model_path}/model.json", asdict(model))
    write_manifest(
        spark,
        model_path,
        rows=model.document_count,
        vocabulary_size=len(model.terms),
        nulls=null_counts,
    )
    return output_df


def impute_with_report(products: DataFrame, report_path: str) -> DataFrame:
    """Impute missing nutrients with approximate medians and record the medians in a manifest."""
    medians = numeric.approximate_medians(products)
    write_manifest(products.sparkSession, report_path, medians=medians)
    return numeric.impute_nutrients(products, medians)


def export_sample(
    products: DataFrame, output_path: str, target_size: int = 3_000
) -> DataFrame:
    """Write a deterministic sample to ``sample.parquet``, record its size and return the written table."""
    sample = files.write_parquet(
        quality.sample_catalog(products, target_size), f"{output_path}/sample.parquet"
    )
    write_manifest(
        products.sparkSession,
        output_path,
        sample_size=sample.count(),
        target_size=target_size,
    )
    return sample
