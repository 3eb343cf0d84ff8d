"""Queries for product features, dietary checks and scores."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import features, numeric
from larder.plans import features as jobs
from larder.queries import tables
from larder.scale.workspace import new_scratch_path


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the feature table: filtered text, nine allergen flags and the health score."""
    return jobs.export_feature_table(
        spark,
        tables.table_path(data_dir, "products"),
        new_scratch_path(spark, "features"),
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute list lengths, energy ratios and classes, and ten standardised numeric features."""
    return jobs.export_scaled_features(
        tables.products(spark, data_dir), new_scratch_path(spark, "scaled-features")
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven nutrients per product, imputing missing values with approximate medians."""
    return jobs.impute_with_report(
        tables.products(spark, data_dir), new_scratch_path(spark, "imputation")
    )


def nutrition_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a unit vector of seven nutrients for each usable product."""
    return numeric.nutrition_vectors(
        features.usable_products(tables.products(spark, data_dir))
    )


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot indices of four categorical columns for each usable product."""
    return numeric.one_hot_categories(
        features.usable_products(tables.products(spark, data_dir))
    )


def diet_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each product against the excluded keywords of four diets."""
    return features.check_diet_compliance(tables.products(spark, data_dir))


def healthy_allergen_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with a health score of at least 7 and none of five common allergen flags."""
    return features.filter_healthy_allergen_free(tables.products(spark, data_dir))


def parse_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse up to 20 cleaned ingredient names for each product."""
    return features.parse_ingredients(tables.products(spark, data_dir))


def extract_allergens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the known allergens that each product declares."""
    return features.extract_allergens(tables.products(spark, data_dir))


def nutriscore_compute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Nutri-Score points and grade for each dump row."""
    return features.nutriscore_from_text(tables.table(spark, data_dir, "product_dump"))


def sustainability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sustainability score from 0 to 100 for each product."""
    return features.sustainability_scores(tables.products(spark, data_dir))
