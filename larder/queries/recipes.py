"""Queries that recommend products for recipe requests."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import recipes
from larder.plans.answers import publish_recipe_recommendations
from larder.queries import tables
from larder.scale.workspace import new_scratch_path


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.load_with_products(spark, data_dir, "recipe_requests")


def recipe_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top products that match each recipe's country, ingredients and restrictions."""
    return publish_recipe_recommendations(
        *_load_inputs(spark, data_dir), new_scratch_path(spark, "recipe-answers")
    )


def recipe_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipe requests that are missing ingredients or a country, with the rejection reason."""
    return recipes.rejected_requests(tables.table(spark, data_dir, "recipe_requests"))


def recipe_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products for each recipe by a weighted score of ingredient match, description match and grade."""
    return recipes.recommend_weighted(*_load_inputs(spark, data_dir))


def recommend_by_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products from any country that contain most of each recipe's ingredients."""
    return recipes.recommend_by_ingredients(*_load_inputs(spark, data_dir))


def recipe_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to ten likely ingredient keywords from each recipe description."""
    return recipes.extract_description_keywords(
        tables.table(spark, data_dir, "recipe_requests")
    )


def recipe_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend products for each recipe using only its free-text description."""
    return recipes.recommend_from_description(*_load_inputs(spark, data_dir))


def recipe_shopping_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best eligible product and the number of eligible products for each recipe ingredient."""
    return recipes.shopping_list(*_load_inputs(spark, data_dir))
