"""Queries that compare the products in each basket."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import baskets
from larder.queries import tables


def _load_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.load_with_products(spark, data_dir, "baskets")


def basket_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum of five nutrients for each basket."""
    return baskets.basket_nutrition(*_load_inputs(spark, data_dir))


def nutrient_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each basket's products by each of nine nutrients."""
    return baskets.nutrient_rankings(*_load_inputs(spark, data_dir))


def basket_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-energy, highest-energy and highest-protein products in each basket."""
    return baskets.basket_extremes(*_load_inputs(spark, data_dir))


def comparison_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine nutrients side by side for two to four products per basket."""
    return baskets.comparison_matrix(*_load_inputs(spark, data_dir))


def basket_healthier_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a better-graded substitute from the same category and markets for each product in a basket."""
    return baskets.find_healthier_swaps(*_load_inputs(spark, data_dir))
