"""Helpers for reading tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators.tfidf import stop_word_list
from larder.plans.catalog import Catalog
from larder.scale.workspace import new_scratch_path
from larder.sources.files import read_parquet


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table by name."""
    return read_parquet(spark, table_path(data_dir, table_name))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog."""
    return table(spark, data_dir, "products")


def load_with_products(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    """Read the named table and the product catalog it references."""
    return table(spark, data_dir, table_name), products(spark, data_dir)


def stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Read the stop words used in text processing."""
    return stop_word_list(table(spark, data_dir, "stop_words"))


def create_catalog_copy(spark: SparkSession, data_dir: str) -> Catalog:
    """Create a writable catalog initialized from the products table."""
    return Catalog(spark, new_scratch_path(spark, "catalog")).start_from(
        products(spark, data_dir)
    )
