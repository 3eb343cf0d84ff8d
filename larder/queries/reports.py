"""Queries for catalog statistics and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import quality, stats
from larder.operators.features import usable_products
from larder.plans.features import export_sample
from larder.plans.models import evaluate_keyword_search
from larder.queries import tables
from larder.scale.workspace import new_scratch_path
from larder.sources.files import write_json


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the home page report as JSON and return it: catalog size, categories and mean nutrients."""
    return write_json(
        stats.catalog_stats(tables.products(spark, data_dir)),
        new_scratch_path(spark, "catalog-stats"),
    )


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest main categories with their mean nutrition score."""
    return stats.category_stats(tables.products(spark, data_dir))


def popular_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 brands by product count."""
    return stats.popular_brands(tables.products(spark, data_dir))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of products per grade."""
    return stats.grade_distribution(tables.products(spark, data_dir))


def packaging_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the packaging text mentions eco-friendly and other materials."""
    return stats.packaging_analysis(tables.products(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten country lists by number of products graded a or b."""
    return stats.top_countries(tables.products(spark, data_dir))


def market_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the product range, brands, grades, sugars, packaging and top category of each market."""
    return stats.market_scorecard(tables.products(spark, data_dir))


def top_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent categories of usable products, with shares for the top six."""
    return stats.top_category_share(usable_products(tables.products(spark, data_dir)))


def filter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted categories and country lists used as filter options in the search forms."""
    return stats.filter_values(tables.products(spark, data_dir))


def filter_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products matching each country, grade, diet, allergen and packaging filter option."""
    return stats.filter_match_counts(tables.products(spark, data_dir))


def completeness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable products by completeness score."""
    return quality.completeness_distribution(tables.products(spark, data_dir))


def coverage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the catalog is eligible for recommendation."""
    return quality.coverage_stats(tables.products(spark, data_dir))


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, fill rate and exact distinct count of each dump column."""
    return quality.profile_columns(tables.table(spark, data_dir, "product_dump"))


def data_quality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and approximate distinct count of each dump column."""
    return quality.profile_columns_approx(tables.table(spark, data_dir, "product_dump"))


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report text cleaning coverage and the health score distribution."""
    return quality.feature_quality_report(tables.products(spark, data_dir))


def nutriscore_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare declared grades with grades computed from the stored nutrients."""
    return quality.nutriscore_agreement(tables.products(spark, data_dir))


def allergen_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the keyword-based allergen flags against packaging checks."""
    return quality.allergen_flag_audit(
        *tables.load_with_products(spark, data_dir, "allergen_checks")
    )


def sample_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return a deterministic sample of about 3,000 usable products."""
    return export_sample(
        tables.products(spark, data_dir), new_scratch_path(spark, "sample")
    )


def recommender_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the diversity of keyword search results for five common queries."""
    return evaluate_keyword_search(
        tables.products(spark, data_dir), new_scratch_path(spark, "evaluation")
    )
