"""Product projections for pages and APIs, with display defaults in place of nulls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from larder.functions.arrays import or_empty
from larder.functions.grades import UNKNOWN, grade_color, grade_label
from larder.functions.numbers import finite, finite_or
from larder.functions.text import fill_null_text
from larder.scale.joins import join_skewed
from larder.schema import HEADLINE_NUTRIENTS, LABEL_NUTRIENTS

# Display values for null fields. Other text fields default to an empty string.
DISPLAY_DEFAULTS = {
    "product_name": "N/A",
    "brands": "N/A",
    "ingredients_text": "N/A",
    "nutriscore_grade": UNKNOWN,
}
_DETAIL_NUTRIENTS = (*HEADLINE_NUTRIENTS, "sugars_100g", "fiber_100g", "sodium_100g")


def display_columns(*fields: str) -> list[Column]:
    """Return the given text columns with nulls replaced by their display defaults."""
    return [
        fill_null_text(name, DISPLAY_DEFAULTS.get(name, "")).alias(name)
        for name in fields
    ]


def summary_view() -> list[Column]:
    """Return the columns for an entry in a result list."""
    return display_columns("product_name", "nutriscore_grade", "categories", "brands")


def detail_view() -> list[Column]:
    """Return the columns for a product detail page."""
    return [
        *display_columns("product_name"),
        grade_label().alias("nutriscore_grade"),
        grade_color().alias("nutriscore_color"),
        *display_columns("categories", "ingredients_text", "brands", "image_url"),
        *(finite(name).alias(name) for name in _DETAIL_NUTRIENTS),
    ]


def recipe_view() -> list[Column]:
    """Return the columns for a product recommended for a recipe, with six nutrients in a ``nutrition_info`` struct."""
    return [
        *display_columns("product_name", "nutriscore_grade"),
        *(
            fill_null_text(name).alias(name)
            for name in ("brands", "ingredients_text", "packaging", "allergens")
        ),
        fill_null_text("main_category").alias("categories"),
        or_empty("countries_tags").alias("countries"),
        struct(*(finite_or(name).alias(name) for name in LABEL_NUTRIENTS)).alias(
            "nutrition_info"
        ),
    ]


def with_view(results: DataFrame, products: DataFrame, view: list[Column]) -> DataFrame:
    """Join the product ``view`` columns to the results on ``code``, dropping unmatched results.

    The results are scanned twice, once to detect skewed keys, so checkpoint them first if they are expensive.
    """
    product_view = products.select("code", *view)
    return join_skewed(results, product_view, ["code"]).select(
        *results.columns, *product_view.columns[1:]
    )
