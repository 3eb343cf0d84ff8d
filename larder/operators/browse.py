"""Browse the catalog by category or country for a table of search requests.

The search term is the join key, and only a few distinct queries can share a key. Cost therefore scales
with the number of matches for the distinct terms rather than with the number of requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    explode_outer,
    lit,
    replace,
    when,
)

from larder.functions import sustainability
from larder.functions.grades import grade_value
from larder.functions.text import (
    fill_null_text,
    build_search_text,
    build_search_text_from_tags,
    trim,
    wanted,
)
from larder.operators import filters
from larder.operators.features import usable_products
from larder.scale.batch import RequestBatch
from larder.scale.ranking import top_rows
from larder.scale.substring import SubstringSearch
from larder.scale.workspace import repartition_small_input

# Minimum grades offered by the sustainability search form. Any other value disables the minimum.
ECO_GRADE_CHOICES = ("A", "B", "C", "D")


def index_by_matching_values(
    products: DataFrame, batch: RequestBatch, **search_columns: Column
) -> DataFrame:
    """Index each product by every value of the named request fields that its search columns contain."""
    searches = {
        field: SubstringSearch(column, array(field))
        for field, column in search_columns.items()
    }
    indexed_products = batch.with_hits(products, **searches)
    # With a plain explode, Spark would infer a non-empty filter and evaluate the search twice.
    for field in search_columns:
        indexed_products = indexed_products.withColumn(field, explode_outer(field))
    return indexed_products.dropna(subset=list(search_columns))


def _build_category_batch(
    requests: DataFrame, default_limit: int, **fields: Column
) -> RequestBatch:
    fields = {"category": wanted("category"), **fields}
    return RequestBatch.of(
        requests, fields, default_limit, required=col("category") != ""
    )


def browse_by_category(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first products by code whose main category contains the search term, optionally filtered by grade."""
    batch = _build_category_batch(requests, 20, grade=wanted("grade"))
    grade_keys = array_distinct(array(lit(""), build_search_text("nutriscore_grade")))
    indexed_products = index_by_matching_values(
        products, batch, category=build_search_text("main_category")
    )
    matches = batch.pair_with(
        indexed_products.withColumn("grade", explode(grade_keys)), ["category", "grade"]
    )
    return batch.answer(
        batch.rank(matches, ["code"]), "code", "main_category", "nutriscore_grade"
    )


def browse_by_country(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first products by code with a country tag that contains the search term."""
    batch = RequestBatch.of(
        requests, {"country": wanted("country")}, 50, required=col("country") != ""
    )
    indexed_products = index_by_matching_values(
        products, batch, country=build_search_text_from_tags("countries_tags")
    )
    return batch.answer(
        batch.rank(batch.pair_with(indexed_products, ["country"]), ["code"]),
        "code",
        "product_name",
    )


def browse_one(
    products: DataFrame,
    category: str | None = None,
    country: str | None = None,
    regex: bool = False,
    max_results: int = 50,
) -> DataFrame:
    """Return the first products by code matching a main category and country, given as literals or regexes."""
    matches = products.filter(
        filters.field_contains("main_category", category, regex)
        & filters.sold_in(country, regex)
    )
    return top_rows(
        matches.select("code", "product_name", "main_category"),
        ["code"],
        max(max_results, 0),
    )


def top_graded_by_category(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the best-graded products whose categories contain the search term, graded ``min_grade`` or better."""
    batch = _build_category_batch(
        requests, 5, min_value=grade_value(wanted("min_grade"))
    )
    indexed_products = index_by_matching_values(
        products, batch, category=build_search_text("categories")
    ).withColumn("value", grade_value())
    matches = batch.pair_with(indexed_products, ["category"]).filter(
        col("value") >= col("min_value")
    )
    ranked = batch.rank(matches, [desc("value"), "code"])
    return batch.answer(ranked, "code", "product_name", "nutriscore_grade")


def most_complete_by_category(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the top usable products by completeness whose main category contains the search term."""
    batch = _build_category_batch(requests, 10)
    indexed_products = index_by_matching_values(
        usable_products(products), batch, category=build_search_text("main_category")
    )
    ranked = batch.rank(
        batch.pair_with(indexed_products, ["category"]), [desc("completeness"), "code"]
    )
    return batch.answer(ranked, "code", "main_category", "completeness")


def sustainability_search(
    requests: DataFrame, products: DataFrame, grade_col: str = "nutriscore_grade"
) -> DataFrame:
    """Return the most sustainable products for each request, scored using its origin and packaging preference."""
    min_grade = trim(fill_null_text("min_grade"))
    fields = {
        "category": wanted("category"),
        "origin": replace(wanted("country"), lit("en:")),
        "min_value": when(
            min_grade.isin(*ECO_GRADE_CHOICES), grade_value(min_grade)
        ).otherwise(0),
        "preference": sustainability.packaging_preference("packaging_preference"),
    }
    batch = RequestBatch.of(requests, fields, 50)
    scored_products = (
        repartition_small_input(products)
        .filter(sustainability.is_sustainable(grade_col))
        .withColumn("description", sustainability.description_text())
        .withColumns(
            {
                "value": grade_value(grade_col),
                "own_points": sustainability.product_points("description", grade_col),
                "local_points": sustainability.local_points(),
                "packaging_points": sustainability.packaging_points("description"),
            }
        )
    )
    indexed_products = index_by_matching_values(
        scored_products,
        batch,
        category=build_search_text("categories"),
        origin=build_search_text_from_tags("countries_tags"),
    )
    origin_points = when(col("origin") != "", sustainability.ORIGIN_POINTS).otherwise(
        col("local_points")
    )
    total_points = (
        col("own_points") + origin_points + col("packaging_points")[col("preference")]
    )
    matches = (
        batch.pair_with(indexed_products, ["category", "origin"])
        .filter(col("value") >= col("min_value"))
        .withColumn(
            "sustainability_score",
            sustainability.apply_grade_bonus(total_points, col("value")),
        )
    )
    ranked = batch.rank(matches, [desc("sustainability_score"), "code"])
    return batch.answer(ranked, "code", "sustainability_score")
