"""Reports on the catalog's categories, brands, grades, packaging and markets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    lower,
    nullif,
    sort_array,
    struct,
    try_divide,
    when,
)

from larder.functions.arrays import array_literal, count_where
from larder.functions.grades import GRADES, grade_label, is_good_grade
from larder.functions.ingredients import ALLERGEN_CHOICES, DIET_EXCLUDED_INGREDIENTS
from larder.functions.numbers import finite, rounded_percentage
from larder.functions.text import contains_any, normalize_tags, build_search_text, trim
from larder.operators import filters
from larder.operators.cleaning import TARGET_MARKETS
from larder.scale.ranking import (
    first_per_group,
    exact_medians_per_group,
    top_rows,
    with_running_total,
)
from larder.scale.workspace import repartition_small_input
from larder.schema import HEADLINE_NUTRIENTS, short_name

# Packaging materials grouped by environmental impact.
ECO_MATERIALS = ("recycled", "recyclable", "cardboard", "paper", "glass")
NON_ECO_MATERIALS = ("plastic", "polystyrene", "pvc")

# The source column for each dimension table.
DIMENSIONS = {"category": "main_category", "brand": "brands"}


def _product_count() -> Column:
    return count("*").alias("product_count")


def _top_by_product_count(groups: DataFrame, key: str, limit: int) -> DataFrame:
    return top_rows(groups, [desc("product_count"), asc_nulls_last(key)], limit)


def _country_list() -> Column:
    return array_join("countries_tags", ",")


def nutrient_means() -> list[Column]:
    """Return aggregate expressions for the mean of each headline nutrient's finite values."""
    return [
        avg(finite(name)).alias(f"avg_{short_name(name)}")
        for name in HEADLINE_NUTRIENTS
    ]


def nutrition_stats(products: DataFrame) -> DataFrame:
    """Return one row with the product count and nutrient means."""
    return products.select(count("*").alias("total_products"), *nutrient_means())


def category_stats(products: DataFrame, limit: int = 20) -> DataFrame:
    """Return the largest main categories with their mean nutrition score. Null counts as a separate category."""
    mean_score = avg(finite("nutriscore_score")).alias("avg_nutriscore")
    return _top_by_product_count(
        products.groupBy("main_category").agg(_product_count(), mean_score),
        "main_category",
        limit,
    )


def catalog_stats(products: DataFrame, limit: int = 20) -> DataFrame:
    """Return one row with the product count, category count, nutrient means and top categories."""
    category_count = products.filter(col("main_category") != "").select(
        count_distinct("main_category")
    )
    category_struct = struct("rank", "main_category", "product_count")
    top_categories = category_stats(products, limit).select(
        sort_array(collect_list(category_struct))
    )
    totals = nutrition_stats(products)
    return totals.withColumn("largest", top_categories.scalar()).select(
        "total_products",
        category_count.scalar().alias("categories_count"),
        *totals.columns[1:],
        col("largest.main_category").alias("top_categories"),
        col("largest.product_count").alias("top_category_counts"),
    )


def popular_brands(products: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top ``brands`` values by product count. Multi-brand values are not split."""
    return _top_by_product_count(
        products.filter(col("brands") != "").groupBy("brands").agg(_product_count()),
        "brands",
        limit,
    )


def top_countries(products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the country lists with the most products graded a or b. Lists are not split by country."""
    counts = (
        products.filter(is_good_grade())
        .groupBy(_country_list().alias("country_list"))
        .agg(_product_count())
    )
    return _top_by_product_count(
        counts.filter(col("country_list") != ""), "country_list", limit
    )


def top_category_share(products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent categories. The first six also get their percentage of the top-six total."""
    counts = (
        products.filter(col("main_category").isNotNull())
        .groupBy("main_category")
        .agg(_product_count())
    )
    top_six_count = when(col("rank") <= 6, col("product_count"))
    return _top_by_product_count(counts, "main_category", limit).withColumn(
        "top_six_percentage",
        top_six_count * 100 / F.sum(top_six_count).over(Window.partitionBy()),
    )


def grade_distribution(
    products: DataFrame, grade_col: str = "nutriscore_grade"
) -> DataFrame:
    """Return the count and percentage of products with each grade."""
    counts = products.groupBy(grade_label(grade_col).alias("grade")).agg(
        _product_count()
    )
    total = products.select(count("*")).scalar()
    return counts.withColumn("percentage", rounded_percentage("product_count", total))


def packaging_analysis(products: DataFrame) -> DataFrame:
    """Return one row of match counts for eco-friendly and other packaging materials.

    A product can match several materials, so ``eco_percentage`` (matches per 100 products) can exceed 100.
    """

    def count_matches(materials: tuple[str, ...]) -> Column:
        return count_where(
            array_literal(materials), lambda material: contains("text", material)
        )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    return (
        products.filter(col("packaging") != "")
        .select(lower("packaging").alias("text"))
        .select(
            count_matches(ECO_MATERIALS).alias("eco"),
            count_matches(NON_ECO_MATERIALS).alias("non_eco"),
        )
        .select(
            count("*").alias("packaged_products"),
            sum_or_zero("eco").alias("eco_hits"),
            sum_or_zero("non_eco").alias("non_eco_hits"),
            count_if(col("eco") > 0).alias("eco_products"),
            count_if(col("non_eco") > 0).alias("non_eco_products"),
        )
        .withColumn(
            "eco_percentage", rounded_percentage("eco_hits", "packaged_products")
        )
    )


def unpivot_dimensions(products: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to one row per product and ``dimension``, dropping rows with a blank ``name``."""
    names = products.select(
        *id_cols, *(col(field).alias(name) for name, field in DIMENSIONS.items())
    )
    return names.unpivot(list(id_cols), list(DIMENSIONS), "dimension", "name").filter(
        trim("name") != ""
    )


def dimension_table(
    products: DataFrame, dimension: str, limit: int | None = None
) -> DataFrame:
    """Count products per ``name`` in a dimension, keeping only the top ``limit`` names if given."""
    names = products.select(col(DIMENSIONS[dimension]).alias("name"))
    counts = names.filter(trim("name") != "").groupBy("name").agg(_product_count())
    return (
        counts
        if limit is None
        else _top_by_product_count(counts, "name", limit).drop("rank")
    )


def filter_values(products: DataFrame) -> DataFrame:
    """Return the distinct categories and country lists, numbered in display order for search forms."""
    values = (
        products.select("main_category", _country_list().alias("countries_tags"))
        .unpivot([], None, "field_name", "field_value")
        .filter(col("field_value") != "")
        .distinct()
    )
    return with_running_total(values, ["field_name"], ["field_value"]).select(
        "field_name", "field_value", col("running_total").alias("sort_no")
    )


def filter_match_counts(products: DataFrame) -> DataFrame:
    """Count the products matching each filter option, to identify options with poor catalog coverage."""
    predicates_by_filter = {
        "country": {market: filters.sold_in(market) for market in TARGET_MARKETS},
        "grade": {grade: filters.grade_among([grade]) for grade in GRADES},
        "min_grade": {grade: filters.grade_at_least(grade) for grade in GRADES},
        "diet": {
            diet: filters.suits_diets([diet]) for diet in DIET_EXCLUDED_INGREDIENTS
        },
        "exclude_allergen": {
            name: filters.excludes_declared_allergens([name])
            for name in ALLERGEN_CHOICES
        },
        "packaging": {
            material: filters.field_contains("packaging", material)
            for material in ECO_MATERIALS
        },
    }
    counts = [
        struct(
            lit(name).alias("filter_name"),
            lit(choice).alias("choice"),
            count_if(predicate).alias("passing"),
        )
        for name, predicates in predicates_by_filter.items()
        for choice, predicate in predicates.items()
    ]
    return (
        repartition_small_input(products)
        .select(count("*").alias("total"), array(*counts).alias("counts"))
        .select(inline("counts"), "total")
        .withColumn("share", try_divide("passing", "total"))
        .drop("total")
    )


def market_scorecard(products: DataFrame) -> DataFrame:
    """Summarize each market: product and brand counts, good-grade and eco shares, median sugars and top category."""
    market_key = ["country_tag"]
    market_products = products.withColumn(
        "country_tag", explode(array_remove(normalize_tags("countries_tags"), ""))
    )
    market_stats = market_products.groupBy(*market_key).agg(
        _product_count(),
        count_distinct(nullif("brands", lit(""))).alias("brand_count"),
        avg(is_good_grade().cast("int")).alias("good_grade_share"),
        avg(
            contains_any(build_search_text("packaging"), ECO_MATERIALS).cast("int")
        ).alias("eco_packaging_share"),
    )
    sugar_medians = exact_medians_per_group(
        market_products.withColumn("sugars", finite("sugars_100g")),
        market_key,
        "sugars",
    )
    category_counts = (
        market_products.filter(col("main_category") != "")
        .groupBy(*market_key, "main_category")
        .count()
    )
    top_categories = first_per_group(
        category_counts, market_key, [desc("count"), "main_category"]
    )
    return (
        market_stats.join(sugar_medians, market_key, "left")
        .join(top_categories, market_key, "left")
        .select(
            *market_key,
            "product_count",
            "brand_count",
            "good_grade_share",
            (col("lower") / 2 + col("upper") / 2).alias("median_sugars"),
            "eco_packaging_share",
            col("main_category").alias("top_category"),
        )
    )
