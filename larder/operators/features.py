"""Row-level product features and scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    length,
    lit,
    posexplode,
    upper,
    when,
)

from larder.functions import ingredients, nutrition, sustainability
from larder.functions.completeness import completeness_score, is_usable
from larder.functions.grades import grade_value
from larder.functions.numbers import finite, parse_amount
from larder.functions.text import letters_only, piece_count, build_search_text
from larder.operators import filters
from larder.scale.workspace import repartition_small_input
from larder.schema import LABEL_NUTRIENTS

COMMON_ALLERGENS = ("gluten", "milk", "eggs", "nuts", "soy")
SCORED_NUTRIENTS = ("energy", "sugars", "saturated_fat", "salt", "fiber", "proteins")


def usable_products(products: DataFrame) -> DataFrame:
    """Keep products with enough data to recommend, and add their ``completeness`` score."""
    return products.filter(is_usable()).withColumn("completeness", completeness_score())


def engineered_features(products: DataFrame) -> DataFrame:
    """Build the 27-column feature table: filtered text, nutrients, allergen flags and the health score."""
    flags = ingredients.allergen_flags("ingredients_filtered")
    return (
        repartition_small_input(products)
        .withColumn("ingredients_filtered", letters_only("ingredients_text"))
        .select(
            "code",
            "product_name",
            "brands",
            "main_category",
            "ingredients_text",
            "ingredients_filtered",
            "nutriscore_grade",
            *(finite(name).alias(name) for name in LABEL_NUTRIENTS),
            "packaging",
            "image_url",
            concat_ws(" ", "product_name", "main_category", "ingredients_text").alias(
                "content_text"
            ),
            letters_only("main_category").alias("content_filtered"),
            *(flag.alias(name) for name, flag in flags.items()),
            nutrition.healthy_score().alias("healthy_score"),
        )
    )


def derived_features() -> dict[str, Column]:
    """Return expressions for item counts, energy ratios, grade value and energy category, keyed by column name."""
    return {
        "ingredient_count": piece_count("ingredients_text"),
        "category_count": piece_count("main_category"),
        "fat_energy_ratio": nutrition.energy_ratio("fat_100g"),
        "carb_energy_ratio": nutrition.energy_ratio("carbohydrates_100g"),
        "health_score": grade_value(),
        "energy_category": nutrition.energy_category(),
    }


def check_diet_compliance(products: DataFrame) -> DataFrame:
    """Return ``code`` and one flag per diet, true if the product has none of its excluded ingredients."""
    diet_flags = [
        (~ingredients.violates_diet("text", diet)).alias(diet)
        for diet in ingredients.DIET_EXCLUDED_INGREDIENTS
    ]
    return (
        repartition_small_input(products)
        .withColumn("text", build_search_text("ingredients_text"))
        .select("code", *diet_flags)
    )


def filter_healthy_allergen_free(
    products: DataFrame,
    allergens: Sequence[str] = COMMON_ALLERGENS,
    threshold: float = nutrition.MIN_HEALTHY_SCORE,
) -> DataFrame:
    """Keep products that meet the health score threshold and are not flagged for any of the allergens."""
    return products.filter(
        filters.is_healthy(threshold) & filters.excludes_flagged_allergens(allergens)
    ).select(
        "code",
        "product_name",
        "main_category",
        nutrition.healthy_score().alias("healthy_score"),
    )


def explode_with_position(
    rows: DataFrame, key: str, elements: Column, name: str
) -> DataFrame:
    """Explode an array into rows of the key, a 1-based ``<name>_no`` position and the element."""
    exploded = rows.select(key, posexplode(elements).alias("position", name))
    return exploded.select(key, (col("position") + 1).alias(f"{name}_no"), name)


def parse_ingredients(products: DataFrame, limit: int = 20) -> DataFrame:
    """Return each product's first ``limit`` ingredients, one per row. Labels list them by descending weight."""
    names = ingredients.extract_ingredient_names("ingredients_text", limit)
    return explode_with_position(
        repartition_small_input(products), "code", names, "ingredient"
    )


def extract_allergens(products: DataFrame) -> DataFrame:
    """Return one row for each known allergen that a product declares."""
    return explode_with_position(
        products, "code", ingredients.declared_allergens("allergens"), "allergen"
    )


def with_nutriscore(rows: DataFrame, amounts: Mapping[str, Column]) -> DataFrame:
    """Add the Nutri-Score ``negative_points``, ``raw_points``, ``points`` (floored at 0) and ``grade``.

    ``amounts`` must contain non-null values for ``SCORED_NUTRIENTS`` and may include ``fruits_vegetables``.
    """
    sodium = amounts["salt"] * nutrition.SODIUM_MG_PER_SALT_GRAM
    amounts = {"fruits_vegetables": lit(0.0), "sodium": sodium, **amounts}
    temp_columns = {name: f"_{name}" for name in nutrition.POINT_THRESHOLDS}
    points = {
        name: nutrition.nutrient_points(name, temp_column)
        for name, temp_column in temp_columns.items()
    }
    return (
        rows.withColumns(
            {temp_column: amounts[name] for name, temp_column in temp_columns.items()}
        )
        .withColumn("negative_points", nutrition.negative_points(points))
        .withColumn("raw_points", nutrition.raw_points(points))
        .withColumn("points", greatest("raw_points", lit(0)))
        .withColumn("grade", nutrition.grade_for_points("raw_points"))
        .drop(*temp_columns.values())
    )


def nutriscore_from_text(raw_products: DataFrame) -> DataFrame:
    """Compute each product's Nutri-Score points and grade from its raw nutrient strings."""
    amounts = {
        name: parse_amount(f"{name}_100g")
        for name in (*SCORED_NUTRIENTS, "fruits_vegetables")
    }
    return with_nutriscore(repartition_small_input(raw_products), amounts).select(
        "code", "negative_points", "raw_points", "points", "grade"
    )


def sustainability_scores(
    products: DataFrame, grade_column: str = "nutriscore_grade"
) -> DataFrame:
    """Compute each product's sustainability score. By default the nutrition grade is a proxy for the eco grade."""
    points = (
        sustainability.product_points("description", grade_column)
        + sustainability.local_points()
        + sustainability.packaging_points("description")[sustainability.NO_PREFERENCE]
    )
    return (
        repartition_small_input(products)
        .withColumn("description", sustainability.description_text())
        .withColumn("points", points)
        .select(
            "code",
            sustainability.apply_grade_bonus(
                col("points"), grade_value(grade_column)
            ).alias("sustainability_score"),
            when(length(grade_column) > 0, upper(grade_column))
            .otherwise("Unknown")
            .alias("eco_score"),
            sustainability.is_organic("description").alias("is_organic"),
            sustainability.is_local().alias("is_local"),
            sustainability.is_sustainable(grade_column).alias("is_sustainable"),
        )
    )
