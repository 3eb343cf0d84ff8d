"""Compare the products within each basket.

Each basket is a single input row, which bounds the size of its window partitions. A product can appear in
any fraction of baskets, so product keys may be skewed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    map_from_arrays,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from larder.functions.arrays import array_literal
from larder.functions.grades import normalize_grade
from larder.functions.numbers import finite, finite_or
from larder.functions.text import normalize_tags
from larder.operators.views import with_view
from larder.scale.joins import join_skewed
from larder.scale.workspace import checkpoint
from larder.schema import HEADLINE_NUTRIENTS, NUTRIENTS, short_name

# Nutrients ranked by ascending amount; all others are ranked by descending amount.
ASCENDING_NUTRIENTS = (
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "sugars_100g",
    "salt_100g",
)
MIN_COMPARED_PRODUCTS = 2


def _deduplicate_basket_items(baskets: DataFrame) -> DataFrame:
    """Return one row per distinct code in each basket, with ``position`` in order of first appearance."""
    return baskets.select(
        "basket_id",
        posexplode(array_distinct("product_codes")).alias("position", "code"),
    )


def basket_nutrition(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum of five nutrients per basket. Duplicate products count each time."""
    eligible_baskets = baskets.filter(size("product_codes") >= MIN_COMPARED_PRODUCTS)
    items = eligible_baskets.select("basket_id", explode("product_codes").alias("code"))
    matched_items = with_view(
        items, products, [finite(name).alias(name) for name in HEADLINE_NUTRIENTS]
    )
    aggregations = {"avg": avg, "min": F.min, "max": F.max}
    return matched_items.groupBy("basket_id").agg(
        count("*").alias("product_count"),
        *(
            agg_func(nutrient).alias(f"{name}_{short_name(nutrient)}")
            for nutrient in HEADLINE_NUTRIENTS
            for name, agg_func in aggregations.items()
        ),
    )


def nutrient_rankings(
    baskets: DataFrame,
    products: DataFrame,
    ascending_nutrients: Sequence[str] = ASCENDING_NUTRIENTS,
) -> DataFrame:
    """Rank each basket's products by each nutrient. Missing amounts are treated as 0."""
    matched_items = with_view(
        _deduplicate_basket_items(baskets),
        products,
        [array(*map(finite_or, NUTRIENTS)).alias("amounts")],
    )
    amounts_by_nutrient = map_from_arrays(array_literal(NUTRIENTS), "amounts")
    sort_key = when(
        col("nutrient").isin(*ascending_nutrients), col("amount")
    ).otherwise(-col("amount"))
    rank = row_number().over(
        Window.partitionBy("basket_id", "nutrient").orderBy(sort_key, "code")
    )
    # Repartition before exploding to shuffle one row per item rather than nine.
    return (
        matched_items.repartition("basket_id")
        .select(
            "basket_id",
            "code",
            explode(amounts_by_nutrient).alias("nutrient", "amount"),
        )
        .select("basket_id", "nutrient", rank.alias("rank"), "code", "amount")
    )


def basket_extremes(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """Find each basket's lowest-energy, highest-energy and highest-protein products. Missing amounts count as 0."""
    amounts = [
        finite_or("energy_100g").alias("energy"),
        finite_or("proteins_100g").alias("protein"),
    ]
    energy = col("energy")
    protein = col("protein")
    metrics = {
        "lowest_energy": (energy, energy),
        "highest_energy": (-energy, energy),
        "highest_protein": (-protein, protein),
    }
    aggregations = [
        F.min(struct(sort_key.alias("order"), "code", amount.alias("amount"))).alias(
            metric
        )
        for metric, (sort_key, amount) in metrics.items()
    ]
    output_columns = [
        col(metric)[field].alias(metric + suffix)
        for metric in metrics
        for field, suffix in (("code", "_code"), ("amount", ""))
    ]
    return (
        with_view(_deduplicate_basket_items(baskets), products, amounts)
        .groupBy("basket_id")
        .agg(count("*").alias("found"), *aggregations)
        .filter(col("found") >= MIN_COMPARED_PRODUCTS)
        .select("basket_id", *output_columns)
    )


def comparison_matrix(
    baskets: DataFrame, products: DataFrame, num_slots: int = 4
) -> DataFrame:
    """Build a comparison table per basket: one row per nutrient, with code and amount columns per product slot."""
    matched_items = with_view(
        _deduplicate_basket_items(baskets),
        products,
        [array(*map(finite, NUTRIENTS)).alias("amounts")],
    )
    sorted_items = sort_array(collect_list(struct("position", "code", "amounts")))
    slot_columns = []
    for slot in range(num_slots):
        product = get("picked", slot)
        slot_columns.append(product["code"].alias(f"code_{slot + 1}"))
        slot_columns.append(get(product["amounts"], "row").alias(f"amount_{slot + 1}"))
    return (
        matched_items.groupBy("basket_id")
        .agg(F.slice(sorted_items, 1, num_slots).alias("picked"))
        .filter(size("picked") >= MIN_COMPARED_PRODUCTS)
        .select("*", posexplode(array_literal(NUTRIENTS)).alias("row", "nutrient"))
        .select("basket_id", "nutrient", *slot_columns)
    )


def find_healthier_swaps(baskets: DataFrame, products: DataFrame) -> DataFrame:
    """For each graded basket item, find the best alternative with a better grade in its category and markets.

    Only the top product per category and market can be a swap, so all others are excluded from the join.
    """
    graded_products = products.select(
        "code",
        normalize_grade().alias("grade"),
        "main_category",
        normalize_tags("countries_tags").alias("markets"),
        finite_or("nutriscore_score", float("inf")).alias("points"),
        finite("sugars_100g").alias("sugars"),
    ).filter(col("grade").isNotNull())
    join_keys = ["main_category", "market"]
    swap_candidates = (
        graded_products.filter(col("main_category") != "")
        .withColumn("market", explode_outer("markets"))
        .groupBy(*join_keys)
        .agg(F.min(struct("grade", "points", "code", "sugars")).alias("swap"))
    )
    items = _deduplicate_basket_items(baskets)
    basket_products = graded_products.join(
        items.select("code").distinct(), "code"
    ).withColumn("market", explode_outer("markets"))
    swaps = (
        join_skewed(
            checkpoint(basket_products.drop("markets")),
            swap_candidates,
            join_keys,
            "left",
        )
        .groupBy("code", "grade", "sugars")
        .agg(F.min(when(col("swap.grade") < col("grade"), col("swap"))).alias("swap"))
    )
    output_columns = [
        col("grade"),
        col("swap.code").alias("swap_code"),
        col("swap.grade").alias("swap_grade"),
        (col("sugars") - col("swap.sugars")).alias("sugars_saved"),
    ]
    return with_view(items.drop("position"), swaps, output_columns)
