"""Find products related to a seed by category, grade, brand or nutrients. Results are ranked by code."""

import operator
import sys
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    least,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from larder.functions.arrays import map_from_keys, or_empty
from larder.functions.numbers import finite
from larder.operators.seeds import rank_excluding_seed, seed_batch, with_seed_fields
from larder.scale.joins import join_sized, estimate_row_bytes
from larder.scale.ranking import (
    max_limit_by_bucket,
    top_per_group_bucketed,
    top_per_group,
)
from larder.scale.term_search import SearchFilter, rank_by_terms
from larder.scale.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    repartition_small_input,
)

SHARED_FIELDS = {
    "shares_category": "main_category",
    "shares_grade": "nutriscore_grade",
    "shares_brand": "brands",
}
BANDED_NUTRIENTS = ("energy_100g", "fat_100g", "carbohydrates_100g", "proteins_100g")


def _top_n_per_group(
    products: DataFrame, group_col: str, entry: Column, length: int
) -> DataFrame:
    """Collect each group's first ``length`` entries by code into ``head``. No list needs more, whatever the group size."""
    top_products = top_per_group(
        products.filter(col(group_col).isNotNull()), [group_col], ["code"], length
    )
    return top_products.groupBy(group_col).agg(
        sort_array(collect_list(entry)).alias("head")
    )


def same_category(seeds: DataFrame, products: DataFrame) -> DataFrame:
    """Return other products with exactly the seed's main category, or no rows if it is null or empty.

    Each category is ranked only up to the limit its own seeds need. Ranks are split into buckets that double
    in size, and each seed joins only the buckets needed to cover its limit.
    """

    def rank_bucket(rank: Column) -> Column:
        return F.length(F.bin(rank))

    categorised = products.filter(col("main_category") != "").select(
        "main_category", "code"
    )
    active_seeds = checkpoint(
        with_seed_fields(seeds.filter("max_results > 0"), categorised, "main_category")
    )
    seed_limit = col("max_results").cast("long") + 1
    category_limit = col("depth")
    limits = active_seeds.groupBy("main_category").agg(F.max(seed_limit).alias("depth"))
    limits, metrics = checkpoint_with_metrics(
        limits,
        bytes=F.sum(estimate_row_bytes(limits)),
        longest=max_limit_by_bucket(category_limit),
    )
    candidates = join_sized(categorised, limits, ["main_category"], metrics["bytes"])
    top_products = top_per_group_bucketed(
        candidates, ["main_category"], ["code"], category_limit, metrics["longest"]
    )
    top_products = top_products.select(
        "main_category", "code", "rank", rank_bucket(col("rank")).alias("stretch")
    )
    active_seeds = active_seeds.withColumn(
        "stretch", explode(sequence(lit(1), rank_bucket(seed_limit)))
    )
    code = col("code")
    seed_code = col("seed_code")
    return (
        join_sized(active_seeds, top_products, ["main_category", "stretch"])
        .withColumn("rank", col("rank") - (seed_code < code).cast("int"))
        .filter((code != seed_code) & (col("rank") <= col("max_results")))
        .select("seed_code", "rank", "code")
    )


def shared_attribute(products: DataFrame, max_results: int = 10) -> DataFrame:
    """For each product, return others with the same category, grade or brand, flagging which ones match."""
    entry = struct("code", *SHARED_FIELDS.values())
    seeds = repartition_small_input(products).select(
        col("code").alias("seed_code"), *SHARED_FIELDS.values()
    )
    for flag, field in SHARED_FIELDS.items():
        top_products = _top_n_per_group(
            products, field, entry, max_results + 1
        ).withColumnRenamed("head", flag)
        seeds = join_sized(seeds, top_products, [field], how="left")
    candidates = array_distinct(sort_array(concat(*map(or_empty, SHARED_FIELDS))))
    related = F.slice(
        F.filter(candidates, lambda candidate: candidate["code"] != col("seed_code")),
        1,
        max_results,
    )
    return seeds.select("*", posexplode(related).alias("position", "other")).select(
        "seed_code",
        (col("position") + 1).alias("rank"),
        "other.code",
        *(
            coalesce(col("other")[field] == col(field), lit(False)).alias(flag)
            for flag, field in SHARED_FIELDS.items()
        ),
    )


def _grid_cell_keys(steps: list[Column]) -> Column:
    """Build grid cell keys from the Cartesian product of the per-axis bins in ``steps``."""

    def add_axis(cells: Column, bins: Column) -> Column:
        return flatten(
            transform(
                cells,
                lambda cell: transform(
                    bins, lambda bin_id: concat_ws(" ", cell, bin_id)
                ),
            )
        )

    return reduce(add_axis, steps)


def similar_nutrition(
    seeds: DataFrame, products: DataFrame, tolerance: float = 0.2
) -> DataFrame:
    """Return other products within a relative ``tolerance`` of the seed on energy, fat, carbohydrates and proteins.

    Only the seed's positive amounts act as constraints. All tolerance ranges are equally wide on a log scale,
    so the range condition becomes an equi-join on the few grid cells that a seed's ranges overlap.
    """
    if not 0 < tolerance < 1:
        raise ValueError("the tolerance must lie between 0 and 1")

    def log_bin(amount: Column) -> Column:
        return floor(log((1 + tolerance) / (1 - tolerance), amount))

    def positive_or_null(name: str) -> Column:
        return when(finite(name) > 0, col(name))

    def tolerance_bounds(name: str) -> tuple[Column, Column]:
        amount = col(f"seed_{name}")
        return amount - amount * tolerance, least(
            amount + amount * tolerance, lit(sys.float_info.max)
        )

    # An unconstrained nutrient uses the wildcard bin "any", under which every product is also indexed.
    wildcard_bin = lit("any")
    seed_bins = [
        coalesce(
            sequence(*map(log_bin, tolerance_bounds(name))).cast("array<string>"),
            array(wildcard_bin),
        )
        for name in BANDED_NUTRIENTS
    ]
    product_bins = [
        array_compact(
            array(log_bin(positive_or_null(name)).cast("string"), wildcard_bin)
        )
        for name in BANDED_NUTRIENTS
    ]
    batch = seed_batch(
        seeds,
        products,
        {f"seed_{name}": positive_or_null(name) for name in BANDED_NUTRIENTS},
        derived={"weights": map_from_keys(_grid_cell_keys(seed_bins), 0.0)},
    )
    candidates = (
        repartition_small_input(products)
        .withColumn("cells", _grid_cell_keys(product_bins))
        .select("code", *BANDED_NUTRIENTS, map_from_keys("cells", 0.0).alias("impacts"))
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        predicates = [
            col(f"seed_{name}").isNull() | col(name).between(*tolerance_bounds(name))
            for name in BANDED_NUTRIENTS
        ]
        return pairs.filter(reduce(operator.and_, predicates)).withColumn(
            "score", lit(0.0)
        )

    return rank_excluding_seed(
        batch, rank_by_terms(batch, candidates, score_pairs, SearchFilter())
    )
