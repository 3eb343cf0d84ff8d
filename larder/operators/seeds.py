"""Helpers for seeds, the products that recommendations are based on. Each has a ``seed_code`` and ``max_results``."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from larder.functions.arrays import ColumnOrName
from larder.scale.batch import RequestBatch
from larder.scale.joins import join_sized


def as_seeds(products: DataFrame, max_results: int) -> DataFrame:
    """Create a seed for each product."""
    return products.select(
        col("code").alias("seed_code"), lit(max_results).alias("max_results")
    )


def requested_seeds(requests: DataFrame, max_results: int) -> DataFrame:
    """Create a seed for each distinct requested product code. Operators return no rows for unknown codes."""
    return as_seeds(
        requests.select(col("product_code").alias("code")).distinct(), max_results
    )


def with_seed_fields(
    seeds: DataFrame, products: DataFrame, *fields: ColumnOrName
) -> DataFrame:
    """Join product fields to the seeds on ``seed_code``, dropping unmatched seeds."""
    return seeds.join(
        products.select(col("code").alias("seed_code"), *fields), "seed_code"
    )


def seed_batch(
    seeds: DataFrame,
    products: DataFrame,
    fields: Mapping[str, Column],
    derived: Mapping[str, Column] | None = None,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> RequestBatch:
    """Group seeds by their product ``fields``, so that duplicates share one search.

    Each search fetches one extra result, because a seed is later excluded from its own list. If the seeds'
    measured size allows a broadcast, the products are scanned but not shuffled. Each use of the batch's
    requests rescans the products, unless a ``store`` function is given to materialize the join result.
    """
    product_fields = products.select(
        col("code").alias("seed_code"),
        *(field.alias(name) for name, field in fields.items())
    )
    enriched_seeds = join_sized(product_fields, seeds, ["seed_code"])
    if store:
        enriched_seeds = store(enriched_seeds)
    columns = {name: col(name) for name in fields}
    return RequestBatch.of(
        enriched_seeds, columns, derived=derived, id_column="seed_code", spare_results=1
    )


def rank_excluding_seed(
    batch: RequestBatch, ranked: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return each seed's results, excluding the seed itself: ``seed_code``, ``rank``, ``code`` and ``columns``."""
    return batch.answer(ranked, "code", *columns, skip=col("code") == col("seed_code"))
