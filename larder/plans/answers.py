"""Jobs that precompute recommendations and store them for a web front end to serve."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.operators import recipes
from larder.operators.views import recipe_view, with_view
from larder.plans.catalog import DELIVERY_LOAD, Catalog, CatalogLoad, build_from_dump
from larder.scale.workspace import checkpoint
from larder.sources import files

logger = logging.getLogger(__name__)


def publish_recipe_recommendations(
    requests: DataFrame, products: DataFrame, output_path: str
) -> DataFrame:
    """Compute, write and return the recommendations for recipe requests.

    Writes ``answers.json``, with each product's details and nested ``nutrition_info``, and
    ``rejected.json``, with the reason for each rejected request, under ``output_path``.
    """
    recommendations = checkpoint(recipes.recommend(requests, products))
    scores = recommendations.select(
        "request_id", "rank", "code", "match_score", "relevance_score"
    )
    files.write_json(
        with_view(scores, products, recipe_view()), f"{output_path}/answers.json"
    )
    files.write_json(
        recipes.rejected_requests(requests), f"{output_path}/rejected.json"
    )
    logger.info("recipe answers and rejected requests are in %s", output_path)
    return recommendations


def rebuild_catalog_and_recommend(
    catalog: Catalog,
    dump_path: str,
    records: DataFrame,
    requests: DataFrame,
    loaded_at: datetime,
    quoted: bool = False,
) -> DataFrame:
    """Rebuild the catalog from the dump, load the delivered records and recommend stored products for recipes.

    Each recommendation includes the product's ``source``. Delivered records declare no allergens, so
    allergen exclusions are matched against their ingredients instead.
    """
    build_from_dump(catalog, dump_path, loaded_at, quoted=quoted)
    CatalogLoad(catalog, records, DELIVERY_LOAD, loaded_at).run()
    products = catalog.products()
    recommendations = checkpoint(recipes.recommend(requests, products))
    return with_view(
        recommendations, products, [col("load_id").alias("source"), col("allergens")]
    )


def publish_seed_recommendations(
    recommendations: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite a recommendations table, sorted for lookups by ``seed_code``, and return it."""
    return files.write_sorted(
        checkpoint(recommendations), output_path, "seed_code", "rank"
    )
