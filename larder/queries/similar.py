"""Product similarity and recommendation queries."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators import content, ladder, recommend, related, similarity
from larder.operators.neighbors import approximate_neighbors
from larder.operators.seeds import as_seeds, requested_seeds
from larder.operators.vectors import ServingModel
from larder.plans import serving
from larder.plans.answers import publish_seed_recommendations
from larder.plans.catalog import DELIVERY_LOAD, CatalogLoad
from larder.plans.models import ensure_content_index
from larder.queries import tables
from larder.queries.ingest import LOAD_TIME
from larder.scale.workspace import checkpoint, new_scratch_path


def _seeds(spark: SparkSession, data_dir: str, max_results: int) -> DataFrame:
    return requested_seeds(
        tables.table(spark, data_dir, "recommend_requests"), max_results
    )


def _ingredient_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.ingredient_vectors(
        tables.products(spark, data_dir), tables.stop_words(spark, data_dir)
    )


def _load_products_and_fit_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ServingModel | None]:
    products = tables.products(spark, data_dir)
    return products, ServingModel.fit(products, tables.stop_words(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar products by ingredients for each requested product."""
    vectors = _ingredient_vectors(spark, data_dir)
    return similarity.nearest_products(
        _seeds(spark, data_dir, 5), vectors, ["product_name", "nutriscore_grade"]
    )


def similar_other_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five similar products with a different grade for each requested product."""
    return similarity.similar_with_different_grade(
        _seeds(spark, data_dir, 5), _ingredient_vectors(spark, data_dir)
    )


def healthier_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five similar products for each requested product, ranking those with a better grade first."""
    return similarity.healthier_alternatives(
        _seeds(spark, data_dir, 5), _ingredient_vectors(spark, data_dir)
    )


def all_product_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish five approximate nearest neighbors by ingredients for every product, keyed by seed."""
    neighbors = approximate_neighbors(_ingredient_vectors(spark, data_dir))
    return publish_seed_recommendations(neighbors, new_scratch_path(spark, "neighbors"))


def content_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested product's ten nearest neighbors by combined text and nutrition features."""
    return content.content_similar(
        _seeds(spark, data_dir, 10), *_load_products_and_fit_model(spark, data_dir)
    )


def saved_model_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products for each requested or newly inserted product, using a model saved before the load."""
    catalog = tables.create_catalog_copy(spark, data_dir)
    model_path = new_scratch_path(spark, "serving-model")
    ensure_content_index(
        catalog.products(), tables.stop_words(spark, data_dir), model_path
    )
    load = CatalogLoad(
        catalog, tables.table(spark, data_dir, "load_records"), DELIVERY_LOAD, LOAD_TIME
    )
    load.run()
    seeds = checkpoint(
        _seeds(spark, data_dir, 10).union(as_seeds(load.inserted(), 10)).distinct()
    )
    return serving.recommend(seeds, catalog.products(), model_path)


def same_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, return ten others in the same main category."""
    products = tables.products(spark, data_dir)
    return related.same_category(as_seeds(products, 10), products)


def similar_nutrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested product, return ten others within 20% on energy, fat, carbohydrates and proteins."""
    return related.similar_nutrition(
        _seeds(spark, data_dir, 10), tables.products(spark, data_dir)
    )


def shared_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product, return ten others that share its category, grade or brand."""
    return related.shared_attribute(tables.products(spark, data_dir))


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five content-based and up to five same-category recommendations for each requested product."""
    return recommend.hybrid_recommend(
        _seeds(spark, data_dir, 10), *_load_products_and_fit_model(spark, data_dir)
    )


def recommend_by_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations using each request's strategy and result limit."""
    requests = tables.table(spark, data_dir, "recommend_requests")
    return recommend.recommend_by_strategy(
        requests, *_load_products_and_fit_model(spark, data_dir)
    )


def product_page_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three five-item recommendation lists for each requested product's page, keyed by seed."""
    page_lists = recommend.product_page_lists(
        _seeds(spark, data_dir, 5), *_load_products_and_fit_model(spark, data_dir)
    )
    return publish_seed_recommendations(
        page_lists, new_scratch_path(spark, "page-lists")
    )


def healthier_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chain of progressively healthier substitutes for each graded product."""
    return ladder.healthier_ladder(tables.products(spark, data_dir))
