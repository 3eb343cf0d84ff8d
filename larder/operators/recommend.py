"""Select or combine the content, category and nutrition recommendation strategies."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    floor,
    lit,
    row_number,
    struct,
    when,
)

from larder.functions.arrays import array_literal
from larder.operators.content import content_similar
from larder.operators.related import same_category, similar_nutrition
from larder.operators.vectors import ServingModel
from larder.operators.views import display_columns, with_view
from larder.scale.batch import RequestBatch
from larder.scale.joins import join_skewed
from larder.scale.workspace import checkpoint

SIMILARITY = "similarity"
CATEGORY = "category"
NUTRITIONAL = "nutritional"
HYBRID = "hybrid"
STRATEGIES = (SIMILARITY, CATEGORY, NUTRITIONAL)
# A hybrid list takes half its results from each of these strategies, in this order.
HYBRID_PARTS = (SIMILARITY, CATEGORY)


def _run_strategies(
    strategy_requests: DataFrame,
    products: DataFrame,
    model: ServingModel | None,
    strategies: Sequence[str],
) -> DataFrame:
    """Join recommendations (``rank``, ``code``) to requests (``seed_code``, ``strategy``, ``max_results``).

    Each strategy runs once, only for the seeds that need it, using each seed's largest ``max_results``.
    """
    recommenders = {
        SIMILARITY: partial(content_similar, model=model),
        CATEGORY: same_category,
        NUTRITIONAL: similar_nutrition,
    }

    def run_strategy(strategy: str) -> DataFrame:
        matching_requests = strategy_requests.filter(col("strategy") == strategy)
        seeds = matching_requests.groupBy("seed_code").agg(
            F.max("max_results").alias("max_results")
        )
        return recommenders[strategy](seeds, products).select(
            "seed_code", lit(strategy).alias("strategy"), "rank", "code"
        )

    recommendations = reduce(DataFrame.unionByName, map(run_strategy, strategies))
    return join_skewed(
        strategy_requests, recommendations, ["seed_code", "strategy"]
    ).filter(col("rank") <= col("max_results"))


def _merge_ranked_lists(recommendations: DataFrame, key: str) -> DataFrame:
    """Concatenate and deduplicate each key's lists, keeping first occurrences. Dropped rows are not replaced."""
    strategy_order = array_position(array_literal(STRATEGIES), col("strategy"))
    deduplicated = recommendations.groupBy(key, "code").agg(
        F.min(struct(strategy_order, "rank", "strategy")).alias("first")
    )
    rank = row_number().over(Window.partitionBy(key).orderBy("first"))
    return deduplicated.select(key, rank.alias("rank"), "code", "first.strategy")


def _half(length: str) -> Column:
    return floor(col(length) / 2)


def hybrid_recommend(
    seeds: DataFrame, products: DataFrame, model: ServingModel | None
) -> DataFrame:
    """For each seed, return content-similar products followed by others in the same category."""
    strategy_requests = seeds.select(
        "seed_code",
        _half("max_results").alias("max_results"),
        explode(array_literal(HYBRID_PARTS)).alias("strategy"),
    )
    return _merge_ranked_lists(
        _run_strategies(strategy_requests, products, model, HYBRID_PARTS), "seed_code"
    )


def recommend_by_strategy(
    requests: DataFrame, products: DataFrame, model: ServingModel | None
) -> DataFrame:
    """Recommend products using each request's ``strategy``: similarity if null, hybrid if unrecognized."""
    requested_strategy = coalesce("strategy", lit(SIMILARITY))
    # A hybrid list is not a prefix of a longer one, so the length is part of the request deduplication key.
    batch = RequestBatch.of(
        requests.fillna({"max_results": 5}),
        {
            "seed_code": col("product_code"),
            "strategy_used": when(
                requested_strategy.isin(*STRATEGIES), requested_strategy
            ).otherwise(HYBRID),
            "length": col("max_results"),
        },
    )
    is_hybrid = col("strategy_used") == HYBRID
    strategies = when(is_hybrid, array_literal(HYBRID_PARTS)).otherwise(
        array("strategy_used")
    )
    strategy_requests = batch.forms.select(
        "form_id",
        "seed_code",
        when(is_hybrid, _half("length")).otherwise(col("length")).alias("max_results"),
        explode(strategies).alias("strategy"),
    )
    recommendations = checkpoint(
        _merge_ranked_lists(
            _run_strategies(strategy_requests, products, model, STRATEGIES), "form_id"
        )
    )
    return batch.answer(
        with_view(recommendations, products, display_columns("product_name")),
        "strategy_used",
        "code",
        "product_name",
    )


def product_page_lists(
    seeds: DataFrame, products: DataFrame, model: ServingModel | None
) -> DataFrame:
    """Return the three recommendation lists for each seed's product page, one per strategy."""
    strategy_requests = seeds.withColumn("strategy", explode(array_literal(STRATEGIES)))
    recommendations = checkpoint(
        _run_strategies(strategy_requests, products, model, STRATEGIES).drop(
            "max_results"
        )
    )
    return with_view(
        recommendations,
        products,
        display_columns("product_name", "brands", "nutriscore_grade"),
    )
