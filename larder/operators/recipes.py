"""Recommend products for recipes. Ingredients and other request text match as case-insensitive substrings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    lit,
    map_concat,
    map_keys,
    monotonically_increasing_id,
    size,
    sort_array,
    transform_keys,
    transform_values,
    when,
)

from larder.functions.arrays import (
    array_literal,
    dot_product,
    map_from_keys,
    element_counts,
)
from larder.functions.grades import grade_rank, grade_value
from larder.functions.ingredients import recipe_keywords
from larder.functions.text import (
    build_search_text,
    build_search_text_from_tags,
    wanted,
    to_search_terms,
    to_distinct_search_terms,
    words,
)
from larder.operators import restrictions
from larder.operators.features import explode_with_position
from larder.scale.batch import RequestBatch
from larder.scale.joins import join_sized, join_skewed, estimate_row_bytes
from larder.scale.settings import tasks_for
from larder.scale.substring import SubstringSearch, with_hits
from larder.scale.term_search import SearchFilter, match_all_terms, rank_by_terms
from larder.scale.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    repartition_small_input,
)
from larder.schema import RECIPE_REQUEST_SCHEMA
from larder.sources.files import create_request_df

# Relevance in `recommend`: the weight of the ingredient match and of each grade step.
MATCH_WEIGHT, GRADE_STEP_WEIGHT = 0.7, 0.06
# Relevance in `recommend_weighted`: the two match weights, and the bonus per grade, best grade first.
INGREDIENT_WEIGHT, DESCRIPTION_WEIGHT = 3.0, 2.0
GRADE_BONUSES = (1.5, 1.1, 0.5, 0.0, 0.0, 0.0)


def _ingredient_list() -> Column:
    return sort_array(to_search_terms("ingredients"))


def _distribute_weight(counts_col: str, terms_col: str, total_weight: float) -> Column:
    """Distribute a total weight across terms in proportion to their frequency."""
    return transform_values(
        counts_col, lambda _, count: count * total_weight / size(terms_col)
    )


def _ingredient_weights(total_weight: float = 1.0) -> dict[str, Column]:
    return {
        "counts": element_counts("ingredients"),
        "weights": _distribute_weight("counts", "ingredients", total_weight),
    }


def _match_ratio(match_count: Column, terms_col: str) -> Column:
    return match_count / greatest(size(terms_col), lit(1))


def _country_search(*extra_fields: str) -> SubstringSearch:
    return SubstringSearch(
        build_search_text_from_tags("countries_tags", *extra_fields), array("country")
    )


def _rank_by_ingredients(
    batch: RequestBatch,
    products: DataFrame,
    search_filter: SearchFilter,
    country: SubstringSearch | None,
    match_weight: float = 1.0,
    grade_step_weight: float = 0.0,
    shown: Sequence[str] = (),
    tiebreak_col: str = "code",
) -> DataFrame:
    """Rank by a weighted sum of the ``ingredients`` match ratio and the grade, breaking ties by grade."""
    searches = {
        "hits": SubstringSearch(
            build_search_text("ingredients_text"), map_keys("weights")
        )
    }
    scopes = ["country"] if country else []
    if country:
        searches["country_hits"] = country
    candidates = batch.with_hits(
        repartition_small_input(products), **searches, **search_filter.searches
    ).select(
        "code",
        *shown,
        *(f"{scope}_hits" for scope in scopes),
        *search_filter.columns,
        map_from_keys("hits", 1.0).alias("impacts"),
        (grade_value() * grade_step_weight).alias("bonus"),
        grade_rank().alias("standing"),
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return (
            pairs.filter(search_filter.test)
            .withColumn("matched", dot_product("counts", "impacts").cast("int"))
            .withColumn("match_score", _match_ratio(col("matched"), "ingredients"))
            .withColumn("score", col("match_score") * match_weight + col("bonus"))
        )

    output_cols = [*shown, "matched", "match_score"]
    return rank_by_terms(
        batch, candidates, score_pairs, search_filter, scopes, output_cols, tiebreak_col
    )


def recommend(requests: DataFrame, products: DataFrame) -> DataFrame:
    """For each recipe, return the top products sold in its country that contain any of its ingredients.

    Products must pass the request's grade, diet, packaging and allergen filters. Relevance is mostly the
    ingredient match ratio and partly the grade; ties are broken by grade, then by name.
    Requests without a country or ingredients return no rows: see :func:`rejected_requests`.
    """
    search_filter = (
        restrictions.diet_restriction()
        & restrictions.grade_restriction()
        & restrictions.packaging_restriction()
        & restrictions.allergen_restriction(products)
    )
    batch = RequestBatch.of(
        requests,
        {
            "country": wanted("country"),
            "ingredients": _ingredient_list(),
            **search_filter.form,
        },
        default_results=15,
        required=(col("country") != "") & (size("ingredients") > 0),
        derived=_ingredient_weights(MATCH_WEIGHT),
    )
    display_cols = ["product_name", "brands", "nutriscore_grade"]
    ranked = _rank_by_ingredients(
        batch,
        products,
        search_filter,
        _country_search("countries"),
        MATCH_WEIGHT,
        GRADE_STEP_WEIGHT,
        display_cols,
        "product_name",
    )
    return batch.answer(
        ranked,
        "code",
        *display_cols,
        "match_score",
        col("score").alias("relevance_score"),
    )


def recommend_one(products: DataFrame, request: Mapping[str, object]) -> DataFrame:
    """Run :func:`recommend` for a single request, given as a mapping with the fields of a request row."""
    requests = create_request_df(
        products.sparkSession, RECIPE_REQUEST_SCHEMA, **request
    )
    return recommend(requests, products).drop("request_id").orderBy("rank")


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that are invalid for :func:`recommend`, with the rejection ``reason``."""
    missing_fields = concat_ws(
        " and ",
        when(size(_ingredient_list()) == 0, "ingredients"),
        when(wanted("country") == "", "country"),
    )
    return requests.filter(missing_fields != "").select(
        "request_id", concat(lit("missing "), missing_fields).alias("reason")
    )


def recommend_by_ingredients(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products from any country by ingredient match ratio, applying diet and allergen filters.

    A request without ingredients returns the best-graded products that pass its filters.
    """
    search_filter = restrictions.diet_restriction() & restrictions.allergen_restriction(
        products
    )
    derived = _ingredient_weights()
    derived["weights"] = when(size("ingredients") > 0, derived["weights"]).otherwise(
        match_all_terms()
    )
    batch = RequestBatch.of(
        requests,
        {"ingredients": _ingredient_list(), **search_filter.form},
        default_results=10,
        derived=derived,
    )
    ranked = _rank_by_ingredients(
        batch, products, search_filter, country=None, shown=["nutriscore_grade"]
    )
    return batch.answer(ranked, "code", "nutriscore_grade", "match_score")


def extract_description_keywords(requests: DataFrame) -> DataFrame:
    """Extract likely ingredient keywords from each recipe description."""
    return explode_with_position(
        requests, "request_id", recipe_keywords("recipe_description"), "keyword"
    )


def recommend_from_description(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Recommend products for free-text recipes, using the extracted keywords as ingredients."""
    search_filter = restrictions.allergen_restriction(products)
    keywords = sort_array(recipe_keywords("recipe_description"))
    batch = RequestBatch.of(
        requests,
        {"country": wanted("country"), "ingredients": keywords, **search_filter.form},
        default_results=10,
        derived=_ingredient_weights(),
    )
    ranked = _rank_by_ingredients(batch, products, search_filter, _country_search())
    return batch.answer(ranked, "code", "matched", "match_score")


def recommend_weighted(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by ingredient match, description words in their name or category, and grade.

    Every product that is sold in the country and passes the filters is a candidate, even with no match.
    """

    def prefix_keys(word_map: Column) -> Column:
        # Search terms are lowercase, so an uppercase prefix avoids key collisions with ingredients.
        return transform_keys(word_map, lambda word, _: concat(lit("D"), word))

    search_filter = (
        restrictions.diet_restriction()
        & restrictions.min_grade()
        & restrictions.grade_restriction()
    )
    search_filter &= (
        restrictions.packaging_restriction()
        & restrictions.allergen_restriction(products)
    )
    fields = {
        "country": wanted("country"),
        "ingredients": _ingredient_list(),
        "description": sort_array(words("recipe_description")),
    }
    derived = {
        "counts": element_counts("ingredients"),
        "word_counts": prefix_keys(element_counts("description")),
        "weights": map_concat(
            _distribute_weight("counts", "ingredients", INGREDIENT_WEIGHT),
            _distribute_weight("word_counts", "description", DESCRIPTION_WEIGHT),
            match_all_terms(),
        ),
    }
    batch = RequestBatch.of(
        requests,
        fields | search_filter.form,
        15,
        required=col("country") != "",
        derived=derived,
    )
    searches = {
        "hits": SubstringSearch(build_search_text("ingredients_text"), "ingredients"),
        "name_hits": SubstringSearch(
            build_search_text("product_name", "main_category"), "description"
        ),
        "country_hits": _country_search(),
    }
    candidates = batch.with_hits(
        repartition_small_input(products), **searches, **search_filter.searches
    ).select(
        "code",
        "country_hits",
        *search_filter.columns,
        map_concat(
            map_from_keys("hits", 1.0),
            prefix_keys(map_from_keys("name_hits", 1.0)),
            match_all_terms(),
        ).alias("impacts"),
        get(array_literal(GRADE_BONUSES, "double"), grade_rank()).alias("bonus"),
        grade_rank().alias("standing"),
    )
    match_ratios = {
        "match_score": _match_ratio(dot_product("counts", "impacts"), "ingredients"),
        "description_score": _match_ratio(
            dot_product("word_counts", "impacts", (16, 16)), "description"
        ),
    }

    def score_pairs(pairs: DataFrame) -> DataFrame:
        text_score = (
            col("match_score") * INGREDIENT_WEIGHT
            + col("description_score") * DESCRIPTION_WEIGHT
        )
        return (
            pairs.filter(search_filter.test)
            .withColumns(match_ratios)
            .withColumn("score", text_score + col("bonus"))
        )

    ranked = rank_by_terms(
        batch, candidates, score_pairs, search_filter, ["country"], list(match_ratios)
    )
    return batch.answer(
        ranked, "code", *match_ratios, col("score").alias("relevance_score")
    )


def shopping_list(requests: DataFrame, products: DataFrame) -> DataFrame:
    """For each ingredient of each recipe, return the number of eligible products and the best-graded one.

    Products are pre-aggregated by ingredient, country and set of queried allergens, so each request joins
    a few aggregate rows instead of individual products. Unmatched ingredients are kept with a count of 0.
    """
    join_keys = ["ingredient", "country"]
    query_keys = ["ingredient", "country", "excluded"]
    line_items = requests.select(
        "request_id",
        explode(to_distinct_search_terms("ingredients")).alias("ingredient"),
        wanted("country").alias("country"),
        to_distinct_search_terms("exclude_allergens").alias("excluded"),
    )
    queries = line_items.select(*query_keys).distinct()
    queries, metrics = checkpoint_with_metrics(
        queries, bytes=F.sum(estimate_row_bytes(queries))
    )
    # Spark uses sort aggregation for the minimum of a string, but hash aggregation for that of a number.
    # Assign numeric IDs in ranking order, best product first; the checkpoint keeps those IDs stable.
    sort_keys = [grade_rank(), "code", "nutriscore_grade"]
    products_with_ids = (
        products.select(
            "code",
            "nutriscore_grade",
            "ingredients_text",
            "countries_tags",
            "allergens",
        )
        .repartitionByRange(tasks_for(products, products.count()), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("offer", monotonically_increasing_id())
    )
    matched = with_hits(
        products_with_ids,
        queries,
        metrics["bytes"],
        ingredient=SubstringSearch(
            build_search_text("ingredients_text"), array("ingredient")
        ),
        country=_country_search(),
        declared=SubstringSearch(build_search_text("allergens"), "excluded"),
    )
    matched = checkpoint(
        matched.select("offer", "code", "nutriscore_grade", *join_keys, "declared")
    )
    product_aggregates = (
        matched.withColumn("ingredient", explode("ingredient"))
        .withColumn("country", explode("country"))
        .groupBy(*join_keys, "declared")
        .agg(F.count("*").alias("candidates"), F.min("offer").alias("offer"))
    )
    best_per_query = (
        join_skewed(queries, product_aggregates, join_keys)
        .filter(~arrays_overlap("excluded", "declared"))
        .groupBy(*query_keys)
        .agg(F.sum("candidates").alias("candidates"), F.min("offer").alias("offer"))
    )
    best_products = join_sized(
        matched.select("offer", "code", "nutriscore_grade"), best_per_query, ["offer"]
    )
    return (
        join_skewed(line_items, best_products, query_keys, "left")
        .fillna({"candidates": 0})
        .select("request_id", "ingredient", "candidates", "code", "nutriscore_grade")
    )
