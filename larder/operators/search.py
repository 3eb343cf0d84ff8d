"""Phrase and keyword search using substring matching on product fields."""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    col,
    concat_ws,
    contains,
    count,
    count_distinct,
    create_map,
    desc,
    inline,
    lit,
    map_keys,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from larder.functions.arrays import dot_product, map_from_keys
from larder.functions.grades import grade_rank
from larder.functions.text import (
    FIELD_SEPARATOR,
    build_search_text,
    build_search_text_from_tags,
    wanted,
    words,
)
from larder.operators import filters, restrictions
from larder.operators.browse import index_by_matching_values
from larder.operators.features import usable_products
from larder.scale.batch import RequestBatch
from larder.scale.ranking import top_per_group, top_rows
from larder.scale.substring import SubstringSearch
from larder.scale.term_search import rank_by_terms
from larder.scale.workspace import repartition_small_input

# Per-field match weights for phrase search and keyword search.
PHRASE_WEIGHTS = {
    "product_name": 10,
    "brands": 5,
    "categories": 3,
    "ingredients_text": 1,
}
KEYWORD_WEIGHTS = {"product_name": 2.0, "main_category": 1.5, "brands": 1.0}

# Queries used to measure the diversity of keyword search results.
EVALUATION_QUERIES = ("breakfast", "dinner", "snack", "healthy", "organic")


def _with_lowercase_fields(
    products: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    return products.withColumns(
        {f"lowered_{field}": build_search_text(field) for field in weights}
    )


def _concat_search_fields(weights: Mapping[str, float]) -> Column:
    return concat_ws(FIELD_SEPARATOR, *(f"lowered_{field}" for field in weights))


def _field_score(term: Column, weights: Mapping[str, float]) -> Column:
    scores = [
        when(contains(f"lowered_{field}", term), weight).otherwise(0)
        for field, weight in weights.items()
    ]
    return reduce(operator.add, scores)


def weighted_search(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return products containing each request's full query, ranked by field-weighted score, then by grade."""
    batch = RequestBatch.of(
        requests, {"phrase": wanted("query_text")}, 10, required=col("phrase") != ""
    )
    normalized = _with_lowercase_fields(
        repartition_small_input(products), PHRASE_WEIGHTS
    ).withColumn("grade_rank", grade_rank())
    indexed = index_by_matching_values(
        normalized, batch, phrase=_concat_search_fields(PHRASE_WEIGHTS)
    )
    pairs = batch.pair_with(
        indexed.withColumn("score", _field_score(col("phrase"), PHRASE_WEIGHTS)),
        ["phrase"],
    )
    return batch.answer(
        batch.rank(pairs, [desc("score"), "grade_rank", "code"]),
        "code",
        "product_name",
        "score",
    )


def _keywords(query_text: Column) -> Column:
    return sort_array(array_distinct(words(query_text)))


def _text_score(query_text: str) -> Column:
    keywords = sorted(set(re.findall(r"\S+", query_text.lower(), re.ASCII)))
    return reduce(
        operator.add,
        [_field_score(lit(word), KEYWORD_WEIGHTS) for word in keywords],
        lit(0.0),
    )


def _keyword_candidates(products: DataFrame) -> DataFrame:
    usable = usable_products(products).withColumn("bonus", col("completeness") / 100)
    return _with_lowercase_fields(usable, KEYWORD_WEIGHTS)


def keyword_search(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Rank usable products per request by keyword matches in name, category and brand, plus completeness.

    Products with no match are also candidates, so the limit is reached whenever enough products pass the filters.
    """
    search_filter = restrictions.min_grade() & restrictions.allergen_flag_restriction()
    batch = RequestBatch.of(
        requests,
        {
            "keywords": _keywords(col("query_text")),
            "country": wanted("country"),
            **search_filter.form,
        },
        default_results=10,
        required=size("keywords") > 0,
        derived={"weights": map_from_keys(array_append("keywords", ""), 1.0)},
    )
    candidates = batch.with_hits(
        _keyword_candidates(repartition_small_input(products)),
        hits=SubstringSearch(
            _concat_search_fields(KEYWORD_WEIGHTS), map_keys("weights")
        ),
        country_hits=SubstringSearch(
            build_search_text_from_tags("countries_tags"), array("country")
        ),
    )
    term_scores = map_from_keys(
        "hits",
        lambda word: when(word != "", _field_score(word, KEYWORD_WEIGHTS)).otherwise(
            0.0
        ),
    )
    candidates = candidates.select(
        "code",
        "country_hits",
        "bonus",
        term_scores.alias("impacts"),
        *search_filter.columns,
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        scored = pairs.filter(search_filter.test).withColumn(
            "text_score", dot_product("weights", "impacts")
        )
        return scored.withColumn("score", col("text_score") + col("bonus"))

    ranked = rank_by_terms(
        batch,
        candidates,
        score_pairs,
        search_filter,
        scopes=["country"],
        keep=["text_score"],
    )
    return batch.answer(ranked, "code", "text_score", "score")


def keyword_search_one(
    products: DataFrame,
    query_text: str,
    country: str | None = None,
    min_grade: str | None = None,
    exclude_allergens: Sequence[str] | None = None,
    max_results: int = 10,
) -> DataFrame:
    """Run the equivalent of :func:`keyword_search` for one query, as a single scan with no shuffle."""
    eligible = products.filter(
        (size(_keywords(lit(query_text))) > 0)
        & filters.sold_in(country)
        & filters.grade_at_least(min_grade)
        & filters.excludes_flagged_allergens(exclude_allergens)
    )
    scored = _keyword_candidates(eligible).withColumn(
        "text_score", _text_score(query_text)
    )
    scored = scored.select(
        "code", "text_score", (col("text_score") + col("bonus")).alias("score")
    )
    return top_rows(scored, [desc("score"), "code"], max(max_results, 0))


def keyword_diversity(
    products: DataFrame,
    queries: Sequence[str] = EVALUATION_QUERIES,
    max_results: int = 8,
) -> DataFrame:
    """Count the distinct categories, brands and grades in each query's keyword search results."""
    scores = [
        struct(lit(query).alias("query_text"), _text_score(query).alias("text_score"))
        for query in queries
    ]
    scored = _keyword_candidates(repartition_small_input(products)).select(
        "*", inline(array(*scores))
    )
    sort_keys = [(col("text_score") + col("bonus")).desc(), "code"]
    dimensions = {
        "categories": "main_category",
        "brands": "brands",
        "grades": "nutriscore_grade",
    }
    return (
        top_per_group(scored, ["query_text"], sort_keys, max_results)
        .groupBy("query_text")
        .agg(
            count("*").alias("result_count"),
            *(
                count_distinct(nullif(field, lit(""))).alias(name)
                for name, field in dimensions.items()
            ),
        )
        .withColumn("diversity", col("categories") / col("result_count"))
        .withColumn("mean_diversity", avg("diversity").over(Window.partitionBy()))
    )


def advanced_search(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Return the first products by code that pass all of a request's filters and match its query as a phrase."""
    search_filter = restrictions.grade_restriction() & restrictions.min_grade()
    search_filter &= (
        restrictions.packaging_restriction()
        & restrictions.allergen_restriction(products)
    )
    fields = {
        "phrase": wanted("query_text"),
        "country": wanted("country"),
        "category": wanted("category"),
    }
    batch = RequestBatch.of(
        requests,
        fields | search_filter.form,
        default_results=20,
        derived={"weights": create_map("phrase", lit(0.0))},
    )
    display_cols = ["product_name", "nutriscore_grade"]
    candidates = batch.with_hits(
        repartition_small_input(products),
        hits=SubstringSearch(
            build_search_text("product_name", "categories", "ingredients_text"),
            array("phrase"),
        ),
        country_hits=SubstringSearch(
            build_search_text_from_tags("countries_tags"), array("country")
        ),
        category_hits=SubstringSearch(
            build_search_text("categories"), array("category")
        ),
        **search_filter.searches,
    ).select(
        "code",
        *display_cols,
        "country_hits",
        "category_hits",
        map_from_keys("hits", 0.0).alias("impacts"),
        *search_filter.columns,
    )

    def score_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.filter(search_filter.test).withColumn("score", lit(0.0))

    ranked = rank_by_terms(
        batch,
        candidates,
        score_pairs,
        search_filter,
        ["country", "category"],
        display_cols,
    )
    return batch.answer(ranked, "code", *display_cols)
