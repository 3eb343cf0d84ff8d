"""Predicates for ``products.where(...)``, built from plain arguments. Combine them with ``&``.

Text is matched as a case-insensitive literal substring, and a missing or blank argument matches
every product. ``restrictions`` applies the same rules to DataFrames of requests.
"""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, lit, lower, when

from larder.functions.arrays import array_literal
from larder.functions.grades import grade_value
from larder.functions.ingredients import DIET_EXCLUDED_INGREDIENTS, FLAGGED_ALLERGENS
from larder.functions.numbers import parse_decimal
from larder.functions.nutrition import MIN_HEALTHY_SCORE, healthy_score
from larder.functions.text import (
    WHITE_SPACE,
    contains_any,
    contains_none,
    is_allowed,
    letters_only,
    build_search_text,
    build_search_text_from_tags,
    wanted,
    to_search_terms,
)
from larder.schema import ALLERGENS_UNKNOWN

# Maps each search bound to its nutrient column and comparison operator.
NUTRIENT_BOUNDS = {
    "max_energy": ("energy_100g", operator.le),
    "min_proteins": ("proteins_100g", operator.ge),
    "max_sugars": ("sugars_100g", operator.le),
    "max_fat": ("fat_100g", operator.le),
    "max_salt": ("salt_100g", operator.le),
}


def _names(values: Iterable[str | None] | None) -> set[str]:
    return {value.strip(WHITE_SPACE).lower() for value in values or () if value}


def has_code(*codes: str) -> Column:
    """Match products with one of the given codes."""
    return col("code").isin(*codes)


def in_markets(markets: Sequence[str]) -> Column:
    """Match rows whose raw ``countries_tags`` string contains any market. Spaces in market names become hyphens."""
    tags = sorted(name.replace(" ", "-") for name in _names(markets) - {""})
    return contains_any(lower("countries_tags"), tags) if tags else lit(True)


def field_contains(field: str, text: str | None, regex: bool = False) -> Column:
    """Match a field such as ``main_category``, ``brands`` or ``packaging`` by substring or regex."""
    if regex and text:
        return col(field).rlike(f"(?iu){text}")
    return build_search_text(field).contains(wanted(lit(text)))


def sold_in(country: str | None, regex: bool = False) -> Column:
    """Match any of a product's country tags by substring or regex."""
    if regex and country:
        return exists("countries_tags", lambda tag: tag.rlike(f"(?iu){country}"))
    return (
        build_search_text_from_tags("countries_tags").contains(wanted(lit(country)))
        if country
        else lit(True)
    )


def grade_among(
    grades: Sequence[str] | None, field: str = "nutriscore_grade"
) -> Column:
    """Match products with one of the given grades."""
    return is_allowed(lower(field), to_search_terms(array_literal(grades or ())))


def grade_at_least(min_grade: str | None, field: str = "nutriscore_grade") -> Column:
    """Match products graded ``min_grade`` or better. A minimum outside a to e is ignored."""
    return (
        grade_value(field) >= grade_value(wanted(lit(min_grade)))
        if min_grade
        else lit(True)
    )


def allergen_text(products: DataFrame) -> Column:
    """Return the lowercased declared allergens, falling back to ingredients if the source has no allergens column."""
    if "allergens" not in products.columns:
        return build_search_text("ingredients_text")
    is_unknown = (
        col(ALLERGENS_UNKNOWN) if ALLERGENS_UNKNOWN in products.columns else lit(False)
    )
    return build_search_text(
        when(is_unknown, col("ingredients_text")).otherwise(col("allergens"))
    )


def excludes_declared_allergens(
    allergens: Sequence[str] | None, field: str = "allergens"
) -> Column:
    """Match products that declare none of the allergens. Pass ``ingredients_text`` if there is no allergen data."""
    return contains_none(
        build_search_text(field), to_search_terms(array_literal(allergens or ()))
    )


def excludes_flagged_allergens(allergens: Sequence[str] | None) -> Column:
    """Match products whose ingredients set none of these allergen flags. Allergens without a flag are ignored."""
    flags = [name for name in FLAGGED_ALLERGENS if name in _names(allergens)]
    return ~contains_any(letters_only("ingredients_text"), flags)


def suits_diets(diets: Sequence[str] | None) -> Column:
    """Match products with no ingredient excluded by any of the diets. Unknown diets are ignored."""
    excluded = {
        word
        for name in _names(diets)
        for word in DIET_EXCLUDED_INGREDIENTS.get(name.replace("-", "_"), ())
    }
    return ~contains_any(build_search_text("ingredients_text"), sorted(excluded))


def within_bounds(**bounds: Column | str | float | None) -> Column:
    """Match products within the inclusive ``NUTRIENT_BOUNDS``, given as numbers, strings or columns.

    Null or non-numeric bounds are ignored. A null or non-finite nutrient fails its bound.
    """
    conditions = [lit(True)]
    for name, bound in bounds.items():
        nutrient, compare = NUTRIENT_BOUNDS[name]
        limit = bound if isinstance(bound, Column) else parse_decimal(lit(str(bound)))
        amount = col(nutrient)
        conditions.append(
            limit.isNull()
            | (compare(amount, limit) & (amount > -math.inf) & (amount < math.inf))
        )
    return reduce(operator.and_, conditions)


def is_healthy(threshold: float = MIN_HEALTHY_SCORE) -> Column:
    """Match products whose health score is at least ``threshold``."""
    return healthy_score() >= threshold
