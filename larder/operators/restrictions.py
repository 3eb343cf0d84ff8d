"""Search filters for batches of requests.

Each filter precomputes its inputs once per distinct request and once per product, leaving a cheap predicate
per pair. Most also define block-level statistics, used to prune blocks of products that cannot match a request.
"""

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    arrays_overlap,
    bit_and,
    bit_or,
    call_function,
    col,
    expr,
    lit,
    pmod,
)

from larder.functions.arrays import ColumnOrName, array_literal
from larder.functions.grades import grade_value
from larder.functions.ingredients import (
    FLAGGED_ALLERGENS,
    violated_diets_mask,
    satisfies_diets,
    detect_allergens,
    requested_diets_mask,
)
from larder.functions.numbers import finite, parse_decimal
from larder.functions.text import (
    contains_none,
    is_allowed,
    letters_only,
    build_search_text,
    wanted,
    to_distinct_search_terms,
)
from larder.operators.filters import NUTRIENT_BOUNDS, allergen_text, within_bounds
from larder.scale.substring import SubstringSearch
from larder.scale.term_search import SearchFilter


def _term_bitmask(term: ColumnOrName) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(term), lit(64)))


def grade_restriction() -> SearchFilter:
    """Require the grade to be one of the request's ``grades``. The grade becomes part of the join key."""
    predicate = is_allowed("grade_text", "grades")
    product_cols = {"grade_text": build_search_text("nutriscore_grade")}
    return SearchFilter(
        {"grades": to_distinct_search_terms("grades")},
        product_cols,
        predicate,
        keys=tuple(product_cols),
        may_pass=predicate,
    )


def min_grade() -> SearchFilter:
    """Require the grade to be the request's ``min_grade`` or better."""
    predicate = col("grade_value") >= col("min_value")
    return SearchFilter(
        {"min_value": grade_value(wanted("min_grade"))},
        {"grade_value": grade_value()},
        predicate,
        summary={"grade_value": F.max("grade_value")},
        may_pass=predicate,
    )


def packaging_restriction() -> SearchFilter:
    """Require the packaging to contain ``packaging_preference``. Blocks track matches in a hashed bitmask."""
    matched_mask = aggregate(
        "packaging_hits",
        lit(0).cast("long"),
        lambda acc, term: acc.bitwiseOR(_term_bitmask(term)),
    )
    return SearchFilter(
        {"packaging_preference": wanted("packaging_preference")},
        {"packaging_hits": col("packaging_hits"), "packaging_bits": matched_mask},
        array_contains("packaging_hits", col("packaging_preference")),
        summary={"packaging_bits": bit_or("packaging_bits")},
        may_pass=col("packaging_bits").bitwiseAND(_term_bitmask("packaging_preference"))
        != 0,
        searches={
            "packaging_hits": SubstringSearch(
                build_search_text("packaging"), array("packaging_preference")
            )
        },
    )


def allergen_restriction(products: DataFrame) -> SearchFilter:
    """Exclude products whose :func:`allergen_text` contains any of the request's ``exclude_allergens``.

    Block statistics track which common allergens are present in every product of the block.
    """

    def build_allergen_mask(predicate_template: str) -> Column:
        terms = (
            f"if({predicate_template.format(name)}, {1 << bit}, 0)"
            for bit, name in enumerate(FLAGGED_ALLERGENS)
        )
        return expr(" + ".join(terms))

    return SearchFilter(
        {"excluded": to_distinct_search_terms("exclude_allergens")},
        {
            "allergen_text": allergen_text(products),
            "allergen_bits": build_allergen_mask("contains(allergen_text, '{}')"),
        },
        contains_none("allergen_text", "excluded"),
        summary={"allergen_bits": bit_and("allergen_bits")},
        may_pass=col("allergen_bits").bitwiseAND(
            build_allergen_mask("array_contains(excluded, '{}')")
        )
        == 0,
    )


def allergen_flag_restriction() -> SearchFilter:
    """Exclude products whose ingredient text is flagged for any of the request's ``exclude_allergens``."""
    return SearchFilter(
        {
            "excluded_flags": array_intersect(
                to_distinct_search_terms("exclude_allergens"),
                array_literal(FLAGGED_ALLERGENS),
            )
        },
        {"flags": detect_allergens(letters_only("ingredients_text"))},
        ~arrays_overlap("excluded_flags", "flags"),
    )


def diet_restriction() -> SearchFilter:
    """Exclude products whose ingredients violate any of the request's ``diets``."""
    predicate = satisfies_diets("broken_diets", "diets")
    return SearchFilter(
        {"diets": requested_diets_mask("diets")},
        {"broken_diets": violated_diets_mask(build_search_text("ingredients_text"))},
        predicate,
        summary={"broken_diets": bit_and("broken_diets")},
        may_pass=predicate,
    )


def nutrient_restriction() -> SearchFilter:
    """Require nutrients to be within the request's bounds. Blocks are pruned using min/max statistics."""
    predicate = within_bounds(**{name: col(name) for name in NUTRIENT_BOUNDS})
    agg_by_comparator = {operator.le: F.min, operator.ge: F.max}
    return SearchFilter(
        {name: parse_decimal(name) for name in NUTRIENT_BOUNDS},
        {nutrient: finite(nutrient) for nutrient, _ in NUTRIENT_BOUNDS.values()},
        predicate,
        summary={
            nutrient: agg_by_comparator[comparator](nutrient)
            for nutrient, comparator in NUTRIENT_BOUNDS.values()
        },
        may_pass=predicate,
    )
