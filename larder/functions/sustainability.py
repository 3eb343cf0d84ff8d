"""Components of the sustainability score, which totals at most 100."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, when

from larder.functions.arrays import ColumnOrName
from larder.functions.grades import MAX_GRADE_VALUE, grade_value, is_good_grade
from larder.functions.text import (
    contains_any,
    fill_null_text,
    build_search_text,
    build_search_text_from_tags,
    trim,
)

# Keywords matched against a product's categories, brands and name.
ORGANIC_WORDS = ("organic", "bio", "natural")
GREEN_WORDS = ("eco", "sustainable", "green", "plant-based", "vegan")
UNPROCESSED_WORDS = ("fresh", "raw", "whole", "unprocessed")
ECO_PACKAGING_WORDS = ("glass", "cardboard", "paper")
PREFERRED_PACKAGING_WORDS = {
    "minimal": ("bulk", "loose", "minimal"),
    "recyclable": ("recyclable", "cardboard", "glass"),
    "biodegradable": ("biodegradable", "compostable"),
}
# Markets treated as local when a request does not specify an origin.
LOCAL_MARKETS = (
    "en:france",
    "en:germany",
    "en:spain",
    "en:italy",
    "en:belgium",
    "en:netherlands",
    "en:portugal",
)
# Keywords that let a product pass the sustainability filter regardless of its grade.
SUSTAINABLE_CATEGORY_WORDS = ("organic", "plant-based", "eco", "bio")
SUSTAINABLE_BRAND_WORDS = ("organic", "eco", "bio", "natural")

# Points for each score component.
POINTS_PER_GRADE_STEP = 6
ORGANIC_POINTS, GREEN_POINTS = 15, 10
ORIGIN_POINTS, LOCAL_POINTS = 15, 10
UNPROCESSED_POINTS, GOOD_GRADE_POINTS = 15, 8
PREFERRED_PACKAGING_POINTS = 10
ECO_PACKAGING_POINTS = 5
BONUS_POINTS, BONUS_ABOVE = 5, 50

NO_PREFERENCE, OTHER_PREFERENCE = "", "other"


def description_text() -> Column:
    """Build the search text used for keyword scoring."""
    return build_search_text("categories", "brands", "product_name")


def is_sustainable(grade: ColumnOrName = "nutriscore_grade") -> Column:
    """Check whether the product has grade a or b, or a sustainability keyword in its categories or brands."""
    return (
        is_good_grade(grade)
        | contains_any(build_search_text("categories"), SUSTAINABLE_CATEGORY_WORDS)
        | contains_any(build_search_text("brands"), SUSTAINABLE_BRAND_WORDS)
    )


def is_organic(text: ColumnOrName) -> Column:
    """Check whether the description contains any of ``ORGANIC_WORDS``."""
    return contains_any(text, ORGANIC_WORDS)


def is_local() -> Column:
    """Check whether the product is sold in one of the local markets."""
    return contains_any(build_search_text_from_tags("countries_tags"), LOCAL_MARKETS)


def product_points(
    text: ColumnOrName, grade: ColumnOrName = "nutriscore_grade"
) -> Column:
    """Sum the request-independent points: grade, keywords and processing."""
    processing_points = (
        when(contains_any(text, UNPROCESSED_WORDS), UNPROCESSED_POINTS)
        .when(is_good_grade(grade), GOOD_GRADE_POINTS)
        .otherwise(0)
    )
    return (
        grade_value(grade) * POINTS_PER_GRADE_STEP
        + _points_if(is_organic(text), ORGANIC_POINTS)
        + _points_if(contains_any(text, GREEN_WORDS), GREEN_POINTS)
        + processing_points
    )


def local_points() -> Column:
    """Return the local-market points, used when a request does not specify an origin."""
    return _points_if(is_local(), LOCAL_POINTS)


def packaging_preference(text: ColumnOrName) -> Column:
    """Normalise a packaging preference, mapping unknown values to ``OTHER_PREFERENCE``, which scores 0."""
    preference = trim(fill_null_text(text))
    is_known = preference.isin(NO_PREFERENCE, *PREFERRED_PACKAGING_WORDS)
    return when(is_known, preference).otherwise(OTHER_PREFERENCE)


def packaging_points(text: ColumnOrName) -> Column:
    """Map each :func:`packaging_preference` value to the product's points for that preference."""
    points = {
        NO_PREFERENCE: _points_if(
            contains_any(text, ECO_PACKAGING_WORDS), ECO_PACKAGING_POINTS
        ),
        OTHER_PREFERENCE: lit(0),
    }
    for preference, keywords in PREFERRED_PACKAGING_WORDS.items():
        points[preference] = _points_if(
            contains_any(text, keywords), PREFERRED_PACKAGING_POINTS
        )
    return create_map(
        *(col for name, score in points.items() for col in (lit(name), score))
    )


def apply_grade_bonus(points: Column, numeric_grade: Column) -> Column:
    """Compute the final score, adding a bonus for grade a products whose points exceed ``BONUS_ABOVE``."""
    return points + _points_if(
        (numeric_grade == MAX_GRADE_VALUE) & (points > BONUS_ABOVE), BONUS_POINTS
    )


def _points_if(condition: Column, points: int) -> Column:
    return when(condition, points).otherwise(0)
