"""Product completeness scoring and the minimum data required for recommendation."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from larder.functions.numbers import finite

_TEXT_DETAILS = ("brands", "main_category", "ingredients_text", "nutriscore_grade")
_NUMERIC_DETAILS = ("energy_100g", "proteins_100g")


def _detail_presence_checks() -> dict[str, Column]:
    text_checks = {name: col(name) != "" for name in _TEXT_DETAILS}
    return text_checks | {name: finite(name).isNotNull() for name in _NUMERIC_DETAILS}


def completeness_score() -> Column:
    """Return the percentage of eight presence checks passed: name, six detail fields and any descriptive text."""
    has_name = col("product_name") != ""
    detail_checks = _detail_presence_checks()
    has_description = (
        has_name | detail_checks["main_category"] | detail_checks["ingredients_text"]
    )
    checks = [has_name, *detail_checks.values(), has_description]
    return reduce(
        operator.add,
        [when(check, 100 / len(checks)).otherwise(0.0) for check in checks],
    )


def is_usable() -> Column:
    """Check whether the product has a name and at least one populated detail field."""
    return (col("product_name") != "") & reduce(
        operator.or_, _detail_presence_checks().values()
    )
