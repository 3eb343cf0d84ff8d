"""Case-insensitive column expressions for Nutri-Score grades, from a (best) to e."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    length,
    lit,
    lower,
    when,
)

from larder.functions.arrays import ColumnOrName, as_column, array_literal

GRADES = ("a", "b", "c", "d", "e")
MAX_GRADE_VALUE = len(GRADES)
UNKNOWN = "unknown"

# UI colour for each grade.
GRADE_COLORS = {
    "a": "success",
    "b": "success",
    "c": "warning",
    "d": "warning",
    "e": "danger",
}
UNGRADED_COLOR = "secondary"


def grade_value(grade: ColumnOrName = "nutriscore_grade") -> Column:
    """Map a grade to its numeric value: 5 for a down to 1 for e, and 0 for anything else.

    Minimum-grade filters compare these values, so an invalid minimum matches every row.
    """
    position = array_position(array_literal(reversed(GRADES)), lower(grade))
    return coalesce(position.cast("int"), lit(0))


def grade_rank(grade: ColumnOrName = "nutriscore_grade") -> Column:
    """Return a sort key: 0 for a up to 4 for e, and 5 for anything else."""
    return MAX_GRADE_VALUE - grade_value(grade)


def grade_from_value(value: ColumnOrName) -> Column:
    """Convert a :func:`grade_value` back to its letter grade, or null for 0."""
    return get(array_literal(GRADES), MAX_GRADE_VALUE - as_column(value))


def normalize_grade(grade: ColumnOrName = "nutriscore_grade") -> Column:
    """Return the lowercase grade if it is a to e, otherwise null."""
    return grade_from_value(grade_value(grade))


def is_good_grade(grade: ColumnOrName = "nutriscore_grade") -> Column:
    """Check whether the grade is a or b. Never returns null."""
    return grade_value(grade) >= MAX_GRADE_VALUE - 1


def grade_label(grade: ColumnOrName = "nutriscore_grade") -> Column:
    """Return the lowercase grade, or ``unknown`` if it is null or empty."""
    return when(length(grade) > 0, lower(grade)).otherwise(UNKNOWN)


def grade_color(grade: ColumnOrName = "nutriscore_grade") -> Column:
    """Return the UI colour for the grade."""
    return get(
        array_literal([*GRADE_COLORS.values(), UNGRADED_COLOR]), grade_rank(grade)
    )
