"""Small helpers for array and map columns."""

import json
import sys
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    expr,
    from_json,
    greatest,
    lit,
    map_from_arrays,
    sqrt,
    transform,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal from a single JSON string, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element processed by a lambda inside ``func``.
    """
    return transform(array(value), func)[0]


def or_empty(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def l2_norm(values: ColumnOrName) -> Column:
    """Compute the L2 norm of an array of doubles."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(values: ColumnOrName) -> Column:
    """Scale a vector to unit length, leaving a zero vector unchanged."""
    norm = greatest(l2_norm(values), lit(sys.float_info.min))
    return bind_once(norm, lambda divisor: transform(values, lambda x: x / divisor))


def map_from_keys(
    keys: ColumnOrName, value: Callable[[Column], Column] | float
) -> Column:
    """Build a map from ``keys``, which must be distinct, to a constant or a function of the key."""
    values = (
        transform(keys, value)
        if callable(value)
        else array_repeat(lit(value), F.size(keys))
    )
    return map_from_arrays(keys, values)


def dot_product(
    left: str, right: str, unroll_limits: tuple[int, int] = (4, 12)
) -> Column:
    """Compute the dot product of two sparse vectors stored in the named map columns.

    Spark interprets a loop over an array but generates code for an unrolled sum, which runs several
    times faster. The sum is therefore unrolled over a side whose size is within its unroll limit.
    """

    def build_unrolled_branch(map_col: str, lookup_col: str, size: int) -> str:
        term = f"coalesce(get(map_values({map_col}), {{0}}) * {lookup_col}[get(map_keys({map_col}), {{0}})], 0D)"
        return f"WHEN size({map_col}) <= {size} THEN {' + '.join(map(term.format, range(size)))}"

    fallback_sql = f"aggregate(map_entries({left}), 0D, (total, x) -> total + coalesce(x.value * {right}[x.key], 0D))"
    branches = map(build_unrolled_branch, (left, right), (right, left), unroll_limits)
    return expr(f"CASE {' '.join(branches)} ELSE {fallback_sql} END")


def count_where(values: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy the predicate."""
    return F.size(F.filter(values, predicate))


def element_counts(values: ColumnOrName) -> Column:
    """Map each distinct element to its number of occurrences. Intended for short arrays."""
    return map_from_keys(
        array_distinct(values), lambda key: count_where(values, lambda x: x == key)
    )
