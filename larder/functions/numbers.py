"""Numeric parsing, validation and rounding."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    lit,
    pmod,
    regexp_replace,
    try_divide,
    when,
    xxhash64,
)

from larder.functions.arrays import ColumnOrName, as_column

_DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_HASH_RESOLUTION = 2**52


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, as_column(number))


def finite_or(number: ColumnOrName, default: float | None = 0.0) -> Column:
    """Replace null and non-finite values with ``default``."""
    return coalesce(finite(number), lit(default))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal with optional sign and exponent; return null otherwise, e.g. for ``1,5`` or ``3 g``."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount using only its digits and dots, so ``12.5 g`` becomes 12.5; return 0 on failure.

    Signs and decimal commas are dropped: ``-1,5`` parses as 15.
    """
    return coalesce(regexp_replace(text, "[^0-9.]+", "").try_cast("double"), lit(0.0))


def count_thresholds_exceeded(column: str, thresholds: Iterable[float]) -> Column:
    """Count the thresholds that the value in the named column strictly exceeds."""
    return expr(" + ".join(f"int({column} > {threshold}D)" for threshold in thresholds))


def quantize_score(score: ColumnOrName) -> Column:
    """Quantise a score to integer units of 1e-9 so that floating-point summation order does not affect ranking."""
    return floor(as_column(score) * 1e9 + 0.5)


def rounded_percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Compute ``100 * part / total`` for counts, rounded half up to two decimals; return 0 if ``total`` is 0."""
    part, total = (as_column(count).cast("decimal(18,0)") for count in (part, total))
    return coalesce(F.round(try_divide(part * 100, total), 2).cast("double"), lit(0.0))


def hash_fraction(*cols: ColumnOrName) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (pmod(xxhash64(*cols), lit(_HASH_RESOLUTION)) + 0.5) / _HASH_RESOLUTION
