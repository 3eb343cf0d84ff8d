"""Clean and type raw product data. Each step skips columns that are missing from the input."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, from_json, lit, lower, nullif, when
from pyspark.sql.types import StructType

from larder.functions.grades import UNKNOWN
from larder.functions.numbers import finite, parse_decimal
from larder.functions.text import clean_code, clean_value, fill_null_text, split_list
from larder.operators.filters import in_markets
from larder.schema import (
    ALLERGENS_UNKNOWN,
    FIELD_ALIASES,
    NUMERIC_FIELDS,
    OPTIONAL_FIELDS,
    PRODUCT_FIELDS,
    PRODUCT_SCHEMA,
    TAG_FIELDS,
)

# The markets covered by the catalog, and the fields a product must have to be extracted.
TARGET_MARKETS = ("morocco", "egypt", "spain", "france", "united-states")
REQUIRED_FIELDS = (
    "product_name",
    "image_url",
    "ingredients_text",
    "categories",
    "brands",
    "nutriscore_score",
    "nutriscore_grade",
    "energy_100g",
    "fat_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
)
CATEGORICAL_FIELDS = (
    "nutriscore_grade",
    "ecoscore_grade",
    "nova_group",
    "primary_country",
)
FREE_TEXT_FIELDS = ("product_name", "categories", "ingredients_text")


def _existing_columns(rows: DataFrame, names: Iterable[str]) -> list[str]:
    available = set(rows.columns)
    return [name for name in names if name in available]


def _transform_string_columns(
    rows: DataFrame, names: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {name: transform(name) for name in names if dtypes.get(name) == "string"}
    )


def select_columns(rows: DataFrame, names: Sequence[str] = PRODUCT_FIELDS) -> DataFrame:
    """Select the named columns in the given order, skipping any that are missing."""
    return rows.select(*_existing_columns(rows, names))


def rename_aliases(rows: DataFrame) -> DataFrame:
    """Rename each aliased column to its canonical name, unless that column already exists."""
    existing = set(rows.columns)
    return rows.withColumnsRenamed(
        {alias: name for alias, name in FIELD_ALIASES.items() if name not in existing}
    )


def conform(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema. Missing columns and failed casts become null."""
    dtypes = dict(rows.dtypes)
    casts = {
        field.name: (col(field.name) if field.name in dtypes else lit(None)).try_cast(
            field.dataType
        )
        for field in schema
        if dtypes.get(field.name) != field.dataType.simpleString()
    }
    return rows.withColumns(casts).select(*schema.names)


def drop_incomplete(
    rows: DataFrame, essential: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows with a null in any required column."""
    required_columns = _existing_columns(rows, essential)
    return rows.dropna(subset=required_columns) if required_columns else rows


def drop_missing_codes(rows: DataFrame) -> DataFrame:
    """Drop rows with a null product code."""
    return rows.filter(col("code").isNotNull())


def fill_defaults(
    rows: DataFrame, names: Sequence[str] = (*CATEGORICAL_FIELDS, *FREE_TEXT_FIELDS)
) -> DataFrame:
    """Fill nulls with ``unknown`` in categorical columns and with an empty string in the others."""
    return _transform_string_columns(
        rows,
        names,
        lambda name: fill_null_text(
            name, UNKNOWN if name in CATEGORICAL_FIELDS else ""
        ),
    )


def lowercase_text(
    rows: DataFrame, names: Sequence[str] = FREE_TEXT_FIELDS
) -> DataFrame:
    """Lowercase the given string columns."""
    return _transform_string_columns(rows, names, lower)


def normalize_code(rows: DataFrame) -> DataFrame:
    """Cast ``code`` to a trimmed string without a trailing ``.0``. Missing codes become null."""
    return rows.withColumn("code", clean_code(col("code").cast("string")))


def clean_strings(rows: DataFrame) -> DataFrame:
    """Trim the product's string columns, replacing empty strings and ``nan`` with null."""
    names = [
        name
        for name in (*PRODUCT_FIELDS, *OPTIONAL_FIELDS)
        if name not in ("code", *NUMERIC_FIELDS)
    ]
    return _transform_string_columns(rows, names, clean_value)


def coerce_numeric(rows: DataFrame, names: Sequence[str] = NUMERIC_FIELDS) -> DataFrame:
    """Convert numeric fields to doubles. Unparseable and non-finite values become null."""
    dtypes = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: (
                parse_decimal(name)
                if dtypes[name] == "string"
                else finite(col(name).cast("double"))
            )
            for name in _existing_columns(rows, names)
        }
    )


def split_tags(rows: DataFrame, names: Sequence[str] = TAG_FIELDS) -> DataFrame:
    """Split comma-separated strings into arrays of trimmed, non-empty tags."""
    return _transform_string_columns(rows, names, split_list)


def clean_products(rows: DataFrame) -> DataFrame:
    """Run the cleaning pipeline that prepares raw products for storage. Rows without a code are dropped."""
    return split_tags(
        coerce_numeric(clean_strings(drop_missing_codes(normalize_code(rows))))
    )


def mark_unknown_allergens(rows: DataFrame) -> DataFrame:
    """Flag rows whose source has no ``allergens`` column, before conforming to a schema adds it as null."""
    return (
        rows
        if "allergens" in rows.columns
        else rows.withColumn(ALLERGENS_UNKNOWN, lit(True))
    )


def conform_to_product_schema(rows: DataFrame) -> DataFrame:
    """Conform catalog data from any file format to ``PRODUCT_SCHEMA``, leaving text values unchanged.

    Tags may be arrays, JSON arrays or comma-separated strings.
    """

    def parse_tags(name: str) -> Column:
        is_json = col(name).startswith("[")
        return coalesce(
            when(is_json, from_json(name, "array<string>")), split_list(name)
        )

    typed = _transform_string_columns(
        mark_unknown_allergens(rename_aliases(rows)), NUMERIC_FIELDS, parse_decimal
    )
    return conform(
        _transform_string_columns(typed, TAG_FIELDS, parse_tags), PRODUCT_SCHEMA
    )


def filter_by_markets(
    raw_products: DataFrame, markets: Sequence[str] = TARGET_MARKETS
) -> DataFrame:
    """Filter raw products to the given markets and lowercase their country tags."""
    return lowercase_text(raw_products.filter(in_markets(markets)), ["countries_tags"])


def filter_complete_rows(
    rows: DataFrame, columns: Sequence[str] = PRODUCT_FIELDS
) -> DataFrame:
    """Select the columns, convert empty strings to null and drop rows with a null required field."""
    selected = select_columns(rows, columns)
    return drop_incomplete(
        _transform_string_columns(selected, columns, lambda name: nullif(name, lit("")))
    )
