"""Field names and schemas of the tables that the library reads and writes."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Product fields, in file column order.
PRODUCT_FIELDS = (
    "code",
    "product_name",
    "image_url",
    "ingredients_text",
    "categories",
    "brands",
    "labels_tags",
    "main_category",
    "countries_tags",
    "origins",
    "manufacturing_places",
    "nutriscore_score",
    "nutriscore_grade",
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "proteins_100g",
    "salt_100g",
    "packaging",
    "additives_tags",
)
OPTIONAL_FIELDS = (
    "allergens",
    "countries",
    "ecoscore_grade",
    "nova_group",
    "fiber_100g",
    "sodium_100g",
)
DUMP_ONLY_FIELDS = (
    "fruits_vegetables_100g",
    "categories_en",
    "ingredients_text_en",
    "quantity",
    "last_modified_t",
)
VERSION_FIELD = "last_modified_t"
DETAIL_FIELDS = (VERSION_FIELD, *OPTIONAL_FIELDS)
# True if the product's source has no allergens field, so a missing value does not mean allergen-free.
ALLERGENS_UNKNOWN = "allergens_unknown"
STORE_FIELDS = (
    "primary_country",
    "object_id",
    "barcode",
    "legacy_id",
    "created_at",
    "updated_at",
    ALLERGENS_UNKNOWN,
)

# Energy is in kJ and the others in grams, all per 100 g.
NUTRIENTS = (
    "energy_100g",
    "fat_100g",
    "saturated_fat_100g",
    "carbohydrates_100g",
    "sugars_100g",
    "fiber_100g",
    "proteins_100g",
    "salt_100g",
    "sodium_100g",
)
HEADLINE_NUTRIENTS = (
    "energy_100g",
    "fat_100g",
    "carbohydrates_100g",
    "proteins_100g",
    "salt_100g",
)
LABEL_NUTRIENTS = (
    "energy_100g",
    "proteins_100g",
    "carbohydrates_100g",
    "fat_100g",
    "sugars_100g",
    "salt_100g",
)
VECTOR_NUTRIENTS = (
    "energy_100g",
    "proteins_100g",
    "carbohydrates_100g",
    "fat_100g",
    "fiber_100g",
    "sugars_100g",
    "salt_100g",
)
NUMERIC_FIELDS = ("nutriscore_score", *NUTRIENTS)
TAG_FIELDS = ("labels_tags", "countries_tags", "additives_tags")

# Maps alternative source column names to canonical field names.
FIELD_ALIASES = {
    "saturated-fat_100g": "saturated_fat_100g",
    "categories_en": "categories",
    "ingredients_text_en": "ingredients_text",
}

_STRING_ARRAY = ArrayType(StringType())


def short_name(nutrient: str) -> str:
    """Return the nutrient name used in reports, e.g. ``fat`` for ``fat_100g``."""
    return nutrient.removesuffix("_100g")


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema with a string field for each name."""
    return _schema(**{name: StringType() for name in names})


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _stored_type(name: str) -> DataType:
    if name in NUMERIC_FIELDS:
        return DoubleType()
    if name in TAG_FIELDS:
        return _STRING_ARRAY
    if name == ALLERGENS_UNKNOWN:
        return BooleanType()
    return TimestampType() if name.endswith("_at") else StringType()


RECORD_SCHEMA = string_schema(PRODUCT_FIELDS)

DUMP_SCHEMA = string_schema([*PRODUCT_FIELDS, *OPTIONAL_FIELDS, *DUMP_ONLY_FIELDS])

PRODUCT_SCHEMA = _schema(
    **{
        name: _stored_type(name)
        for name in (*PRODUCT_FIELDS, *OPTIONAL_FIELDS, *STORE_FIELDS)
    }
)

# Lineage of a stored product: the load that wrote it, the message that inserted it, or the last message merged into it.
_LINEAGE_SCHEMA = _schema(
    load_id=StringType(),
    feed_id=LongType(),
    sent_at=TimestampType(),
    merged_id=LongType(),
)
CATALOG_SCHEMA = StructType([*PRODUCT_SCHEMA, *_LINEAGE_SCHEMA])

FEED_SCHEMA = StructType(
    [*_schema(feed_id=LongType(), sent_at=TimestampType()), *RECORD_SCHEMA]
)

LOOKUP_SCHEMA = _schema(
    lookup_id=LongType(), requested_at=TimestampType(), product_ref=StringType()
)

RECIPE_REQUEST_SCHEMA = _schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    country=StringType(),
    ingredients=_STRING_ARRAY,
    recipe_description=StringType(),
    grades=_STRING_ARRAY,
    exclude_allergens=_STRING_ARRAY,
    diets=_STRING_ARRAY,
    min_grade=StringType(),
    packaging_preference=StringType(),
    max_results=IntegerType(),
)

SEARCH_REQUEST_SCHEMA = _schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    query_text=StringType(),
    country=StringType(),
    category=StringType(),
    brand=StringType(),
    grade=StringType(),
    grades=_STRING_ARRAY,
    min_grade=StringType(),
    exclude_allergens=_STRING_ARRAY,
    packaging_preference=StringType(),
    max_energy=StringType(),
    min_proteins=StringType(),
    max_sugars=StringType(),
    max_fat=StringType(),
    max_salt=StringType(),
    max_results=IntegerType(),
)
