"""Resolve identifiers to catalog products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    ltrim,
    regexp_replace,
    struct,
    when,
)

from larder.functions.arrays import array_literal
from larder.functions.text import fill_null_text, trim
from larder.operators.views import detail_view, with_view
from larder.scale.joins import join_skewed

# Rules for matching an identifier to a product, in order of precedence.
MATCH_RULES = ("code", "number", "object_id", "alias")


def deduplicate_lookups(lookups: DataFrame) -> DataFrame:
    """Return the distinct lookups, dropping duplicate deliveries."""
    return lookups.select("lookup_id", "product_ref").distinct()


def product_details(lookups: DataFrame, products: DataFrame) -> DataFrame:
    """Return the detail view for each lookup whose identifier exactly matches a product code."""
    return with_view(
        deduplicate_lookups(lookups).withColumnRenamed("product_ref", "code"),
        products,
        detail_view(),
    )


def resolve_identifiers(lookups: DataFrame, products: DataFrame) -> DataFrame:
    """Resolve each lookup using the first matching rule in ``MATCH_RULES``, breaking ties by smallest code."""
    numeric_ref = _normalize_integer_string(
        regexp_replace(trim("product_ref"), r"\.0*\z", "")
    )
    lookup_keys = (
        lookups.select("product_ref")
        .distinct()
        .select(
            "*",
            inline(
                array(
                    _join_key(col("product_ref"), False), _join_key(numeric_ref, True)
                )
            ),
        )
    )
    rule_columns = [
        ("code", col("code")),
        ("number", _normalize_integer_string(col("code"))),
        ("object_id", col("object_id")),
        ("alias", col("barcode")),
        ("alias", col("legacy_id")),
    ]
    keys = [
        _join_key(key, rule == "number").withField("rule", lit(MATCH_RULES.index(rule)))
        for rule, key in rule_columns
    ]
    # Many products may share a barcode, so keep only the best match per key before the join.
    product_keys = (
        products.select("code", inline(array(*keys)))
        .groupBy("key", "is_number")
        .agg(F.min(struct("rule", "code")).alias("match"))
    )
    matches = (
        lookup_keys.join(product_keys, ["key", "is_number"])
        .groupBy("product_ref")
        .agg(F.min("match").alias("match"))
    )
    return join_skewed(
        deduplicate_lookups(lookups), matches, ["product_ref"], "left"
    ).select(
        "lookup_id",
        "product_ref",
        fill_null_text(get(array_literal(MATCH_RULES), "match.rule"), "none").alias(
            "matched_by"
        ),
        "match.code",
    )


def _join_key(value: Column, is_number: bool) -> Column:
    return struct(value.alias("key"), lit(is_number).alias("is_number"))


def _normalize_integer_string(text: Column) -> Column:
    """Strip leading zeros from a digit string so integers of any length compare exactly; null for other text."""
    return when(text.rlike(r"\A\d+\z"), ltrim(text, lit("0")))
