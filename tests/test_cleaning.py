"""Tests for cleaning steps and for filters built from literal arguments."""

import math

import pytest

from larder.functions.sustainability import is_sustainable
from larder.operators import cleaning, filters
from larder.schema import PRODUCT_SCHEMA
from tests.support import create_df, collect_tuples

SAMPLE_PRODUCTS = [
    {
        "code": "1",
        "main_category": "en:Cookies",
        "brands": "A.B",
        "countries_tags": ["EN:France"],
        "nutriscore_grade": "A",
        "allergens": "en:milk",
        "ingredients_text": "graham cracker",
        "energy_100g": 0.0,
        "fat_100g": 1.0,
        "sugars_100g": 1.0,
        "salt_100g": 0.1,
    },
    {
        "code": "2",
        "main_category": "en:soups",
        "brands": "AxB Bio",
        "countries_tags": [None, "en:spain"],
        "nutriscore_grade": "c",
        "allergens": "en:peanuts",
        "ingredients_text": "Mi-lk, wheat",
        "energy_100g": 900.0,
        "packaging": "Glass jar",
    },
    {"code": "3", "energy_100g": -math.inf, "proteins_100g": math.nan},
]
FILTER_CASES = {
    "code": (lambda: filters.has_code("3", "03"), "3"),
    "category": (lambda: filters.field_contains("main_category", " COOK"), "1"),
    "packaging": (lambda: filters.field_contains("packaging", "glass"), "2"),
    "literal brand": (lambda: filters.field_contains("brands", "a.b"), "1"),
    "brand pattern": (
        lambda: filters.field_contains("brands", "a.b", regex=True),
        "12",
    ),
    "blank text": (lambda: filters.field_contains("brands", " "), "123"),
    "no text": (lambda: filters.field_contains("brands", None), "123"),
    "country": (lambda: filters.sold_in("fran"), "1"),
    "grades": (lambda: filters.grade_among(["a", "B"]), "1"),
    "no grades": (lambda: filters.grade_among([" "]), "123"),
    "minimum grade": (lambda: filters.grade_at_least("C"), "12"),
    "unknown minimum": (lambda: filters.grade_at_least("best"), "123"),
    "all allergens apply": (
        lambda: filters.excludes_declared_allergens(["milk", "NUTS"]),
        "3",
    ),
    "allergens in ingredients": (
        lambda: filters.excludes_declared_allergens(["wheat"], "ingredients_text"),
        "13",
    ),
    "flags": (lambda: filters.excludes_flagged_allergens(["Milk", "ham"]), "13"),
    "all diets apply": (
        lambda: filters.suits_diets(["Vegetarian", "gluten-free"]),
        "3",
    ),
    "unknown diet": (lambda: filters.suits_diets(["paleo"]), "123"),
    "zero is a bound": (lambda: filters.within_bounds(max_energy=0), "1"),
    "unreadable bound": (
        lambda: filters.within_bounds(max_energy="5 g", max_fat=None),
        "123",
    ),
    "NaN fails a minimum": (lambda: filters.within_bounds(min_proteins=1), ""),
    "healthy": (filters.is_healthy, "1"),
    "sustainable": (is_sustainable, "12"),
}


@pytest.mark.parametrize("name", FILTER_CASES)
def test_filter(spark, name):
    build_predicate, expected = FILTER_CASES[name]
    matched_rows = collect_tuples(
        create_df(spark, PRODUCT_SCHEMA, SAMPLE_PRODUCTS).filter(build_predicate()),
        "code",
    )
    assert "".join(code for (code,) in matched_rows) == expected


def test_market_filter_accepts_names_with_spaces(spark):
    dump = create_df(
        spark, "countries_tags string", [("EN:United-States",), ("en:japan",), (None,)]
    )
    assert collect_tuples(cleaning.filter_by_markets(dump, ["United States"])) == [
        ("en:united-states",)
    ]


def test_cleaning_steps_skip_missing_columns(spark):
    df = create_df(
        spark,
        "code double, product_name string, other string",
        [(12.0, " nan", " x "), (None, "y", "z")],
    )
    assert collect_tuples(cleaning.clean_products(df)) == [("12", None, " x ")]
    assert cleaning.select_columns(df).columns == ["code", "product_name"]
    assert cleaning.drop_incomplete(df, ["brands"]).count() == 2


def test_fills_defaults_and_lowercases_text(spark):
    df = create_df(
        spark,
        "product_name string, categories string, nutriscore_grade string",
        [("ÉCLAIR", None, None)],
    )
    assert collect_tuples(cleaning.lowercase_text(cleaning.fill_defaults(df))) == [
        ("éclair", "", "unknown")
    ]


def test_alias_does_not_overwrite_canonical_column(spark):
    df = create_df(
        spark,
        "`saturated-fat_100g` string, categories_en string, categories string",
        [],
    )
    assert cleaning.rename_aliases(df).columns == [
        "saturated_fat_100g",
        "categories_en",
        "categories",
    ]


def test_casts_string_columns_to_product_schema(spark):
    df = create_df(
        spark,
        "code string, fat_100g string, countries_tags string, labels_tags string, created_at string",
        [("007", "1,5", '["a,b"]', "[x, y", "soon")],
    )
    typed_df = cleaning.conform_to_product_schema(df)
    assert typed_df.dtypes == create_df(spark, PRODUCT_SCHEMA, []).dtypes
    assert collect_tuples(typed_df, *df.columns) == [
        ("007", None, ["a,b"], ["[x", "y"], None)
    ]
