"""Tests for row-level column functions against hand-computed values."""

import math

import pytest
from pyspark.sql.functions import coalesce, lit

from larder.functions import arrays, grades, ingredients, numbers, nutrition, text
from larder.functions.completeness import completeness_score, is_usable
from larder.functions.stemming import fold_accents, stem_words
from larder.operators import features
from larder.schema import DUMP_SCHEMA, PRODUCT_SCHEMA
from tests.support import evaluate, create_df, collect_tuples

TEXT_CASES = [
    (text.trim, {" \t a b\x0b\f\r\n": "a b", "\xa0a": "\xa0a", None: None}),
    (text.clean_value, {" nan ": None, "NaN": "NaN", "\t": None, " x ": "x"}),
    (
        text.clean_code,
        {
            "0012.0": "0012",
            "10.05": "10.05",
            " 1.0.0\n": "1.0",
            ".0": None,
            "nan.0": None,
        },
    ),
    (
        text.split_list,
        {
            "en:a, ,en:b,": ["en:a", "en:b"],
            "B,a,B": ["B", "a", "B"],
            ",": [],
            None: None,
        },
    ),
    (text.piece_count, {"milk , e,": 3, "": 1, None: None}),
    (text.clean_text, {"Crème  Brûlée 5%!": "cr me br l e 5", None: ""}),
    (
        text.letters_only,
        {"Milk 3%, E330,": "milk , e,", "é\xa0a\tb": "a\tb", None: None},
    ),
    (text.words, {" Salt,\tsea\xa0salt ": ["salt,", "sea\xa0salt"], None: []}),
    (text.word_runs, {"a _b É330 حليب-x": ["_b", "é330", "حليب"]}),
    (
        numbers.parse_decimal,
        {
            "5.": 5,
            " .5": 0.5,
            "-2.5E1": -25,
            "1,5": None,
            "5d": None,
            "inf": None,
            "1e999": None,
        },
    ),
    (numbers.parse_amount, {"12.5 g": 12.5, "-3": 3, "1,5": 15, "1.2.3": 0, None: 0}),
    (grades.grade_value, {"a": 5, "E": 1, " a": 0, "unknown": 0, None: 0}),
    (grades.grade_label, {"B": "b", "": "unknown", None: "unknown", " ": " "}),
    (
        grades.grade_color,
        {"B": "success", "d": "warning", "e": "danger", None: "secondary"},
    ),
    (
        ingredients.declared_allergens,
        {"Peanuts, shellfish": ["nut", "peanut", "fish", "shellfish"], None: []},
    ),
    (
        ingredients.is_positive,
        {"1.0": True, "Yes": True, "YES": False, "0": False, None: False},
    ),
    (
        ingredients.recipe_keywords,
        {"Chop the 150g sautéed Leek, the leek": ["the", "leek"], None: []},
    ),
    (
        fold_accents,
        {
            "crème brûlée": "creme brulee",
            "crème": "creme",
            "œuf jamón": "oeuf jamon",
            "حليب": "حليب",
        },
    ),
]


@pytest.mark.parametrize(
    ("rule", "cases"), TEXT_CASES, ids=[rule.__name__ for rule, _ in TEXT_CASES]
)
def test_text_rule(spark, rule, cases):
    assert evaluate(spark, rule("x"), cases) == list(cases.values())


def test_ingredient_names_split_before_percentages_are_removed(spark):
    texts = ["Sugar (12%), cocoa 30%; x. Salt", "milk (3.5%)", "aa,bb,aa,cc"]
    names = evaluate(spark, ingredients.extract_ingredient_names("x", 3), texts)
    assert names == [["sugar", "cocoa", "salt"], ["milk 3"], ["aa", "bb", "aa"]]


def test_inflections_share_a_stem_and_different_words_do_not(spark):
    inflection_groups = [
        "cookie cookies",
        "berry berries",
        "tomato tomatoes",
        "bake baked baking bakes",
        "chop chopped chopping",
        "egg eggs",
        "fry fried fries",
        "cheese cheeses",
        "glass glasses",
        "seed seeds",
        "ice iced",
        "pea peas",
        "red",
        "string strings",
        "citrus",
        "peach peaches",
    ]
    stems = [
        set(stemmed.split())
        for stemmed in evaluate(spark, stem_words("x"), inflection_groups)
    ]
    assert [len(group_stems) for group_stems in stems] == [1] * len(inflection_groups)
    assert len(set.union(*stems)) == len(inflection_groups)


def test_term_does_not_match_across_fields(spark):
    search_text = text.build_search_text_from_tags("x")
    terms = ["b c", "b,c", "bc", "bxc", "cd"]
    matches = evaluate(
        spark, text.contained(search_text, terms), [["AB", None, "cD"]], "array<string>"
    )
    assert matches == [["cd"]]


def test_bigrams(spark):
    tokens = evaluate(
        spark, text.with_bigrams("x"), [[], ["a"], ["a", "b", "c"]], "array<string>"
    )
    assert tokens == [[], ["a"], ["a", "b", "c", "a b", "b c"]]


def test_l2_normalize_leaves_zero_vector_unchanged(spark):
    assert evaluate(
        spark, arrays.l2_normalize("x"), [[3.0, -4.0], [0.0]], "array<double>"
    ) == [[0.6, -0.8], [0.0]]


@pytest.mark.parametrize("usual_sizes", [(1, 1), (8, 1), (1, 8)])
def test_unrolled_and_looped_dot_products_match(spark, usual_sizes):
    rows = [
        ({"a": 2.0, "b": 3.0, "c": 1.0}, {"c": 10.0, "a": 0.5, "z": 7.0}),
        ({}, {"a": 1.0}),
        ({"a": 1.0}, {}),
    ]
    pairs = create_df(spark, "u map<string, double>, v map<string, double>", rows)
    assert [
        row[0]
        for row in pairs.select(arrays.dot_product("u", "v", usual_sizes)).collect()
    ] == [11, 0, 0]


def test_percentages_round_half_up(spark):
    df = create_df(
        spark,
        "part long, whole long",
        [(201, 20_000), (1, 3), (2, 1), (0, 0), (10**15, 3 * 10**15)],
    )
    percentages = [
        row[0]
        for row in df.select(numbers.rounded_percentage("part", "whole")).collect()
    ]
    assert percentages == [1.01, 33.33, 200, 0, 33.33]


def test_nutrient_point_thresholds_are_exclusive(spark):
    energy = evaluate(
        spark,
        nutrition.nutrient_points("energy", "x"),
        [-1.0, 335.0, 335.1, 9e9],
        "double",
    )
    fruit = evaluate(
        spark,
        nutrition.nutrient_points("fruits_vegetables", "x"),
        [40.0, 80.0, 80.1],
        "double",
    )
    assert (energy, fruit) == ([0, 0, 1, 10], [0, 2, 5])


def test_grade_boundaries(spark):
    letters = evaluate(
        spark, nutrition.grade_for_points("x"), [-1, 0, 2, 3, 10, 11, 18, 19], "int"
    )
    assert "".join(letters) == "abbccdde"


def test_protein_points_require_low_negative_points_or_high_fruit_content(spark):
    base_nutrients = {
        "energy_100g": "1500",
        "sugars_100g": "20",
        "saturated_fat_100g": "5",
        "salt_100g": "1",
    }
    base_nutrients |= {"fiber_100g": "3", "proteins_100g": "7"}
    rows = [
        {"code": "1", **base_nutrients},
        {"code": "2", **base_nutrients, "fruits_vegetables_100g": "90 %"},
        {"code": "3", "fiber_100g": "5", "proteins_100g": "9"},
    ]
    scores = features.nutriscore_from_text(create_df(spark, DUMP_SCHEMA, rows))
    assert collect_tuples(scores) == [
        ("1", 16, 13, 13, "d"),
        ("2", 16, 4, 4, "c"),
        ("3", 0, -10, 0, "a"),
    ]


def test_energy_category_lower_bound_is_inclusive(spark):
    products = create_df(
        spark,
        "energy_100g double",
        [(99.9,), (100.0,), (300.0,), (500.0,), (math.nan,)],
    )
    assert [
        row[0] for row in products.select(nutrition.energy_category()).collect()
    ] == [0, 1, 2, 3, None]


def test_health_score_assigns_minimum_to_missing_nutrients(spark):
    rows = [
        {
            "fat_100g": 3.0,
            "sugars_100g": 15.0,
            "salt_100g": 2.0,
            "proteins_100g": math.nan,
        },
        {},
    ]
    scores = (
        create_df(spark, PRODUCT_SCHEMA, rows)
        .select(nutrition.healthy_score())
        .collect()
    )
    assert [row[0] for row in scores] == [5.5, 1.0]


def test_product_with_only_a_name_is_not_usable(spark):
    rows = [
        {"product_name": "x", "energy_100g": math.nan},
        {"product_name": " ", "brands": " "},
        {"brands": "x"},
    ]
    result = create_df(spark, PRODUCT_SCHEMA, rows).select(
        completeness_score(), coalesce(is_usable(), lit(False))
    )
    assert [tuple(row) for row in result.collect()] == [
        (25, False),
        (37.5, True),
        (12.5, False),
    ]


def test_sustainability_score_sums_components(spark):
    sustainable_product = {
        "product_name": "Organic vegan fresh glass",
        "nutriscore_grade": "a",
        "countries_tags": ["en:france"],
    }
    scores = features.sustainability_scores(
        create_df(
            spark, PRODUCT_SCHEMA, [{"code": "1", **sustainable_product}, {"code": "2"}]
        )
    )
    assert collect_tuples(scores) == [
        ("1", 90, "A", True, True, True),
        ("2", 0, "Unknown", False, False, False),
    ]
