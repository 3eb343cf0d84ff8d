"""Hand-computed cases for tie-breaking and null handling, which a reference implementation could also get wrong."""

import math

import pytest

from larder.operators import baskets, fulltext, lookups, recommend, related, similarity
from larder.schema import LOOKUP_SCHEMA, PRODUCT_SCHEMA, SEARCH_REQUEST_SCHEMA
from tests.support import create_df, collect_tuples

SEED_SCHEMA = "seed_code string, max_results int"


def test_bm25(spark):
    names = {"1": "Tea tea mint", "2": "the tea", "3": "TEA", "4": None}
    products = create_df(
        spark,
        PRODUCT_SCHEMA,
        [{"code": code, "product_name": name} for code, name in names.items()],
    )
    requests = create_df(
        spark, SEARCH_REQUEST_SCHEMA, [{"request_id": 1, "query_text": "tea, mint tea"}]
    )
    result = fulltext.fulltext_search(
        requests, products, fulltext.TextIndex.build(products, ["the"])
    )
    # Five tokens across four products give a mean document length of 1.25. Three contain "tea" and one contains "mint".
    tea_idf = math.log(1 + 1.5 / 3.5)
    mint_idf = math.log(1 + 3.5 / 1.5)
    top_score = tea_idf * 4.4 / (2 + 2.46) + mint_idf * 2.2 / (1 + 2.46)
    tied_score = tea_idf * 2.2 / (1 + 1.02)
    assert collect_tuples(result, "rank", "code") == [(1, "1"), (2, "2"), (3, "3")]
    assert [
        score for _, score in collect_tuples(result, "rank", "score")
    ] == pytest.approx([top_score, tied_score, tied_score])


def test_healthier_alternatives(spark):
    product_rows = [
        ("s", "C", 1.0),
        ("same", "c", 1.0),
        ("none", None, 1.0),
        ("worse", "e", 0.9),
        ("y", "B", 0.6),
    ]
    product_rows += [("x", "a", 0.6), ("faint", "a", 0.1)]
    rows = [
        (code, grade, [0, 1], [cosine, math.sqrt(1 - cosine**2)])
        for code, grade, cosine in product_rows
    ]
    vectors = create_df(
        spark,
        "code string, nutriscore_grade string, term_indices array<int>, term_weights array<double>",
        rows,
    )
    result = similarity.healthier_alternatives(
        create_df(spark, SEED_SCHEMA, [("s", 4), ("gone", 4)]), vectors
    )
    # Two slots remain, so only the four nearest neighbors are fallback candidates. Equal and null grades are excluded.
    assert collect_tuples(result, "rank", "code", "is_healthier") == [
        (1, "x", True),
        (2, "y", True),
        (3, "worse", False),
    ]


def test_hybrid_recommendations_keep_first_occurrence_without_refilling(
    spark, monkeypatch
):
    content_matches = create_df(
        spark,
        "seed_code string, rank int, code string",
        [("1", 1, "9"), ("1", 2, "2"), ("9", 1, "1")],
    )
    monkeypatch.setattr(recommend, "content_similar", lambda *_, model: content_matches)
    products = create_df(
        spark,
        PRODUCT_SCHEMA,
        [{"code": code, "main_category": "x"} for code in "1234"] + [{"code": "9"}],
    )
    result = recommend.hybrid_recommend(
        create_df(spark, SEED_SCHEMA, [("1", 5), ("9", 5)]), products, None
    )
    assert collect_tuples(result) == [
        ("1", 1, "9", "similarity"),
        ("1", 2, "2", "similarity"),
        ("1", 3, "3", "category"),
        ("9", 1, "1", "similarity"),
    ]


def test_same_category_requires_exact_non_empty_match(spark):
    categories = {
        "1": "x",
        "10": "x",
        "2": "x",
        "3": "x",
        "4": "X",
        "5": "",
        "6": "",
        "7": None,
        "8": None,
    }
    products = create_df(
        spark,
        PRODUCT_SCHEMA,
        [
            {"code": code, "main_category": category}
            for code, category in categories.items()
        ],
    )
    seeds = create_df(
        spark,
        SEED_SCHEMA,
        [("10", 2), ("3", 0), ("4", 9), ("5", 9), ("7", 9), ("gone", 9)],
    )
    assert collect_tuples(related.same_category(seeds, products)) == [
        ("10", 1, "1"),
        ("10", 2, "2"),
    ]


def test_swaps_rank_by_grade_then_points_then_code_within_shared_market(spark):
    fields = (
        "code",
        "nutriscore_grade",
        "nutriscore_score",
        "countries_tags",
        "sugars_100g",
        "main_category",
    )
    rows = [
        ("picked", "D", 0.0, ["FR", None], 4.0, "x"),
        ("b-grade", "b", -9.0, ["fr"], math.inf, "x"),
        ("a-no-points", "a", math.nan, ["fr"], 0.0, "x"),
        ("tied-1", "A", 2.0, ["es", "fr"], 5.5, "x"),
        ("tied-2", "a", 2.0, ["fr"], 0.0, "x"),
        ("abroad", "a", -5.0, ["de", None], 0.0, "x"),
        ("loose-1", "e", 0.0, ["fr"], 0.0, ""),
        ("loose-2", "a", 0.0, ["fr"], 0.0, ""),
        ("ungraded", "unknown", 0.0, ["fr"], 0.0, "x"),
    ]
    products = create_df(
        spark, PRODUCT_SCHEMA, [dict(zip(fields, row)) for row in rows]
    )
    codes = [
        "picked",
        "picked",
        "b-grade",
        "tied-2",
        "loose-1",
        "ungraded",
        "gone",
        None,
    ]
    baskets_df = create_df(
        spark, "basket_id long, product_codes array<string>", [(1, codes)]
    )
    assert collect_tuples(baskets.find_healthier_swaps(baskets_df, products)) == [
        (1, "b-grade", "b", "tied-1", "a", None),
        (1, "loose-1", "e", None, None, None),
        (1, "picked", "d", "tied-1", "a", -1.5),
        (1, "tied-2", "a", None, None, None),
    ]


def test_resolve_identifiers(spark):
    rows = [
        {"code": "007", "object_id": "o1", "barcode": "o2"},
        {"code": "07", "object_id": "o2", "barcode": "case"},
        {"code": "8", "object_id": "7", "legacy_id": "case"},
    ]
    expected = {
        "07": ("code", "07"),
        "7": ("number", "007"),
        " 08.0 ": ("number", "8"),
        "o2": ("object_id", "07"),
        "case": ("alias", "07"),
        "8.5": ("none", None),
        None: ("none", None),
    }
    requests = create_df(
        spark,
        LOOKUP_SCHEMA,
        [{"lookup_id": i, "product_ref": ref} for i, ref in enumerate(expected)] * 2,
    )
    result = lookups.resolve_identifiers(
        requests, create_df(spark, PRODUCT_SCHEMA, rows)
    )
    assert collect_tuples(result) == [
        (i, ref, *match) for i, (ref, match) in enumerate(expected.items())
    ]


class TestBaskets:
    @pytest.fixture(scope="class")
    def picked(self, spark):
        amounts = {
            "a": (30.0, 2.0),
            "b": (math.nan, 2.0),
            "c": (-6.0, None),
            "d": (30.0, 1.0),
            "e": (0.0, 0.0),
        }
        rows = [
            {"code": code, "energy_100g": pair[0], "proteins_100g": pair[1]}
            for code, pair in amounts.items()
        ]
        basket_rows = [
            (1, ["d", "c", "gone", "d", "b", "a", "e"]),
            (2, ["b", None]),
            (3, ["a"]),
            (4, None),
        ]
        return create_df(
            spark, "basket_id long, product_codes array<string>", basket_rows
        ), create_df(spark, PRODUCT_SCHEMA, rows)

    def test_averages_include_duplicates_and_ignore_missing_values(self, picked):
        result = collect_tuples(
            baskets.basket_nutrition(*picked),
            "basket_id",
            "product_count",
            "avg_energy",
            "min_energy",
        )
        assert result == [(1, 6, 84 / 5, -6.0), (2, 1, None, None)]

    def test_rankings_treat_missing_as_zero_and_break_ties_by_code(self, picked):
        result = collect_tuples(
            baskets.nutrient_rankings(*picked), "nutrient", "basket_id", "rank", "code"
        )
        for nutrient, expected_order in (
            ("energy_100g", "cbead" + "b" + "a"),
            ("proteins_100g", "abdce" + "b" + "a"),
        ):
            assert (
                "".join(
                    code
                    for row_nutrient, _, _, code in result
                    if row_nutrient == nutrient
                )
                == expected_order
            )

    def test_extremes_break_ties_by_smallest_code(self, picked):
        assert collect_tuples(baskets.basket_extremes(*picked)) == [
            (1, "c", -6.0, "a", 30.0, "a", 2.0)
        ]

    def test_comparison_matrix_preserves_basket_order_and_leaves_missing_values_null(
        self, picked
    ):
        energy = (
            baskets.comparison_matrix(*picked)
            .filter("nutrient = 'energy_100g'")
            .drop("nutrient")
        )
        assert collect_tuples(energy) == [
            (1, "d", 30.0, "c", -6.0, "b", None, "a", 30.0)
        ]
