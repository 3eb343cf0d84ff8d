"""End-to-end tests for job outputs: exports, manifests and reloadable models."""

import json
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.sql.functions import col

from larder.operators import fulltext, recipes, search
from larder.operators.features import engineered_features, usable_products
from larder.operators.tfidf import INGREDIENT_TFIDF_SETTINGS, TfidfModel
from larder.operators.vectors import ContentModel, explode_features
from larder.plans import features, models, serving
from larder.plans.answers import publish_recipe_recommendations
from larder.plans.extract import extract_markets
from larder.queries import tables
from larder.queries.registry import load_reference_sql
from larder.schema import (
    LABEL_NUTRIENTS,
    PRODUCT_SCHEMA,
    RECIPE_REQUEST_SCHEMA,
    SEARCH_REQUEST_SCHEMA,
)
from larder.sources import files
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    recorded_scans,
    run_duckdb_sql,
    collect_tuples,
)


def read_manifest(directory):
    return json.loads(Path(directory, "manifest.json").read_text())


def with_request_ids(requests):
    return [
        {"request_id": request_id, **request}
        for request_id, request in enumerate(requests, 1)
    ]


def test_extract_overwrites_output_and_reports_counts(spark, odd_dir, tmp_path):
    dump = str(tmp_path / "dump")
    output = tmp_path / "extract"
    files.write_dump(tables.table(spark, odd_dir, "product_dump").repartition(3), dump)
    all_markets_count = extract_markets(spark, dump, str(output), quoted=True).count()
    spain_count = extract_markets(
        spark, dump, str(output), ["Spain"], single_file=True, quoted=True
    ).count()
    report = json.loads((output / "_report.json").read_text())
    assert 0 < spain_count < all_markets_count and len(list(output.glob("part-*"))) == 1
    assert report["complete"] == {"rows": spain_count, "columns": 22}
    assert (
        report["in_markets"]["rows"] > spain_count
        and report["in_markets"]["columns"] == 33
    )


def test_features_can_be_built_from_csv(spark, products, tmp_path):
    files.write_csv(products, str(tmp_path / "products.csv"))
    table = features.export_feature_table(
        spark, str(tmp_path / "products.csv"), str(tmp_path / "out")
    )
    compare_cols = [
        "code",
        *(name for name, dtype in table.dtypes if dtype != "string"),
    ]
    assert_same_rows(
        table.select(*compare_cols), engineered_features(products).select(*compare_cols)
    )
    assert (
        files.read_csv(spark, str(tmp_path / "out/features.csv")).count()
        == products.count()
    )
    manifest = read_manifest(tmp_path / "out")
    assert (manifest["rows"], manifest["columns"], manifest["features"]) == (
        products.count(),
        27,
        table.columns,
    )


def test_preview_contains_first_rows_ordered_by_code(spark, products, tmp_path):
    table = features.export_scaled_features(products, str(tmp_path), preview_rows=20)
    assert (
        collect_tuples(files.read_csv(spark, str(tmp_path / "preview.csv")), "code")
        == collect_tuples(table, "code")[:20]
    )
    assert read_manifest(tmp_path)["total_rows"] == products.count()


def test_preprocessing_skips_missing_columns_and_saves_model(spark, tmp_path):
    rows = [("Soup", "The Leek leek")] * 5 + [
        ("Salad", "kale"),
        (None, "kale"),
        ("Water", None),
    ]
    files.write_parquet(
        create_df(spark, "product_name string, ingredients_text_en string", rows),
        str(tmp_path / "in"),
    )
    result = features.preprocess_ingredients(
        spark, *(str(tmp_path / name) for name in ("in", "out", "model"))
    )
    assert set(
        collect_tuples(result, "code", "nutriscore_grade", "ingredients_doc")
    ) == {
        (None, "unknown", "leek leek"),
        (None, "unknown", "kale"),
    }
    assert models.load_model(spark, TfidfModel, str(tmp_path / "model")).terms == [
        "leek"
    ]
    assert read_manifest(tmp_path / "model")["nulls"]["product_name"] == {
        "null_count": 1,
        "null_percentage": 12.5,
    }


def test_tfidf_weights_match_mllib(products, stop_words):
    model = INGREDIENT_TFIDF_SETTINGS.fit(products, stop_words)
    counts_df = CountVectorizerModel.from_vocabulary(
        model.terms, "tokens", "counts"
    ).transform(model.transform(products))
    for row in (
        IDF(inputCol="counts", outputCol="expected")
        .fit(counts_df)
        .transform(counts_df)
        .collect()
    ):
        assert row.term_indices == row.expected.indices.tolist()
        assert row.term_weights == pytest.approx(row.expected.values.tolist())


def test_saved_content_model_reproduces_vectors(
    spark, products, stop_words, odd_dir, tmp_path
):
    missing_path = str(tmp_path / "missing.parquet")
    fallback_path = tables.table_path(odd_dir, "products")
    saved_vectors = models.train_content_model(
        spark, missing_path, str(tmp_path), stop_words, fallback_path
    )
    subset_df = usable_products(products).filter("nutriscore_grade = 'a'")
    recomputed_vectors = models.load_model(spark, ContentModel, str(tmp_path)).features(
        subset_df
    )
    assert_same_rows(
        explode_features(recomputed_vectors),
        explode_features(saved_vectors.join(subset_df, "code", "left_semi")),
    )

    mean_diversity = (
        models.evaluate_keyword_search(products, str(tmp_path)).first().mean_diversity
    )
    manifest = read_manifest(tmp_path)
    assert (manifest["products"], manifest["mean_diversity"]) == (
        saved_vectors.count(),
        mean_diversity,
    )


def test_serving_model_is_reused_unless_unreadable(products, stop_words, tmp_path):
    def build_features(catalog):
        return explode_features(
            models.build_serving_features(catalog, stop_words, str(tmp_path))
        )

    in_subset = col("code") > "1"
    expected = build_features(products).filter(in_subset).toArrow()
    assert_same_rows(build_features(products.filter(in_subset)), expected)

    # Simulate a file truncated by an interrupted write.
    (tmp_path / "model.json").write_text('{"text": ')
    rebuilt_model = models.load_or_build_serving_model(
        products.filter(in_subset), stop_words, str(tmp_path)
    )
    assert rebuilt_model.text.document_count == products.filter(in_subset).count()


def test_content_index_is_rebuilt_only_if_unreadable_and_serves_single_request(
    products, stop_words, odd_dir, tmp_path
):
    # Simulate a file truncated by an interrupted write.
    (tmp_path / "cells.json").write_text("{")
    models.ensure_content_index(products, stop_words, str(tmp_path))
    models.ensure_content_index(
        products.filter("code > '3'"), stop_words, str(tmp_path)
    )
    expected = run_duckdb_sql(load_reference_sql("content_similar"), odd_dir)
    seed = expected["seed_code"][0]
    result = serving.recommend_one(products, str(tmp_path), seed.as_py()).select(
        "rank", "code", "similarity"
    )
    assert_same_rows(
        result,
        expected.filter(pc.equal(expected["seed_code"], seed)).drop_columns(
            "seed_code"
        ),
    )


def test_incremental_updates_match_full_rebuild_without_scanning_index(
    spark, monkeypatch, tmp_path
):
    def create_products(names):
        return create_df(
            spark,
            PRODUCT_SCHEMA,
            [{"code": code, "product_name": name} for code, name in names.items()],
        )

    # Synthetic updates add, remove and change product text. One batch is empty and one is replayed.
    names = {"1": "rye bread", "2": None, "3": "oat milk", "4": "milk"}
    replayed_batch = {"1": "the spelt", "5": "rye rye flour", "6": ""}
    batches = [
        {"1": "white bread roll", "5": "flour"},
        {},
        {"2": "goat milk", "3": None},
        replayed_batch,
        replayed_batch,
    ]
    models.build_text_index(create_products(names), ["the"], str(tmp_path))
    with recorded_scans(monkeypatch, spark) as update_scans:
        for batch in batches:
            models.update_text_index(create_products(batch), str(tmp_path))
            names |= batch
    rebuilt_index = fulltext.TextIndex.build(create_products(names), ["the"])
    with recorded_scans(monkeypatch, spark) as read_scans:
        index = models.load_text_index(spark, str(tmp_path))
        assert collect_tuples(index.postings) == collect_tuples(rebuilt_index.postings)
    assert collect_tuples(index.lengths) == collect_tuples(rebuilt_index.lengths) and (
        index.product_count,
        index.token_count,
    ) == (6, 7)
    assert (
        not update_scans
        and read_scans["lengths.parquet"] == read_scans["000000001-snapshot"] == 1
    )


def test_saved_text_index_is_overwritten_and_serves_searches(
    spark, products, stop_words, odd_dir, tmp_path
):
    models.build_text_index(products.filter("code < '1'"), stop_words, str(tmp_path))
    models.build_text_index(products, stop_words, str(tmp_path))
    index = models.load_text_index(spark, str(tmp_path))
    assert "EqualTo(term,basil)" in physical_plan(
        index.postings.filter("term = 'basil'")
    )
    result = fulltext.fulltext_search(
        tables.table(spark, odd_dir, "search_requests"), products, index
    )
    assert_same_rows(
        result, run_duckdb_sql(load_reference_sql("fulltext_search"), odd_dir)
    )

    request_params = [
        {"query_text": "tomato basil", "grade": "a"},
        {"query_text": "sugar " * 900},
    ]
    batch_results = serving.search(
        create_df(spark, SEARCH_REQUEST_SCHEMA, with_request_ids(request_params)),
        products,
        str(tmp_path),
    )
    single_results = collect_tuples(
        serving.search_one(products, str(tmp_path), **request_params[0])
    )
    assert single_results and single_results == collect_tuples(
        batch_results.filter("request_id = 1").drop("request_id")
    )


def test_recipe_recommendations_are_published_and_match_single_request(
    spark, products, tmp_path
):
    request = {
        "country": "France",
        "ingredients": ["tomato", "sugar"],
        "diets": ["vegetarian"],
        "max_results": 4,
    }
    rows = with_request_ids([request, {"country": "spain"}, {"ingredients": [" "]}])
    recommendations = publish_recipe_recommendations(
        create_df(spark, RECIPE_REQUEST_SCHEMA, rows), products, str(tmp_path)
    )
    assert_same_rows(
        recipes.recommend_one(products, request), recommendations.drop("request_id")
    )
    published_df = spark.read.json(str(tmp_path / "answers.json"))
    assert published_df.count() == 4 and set(
        published_df.select("nutrition_info.*").columns
    ) == set(LABEL_NUTRIENTS)
    assert collect_tuples(
        spark.read.json(str(tmp_path / "rejected.json")), "request_id", "reason"
    ) == [
        (2, "missing ingredients"),
        (3, "missing ingredients and country"),
    ]
    with pytest.raises(ValueError, match="alergens"):
        recipes.recommend_one(products, {**request, "alergens": ["milk"]})


def test_single_keyword_search_matches_batch_search(spark, products):
    filter_params = {
        "country": " France",
        "min_grade": "C",
        "exclude_allergens": ["Milk"],
    }
    request_params = [
        {"query_text": "Organic  soup organic"},
        {"query_text": "cookies", "max_results": 30, **filter_params},
        {"query_text": " "},
    ]
    requests = create_df(spark, SEARCH_REQUEST_SCHEMA, with_request_ids(request_params))
    single_results = [
        (request_id, *row)
        for request_id, params in enumerate(request_params, 1)
        for row in collect_tuples(search.keyword_search_one(products, **params))
    ]
    assert (
        collect_tuples(search.keyword_search(requests, products)) == single_results
        and len(single_results) == 40
    )
    assert "Exchange" not in physical_plan(search.keyword_search_one(products, "soup"))
