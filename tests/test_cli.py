"""End-to-end CLI tests, from raw dump ingestion to query results."""

import json
from datetime import UTC, datetime

import pytest

from larder import cli
from larder.operators.cleaning import REQUIRED_FIELDS, clean_products
from larder.plans.catalog import Catalog
from larder.queries import tables
from larder.schema import FEED_SCHEMA
from larder.sources.files import write_dump
from tests.support import create_df


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs a CLI command in the test Spark session and parses the JSON lines it prints."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return [
            json.loads(line)
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("{")
        ]

    return run_command


def test_end_to_end_from_dump_to_query_results(spark, run, odd_dir, tmp_path):
    dump, extract, catalog, table = (
        tmp_path / name for name in ("dump", "extract", "catalog", "products.parquet")
    )
    write_dump(tables.table(spark, odd_dir, "product_dump"), str(dump))
    run("extract", dump, extract, "--markets", "france", "--quoted")

    (validation,) = run("load", extract, catalog, "--validate-only")
    assert validation["target_records"] == 0 and not catalog.exists()
    (report,) = run("load", extract, catalog)
    assert report["counters"]["inserted"] == validation["missing_codes"] > 0

    run("merge", tables.table_path(odd_dir, "product_feed"), catalog)
    run("compact", catalog)
    run("export", catalog, table)
    assert spark.read.parquet(str(table)).count() > report["counters"]["inserted"]

    results = run("search", table, "soup", "--max-results", 2)
    assert [entry["rank"] for entry in results] == [1, 2] and "soup" in results[0][
        "product_name"
    ].lower()
    recommendations = run(
        "recipe",
        table,
        "france",
        "sugar",
        "salt",
        "--diets",
        "vegetarian",
        "--max-results",
        3,
    )
    assert [entry["rank"] for entry in recommendations] == [1, 2, 3]


def test_excludes_allergens_for_built_and_loaded_catalogs(run, tmp_path):
    product_rows = [
        ("1", "cocoa, milk", "en:milk"),
        ("2", "cocoa, whey", "en:milk"),
        ("3", "cocoa, oat milk", ""),
        ("4", "cocoa", ""),
    ]
    defaults = {**dict.fromkeys(REQUIRED_FIELDS, "1"), "countries_tags": "en:france"}
    rows = [
        {**defaults, "code": code, "ingredients_text": text, "allergens": allergens}
        for code, text, allergens in product_rows
    ]
    (tmp_path / "dump.tsv").write_text(
        "\n".join(map("\t".join, [rows[0], *(row.values() for row in rows)]))
    )

    def recommend_without_milk(source):
        return [
            entry["code"]
            for entry in run(
                "recipe", source, "france", "cocoa", "--exclude-allergens", "milk"
            )
        ]

    run("build", tmp_path / "dump.tsv", tmp_path / "built")
    assert recommend_without_milk(tmp_path / "built") == ["3", "4"]
    (report,) = run("load", tmp_path / "built/extract.csv", tmp_path / "loaded")
    run("export", tmp_path / "loaded", tmp_path / "loaded.parquet")
    assert report["counters"]["inserted"] == 4 and recommend_without_milk(
        tmp_path / "loaded.parquet"
    ) == ["2", "4"]


def test_serving_uses_saved_models_without_refitting(
    spark, run, products, odd_dir, tmp_path, monkeypatch
):
    catalog = Catalog(spark, str(tmp_path / "catalog")).start_from(products).path
    models = tmp_path / "models"
    run("train", tables.table_path(odd_dir, "products"), models)
    for fit_method in (
        "tfidf.TfidfSettings.fit",
        "fulltext.TextIndex.build",
        "content.ContentIndex.build",
    ):
        monkeypatch.delattr(f"larder.operators.{fit_method}")
    message = {
        "feed_id": 1,
        "sent_at": datetime.now(UTC),
        "code": "x1",
        "product_name": "Zyx",
        "main_category": "en:soups",
    }
    create_df(spark, FEED_SCHEMA, [message]).write.parquet(str(tmp_path / "inbox"))
    run("follow", tmp_path / "inbox", catalog, models, tmp_path / "job")

    assert [entry["code"] for entry in run("find", catalog, models, "zyx")] == ["x1"]
    assert [entry["product_name"] for entry in run("details", catalog, "x1")] == ["Zyx"]
    for code, source in (("7", "model"), ("x1", "category")):
        assert [
            entry["source"]
            for entry in run("similar", catalog, models, code, "--max-results", 3)
        ] == [source] * 3
    assert not run("browse", catalog, "--category", "^en:so.ps$")
    matches = run("browse", catalog, "--category", "^en:so.ps$", "--regex")
    assert {entry["main_category"].lower() for entry in matches} == {"en:soups"}


def test_stream_populates_empty_catalog(spark, run, odd_dir, tmp_path):
    feed = tables.table(spark, odd_dir, "product_feed")
    feed.write.parquet(str(tmp_path / "inbox"))
    run(
        "stream",
        tmp_path / "inbox",
        tmp_path / "catalog",
        tmp_path / "job",
        "--job",
        "insert",
    )
    catalog_df = Catalog(spark, str(tmp_path / "catalog")).products()
    assert catalog_df.count() == clean_products(feed).select("code").distinct().count()


def test_runs_named_query_and_rejects_unknown_name(spark, run, odd_dir, tmp_path):
    run("query", "popular_brands", odd_dir, "--output", tmp_path / "brands")
    assert spark.read.parquet(str(tmp_path / "brands")).count() == 50
    with pytest.raises(SystemExit):
        run("query", "unheard_of", odd_dir)
