"""Tests for the data and reports written by catalog loads, resumed loads and merges."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from larder.plans.catalog import Catalog, CatalogLoad, build_from_dump, merge_feed
from larder.queries import tables
from larder.schema import FEED_SCHEMA, PRODUCT_SCHEMA
from larder.sources.files import write_dump
from tests.support import create_df, collect_tuples

NOW = datetime(2024, 4, 1, tzinfo=UTC)


@pytest.fixture
def catalog(spark, products, tmp_path):
    return Catalog(spark, str(tmp_path / "catalog")).start_from(products)


@pytest.fixture
def records(spark, odd_dir):
    return tables.table(spark, odd_dir, "load_records")


def assert_unchanged(before_df, after_df):
    assert (
        before_df.exceptAll(after_df).isEmpty()
        and before_df.count() == after_df.count()
    )


def test_load_preserves_existing_rows_and_is_idempotent(spark, catalog, records):
    before_df = catalog.products()
    first_report = CatalogLoad(catalog, records, "first", NOW).run(batches=2)
    loaded_df = catalog.products()
    inserted_count = first_report["counters"]["inserted"]
    assert inserted_count > 0 and first_report["counters"]["records"] == records.count()
    assert_unchanged(before_df, loaded_df.filter("load_id IS NULL"))
    assert (
        loaded_df.select("code").distinct().count()
        == before_df.count() + inserted_count
    )
    assert (
        first_report["validation"]["target_records"]
        == before_df.count() + inserted_count
    )
    assert (
        json.loads(Path(catalog.path, "reports/first.json").read_text()) == first_report
    )
    categorized_count = sum(
        row.product_count
        for row in spark.read.parquet(f"{catalog.path}/categories.parquet").collect()
    )
    assert categorized_count == loaded_df.filter(r"main_category RLIKE '\\S'").count()

    second_report = CatalogLoad(catalog, records, "second", NOW).run()
    assert (
        second_report["counters"]["inserted"],
        second_report["counters"]["skipped"],
    ) == (0, first_report["counters"]["processed"])
    assert_unchanged(loaded_df, catalog.products())


def test_resumed_load_matches_uninterrupted_load(
    spark, catalog, products, records, tmp_path
):
    baseline_catalog = Catalog(spark, str(tmp_path / "unbroken")).start_from(products)
    expected = CatalogLoad(baseline_catalog, records, "load", NOW).run()

    interrupted_load = CatalogLoad(catalog, records, "load", NOW)
    next(interrupted_load.insert_batches(2))
    assert 0 < interrupted_load.inserted().count() < expected["counters"]["inserted"]
    assert (
        CatalogLoad(catalog, records, "load", NOW).run(batches=3)["counters"]
        == expected["counters"]
    )
    assert_unchanged(baseline_catalog.products(), catalog.products())


def test_merge_feed_is_idempotent(spark, catalog, odd_dir):
    feed = tables.table(spark, odd_dir, "product_feed")
    assert {outcome for _, outcome in collect_tuples(merge_feed(catalog, feed))} == {
        "inserted",
        "updated",
    }
    merged_df = catalog.products()
    assert merge_feed(catalog, feed).isEmpty()
    assert_unchanged(merged_df, catalog.products())


def test_update_overwrites_feed_columns_and_preserves_other_columns(spark, tmp_path):
    earlier = datetime(2024, 1, 1, tzinfo=UTC)
    existing_row = {
        "code": "1",
        "origins": "Spain",
        "allergens": "en:milk",
        "created_at": earlier,
        "updated_at": earlier,
    }
    catalog = Catalog(spark, str(tmp_path)).start_from(
        create_df(spark, PRODUCT_SCHEMA, [existing_row])
    )
    message = {"feed_id": 1, "sent_at": NOW, "code": "1.0", "labels_tags": "a, b"}
    merge_feed(catalog, create_df(spark, FEED_SCHEMA, [message]))
    assert collect_tuples(
        catalog.products(), "origins", "labels_tags", "allergens"
    ) == [(None, ["a", "b"], "en:milk")]


def test_build_from_dump_is_idempotent(spark, odd_dir, tmp_path):
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    dump = tables.table(spark, odd_dir, "product_dump")
    snapshots = []
    for num_partitions in (1, 3):
        write_dump(dump.repartition(num_partitions), str(tmp_path / "dump"))
        build_from_dump(catalog, str(tmp_path / "dump"), NOW, quoted=True)
        snapshots.append(catalog.products())
    assert_unchanged(*snapshots)
    assert snapshots[1].count() == snapshots[1].select("code").distinct().count() > 0
    assert (
        json.loads(Path(catalog.path, "reports/dump.json").read_text())["validation"][
            "missing_codes"
        ]
        == 0
    )
