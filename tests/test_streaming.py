"""Tests that streaming jobs match batch results despite out-of-order data, redeliveries and replayed micro-batches."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from larder.operators.tfidf import INGREDIENT_TFIDF_SETTINGS
from larder.plans import serving
from larder.plans.catalog import Catalog, merge_feed
from larder.plans.models import build_text_index
from larder.queries import tables
from larder.queries.registry import load_reference_sql
from larder.scale import settings
from larder.schema import FEED_SCHEMA, LOOKUP_SCHEMA, RECIPE_REQUEST_SCHEMA
from larder.sources.keyed_table import KeyedTable
from larder.streaming import feed, requests, runner
from larder.streaming.counters import CounterTable
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    session_settings,
    run_duckdb_sql,
    collect_tuples,
)

JOBS = {
    "stream_catalog_insert": ("product_feed", FEED_SCHEMA, feed.insert_new_products),
    "stream_dimension_counts": ("product_feed", FEED_SCHEMA, feed.count_dimensions),
    "stream_load_monitor": ("product_feed", FEED_SCHEMA, feed.monitor_load),
    "stream_lookup_misses": (
        "product_lookups",
        LOOKUP_SCHEMA,
        requests.watch_lookup_misses,
    ),
    "stream_recipe_answers": (
        "recipe_requests",
        RECIPE_REQUEST_SCHEMA,
        requests.answer_recipes,
    ),
}


def split_into_batches(odd_dir, table_name):
    """Split a table into two batches in descending ID order. The batches overlap if the source allows redelivery."""
    table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
    table = table.sort_by([(table.schema.names[0], "descending")])
    split_index = len(table) // 3
    return table[:split_index], (
        table[split_index:]
        if table_name == "recipe_requests"
        else table[split_index // 2 :]
    )


def assert_equals_sql(result, name, odd_dir):
    expected = run_duckdb_sql(load_reference_sql(name), odd_dir)
    assert_same_rows(result.select(*expected.schema.names), expected)


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Fail the stream once, after its second micro-batch is written but before it is committed."""
    batch_ids_to_fail = [1]

    def for_each_batch(stream, job_dir, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.remove(batch_id)
                raise ConnectionError("stopped by the test")

        runner.for_each_batch(stream, job_dir, process_and_fail)

    for module in (feed, requests):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch)


@pytest.mark.usefixtures("stop_after_second_batch")
@pytest.mark.parametrize("name", JOBS)
def test_restart_does_not_lose_or_duplicate_records(
    spark, products, odd_dir, tmp_path, name
):
    table_name, schema, job = JOBS[name]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    catalog = Catalog(spark, str(tmp_path / "catalog"))
    catalog_or_products = (
        catalog.start_from(products) if job is feed.insert_new_products else products
    )

    def run_job():
        return job(
            runner.read_parquet_stream(spark, str(input_dir), schema, 1),
            catalog_or_products,
            str(tmp_path / "job"),
        )

    first_batch, second_batch = split_into_batches(odd_dir, table_name)
    pq.write_table(first_batch, input_dir / "first.parquet")
    assert not run_job().isEmpty()
    pq.write_table(second_batch, input_dir / "second.parquet")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job()
    assert_equals_sql(run_job(), name, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_starts_with_empty_source(spark, products, odd_dir, tmp_path, name):
    _, schema, job = JOBS[name]
    (tmp_path / "inbox").mkdir()
    catalog_or_products = (
        Catalog(spark, str(tmp_path / "catalog"))
        if job is feed.insert_new_products
        else products.limit(0)
    )
    result = job(
        runner.read_parquet_stream(spark, str(tmp_path / "inbox"), schema, 1),
        catalog_or_products,
        str(tmp_path / "job"),
    )
    assert result.isEmpty() and set(result.columns) >= set(
        run_duckdb_sql(load_reference_sql(name), odd_dir).schema.names
    )


def test_message_redelivered_after_restart_is_vectorized_once(
    spark, products, stop_words, odd_dir, tmp_path
):
    model = INGREDIENT_TFIDF_SETTINGS.fit(products, stop_words)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i, batch in enumerate(split_into_batches(odd_dir, "product_feed")):
        pq.write_table(pa.concat_tables([batch, batch]), input_dir / f"{i}.parquet")
        stream = runner.read_parquet_stream(spark, str(input_dir), FEED_SCHEMA, 1)
        result = feed.vectorize_messages(stream, model, str(tmp_path / "job"))
    assert_equals_sql(result, "stream_vectorize_feed", odd_dir)


def test_counter_updates_are_idempotent_across_compaction(spark, tmp_path):
    counters = CounterTable(spark, str(tmp_path), {"key": "string"}, ["count"])
    deltas_df = create_df(
        spark, "key string, count long", [("a", 1), ("a", 2), (None, 5)]
    )
    with session_settings(spark, {settings.LIVE_FOLDERS.key: 1}):
        for batch_id in (49, 50, 50, 51):
            counters.add(deltas_df, batch_id)
    assert collect_tuples(counters.read()) == [(None, 15), ("a", 9)]


def test_recovers_from_failure_between_index_and_catalog_writes(
    spark, products, stop_words, odd_dir, tmp_path, monkeypatch
):
    stream_catalog, batch_catalog = (
        Catalog(spark, str(tmp_path / name)).start_from(products)
        for name in ("streamed", "at-once")
    )
    index_path = str(tmp_path / "index")
    input_dir = tmp_path / "inbox"
    original_update = feed.update_text_index
    build_text_index(products, stop_words, index_path)
    input_dir.mkdir()

    def run_job():
        stream = runner.read_parquet_stream(spark, str(input_dir), FEED_SCHEMA, 1)
        return feed.merge_and_index(
            stream, stream_catalog, str(tmp_path / "job"), index_path
        )

    def update_and_fail(*args):
        original_update(*args)
        raise ConnectionError("stopped by the test")

    for i, batch in enumerate(split_into_batches(odd_dir, "product_feed")):
        pq.write_table(batch, input_dir / f"{i}.parquet")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(feed, "update_text_index", update_and_fail)
        run_job()
    result = serving.search(
        tables.table(spark, odd_dir, "search_requests"), run_job(), index_path
    )
    assert_equals_sql(result, "stream_search_index", odd_dir)
    merge_feed(batch_catalog, tables.table(spark, odd_dir, "product_feed"))
    assert stream_catalog.products().exceptAll(batch_catalog.products()).isEmpty()


def test_small_batches_are_compacted_and_upserts_do_not_shuffle_catalog(
    spark, products, tmp_path, monkeypatch
):
    catalog = Catalog(spark, str(tmp_path / "catalog")).start_from(products)
    original_upsert = KeyedTable.upsert
    plans = []
    monkeypatch.setattr(
        KeyedTable,
        "upsert",
        lambda table, df: plans.append(physical_plan(df)) or original_upsert(table, df),
    )
    messages = create_df(
        spark, FEED_SCHEMA, [{"feed_id": i, "code": f"new-{i}"} for i in range(5)]
    )
    messages.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "inbox")
    )
    with session_settings(
        spark,
        {settings.LIVE_FOLDERS.key: 3, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        stream = runner.read_parquet_stream(
            spark, str(tmp_path / "inbox"), FEED_SCHEMA, 1
        )
        assert (
            feed.insert_new_products(stream, catalog, str(tmp_path / "job")).count()
            == len(plans)
            == 5
        )
    assert (
        len(
            {
                file_path.rpartition("/")[0]
                for file_path in catalog.products().inputFiles()
            }
        )
        <= 3
    )
    for plan in plans:
        fragments_before_scans = re.split(r"FileScan parquet \[code#", plan)[:-1]
        nearest_operators = [
            re.findall(r"Exchange.*|\w*Join.*", fragment)[-1]
            for fragment in fragments_before_scans
        ]
        assert nearest_operators and all(
            re.match("BroadcastHashJoin.*LeftSemi", operator)
            for operator in nearest_operators
        )
