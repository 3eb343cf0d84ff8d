"""Streaming jobs over the product feed.

Each call processes all available input and returns the job's current output table. Duplicate messages,
arrival order, batch boundaries and restarts do not affect the final result. Each micro-batch first filters
the catalog to the codes it contains, so that only those products are joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
)

from larder.functions.numbers import parse_decimal
from larder.functions.text import clean_code, clean_value
from larder.operators.cleaning import clean_products
from larder.operators.loading import (
    to_catalog_rows,
    compute_feed_upserts,
    clean_feed_messages,
)
from larder.operators.stats import DIMENSIONS, unpivot_dimensions
from larder.operators.tfidf import TfidfModel, term_weights
from larder.plans.catalog import Catalog
from larder.plans.models import update_text_index
from larder.scale.joins import build_key_filter
from larder.scale.ranking import first_per_group
from larder.scale.workspace import checkpoint
from larder.sources.keyed_table import KeyedTable
from larder.streaming.counters import INITIAL_BATCH_ID, CounterTable
from larder.streaming.runner import run_available_now, for_each_batch, read_sink_table

_SECONDS_PER_DAY = 86_400


def _get_earliest_messages(messages: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the message with the lowest ``feed_id`` per code, if the code is new or its stored ID is higher.

    Products that did not come from the feed have no ``feed_id`` and are never replaced.
    """
    existing = existing.select(
        "code", col("feed_id").alias("known_id"), lit(True).alias("is_known")
    )
    return (
        first_per_group(messages, ["code"], ["feed_id"])
        .join(existing, "code", "left")
        .filter(col("is_known").isNull() | (col("feed_id") < col("known_id")))
        .drop("known_id", "is_known")
    )


def insert_new_products(feed: DataFrame, catalog: Catalog, folder: str) -> DataFrame:
    """Insert the earliest message for each code missing from the catalog, and return the feed-sourced rows."""

    def insert_batch(messages: DataFrame, _batch_id: int) -> None:
        existing = catalog.table.read(messages.select("code"))
        catalog.table.upsert(
            to_catalog_rows(
                _get_earliest_messages(messages, existing), current_timestamp()
            )
        )
        catalog.table.compact_if_scattered()

    for_each_batch(clean_products(feed), folder, insert_batch)
    return catalog.products().filter(col("feed_id").isNotNull())


def merge_and_index(
    feed: DataFrame, catalog: Catalog, folder: str, index_path: str
) -> DataFrame:
    """Upsert the feed into the catalog, update the stored search index and return the catalog's products."""

    def merge_batch(messages: DataFrame, _batch_id: int) -> None:
        messages = checkpoint(messages)
        upserts = checkpoint(
            compute_feed_upserts(
                messages, catalog.table.read(messages.select("code"))
            ).drop("outcome")
        )
        # Update the index first: once the catalog is updated, a retried batch produces no upserts.
        update_text_index(upserts, index_path)
        catalog.table.upsert(upserts)
        catalog.table.compact_if_scattered()

    for_each_batch(clean_feed_messages(feed), folder, merge_batch)
    return catalog.products()


def count_dimensions(feed: DataFrame, products: DataFrame, folder: str) -> DataFrame:
    """Incrementally update ``product_count`` and ``new_products`` for each category and brand."""
    columns = ["code", *DIMENSIONS.values()]
    keys = {"dimension": "string", "name": "string"}
    catalog_products = products.select(
        *columns, lit(None).cast("long").alias("feed_id")
    )
    counters = CounterTable(
        feed.sparkSession, f"{folder}/counts", keys, ["product_count", "new_products"]
    )
    arrivals_table = KeyedTable(
        feed.sparkSession,
        f"{folder}/arrivals",
        ["code"],
        catalog_products.schema.toNullable().toDDL(),
    )

    def compute_deltas(df: DataFrame, sign: int) -> DataFrame:
        return (
            unpivot_dimensions(df, "feed_id")
            .groupBy(*keys)
            .agg(
                (count("*") * sign).alias("product_count"),
                (count("feed_id") * sign).alias("new_products"),
            )
        )

    def update_counts(messages: DataFrame, batch_id: int) -> None:
        codes = messages.select("code")
        previous_arrivals = arrivals_table.read(codes)
        earliest_messages = checkpoint(
            _get_earliest_messages(
                messages,
                build_key_filter(codes)(catalog_products).unionByName(
                    previous_arrivals
                ),
            )
        )
        superseded = previous_arrivals.join(earliest_messages, "code", "left_semi")
        # Update the counters first: once the arrivals are stored, a retried batch produces no deltas.
        counters.add(
            compute_deltas(earliest_messages, 1).unionByName(
                compute_deltas(superseded, -1)
            ),
            batch_id,
        )
        arrivals_table.upsert(earliest_messages)
        arrivals_table.compact_if_scattered()

    if not counters.table.exists():
        counters.add(compute_deltas(catalog_products, 1), INITIAL_BATCH_ID)
    for_each_batch(
        clean_products(feed.select(*columns, "feed_id")), folder, update_counts
    )
    return counters.read().filter(col("product_count") > 0)


def monitor_load(feed: DataFrame, products: DataFrame, folder: str) -> DataFrame:
    """Count messages per UTC day: total, missing code, existing code, new code and unparseable energy value."""
    catalog_codes = products.select("code", lit(True).alias("is_stored"))
    messages = feed.filter(col("sent_at").isNotNull()).select(
        "feed_id",
        date_from_unix_date(floor(unix_seconds("sent_at") / _SECONDS_PER_DAY)).alias(
            "sent_date"
        ),
        clean_code("code").alias("code"),
        (
            clean_value("energy_100g").isNotNull()
            & parse_decimal("energy_100g").isNull()
        ).alias("is_bad"),
    )
    status_conditions = {
        "keyless": col("code").isNull(),
        "already_stored": col("is_stored").isNotNull(),
        "not_stored": col("code").isNotNull() & col("is_stored").isNull(),
    }
    metric_names = ["messages", *status_conditions, "bad_energy"]
    counters = CounterTable(
        feed.sparkSession, f"{folder}/counters", {"sent_date": "date"}, metric_names
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        aggregations = count("*").alias("messages"), count_if("is_bad").alias(
            "bad_energy"
        )
        counts_by_code = checkpoint(
            batch_df.groupBy("sent_date", "code").agg(*aggregations)
        )
        deltas = (
            counts_by_code.join(
                build_key_filter(counts_by_code.select("code"))(catalog_codes),
                "code",
                "left",
            )
            .groupBy("sent_date")
            .agg(
                F.sum("messages").alias("messages"),
                *(
                    F.sum(col("messages") * condition.cast("int")).alias(status)
                    for status, condition in status_conditions.items()
                ),
                F.sum("bad_energy").alias("bad_energy"),
            )
        )
        counters.add(deltas, batch_id)

    for_each_batch(messages.dropDuplicates(["feed_id"]), folder, update_metrics)
    return counters.read()


def vectorize_messages(feed: DataFrame, model: TfidfModel, folder: str) -> DataFrame:
    """Compute each message's TF-IDF weights with a fixed model and append them to a feature table."""
    weights = term_weights(
        feed.select("feed_id", *model.settings.fields).dropDuplicates(["feed_id"]),
        model,
        "feed_id",
    )
    path = f"{folder}/features.parquet"
    run_available_now(
        feed.sparkSession,
        weights.writeStream.format("parquet").option("path", path),
        folder,
    )
    return read_sink_table(feed.sparkSession, path, weights.schema)
