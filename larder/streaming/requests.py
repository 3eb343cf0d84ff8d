"""Streaming jobs over user requests: product lookups and recipes.

Each call processes all available input and returns the job's current output table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from larder.operators import recipes
from larder.scale.joins import build_key_filter
from larder.scale.workspace import checkpoint
from larder.sources.keyed_table import KeyedTable
from larder.streaming.counters import CounterTable
from larder.streaming.runner import for_each_batch, read_sink_table

_SECONDS_PER_HOUR = 3_600
_HOURLY_METRICS_SCHEMA = "hour_start timestamp, lookups long, misses long, miss_rate double, top_missing_ref string"
_RESPONSE_SCHEMA = (
    "request_id long, rank int, code string, product_name string, brands string, nutriscore_grade string, "
    "match_score double, relevance_score double"
)


def watch_lookup_misses(
    lookups: DataFrame, products: DataFrame, folder: str
) -> DataFrame:
    """Track catalog lookup misses and the most requested missing identifier per UTC hour.

    There is no watermark: a lookup is counted in its event-time hour, however late it arrives.
    """
    # An hour's hits and its lookups with a null identifier share one counter row, with a null missing_ref.
    keys = {"hour_start": "timestamp", "missing_ref": "string"}
    counters = CounterTable(
        lookups.sparkSession, f"{folder}/tallies", keys, ["lookups", "misses"]
    )
    metrics_table = KeyedTable(
        lookups.sparkSession, f"{folder}/hours", ["hour_start"], _HOURLY_METRICS_SCHEMA
    )
    catalog_refs = products.select(
        col("code").alias("product_ref"), lit(True).alias("is_stored")
    )
    hour_start = timestamp_seconds(
        floor(unix_seconds("requested_at") / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )
    is_miss = col("is_stored").isNull()

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        lookup_counts = checkpoint(
            batch_df.groupBy(hour_start.alias("hour_start"), "product_ref").count()
        )
        deltas = (
            lookup_counts.join(
                build_key_filter(lookup_counts.select("product_ref"))(catalog_refs),
                "product_ref",
                "left",
            )
            .groupBy(
                "hour_start", when(is_miss, col("product_ref")).alias("missing_ref")
            )
            .agg(
                F.sum("count").alias("lookups"),
                F.sum(col("count") * is_miss.cast("int")).alias("misses"),
            )
        )
        counters.add(deltas, batch_id)
        metrics_table.upsert(
            _aggregate_hourly_metrics(counters.read(lookup_counts.select("hour_start")))
        )
        metrics_table.compact_if_scattered()

    for_each_batch(lookups.dropDuplicates(["lookup_id"]), folder, update_metrics)
    return metrics_table.read()


def _aggregate_hourly_metrics(counts: DataFrame) -> DataFrame:
    miss_sort_key = when(
        col("missing_ref").isNotNull(), struct(-col("misses"), "missing_ref")
    )
    return counts.groupBy("hour_start").agg(
        F.sum("lookups").alias("lookups"),
        F.sum("misses").alias("misses"),
        (F.sum("misses") / F.sum("lookups")).alias("miss_rate"),
        F.min(miss_sort_key)["missing_ref"].alias("top_missing_ref"),
    )


def answer_recipes(requests: DataFrame, products: DataFrame, folder: str) -> DataFrame:
    """Append recommendations for incoming recipe requests to a table, with exactly-once semantics."""
    path = f"{folder}/answers.parquet"

    def write_recommendations(batch_df: DataFrame, batch_id: int) -> None:
        # Each batch overwrites its own partition, so retrying it after a restart is idempotent.
        recipes.recommend(batch_df, products).write.mode("overwrite").parquet(
            f"{path}/batch={batch_id}"
        )

    for_each_batch(requests, folder, write_recommendations)
    return read_sink_table(requests.sparkSession, path, _RESPONSE_SCHEMA).drop("batch")
