"""Equi-joins that handle skewed join keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from larder.scale.settings import BROADCAST_BYTES, HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from larder.scale.workspace import checkpoint_with_metrics
from larder.sources.files import create_local_df

# Maximum number of hot keys tracked individually. At this limit, all other keys use the last one's bucket count.
_NAMED_HOT_KEYS = 100_000
# Expected sample size for a key at the hot-key threshold, used to estimate row counts per key.
_ROWS_PER_SAMPLE = 500
# Salt buckets are hash-partitioned, so each task needs several to balance the load.
_SALT_BUCKETS_PER_TASK = 4
_FIELD_BYTES = 10


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return an expression that estimates each row's size in bytes."""
    size_exprs = [str(_FIELD_BYTES * len(rows.columns))]
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary") or "<" in dtype:
            value_expr = f"to_json(`{name}`)" if "<" in dtype else f"`{name}`"
            size_exprs.append(f"coalesce(octet_length({value_expr}), 0)")
    return expr(" + ".join(size_exprs))


def join_skewed(
    many: DataFrame, few: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join that spreads the hot keys of ``many`` across several tasks.

    Hot-key rows in ``many`` are salted, and the matching rows in ``few`` are replicated for each salt.
    One lightweight job detects hot keys; if there are none, this is a plain join. Every matching pair
    is returned.
    """
    keys = list(keys)
    bucket_counts = _estimate_salt_buckets(many, keys)
    if not bucket_counts:
        return many.join(few, keys, how)
    hot_keys = broadcast(
        create_local_df(many.sparkSession, bucket_counts, "_key long, _pieces int")
    )
    default_buckets = (
        bucket_counts[-1]["_pieces"] if len(bucket_counts) == _NAMED_HOT_KEYS else 1
    )

    def with_bucket_count(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_key", xxhash64(*keys))
            .join(hot_keys, "_key", "left")
            .fillna({"_pieces": default_buckets})
        )

    # Derive the salt from the row's values so a retried task sends each row to the same partition.
    hash_columns = [name for name, dtype in many.dtypes if "map<" not in dtype]
    salted = with_bucket_count(many).withColumn(
        "_salt", pmod(F.hash(*hash_columns), "_pieces")
    )
    replicated = with_bucket_count(few).withColumn(
        "_salt", explode(sequence(lit(0), col("_pieces") - 1))
    )
    temp_columns = ("_key", "_pieces")
    return (
        salted.drop(*temp_columns)
        .join(replicated.drop(*temp_columns), [*keys, "_salt"], how)
        .drop("_salt")
    )


def _estimate_salt_buckets(
    rows: DataFrame, keys: Sequence[str]
) -> list[dict[str, int]]:
    hot_key_threshold = HOT_KEY_ROWS.of(rows)
    fraction = min(1.0, _ROWS_PER_SAMPLE / hot_key_threshold)
    key_counts = (
        rows.select(xxhash64(*keys).alias("_key"))
        .sample(fraction, seed=0)
        .groupBy("_key")
        .count()
    )
    hot_keys = (
        key_counts.filter(col("count") > hot_key_threshold * fraction)
        .orderBy(desc("count"))
        .limit(_NAMED_HOT_KEYS)
    )
    task_count = least(
        ceil(col("count") / (hot_key_threshold * fraction)),
        lit(SHUFFLE_PARTITIONS.of(rows)),
    )
    bucket_count = task_count * _SALT_BUCKETS_PER_TASK
    return [
        row.asDict()
        for row in hot_keys.select("_key", bucket_count.alias("_pieces")).collect()
    ]


def join_sized(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    few_bytes: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``few`` fits the broadcast threshold, otherwise fall back to :func:`join_skewed`.

    If ``few_bytes`` is not provided, ``few`` is checkpointed to measure its size.
    """
    if few_bytes is None:
        few, metrics = checkpoint_with_metrics(
            few, bytes=F.sum(estimate_row_bytes(few))
        )
        few_bytes = metrics["bytes"]
    if few_bytes <= BROADCAST_BYTES.of(many):
        return many.join(broadcast(few), list(keys), how)
    # The measured size is too large, so use a merge hint to stop Spark broadcasting based on its own estimate.
    return join_skewed(many, few.hint("merge"), keys, how)


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame with a null-safe semi join on all columns of ``keys``.

    If the keys are small enough to broadcast, the filtered table is scanned but not shuffled.
    """
    filter_keys, metrics = checkpoint_with_metrics(
        keys.distinct(), bytes=F.sum(estimate_row_bytes(keys))
    )
    filter_keys = filter_keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    filter_keys = filter_keys.hint(
        "broadcast" if metrics["bytes"] <= BROADCAST_BYTES.of(keys) else "merge"
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys.columns
    ]
    return lambda rows: rows.join(filter_keys, join_conditions, "left_semi")
