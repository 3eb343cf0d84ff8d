"""Top-k rows, running totals and exact medians, computed without shuffling an entire group into one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    dense_rank,
    lit,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from larder.functions.arrays import ColumnOrName
from larder.scale.settings import LIST_ROWS, SHUFFLE_PARTITIONS, WINDOW_LIMIT
from larder.scale.workspace import checkpoint

_MAX_RANK = 2**31 - 1
_MAX_MERGED_ROWS = 2_000_000
# Inclusive upper bounds for bucketing groups by result limit. Larger limits go into one final bucket.
_LIMIT_BUCKETS = (128, 1_000)


def first_rows(rows: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first ``limit`` rows of an aggregated or otherwise shuffled DataFrame, sorted by ``order``.

    Spark merges the top rows of all partitions in one place, using buffers sized to the limit. If
    that would involve too many rows, they are numbered in chunks instead.
    """
    if SHUFFLE_PARTITIONS.of(rows) * limit <= _MAX_MERGED_ROWS:
        return rows.orderBy(*order).limit(limit)
    numbered = with_running_total(rows, [], order)
    return (
        numbered.filter(col("running_total") <= limit)
        .select(*rows.columns)
        .orderBy(*order)
    )


def top_rows(rows: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return :func:`first_rows` with a 1-based ``rank`` as the first column."""
    return first_rows(rows, order, limit).select(
        row_number().over(Window.orderBy(*order)).alias("rank"), "*"
    )


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int | Column,
    dense: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows per group with a 1-based ``rank``. Pass a column for per-group limits.

    With ``dense``, tied rows share a rank. The limit is applied within each partition before a group
    is merged: Spark does this automatically for small, constant limits, and this function does it
    explicitly for all others.
    """
    is_constant = isinstance(limit, int)
    max_rank = min(limit, _MAX_RANK) if is_constant else limit
    if not is_constant or limit > WINDOW_LIMIT.of(rows):
        rows = _top_per_partition(rows, keys, order, max_rank, dense)
    return _with_rank(rows, keys, order, dense).filter(col("rank") <= max_rank)


def _with_rank(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], dense: bool
) -> DataFrame:
    rank_expr = dense_rank() if dense else row_number()
    return rows.withColumn(
        "rank", rank_expr.over(Window.partitionBy(*keys).orderBy(*order))
    )


def _top_per_partition(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int | Column,
    dense: bool,
) -> DataFrame:
    ranked = _with_rank(
        rows.withColumn("_task", spark_partition_id()), [*keys, "_task"], order, dense
    )
    return ranked.filter(col("rank") <= limit).drop("_task")


def _top_per_group_chunked(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    length: Column,
    dense: bool,
) -> DataFrame:
    """Compute :func:`top_per_group` for groups whose results may be too large for one task.

    Rows are ranked within each chunk, then offset by the sum of the maximum ranks of the group's
    preceding chunks. Tied rows are always in the same chunk.
    """
    rows = checkpoint(_top_per_partition(rows, keys, order, length, dense))
    if rows.count() <= LIST_ROWS.of(rows):
        return _with_rank(rows, keys, order, dense).filter(col("rank") <= length)
    chunks = in_ordered_chunks(rows, [*keys, *order])
    ranked = _with_rank(chunks, [*keys, "chunk"], order, dense).withColumn(
        "_list", struct(*keys)
    )
    max_ranks = ranked.groupBy("_list", "chunk").agg(F.max("rank").alias("last"))
    offset = F.sum("last").over(Window.partitionBy("_list").orderBy("chunk")) - col(
        "last"
    )
    return (
        ranked.join(
            max_ranks.select("_list", "chunk", offset.alias("_offset")),
            ["_list", "chunk"],
        )
        .withColumn("rank", (col("_offset") + col("rank")).try_cast("int"))
        .filter(col("rank") <= length)
        .select(*rows.columns)
    )


def max_limit_by_bucket(length: Column) -> Column:
    """Aggregate the largest limit in each bucket (null if empty), for use with :func:`top_per_group_bucketed`."""
    bounds = (0, *_LIMIT_BUCKETS, 2**63 - 1)
    return array(
        *(
            F.max(when(length.between(low + 1, high), length))
            for low, high in pairwise(bounds)
        )
    )


def top_per_group_bucketed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    length: Column,
    longest: Sequence[int | None],
    dense: bool = False,
) -> DataFrame:
    """Compute :func:`top_per_group` with the per-group limit given by ``length``.

    ``longest`` is the result of :func:`max_limit_by_bucket`. Spark only applies a group limit before
    the shuffle if it is small and constant. Each bucket of limits is therefore ranked separately, so
    one very large limit does not slow down groups with small limits.
    """
    limits = [limit for limit in longest if limit] or [0]
    ranked_buckets = []
    for prev_limit, limit in pairwise([0, *limits]):
        bucket_df = rows.filter(length.between(prev_limit + 1, limit))
        if limit > LIST_ROWS.of(rows):
            ranked_buckets.append(
                _top_per_group_chunked(bucket_df, keys, order, length, dense)
            )
        else:
            ranked_buckets.append(
                top_per_group(
                    bucket_df,
                    keys,
                    order,
                    limit if limit <= WINDOW_LIMIT.of(rows) else length,
                    dense,
                )
            )
    return reduce(DataFrame.unionByName, ranked_buckets).filter(col("rank") <= length)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_per_group(rows, keys, order, 1).drop("rank")


def in_ordered_chunks(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition rows into similarly sized chunks, adding a ``chunk`` id that is non-decreasing in sort order."""
    # Range boundaries come from a random sample, so checkpoint to pin them before any downstream use.
    return checkpoint(
        rows.repartitionByRange(*order).withColumn("chunk", spark_partition_id())
    )


def with_running_total(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[ColumnOrName],
    weight: Column | None = None,
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``weight`` within each group.

    Without a weight, the running total is a 1-based row number. Large groups are summed per chunk,
    and only the chunk totals are combined in a single task. The group columns must not be null.
    """
    weight_sum = F.sum(lit(1) if weight is None else weight)
    chunks = in_ordered_chunks(rows, [*groups, *order])
    group_window = Window.partitionBy(*groups)
    offsets = (
        chunks.groupBy(*groups, "chunk")
        .agg(weight_sum.alias("total"))
        .select(
            *groups,
            "chunk",
            (F.sum("total").over(group_window.orderBy("chunk")) - col("total")).alias(
                "_offset"
            ),
            F.sum("total").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*groups, "chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        chunks.join(offsets, [*groups, "chunk"])
        .withColumn("running_total", col("_offset") + weight_sum.over(running_window))
        .drop("chunk", "_offset")
    )


def exact_medians_per_group(
    rows: DataFrame, groups: Sequence[str], value: str
) -> DataFrame:
    """Return the exact ``lower`` and ``upper`` median of each group's non-null values."""
    counts = rows.filter(col(value).isNotNull()).groupBy(*groups, value).count()
    twice_running_total = col("running_total") * 2
    group_total = col("group_total")
    return (
        with_running_total(counts, groups, [value], col("count"))
        .groupBy(*groups)
        .agg(
            F.min(when(twice_running_total >= group_total, col(value))).alias("lower"),
            F.min(when(twice_running_total > group_total, col(value))).alias("upper"),
        )
    )


def lower_medians(rows: DataFrame, columns: Mapping[str, Column]) -> dict[str, float]:
    """Compute the exact lower median of each named column in one scan, using 0 for columns with no values."""
    values = rows.select(
        posexplode(array(*columns.values())).alias("position", "value")
    )
    medians = dict(
        exact_medians_per_group(values, ["position"], "value")
        .select("position", "lower")
        .collect()
    )
    return {
        name: float(medians.get(position, 0.0)) for position, name in enumerate(columns)
    }
