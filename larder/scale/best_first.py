"""Exact best-first top-k search with upper-bound pruning.

The catalog is split into blocks, each with a per-query upper bound on its scores. Each pass scores
a query's unscanned blocks with the highest bounds. The k-th result then sets a threshold, and blocks
that cannot reach it are pruned. Passes grow geometrically until no blocks remain, so the number of
passes is logarithmic in the catalog size, and no potential top-k result is ever skipped.

Based on block-max indexes (Ding and Suel, SIGIR 2011), implemented as joins over all queries at once.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from larder.functions.numbers import quantize_score
from larder.scale.batch import RequestBatch
from larder.scale.joins import estimate_row_bytes
from larder.scale.settings import FIRST_PASS_DEPTH, get_pair_budget
from larder.scale.workspace import checkpoint, checkpoint_with_metrics

logger = logging.getLogger(__name__)

_PASS_GROWTH = 32
# Candidates below the threshold are never sorted, so a pass's budget grows by this factor once thresholds exist.
_THRESHOLD_PRUNING_FACTOR = 16
# Allow for floating-point error: upper bounds and scores sum the same terms in different orders.
_ROUNDING_TOLERANCE = 1e-12
_NO_THRESHOLD = {"bar": -(2**62), "bar_place": 0}

# Query columns that every scored candidate must include.
QUERY_COLUMNS = ("form_id", "max_results", *_NO_THRESHOLD)


def search_best_first(
    batch: RequestBatch,
    blocks: DataFrame,
    score_blocks: Callable[[DataFrame, int], DataFrame],
    tiebreakers: Sequence[str] = ("code",),
) -> DataFrame:
    """Return each query's top k results, ordered by ``score`` (to nine decimals), ``place`` and ``tiebreakers``.

    ``blocks`` has one row per query and candidate block: ``form_id``, the block's keys, ``cost``
    (the number of candidates to scan), ``ceiling`` (an upper bound on its scores) and ``place``
    (a number that is non-decreasing in tiebreak order).

    ``score_blocks`` receives a subset of those rows and its size in bytes. It returns the eligible
    products in those blocks with ``QUERY_COLUMNS``, ``score``, ``place``, ``tiebreakers`` and any
    passthrough columns. It may return the same product from several blocks.
    """
    priority_window = Window.partitionBy("form_id").orderBy(desc("ceiling"), "place")
    remaining = (
        blocks.withColumn(
            "ceiling", quantize_score(col("ceiling") + _ROUNDING_TOLERANCE)
        )
        .withColumn(
            "depth",
            F.sum("cost").over(
                priority_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns({name: lit(value) for name, value in _NO_THRESHOLD.items()})
    )
    depth, pair_budget, top_k = (
        FIRST_PASS_DEPTH.of(blocks),
        get_pair_budget(blocks),
        None,
    )

    def run_pass(pass_blocks: DataFrame, pass_bytes: int) -> DataFrame:
        scored = score_blocks(pass_blocks.drop("cost", "ceiling", "depth"), pass_bytes)
        if top_k is None:
            return keep_top_k(scored.drop(*_NO_THRESHOLD), batch, tiebreakers)
        candidates = scored.filter(_meets_threshold(quantize_score("score"))).drop(
            *_NO_THRESHOLD
        )
        return keep_top_k(
            candidates.unionByName(top_k.drop("rank")), batch, tiebreakers
        )

    row_bytes = estimate_row_bytes(remaining.drop("cost", "ceiling", "depth"))
    while True:
        in_pass = col("depth") <= depth
        remaining, metrics = checkpoint_with_metrics(
            remaining,
            cost=F.sum("cost"),
            depth=F.max("depth"),
            bytes=F.sum(row_bytes),
            due_bytes=F.sum(when(in_pass, row_bytes)),
        )
        logger.debug(
            "before the pass to depth %d, what is unread measures %s", depth, metrics
        )
        if top_k is not None and not metrics["bytes"]:
            return top_k
        if metrics["depth"] <= depth or metrics["cost"] <= pair_budget * (
            1 if top_k is None else _THRESHOLD_PRUNING_FACTOR
        ):
            return run_pass(remaining, metrics["bytes"])
        if metrics["due_bytes"]:
            top_k = checkpoint(
                run_pass(remaining.filter(in_pass), metrics["due_bytes"])
            )
            remaining = _with_thresholds(remaining.filter(~in_pass), top_k).filter(
                _meets_threshold(col("ceiling"))
            )
        depth = max(depth, 1) * _PASS_GROWTH


def keep_top_k(
    candidates: DataFrame, batch: RequestBatch, tiebreakers: Sequence[str]
) -> DataFrame:
    """Rank and deduplicate each query's scored products, keeping the top ``max_results``."""
    order = [quantize_score("score").desc(), "place", *tiebreakers]
    return batch.rank(candidates, order, dense=True).distinct()


def _with_thresholds(blocks: DataFrame, top_k: DataFrame) -> DataFrame:
    """Set each query's pruning threshold from its k-th result, if it already has k results."""
    thresholds = top_k.filter("rank = max_results").select(
        "form_id", quantize_score("score").alias("bar"), col("place").alias("bar_place")
    )
    return (
        blocks.drop(*_NO_THRESHOLD)
        .join(thresholds, "form_id", "left")
        .fillna(_NO_THRESHOLD)
    )


def _meets_threshold(quantized_score: Column) -> Column:
    """Check whether a score meets the threshold. A tie passes only if ``place`` is at most ``bar_place``."""
    return quantized_score >= col("bar") + (col("place") > col("bar_place")).cast(
        "long"
    )
