"""Cosine nearest-neighbor search over tiles of bounded size, using one matrix multiplication per tile.

Spark routes seeds and products to the tiles, and each tile emits only its top-k pairs. Vectors are
sparse and stored in ``VECTOR_COLUMNS``.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from larder.scale.batch import RequestBatch
from larder.scale.best_first import QUERY_COLUMNS
from larder.scale.meetings import Tiles, map_tiles_broadcast, meet_in_tasks
from larder.scale.settings import BROADCAST_BYTES, TASK_ROWS, get_core_count

VECTOR_COLUMNS = ("term_indices", "term_weights")
_SMALL_TOP_K = 16
_BLOCK_NUMBER_BYTES = 8
# Number of candidate pairs a task buffers across tiles before pruning to the top k per query.
_HELD_WINNERS = 500_000

# Tasks call the functions below. Pickle them by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SparseEntries(NamedTuple):
    """Sparse vectors in coordinate (COO) format: the row, term and weight of each entry."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def _raw_entries(tile: pa.Table) -> SparseEntries:
    indices, weights = (tile[name].combine_chunks() for name in VECTOR_COLUMNS)
    rows = np.repeat(np.arange(len(tile)), indices.value_lengths().to_numpy())
    return SparseEntries(
        rows, indices.flatten().to_numpy(), weights.flatten().to_numpy()
    )


def normalized_entries(tile: pa.Table) -> SparseEntries:
    """Return the entries of a tile's vectors after L2 normalization."""
    rows, terms, weights = _raw_entries(tile)
    norms = np.sqrt(np.bincount(rows, weights * weights, len(tile)))
    return SparseEntries(rows, terms, weights / np.where(norms > 0, norms, 1)[rows])


def _project_to_shared_terms(
    *matrices: SparseEntries,
) -> tuple[int, list[SparseEntries]]:
    """Return the number of shared terms and each matrix restricted to those terms, reindexed from 0."""
    vocab_size = 1 + max(matrix.terms.max(initial=0) for matrix in matrices)
    is_shared = np.all(
        [np.bincount(matrix.terms, minlength=vocab_size) for matrix in matrices], axis=0
    )
    new_indices = np.cumsum(is_shared) - 1

    def project(matrix: SparseEntries) -> SparseEntries:
        mask = is_shared[matrix.terms]
        return SparseEntries(
            matrix.rows[mask], new_indices[matrix.terms[mask]], matrix.weights[mask]
        )

    return is_shared.sum(), [project(matrix) for matrix in matrices]


def _to_dense(entries: SparseEntries, height: int, width: int) -> np.ndarray:
    matrix = np.zeros((height, width))
    matrix[entries.rows, entries.terms] = entries.weights
    return matrix


def nearest_pairs(seeds: pa.Table, products: pa.Table, k: int) -> pa.Table:
    """Return each seed's ``k`` nearest distinct products, with ``score`` and both tables' non-vector columns.

    Scores are compared at nine decimal places and ties are broken by ascending ``code``.
    """
    products = products.take(
        pc.index_in(products["code"].unique().sort(), products["code"].combine_chunks())
    )
    k = min(k, len(products))
    width, (seed_entries, product_entries) = _project_to_shared_terms(
        normalized_entries(seeds), normalized_entries(products)
    )
    product_matrix = _to_dense(product_entries, len(products), width)
    quantized_scores = np.floor(
        _to_dense(seed_entries, len(seeds), width) @ product_matrix.T * 1e9 + 0.5
    )
    top_indices = np.argpartition(
        np.arange(len(products)) - quantized_scores * len(products), k - 1, axis=1
    )[:, :k]

    # Recompute the top-k scores term by term so that a pair gets an identical score in every tile.
    scores = np.zeros(top_indices.shape)
    for i in range(k):
        term_scores = (
            seed_entries.weights
            * product_matrix[top_indices[seed_entries.rows, i], seed_entries.terms]
        )
        scores[:, i] = np.bincount(seed_entries.rows, term_scores, len(seeds))

    repeated_seeds = seeds.drop_columns(VECTOR_COLUMNS).take(
        np.repeat(np.arange(len(seeds)), k)
    )
    neighbors = products.drop_columns(VECTOR_COLUMNS).take(top_indices.ravel())
    names = [*repeated_seeds.column_names, *neighbors.column_names, "score"]
    return pa.table(
        [*repeated_seeds.columns, *neighbors.columns, scores.ravel()], names
    )


def nearest_pairs_per_seed(seeds: pa.Table, products: pa.Table) -> pa.Table:
    """Run :func:`nearest_pairs` with a ``k`` close to, and never below, each seed's ``max_results``."""
    limits = seeds["max_results"].to_numpy()
    buckets = np.frexp(np.maximum(limits, _SMALL_TOP_K))[1]
    masks = [buckets == bucket for bucket in np.unique(buckets)] or [buckets > 0]
    return pa.concat_tables(
        nearest_pairs(seeds.filter(mask), products, limits[mask].max(initial=0))
        for mask in masks
    )


def nearest_over_tiles(tiles: Tiles) -> Iterator[pa.Table]:
    """Run :func:`nearest_pairs_per_seed` on every tile, pruning buffered results to the top k per query."""
    buffer, buffered_rows = [], 0
    for seeds, products in tiles:
        buffer.append(nearest_pairs_per_seed(seeds, products))
        buffered_rows += len(buffer[-1])
        if buffered_rows > _HELD_WINNERS:
            buffer = [_top_k_per_query(pa.concat_tables(buffer))]
            buffered_rows = len(buffer[0])
            if buffered_rows > _HELD_WINNERS // 2:
                yield buffer.pop()
                buffered_rows = 0
    if buffered_rows:
        yield _top_k_per_query(pa.concat_tables(buffer))


def _top_k_per_query(pairs: pa.Table) -> pa.Table:
    """Return each query's top ``max_results`` distinct products by ``score`` (nine decimal places), then ``code``."""
    quantized_scores = np.floor(pairs["score"].to_numpy() * 1e9 + 0.5)
    sort_keys = pa.table(
        {
            "form_id": pairs["form_id"],
            "shortfall": -quantized_scores,
            "code": pairs["code"],
        }
    ).combine_chunks()
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    query_ids = sort_keys["form_id"].to_numpy()[order]
    codes = sort_keys["code"].take(order)
    is_new_pair = np.append(
        True,
        (query_ids[1:] != query_ids[:-1])
        | np.asarray(pc.not_equal(codes[1:], codes[:-1]), bool),
    )
    order = order[is_new_pair]
    query_ids = query_ids[is_new_pair]
    ranks = np.arange(len(query_ids)) - query_ids.searchsorted(query_ids)
    return pairs.take(order[ranks < pairs["max_results"].to_numpy()[order]])


def cosine_upper_bounds(seeds: pa.Table, max_weights: pa.Table) -> np.ndarray:
    """Bound each seed's cosine similarity with any unit vector capped elementwise by each row of ``max_weights``.

    Weights must be non-negative. The bound is the smaller of the dot product and the seed's norm over the row's terms.
    """
    width, (seed_entries, max_entries) = _project_to_shared_terms(
        normalized_entries(seeds), _raw_entries(max_weights)
    )
    seed_matrix = _to_dense(seed_entries, len(seeds), width)
    max_matrix = _to_dense(max_entries, len(max_weights), width).T
    return np.minimum(
        seed_matrix @ max_matrix, np.sqrt(seed_matrix**2 @ np.sign(max_matrix))
    )


def repartition_products(products: DataFrame, product_count: int) -> DataFrame:
    """Hash-partition up to ``product_count`` products into even partitions of bounded size, at least one per core."""
    num_partitions = max(
        -(-product_count // TASK_ROWS.of(products)), get_core_count(products)
    )
    return products.repartitionById(
        num_partitions, pmod(xxhash64("code"), lit(num_partitions)).cast("int")
    )


def nearest_in_blocks(
    scheduled_blocks: DataFrame,
    batch: RequestBatch,
    products: DataFrame,
    product_count: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score each query vector against the products in its scheduled blocks, for one best-first search pass.

    ``scheduled_blocks`` holds each block's ID (``block``) and size (``rows``), and each product lists its ``blocks``.
    The number of blocks must have a fixed bound. Products must be laid out by :func:`repartition_products`, and are
    not shuffled if the queries are small enough to broadcast. Otherwise the queries are split into shards of bounded
    size and each task handles one shard and one product partition, so a shard costs at most one catalog shuffle.
    """
    distinct_blocks = scheduled_blocks.select("block", "rows").distinct()
    totals = (
        distinct_blocks.select(F.sum("rows")).scalar(),
        count_distinct("form_id"),
        count("*"),
    )
    posting_count, query_count, query_block_count = (
        total or 0 for total in scheduled_blocks.select(*totals).first()
    )
    if posting_count < product_count:
        postings = products.withColumn("block", explode("blocks")).join(
            broadcast(distinct_blocks), "block", "left_semi"
        )
        products = postings.withColumn("blocks", array("block"))
        product_count = posting_count

    seed_columns = [*QUERY_COLUMNS, "place"]
    product_columns = ["code", *keep]
    seeds = (
        scheduled_blocks.groupBy(
            *(name for name in seed_columns if name in scheduled_blocks.columns)
        )
        .agg(collect_list("block").alias("blocks"))
        .join(batch.forms.select("form_id", "max_results", *VECTOR_COLUMNS), "form_id")
        .select(*seed_columns, *VECTOR_COLUMNS, "blocks")
    )
    products = products.select(*product_columns, *VECTOR_COLUMNS, "blocks")
    output_fields = [
        *seeds.select(*seed_columns).dtypes,
        *products.select(*product_columns).dtypes,
        ("score", "double"),
    ]
    schema = ", ".join(map(" ".join, output_fields))
    if (
        batch.total_bytes + query_block_count * _BLOCK_NUMBER_BYTES
        <= BROADCAST_BYTES.of(scheduled_blocks)
    ):
        return map_tiles_broadcast(seeds, products, nearest_over_tiles, schema)

    rows_per_task = TASK_ROWS.of(scheduled_blocks)
    num_shards = max(-(-query_count // rows_per_task), 1)
    num_partitions = max(
        -(-product_count // rows_per_task),
        -(-get_core_count(scheduled_blocks) // num_shards),
    )
    first_query_task = pmod(xxhash64("form_id"), lit(num_shards)) * num_partitions
    first_product_task = pmod(xxhash64("code"), lit(num_partitions))
    seeds = seeds.withColumn(
        "task",
        explode(sequence(first_query_task, first_query_task + num_partitions - 1)),
    )
    products = products.withColumn(
        "task",
        explode(
            sequence(
                first_product_task,
                lit(num_shards * num_partitions - 1),
                lit(num_partitions),
            )
        ),
    )
    return meet_in_tasks(
        seeds,
        products,
        num_shards * num_partitions,
        nearest_over_tiles,
        schema,
        share_tiles=True,
    )
