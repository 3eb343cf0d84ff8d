"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the vector's cell.
A query uses a heap to probe cells in order of summed distance to their centroids until it has collected
enough candidates, which are then reranked by exact distance.

Consecutive cells share a shard of bounded size, and an oversized cell is split across several. Queries are
routed in bounded blocks to only the shards containing the cells they probe.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from larder.llm.frames import sample_by_hash, materialize
from larder.llm.tasks import (
    Batches,
    apply_arrow_udf,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    lists_to_matrix,
    run_starts,
)
from larder.llm.words import mix64
from larder.scale.joins import join_sized
from larder.scale.ranking import top_per_group
from larder.scale.settings import get_task_count
from larder.scale.workspace import checkpoint, repartition_small_input

NUM_NEIGHBOURS = 10
TARGET_RECALL = 0.97
MAX_TRAINING_ROWS = 20_000
AUDIT_QUERIES = 200
SHARD_ROWS = 16_384
QUERIES_PER_BLOCK = 4_096

_ROWS_PER_CELL = 8
_MAX_CENTROIDS = 1_024
_KMEANS_ITERATIONS = 12
_LANE_BYTES = 32
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double, cell int"


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector with no null elements."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return embeddings.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, num_centroids: int) -> "Codebooks":
        """Fit k-means on each half, initialised from its first distinct rows."""
        return cls(
            *(
                _fit_kmeans(half, num_centroids)
                for half in np.array_split(vectors, 2, axis=1)
            )
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = np.array_split(vectors, 2, axis=1)
        return (
            _assign_to_centroids(first, self.first) * len(self.second)
            + _assign_to_centroids(second, self.second)
        ).astype(np.int32)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of a query to that half's centroids."""
        first, second = np.array_split(query, 2)
        return ((self.first - first) ** 2).sum(1), ((self.second - second) ** 2).sum(1)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance. The heap holds only the frontier of unvisited cells."""
        first, second = (
            sorted(zip(half.tolist(), range(len(half))))
            for half in self.distances(query)
        )
        frontier = [(first[0][0] + second[0][0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield first[row][1] * len(second) + second[column][1]
            if column + 1 < len(second):
                heapq.heappush(
                    frontier, (first[row][0] + second[column + 1][0], row, column + 1)
                )
            if column == 0 and row + 1 < len(first):
                heapq.heappush(frontier, (first[row + 1][0] + second[0][0], row + 1, 0))


@dataclass(frozen=True)
class ShardLayout:
    """Mapping from cells to shards. Cells occupy consecutive slots, and every ``shard_rows`` slots form a shard."""

    bounds: np.ndarray
    shard_rows: int

    def shards_of_entries(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Assign each entry to a shard by hashing its id to one of its cell's slots."""
        cell_sizes = (self.bounds[cells + 1] - self.bounds[cells]).astype(np.uint64)
        return (
            self.bounds[cells] + (mix64(ids) % cell_sizes).astype(np.int64)
        ) // self.shard_rows

    def visits(self, cells: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return the shards covering the given non-empty cells, and the cells to probe in each."""
        cells = np.sort(cells)
        first_shard = self.bounds[cells] // self.shard_rows
        last_shard = (self.bounds[cells + 1] - 1) // self.shard_rows
        shards = _concat_ranges(first_shard, last_shard + 1)
        starts = run_starts(shards)
        return shards[starts], to_list_array(
            np.repeat(cells, last_shard + 1 - first_shard),
            np.diff(starts, append=len(shards)),
        )


@dataclass(frozen=True)
class MultiIndex:
    """All valid vectors with their cell assignments, materialised in the shared directory."""

    entries: DataFrame
    dimension: int
    codebooks: Codebooks
    layout: ShardLayout

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        training_rows: int = MAX_TRAINING_ROWS,
        shard_rows: int = SHARD_ROWS,
    ) -> "MultiIndex":
        """Index the output of :func:`filter_valid_vectors`, training on a hash sample of up to ``training_rows``.

        Only vectors with the most common dimension are indexed. Other columns are ignored.
        """
        vectors = filter_valid_vectors(embeddings)
        length_counts = vectors.groupBy(size("embedding").alias("length")).count()
        dimension, num_vectors = length_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        vectors = vectors.filter(size("embedding") == dimension)
        sample = (
            _sample_vectors(vectors, training_rows, dimension)[1]
            if num_vectors
            else np.zeros((1, dimension))
        )
        codebooks = Codebooks.fit(
            sample, min(math.isqrt(num_vectors // _ROWS_PER_CELL) + 1, _MAX_CENTROIDS)
        )

        def assign_cells(rows: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(lists_to_matrix(rows, dimension)))

        cell = apply_arrow_udf(vectors, assign_cells, "int", "embedding")
        entries = materialize(
            repartition_small_input(vectors).withColumn("cell", cell), "multi-index"
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(
            entries,
            dimension,
            codebooks,
            ShardLayout(lengths_to_offsets(cell_sizes), shard_rows),
        )

    def candidates_for(
        self,
        queries: DataFrame,
        k: int = NUM_NEIGHBOURS,
        recall: float = TARGET_RECALL,
        audited: int = AUDIT_QUERIES,
    ) -> int:
        """Estimate the number of candidates per query needed to reach the target ``recall`` at ``k``.

        Ground truth comes from a brute-force search over all entries for at most ``audited`` hash-sampled queries.
        """
        ids, vectors = _sample_vectors(self._usable(queries), audited, self.dimension)
        dimension = self.dimension

        def brute_force_search(batches: Batches) -> Batches:
            for batch in batches:
                shard = _Shard(pa.table(batch), dimension)
                results = [
                    shard.nearest(*query, slice(None), k) for query in zip(ids, vectors)
                ]
                yield from _to_result_table(results).to_batches()

        ground_truth = _select_top_k(
            map_batches(self.entries, brute_force_search, _RESULT_SCHEMA), k
        )
        cell_sizes = np.diff(self.layout.bounds)
        vectors_by_id = dict(zip(ids, vectors))
        search_depths = [k + 1]
        for query_id, cells in (
            ground_truth.groupBy("query_id").agg(collect_list("cell")).collect()
        ):
            distances = np.add.outer(
                *self.codebooks.distances(vectors_by_id[query_id])
            ).ravel()
            search_depths += [
                cell_sizes[distances <= distances[cell]].sum() - cell_sizes[cell] + 1
                for cell in cells
            ]
        return max(k + 1, int(np.quantile(search_depths, recall, method="higher")))

    def search(
        self,
        queries: DataFrame,
        k: int = NUM_NEIGHBOURS,
        candidates: int | None = None,
        block_queries: int = QUERIES_PER_BLOCK,
    ) -> DataFrame:
        """Return the approximate top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema as the indexed rows and never match their own id. The score is the exact
        Euclidean distance, with ties broken by the smaller id. Each query probes and reranks whole cells until
        they total at least ``candidates`` entries, which defaults to :meth:`candidates_for`. Invalid queries
        and an empty index produce no rows. Queries are deduplicated by id, keeping the lexicographically smallest
        vector, and each query's results are deduplicated by entry id, keeping the minimum distance.
        """
        queries = checkpoint(self._usable(queries))
        candidates = candidates or self.candidates_for(queries, k)
        probes = checkpoint(self._visits(queries, candidates))
        salt_counts = checkpoint(
            probes.groupBy("shard").agg(ceil(count("*") / block_queries).alias("lanes"))
        )
        layout, dimension = self.layout, self.dimension
        salt_counts_bytes = (layout.bounds[-1] // layout.shard_rows + 1) * _LANE_BYTES

        def assign_shards(rows: pa.StructArray) -> pa.Array:
            return pa.array(
                layout.shards_of_entries(
                    rows.field("cell").to_numpy(), rows.field("vec_id").to_numpy()
                )
            )

        def rerank(block: pa.Table, entries: pa.Table) -> pa.Table:
            shard = _Shard(entries, dimension)
            query_rows = zip(
                block["vec_id"].to_numpy(),
                lists_to_matrix(block["embedding"], dimension),
                block["cells"].to_numpy(),
            )
            return _to_result_table(
                [
                    shard.nearest(*query, shard.rows_in(cells), k)
                    for *query, cells in query_rows
                ]
            )

        sharded_entries = self.entries.withColumn(
            "shard",
            apply_arrow_udf(queries, assign_shards, "long", struct("cell", "vec_id")),
        )
        exploded_salt = explode(sequence(lit(0).cast("long"), col("lanes") - 1))
        query_blocks, shards = (
            join_sized(df, salt_counts, ["shard"], salt_counts_bytes)
            .withColumn("lane", salt)
            .drop("lanes")
            .repartition(get_task_count(queries), "shard", "lane")
            .groupBy("shard", "lane")
            for df, salt in (
                (probes, pmod(xxhash64("vec_id"), "lanes")),
                (sharded_entries, exploded_salt),
            )
        )
        results = query_blocks.cogroup(shards).applyInArrow(rerank, _RESULT_SCHEMA)
        return _select_top_k(results, k).select("query_id", "rank", "vec_id", "score")

    def _usable(self, queries: DataFrame) -> DataFrame:
        valid_queries = filter_valid_vectors(queries).filter(
            size("embedding") == self.dimension
        )
        return valid_queries.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )

    def _visits(self, queries: DataFrame, candidates: int) -> DataFrame:
        """Return one row per query and probed shard, with the cells to probe in that shard."""
        codebooks = self.codebooks
        layout = self.layout
        dimension = self.dimension

        def route_queries(batches: Batches) -> Batches:
            cell_sizes = np.diff(layout.bounds).tolist()
            for batch in batches:
                for row, query in enumerate(
                    lists_to_matrix(batch["embedding"], dimension)
                ):
                    cells, num_entries = [], 0
                    for cell in filter(
                        cell_sizes.__getitem__, codebooks.traverse(query)
                    ):
                        cells.append(cell)
                        num_entries += cell_sizes[cell]
                        if num_entries >= candidates:
                            break
                    shards, cells_per_shard = layout.visits(np.array(cells, np.int32))
                    replicated = batch.take(np.full(len(shards), row))
                    yield replicated.append_column("shard", shards).append_column(
                        "cells", cells_per_shard
                    )

        return map_batches(
            queries,
            route_queries,
            f"{queries.schema.toDDL()}, shard long, cells array<int>",
        )


class _Shard:
    """In-memory inverted lists for the entries of a single task."""

    def __init__(self, entries: pa.Table, dimension: int):
        entries = entries.sort_by("cell")
        self._ids = entries["vec_id"].to_numpy()
        self._cells = entries["cell"].to_numpy()
        self._vectors = lists_to_matrix(entries["embedding"], dimension)

    def rows_in(self, cells: np.ndarray) -> np.ndarray:
        return _concat_ranges(
            np.searchsorted(self._cells, cells),
            np.searchsorted(self._cells, cells, side="right"),
        )

    def nearest(
        self, query_id: int, query: np.ndarray, rows: np.ndarray | slice, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the ``_RESULT_ARROW_SCHEMA`` columns for the ``k`` nearest distinct ids among ``rows``."""
        diffs = self._vectors[rows] - query
        ids = self._ids[rows]
        distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
        best_idx_by_id: dict[int, int] = {}
        for idx in np.lexsort((ids, distances)):
            if len(best_idx_by_id) == k:
                break
            if ids[idx] != query_id:
                best_idx_by_id.setdefault(ids[idx], idx)
        indices = np.array(list(best_idx_by_id.values()), np.int64)
        return (
            np.full(len(indices), query_id),
            ids[indices],
            distances[indices],
            self._cells[rows][indices],
        )


def _to_result_table(results: list[tuple[np.ndarray, ...]]) -> pa.Table:
    columns = [np.concatenate(column) for column in zip(*results)]
    return (
        pa.table(columns, schema=_RESULT_ARROW_SCHEMA)
        if results
        else _RESULT_ARROW_SCHEMA.empty_table()
    )


def _select_top_k(results: DataFrame, k: int) -> DataFrame:
    min_score_aggs = F.min("score").alias("score"), min_by("cell", "score").alias(
        "cell"
    )
    deduplicated = results.groupBy("query_id", "vec_id").agg(*min_score_aggs)
    return top_per_group(deduplicated, ["query_id"], ["score", "vec_id"], k)


def _sample_vectors(
    vectors: DataFrame, sample_size: int, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    table = sample_by_hash(vectors, sample_size, "vec_id", "embedding").toArrow()
    return table["vec_id"].to_numpy(), lists_to_matrix(table["embedding"], dimension)


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[
        np.sort(np.unique(points.sum(1), return_index=True)[1])[:num_centroids]
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _assign_to_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
