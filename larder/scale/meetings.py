"""Co-locate queries with the blocks they request, in tasks of bounded size.

Each vector is sent to a task once, with its block ids in ``blocks``, rather than once per block. The task
then pairs queries with candidates one tile at a time.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.scale.settings import TILE_ROWS

Tiles = Iterable[tuple[pa.Table, pa.Table]]

# Pickle this module by value so executors can call its functions without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def meet_in_tasks(
    forms: DataFrame,
    contents: DataFrame,
    tasks: int,
    meet: Callable[[Tiles], Iterable[pa.Table]],
    schema: str,
    share_tiles: bool = False,
) -> DataFrame:
    """Co-partition queries (``forms``) and candidates (``contents``), and apply ``meet`` to each task's tiles.

    Both inputs need a ``task`` column in ``[0, tasks)`` and a ``blocks`` column. Only queries have a ``form_id``.
    ``meet`` must return its columns in ``schema`` order.

    By default, a tile holds one block. With ``share_tiles``, blocks are concatenated and split by tile size,
    so a query may also be paired with rows from blocks it did not request.
    """
    tile_size = TILE_ROWS.of(forms)
    query_columns = forms.drop("task").columns
    candidate_columns = contents.drop("task").columns

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            table = pa.Table.from_batches(buffered)
            queries = table.select(query_columns).filter(table["form_id"].is_valid())
            candidates = table.select(candidate_columns).filter(
                table["form_id"].is_null()
            )
            if len(queries) and len(candidates):
                for result in meet(
                    _iter_tiles(queries, candidates, tile_size, share_tiles)
                ):
                    yield from result.combine_chunks().to_batches()

    combined = forms.unionByName(contents, allowMissingColumns=True)
    return combined.repartitionById(max(tasks, 1), col("task").cast("int")).mapInArrow(
        process_partition, schema
    )


def map_tiles_broadcast(
    forms: DataFrame,
    contents: DataFrame,
    meet: Callable[[Tiles], Iterable[pa.Table]],
    schema: str,
) -> DataFrame:
    """Broadcast the queries to every partition of ``contents`` and apply ``meet`` to the resulting tiles.

    This is a shuffle-free variant of :func:`meet_in_tasks` with shared tiles. Partitions must be of
    bounded size, and the measured size of ``forms`` must fit the broadcast threshold.
    """
    tile_size = TILE_ROWS.of(forms)
    broadcast_queries = forms.sparkSession.sparkContext.broadcast(forms.toArrow())

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (buffered := list(batches)) and len(broadcast_queries.value):
            for result in meet(
                _iter_tiles(
                    broadcast_queries.value,
                    pa.Table.from_batches(buffered),
                    tile_size,
                    share_tiles=True,
                )
            ):
                yield from result.combine_chunks().to_batches()

    return contents.mapInArrow(process_partition, schema)


def _explode_blocks(table: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the table without ``blocks``, plus parallel arrays of row indices and block ids sorted by block."""
    row_idx = np.repeat(np.arange(len(table)), pc.list_value_length(table["blocks"]))
    blocks = np.asarray(pc.list_flatten(table["blocks"]))
    order = np.argsort(blocks, kind="stable")
    return table.drop_columns("blocks").combine_chunks(), row_idx[order], blocks[order]


def _iter_tiles(
    forms: pa.Table, contents: pa.Table, tile_size: int, share_tiles: bool
) -> Tiles:
    (forms, query_idx, query_blocks), (contents, candidate_idx, blocks) = (
        _explode_blocks(forms),
        _explode_blocks(contents),
    )
    has_candidates = np.isin(query_blocks, blocks)
    has_queries = np.isin(blocks, query_blocks)
    query_idx = query_idx[has_candidates]
    query_blocks = query_blocks[has_candidates]
    candidate_idx = candidate_idx[has_queries]
    blocks = blocks[has_queries]
    tile_starts = (
        range(0, len(blocks), tile_size)
        if share_tiles
        else np.unique(blocks, return_index=True)[1]
    )
    for start, end in pairwise([*tile_starts, len(blocks)]):
        tile_query_idx = np.unique(
            query_idx[
                query_blocks.searchsorted(blocks[start]) : query_blocks.searchsorted(
                    blocks[end - 1], "right"
                )
            ]
        )
        tile = contents.take(candidate_idx[start:end])
        for offset in range(0, len(tile_query_idx), tile_size):
            yield forms.take(tile_query_idx[offset : offset + tile_size]), tile
