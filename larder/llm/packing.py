"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). The packing algorithm follows Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best
Is Better than First", 2001.
"""

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    struct,
    xxhash64,
)

from larder.llm.frames import select_id_and_text, total_text_bytes
from larder.llm.tasks import (
    Batches,
    lengths_to_offsets,
    rebatch,
    map_batches,
    slice_batches_by_text,
)
from larder.llm.tokens import TOKEN_ID_DTYPE, SharedTokenizer
from larder.scale.workspace import repartition_small_input

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
MAX_OPEN_BINS = 2048
LOOKAHEAD = 2048

# Each shard leaves about one sequence partly empty; this much text fills a few thousand sequences.
_SHARD_TEXT_BYTES = 64 << 20
_SEQUENCES_PER_SHARD = 1 << 36


class OpenBins:
    """Track up to ``max_open_bins`` unfinished sequences. Bit ``n`` of a bitset is set if any has ``n`` tokens free."""

    def __init__(self, capacity: int, max_open_bins: int, first_id: int = 0):
        self._capacity = capacity
        self._limit = max_open_bins
        self._new_ids = count(first_id)
        self._by_space: defaultdict[int, list[int]] = defaultdict(list)
        self._spaces = 0
        self._open = 0

    def __len__(self) -> int:
        return self._open

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit bin and return the bin's id and the piece's offset.

        If no bin has room, open a new one, closing the fullest bin if the limit would be exceeded.
        """
        free_space = self._least_space(length)
        if free_space:
            sequence_id = self._take(free_space)
        else:
            free_space = self._capacity
            sequence_id = next(self._new_ids)
        if free_space > length:
            if self._open == self._limit:
                self._take(self._least_space(1))
            self._put(sequence_id, free_space - length)
        return sequence_id, self._capacity - free_space

    def _least_space(self, min_space: int) -> int:
        fit_mask = self._spaces >> min_space
        return min_space + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else 0

    def _take(self, free_space: int) -> int:
        sequence_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return sequence_id

    def _put(self, sequence_id: int, free_space: int) -> None:
        self._by_space[free_space].append(sequence_id)
        self._spaces |= 1 << free_space
        self._open += 1


def split_into_pieces(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length`` and
    ``ids`` (little-endian uint32 values). A null or empty text produces one piece containing only ``end_id``.
    Each row is split independently, even if its id is null or duplicated. Other columns are ignored.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        encoder = tokenizer.encoder()
        for batch, texts in slice_batches_by_text(batches):
            token_ids, token_counts = encoder.encode(texts)
            token_ids, token_counts = (
                np.insert(token_ids, np.cumsum(token_counts), end_id),
                token_counts + 1,
            )
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            lengths = np.minimum(
                token_counts[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": [
                        part.tobytes()
                        for part in np.split(
                            token_ids.astype(TOKEN_ID_DTYPE), np.cumsum(lengths)[:-1]
                        )
                    ],
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        repartition_small_input(select_id_and_text(documents)),
        tokenize_and_split,
        schema,
    )


def estimate_shard_count(documents: DataFrame) -> int:
    """Estimate the number of independently packed shards from the total text size."""
    return total_text_bytes(documents) // _SHARD_TEXT_BYTES + 1


def pack_pieces(
    pieces: DataFrame,
    num_shards: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
    lookahead: int = LOOKAHEAD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling each sequence contiguously from 0.

    Pieces are hash-partitioned into ``num_shards`` shards regardless of source and sorted within each, so
    task retries produce the same packing. Each window of ``lookahead`` pieces is stably sorted by descending
    length; a lookahead of 1 preserves their order. Duplicate rows are all packed, and empty input returns
    no rows. Other columns pass through; existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    if min(num_shards, capacity, open_bins, lookahead) < 1:
        raise ValueError("shards, capacity, open_bins and lookahead must be positive")

    def pack_partition(batches: Batches) -> Batches:
        bins = OpenBins(
            capacity, open_bins, TaskContext.get().partitionId() * _SEQUENCES_PER_SHARD
        )
        for window in rebatch(lookahead, batches):
            lengths = window["length"].to_numpy()
            if lengths.min() < 1 or lengths.max() > capacity:
                raise ValueError(f"pieces must hold 1 to {capacity} tokens")
            order = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(order), 2), np.int64)
            placements[order] = [
                bins.place(length) for length in lengths[order].tolist()
            ]
            yield window.append_column("sequence_id", placements[:, 0]).append_column(
                "offset", placements[:, 1]
            )

    pieces = pieces.drop("sequence_id", "offset")
    # Sort by hash to mix long and short documents regardless of how ids were assigned.
    sort_keys = (xxhash64("doc_id"), "doc_id", "piece", "length")
    partitioned = pieces.repartition(
        num_shards, "doc_id", "piece", "length"
    ).sortWithinPartitions(*sort_keys)
    return map_batches(
        partitioned,
        pack_partition,
        f"{pieces.schema.toDDL()}, sequence_id long, offset long",
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Split documents with :func:`split_into_pieces`, then pack them into sequences with :func:`pack_pieces`."""
    return pack_pieces(
        split_into_pieces(documents, tokenizer, capacity),
        estimate_shard_count(documents),
        capacity,
        open_bins,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, token ``ids``, and its pieces' ``doc_ids`` and ``lengths``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
