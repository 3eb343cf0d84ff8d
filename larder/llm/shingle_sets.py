"""Compact shingle sets that retain only the information needed to compute document overlaps.

A shingle unique to one document contributes to no overlap, so it is only counted. Shingles that occur in
exactly the same documents, such as those of a quoted passage, merge into one *token* weighted by their count.
The overlap of two documents is then the total weight of their shared tokens, so no text is read twice.

Shingles are shuffled as arrays, from text slices to hash buckets and back. A slice emits one posting per
shingle, with a *holder* id for the group of its documents that contain the shingle. This limits skew: a
shingle found in a third of the corpus reaches its bucket once per slice instead of once per document.
"""

from collections.abc import Sized
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm.frames import select_id_and_text, materialize, total_text_bytes
from larder.llm.tasks import (
    Batches,
    to_list_array,
    lengths_to_offsets,
    map_batches,
    run_starts,
    slice_batches_by_text,
)
from larder.llm.words import Words, mix64
from larder.scale.settings import get_core_count
from larder.scale.workspace import repartition_small_input

# Input text bytes per bucket: the maximum bounds a task's sort, and the minimum justifies the task overhead.
_MOST_BUCKET_BYTES = 16 << 20
_MIN_BUCKET_BYTES = 2 << 20
_BUCKETS_PER_CORE = 4
# Above this bucket count, a task processes multiple buckets sequentially.
_MOST_TASKS = 100_000
_SLICES_PER_TASK = 1 << 32

_DOCUMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "min_hash": pa.int64(),
        "holders": pa.list_(pa.int32()),
    }
)
_LONGS = pa.list_(pa.int64())
_INTS = pa.list_(pa.int32())
# A shuffled row holds arrays of postings or replies or, once per slice, the document metadata (``members``).
_SLICE_FIELDS = {"slice": pa.int64(), "members": pa.list_(_DOCUMENT_TYPE)}
_POSTINGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        **_SLICE_FIELDS,
        "shingle": _LONGS,
        "holder": _INTS,
        "documents": _INTS,
    }
)
_REPLY_SCHEMA = pa.schema(
    {
        **_SLICE_FIELDS,
        "holder": _INTS,
        "token": _LONGS,
        "documents": _LONGS,
        "weight": _INTS,
    }
)
_SHINGLE_SET_SCHEMA = """doc_id long, n_shingles long, fingerprint binary, min_hash long,
    tokens array<long>, weights array<int>, rooms array<long>"""


def shingle_sets(documents: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Materialize one row per document for a Jaccard similarity join at ``threshold``.

    Identical sets have the same ``fingerprint``, and similar sets likely have the same ``min_hash``. ``tokens``
    and ``weights`` are sorted by ascending document frequency, and are empty if the document shares too few
    shingles to reach the threshold. ``rooms`` has one entry per prefix token (a token that can be the rarest
    one shared with a matching document), giving the maximum shingle count of such a match (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    texts = select_id_and_text(documents)
    total_bytes = total_text_bytes(documents)
    buckets_for_parallelism = min(
        total_bytes // _MIN_BUCKET_BYTES, _BUCKETS_PER_CORE * get_core_count(texts)
    )
    buckets = max(total_bytes // _MOST_BUCKET_BYTES + 1, buckets_for_parallelism)
    # Sort so that a retried task produces the same slices and holder ids.
    sorted_texts = repartition_small_input(texts).sortWithinPartitions("doc_id", "text")
    emit_postings = partial(_emit_postings, width=width, buckets=buckets)
    postings = map_batches(
        sorted_texts, emit_postings, from_arrow_schema(_POSTINGS_SCHEMA).toDDL()
    )
    postings = postings.repartitionById(min(buckets, _MOST_TASKS), "bucket")
    if buckets > _MOST_TASKS:
        postings = postings.sortWithinPartitions("bucket")
    replies = map_batches(
        postings, _reduce_buckets, from_arrow_schema(_REPLY_SCHEMA).toDDL()
    )
    sets = replies.groupBy("slice").applyInArrow(
        lambda rows: _assemble_shingle_sets(rows, threshold), _SHINGLE_SET_SCHEMA
    )
    return materialize(sets, "shingle-sets")


def _emit_postings(batches: Batches, width: int, buckets: int) -> Batches:
    """Emit one posting per distinct shingle in each slice, grouped by bucket, plus the slice's document metadata."""
    first_slice_id = TaskContext.get().partitionId() * _SLICES_PER_TASK
    for slice_id, (batch, texts) in enumerate(
        slice_batches_by_text(batches), first_slice_id
    ):
        sets = _sorted_shingle_sets(texts, width)
        set_sizes = np.array([len(shingles) for shingles in sets])
        postings, holders = _group_postings_by_holder(
            np.concatenate(sets), np.repeat(np.arange(len(sets)), set_sizes), len(sets)
        )
        postings["bucket"] = postings["shingle"] % buckets
        postings_by_bucket = _collect_arrays_by_key(postings, "bucket")
        yield _build_record_batch(
            _POSTINGS_SCHEMA,
            slice=np.full(len(postings_by_bucket["bucket"]), slice_id),
            **postings_by_bucket,
        )

        fingerprints = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        min_hashes = np.array(
            [shingles[0] if len(shingles) else 0 for shingles in sets], np.int64
        )
        fields = [batch["doc_id"], set_sizes, fingerprints, min_hashes, holders]
        members = to_list_array(
            pa.StructArray.from_arrays(fields, fields=_DOCUMENT_TYPE),
            np.array([len(sets)]),
        )
        metadata_bucket = xxhash.xxh3_64_intdigest(str(slice_id).encode()) % buckets
        yield _build_record_batch(
            _POSTINGS_SCHEMA,
            bucket=[metadata_bucket],
            slice=[slice_id],
            members=members,
        )


def _sorted_shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    hashes, starts = words.shingles(width)
    hashes_by_text = np.split(
        hashes.view(np.int64),
        np.searchsorted(starts, lengths_to_offsets(words.counts)[1:-1]),
    )
    return [
        sorted_hashes[run_starts(sorted_hashes)]
        for sorted_hashes in map(np.sort, hashes_by_text)
    ]


def _group_postings_by_holder(
    shingles: np.ndarray, doc_indices: np.ndarray, num_documents: int
) -> tuple[pd.DataFrame, pa.ListArray]:
    """Return the postings for a slice's distinct shingles, and the holder ids of each document."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_indices = doc_indices[order]
    starts = run_starts(shingles)
    run_lengths = np.diff(starts, append=len(shingles))
    holder_ids, holder_hashes = pd.factorize(
        np.add.reduceat(mix64(np.arange(num_documents))[doc_indices], starts)
    )
    stride = max(len(holder_hashes), 1)
    member_indices, member_holder_ids = np.divmod(
        np.sort(pd.unique(doc_indices * stride + np.repeat(holder_ids, run_lengths))),
        stride,
    )
    postings = pd.DataFrame(
        {"shingle": shingles[starts], "holder": holder_ids, "documents": run_lengths},
        copy=False,
    )
    return postings, to_list_array(
        member_holder_ids.astype(np.int32),
        np.bincount(member_indices, minlength=num_documents),
    )


def _reduce_buckets(batches: Batches) -> Batches:
    """Reduce postings one bucket at a time, passing document metadata rows through."""
    buffer = []
    for batch in batches:
        metadata = batch.filter(batch["members"].is_valid())
        postings = batch.filter(batch["members"].is_null())
        yield _build_record_batch(
            _REPLY_SCHEMA, slice=metadata["slice"], members=metadata["members"]
        )
        for start, end in pairwise(
            [*run_starts(postings["bucket"].to_numpy()), len(postings)]
        ):
            if buffer and buffer[0]["bucket"][0] != postings["bucket"][start]:
                yield _reduce_bucket(buffer)
            buffer.append(postings[start:end])
    if buffer:
        yield _reduce_bucket(buffer)


def _reduce_bucket(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Aggregate one bucket's shared shingles into weighted tokens for each slice. Clears ``buffer`` in place."""
    postings = _explode_arrays(
        pa.Table.from_batches(buffer), "shingle", "holder", "documents"
    )
    buffer.clear()
    postings = _filter_shared_postings(postings)
    starts = run_starts(postings["shingle"].to_numpy())
    run_lengths = np.diff(starts, append=len(postings))
    holder_keys = mix64(
        mix64(postings["slice"].to_numpy()) + postings["holder"].to_numpy(np.uint64)
    )
    postings = postings.assign(
        token=np.repeat(np.add.reduceat(holder_keys, starts), run_lengths).view(
            np.int64
        ),
        documents=np.repeat(
            np.add.reduceat(postings["documents"].to_numpy(np.int64), starts),
            run_lengths,
        ),
    )
    replies = (
        postings.groupby(["slice", "holder", "token", "documents"], sort=False)
        .size()
        .reset_index(name="weight")
    )
    return _build_record_batch(
        _REPLY_SCHEMA, **_collect_arrays_by_key(replies, "slice")
    )


def _filter_shared_postings(postings: pd.DataFrame) -> pd.DataFrame:
    """Return the postings of shingles that occur in multiple documents, sorted by shingle."""
    order = np.argsort(postings["shingle"].to_numpy())
    is_repeated = np.diff(postings["shingle"].to_numpy()[order]) == 0
    is_shared = (postings["documents"].to_numpy() > 1)[order]
    is_shared[1:] |= is_repeated
    is_shared[:-1] |= is_repeated
    return postings.take(order[is_shared])


def _assemble_shingle_sets(slice_table: pa.Table, threshold: Fraction) -> pa.Table:
    """Combine the replies from all buckets into one row per document in a slice."""
    documents = pa.Table.from_struct_array(
        pc.list_flatten(slice_table["members"])
    ).combine_chunks()
    set_sizes = documents["n_shingles"].to_numpy()
    replies = _explode_arrays(slice_table, "holder", "token", "documents", "weight")
    tokens = replies.groupby(
        ["holder", "token", "documents"], sort=False, as_index=False
    )["weight"].sum()
    holders = documents["holders"]
    memberships = pd.DataFrame(
        {
            "row": pc.list_parent_indices(holders).to_numpy(),
            "holder": pc.list_flatten(holders).to_numpy(),
        }
    )
    doc_tokens = memberships.merge(tokens, on="holder").sort_values(
        ["row", "documents", "token"]
    )
    doc_indices = doc_tokens["row"].to_numpy()
    weights = doc_tokens["weight"].to_numpy(np.int64)
    # If a token is the rarest one shared, the overlap is at most its weight plus that of all more frequent tokens.
    weight_offsets = lengths_to_offsets(weights)
    max_overlap = (
        weight_offsets[np.searchsorted(doc_indices, doc_indices, side="right")]
        - weight_offsets[:-1]
    )
    is_prefix = (
        max_overlap * threshold.denominator
        >= set_sizes[doc_indices] * threshold.numerator
    )
    max_match_sizes = (
        max_overlap
        + max_overlap * threshold.denominator // threshold.numerator
        - set_sizes[doc_indices]
    )
    prefix_lengths = np.bincount(doc_indices[is_prefix], minlength=len(set_sizes))
    has_prefix = prefix_lengths[doc_indices] > 0
    token_counts = np.bincount(doc_indices[has_prefix], minlength=len(set_sizes))
    return (
        documents.drop_columns("holders")
        .append_column(
            "tokens",
            to_list_array(doc_tokens["token"].to_numpy()[has_prefix], token_counts),
        )
        .append_column(
            "weights", to_list_array(weights[has_prefix].astype(np.int32), token_counts)
        )
        .append_column(
            "rooms", to_list_array(max_match_sizes[is_prefix], prefix_lengths)
        )
    )


def _collect_arrays_by_key(
    rows: pd.DataFrame, key: str
) -> dict[str, np.ndarray | pa.Array]:
    """Group by ``key`` and collect the other columns into arrays, sorted by holder for better compression."""
    group_ids, keys = pd.factorize(rows[key].to_numpy())
    order = np.argsort(group_ids << 32 | rows["holder"].to_numpy())
    lengths = np.bincount(group_ids)
    return {
        key: keys,
        **{
            name: to_list_array(rows[name].to_numpy()[order], lengths)
            for name in rows
            if name != key
        },
    }


def _explode_arrays(table: pa.Table, *column_names: str) -> pd.DataFrame:
    """Explode the given array columns into one row per element, keeping the slice id."""
    slice_ids = np.repeat(
        table["slice"].to_numpy(),
        pc.list_value_length(table[column_names[0]]).fill_null(0),
    )
    elements = {name: pc.list_flatten(table[name]).to_numpy() for name in column_names}
    return pd.DataFrame({"slice": slice_ids, **elements}, copy=False)


def _build_record_batch(schema: pa.Schema, **columns: Sized) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""
    null_columns = {
        field.name: pa.nulls(len(columns["slice"]), field.type) for field in schema
    }
    return pa.record_batch({**null_columns, **columns}).cast(schema)
