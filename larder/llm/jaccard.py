"""An exact self-join of documents on the Jaccard similarity of their word shingles.

It uses a token-group matrix (Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search",
2021). Similar documents form groups of bounded size, and each group stores the union of its members'
tokens. A query's overlap with that union is an upper bound on its overlap with any member, so a group is
pruned unless the bound meets the threshold. The grouping affects only performance, never the result.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    flatten,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from larder.functions.numbers import hash_fraction
from larder.llm.components import BYTES_PER_EDGE, find_component_roots, label_components
from larder.llm.frames import left_join_as_struct, materialize
from larder.llm.shingle_sets import shingle_sets
from larder.llm.tasks import Batches, to_list_array, map_batches
from larder.scale.joins import join_sized, join_skewed
from larder.scale.ranking import in_ordered_chunks
from larder.scale.workspace import checkpoint, checkpoint_with_metrics

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.75
GROUP_TOKENS = 32_768

# Per-member overhead in a group's token budget, which also caps the number of members.
_TOKENS_PER_MEMBER = 128
_PASS_GROWTH = 128
_MEMBER_FIELDS = ("doc_id", "n_shingles", "copies", "tokens", "weights")
_COPY_BYTES = 64
# Lookups target the smaller document of a pair, so index a token only if its size bound (room) allows an equal-size match.
_IS_INDEXED = "room >= n_shingles"

Member = dict[str, Any]


def near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    count_links: bool = False,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document is represented by its set of ``width``-word shingles, with ASCII letters lowercased; a shorter text
    is one shingle. Two documents match if their Jaccard similarity is greater than or equal to ``threshold``.
    Shingles are compared by 64-bit hashes. Texts that are null or have no words never match. Neither do rows with
    a null id, whose component is null. Rows with duplicate ids are all returned and share a component.
    Texts are never truncated. Empty input gives empty output, and other columns are ignored.

    Documents that are already connected are not compared, so the cost of a near-duplicate cluster is roughly
    linear in its size. ``count_links`` adds ``n_links``, the number of other rows that each row matches; this
    requires comparing all pairs in a cluster, in blocks.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    threshold_fraction = Fraction(threshold).limit_denominator(10_000)
    sets = shingle_sets(documents, width, threshold_fraction)
    can_match = (F.size("rooms") > 0) & col("doc_id").isNotNull()
    fingerprint_stats, metrics = checkpoint_with_metrics(
        sets.filter(can_match)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), count("*").alias("copies")),
        bytes=count("*") * _COPY_BYTES,
    )
    keyed = sets.withColumn("fingerprint", when(can_match, col("fingerprint")))
    with_nodes = join_sized(
        keyed, fingerprint_stats, ["fingerprint"], metrics["bytes"], "left"
    )
    distinct_sets = with_nodes.filter(col("doc_id") == col("node")).dropDuplicates(
        ["fingerprint"]
    )
    matrix = TokenGroupMatrix.build(distinct_sets, threshold_fraction, group_tokens)

    if count_links:
        edges = checkpoint(matrix.all_links())
        roots = find_component_roots(edges)
        match_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        with_nodes = join_sized(
            with_nodes, match_counts, ["node"], metrics["bytes"], "left"
        )
        extra_cols = [
            (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            )
        ]
    else:
        roots, extra_cols = matrix.components(), []
    component_id = coalesce("root", "node", "doc_id").alias("component_id")
    with_roots = join_sized(with_nodes, roots, ["node"], metrics["bytes"], "left")
    return with_roots.select("doc_id", "n_shingles", component_id, *extra_cols)


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the rows with the smallest id in each :func:`near_duplicates` component, preserving all columns.

    Unmatched rows are kept, including those with a null id or no words. Rows with the same id
    are kept or dropped together.
    """
    components = near_duplicates(documents, width, threshold)
    duplicates = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id", lit(True).alias("is_copy")
    )
    flagged = left_join_as_struct(
        documents, {"doc_id": col("doc_id").cast("long")}, duplicates
    )
    return flagged.filter(col("is_copy").isNull()).select("row.*")


@dataclass(frozen=True)
class TokenGroupMatrix:
    """Groups of distinct shingle sets: the ``group`` id, token ``union``, ``members`` and their prefix (rarest) tokens."""

    groups: DataFrame
    threshold: Fraction
    member_bytes: int
    index_bytes: int

    @classmethod
    def build(
        cls, sets: DataFrame, threshold: Fraction, group_tokens: int
    ) -> "TokenGroupMatrix":
        """Bucket sets by MinHash and split large buckets, ordered by set size, into groups of about ``group_tokens``."""
        prefix_tokens = arrays_zip(
            F.slice("tokens", 1, F.size("rooms")).alias("token"),
            col("rooms").alias("room"),
        )
        prefix = struct("doc_id", "n_shingles", prefix_tokens.alias("tokens"))
        bucket_key = xxhash64("min_hash", floor(F.size("tokens") / group_tokens))
        bucketed = checkpoint(
            sets.select(
                bucket_key.alias("family"), prefix.alias("rarest"), *_MEMBER_FIELDS
            )
        )
        sort_keys = ("n_shingles", "doc_id")
        running_window = (
            Window.partitionBy("chunk", "family")
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        part_index = floor(
            F.sum(F.size("tokens") + _TOKENS_PER_MEMBER).over(running_window)
            / group_tokens
        )
        groups = (
            in_ordered_chunks(bucketed, ["family", *sort_keys])
            .withColumn("part", part_index)
            .groupBy("chunk", "family", "part")
            .agg(
                sort_array(array_distinct(flatten(collect_list("tokens")))).alias(
                    "union"
                ),
                F.min("n_shingles").alias("smallest"),
                collect_list(struct(*_MEMBER_FIELDS)).alias("members"),
                collect_list("rarest").alias("rarest"),
            )
            .withColumn("group", concat_ws(":", "chunk", "family", "part"))
        )
        num_members, num_prefix_tokens = bucketed.agg(
            count("*"), F.sum(F.size("rarest.tokens"))
        ).first()
        return cls(
            materialize(groups, "token-groups"),
            threshold,
            num_members * BYTES_PER_EDGE,
            (num_prefix_tokens or 0) * _COPY_BYTES,
        )

    def components(self) -> DataFrame:
        """Compute :func:`find_component_roots` of the similarity graph, in passes that skip already connected pairs.

        The first pass compares each query with its own group and the largest group for each of its prefix tokens,
        which connects most of a cluster. Later passes compare it with the groups of other components: a sample
        while a component has too many groups for one token, and all of them in the final pass.
        """
        probes = self._probes()
        largest_group = F.max(struct("crowd", "home"))["home"].alias("group")
        largest_by_token = (
            probes.filter(_IS_INDEXED).groupBy("token").agg(largest_group)
        )
        candidates = join_sized(
            probes, largest_by_token, ["token"], self.index_bytes
        ).filter("home <> group")
        intra_group_blocks = self.groups.filter(F.size("members") > 1).select(
            col("members").alias("queries"), "members"
        )
        roots = find_component_roots(
            self._compare(intra_group_blocks.unionByName(self._open(candidates)))
        )
        sample_size, is_complete = 1, False
        while not is_complete:
            sample_size *= _PASS_GROWTH
            edges, is_complete = self._links_between(roots, sample_size)
            if not edges.isEmpty():
                roots = find_component_roots(roots.unionByName(edges.drop("links")))
        return roots

    def _links_between(
        self, roots: DataFrame, sample_size: int
    ) -> tuple[DataFrame, bool]:
        """Find cross-component edges, sampling about ``sample_size`` groups per token and component.

        Return the edges and whether the sample covered all groups.
        """
        probes = join_sized(
            self._probes(),
            roots.toDF("doc_id", "root"),
            ["doc_id"],
            self.member_bytes,
            "left",
        )
        probes = probes.withColumn("own", coalesce("root", "doc_id"))
        group_index = checkpoint(_build_token_index(probes, other="own", group="home"))
        keys = ("token", "other")
        aggregates = (
            F.min("least").alias("least"),
            F.max("most").alias("most"),
            count("*").alias("groups"),
        )
        component_index, metrics = checkpoint_with_metrics(
            group_index.groupBy(*keys).agg(*aggregates), groups=F.max("groups")
        )
        is_complete = metrics["groups"] <= sample_size
        if not is_complete:
            with_counts = join_sized(
                group_index,
                component_index.select(*keys, "groups"),
                keys,
                self.index_bytes,
            )
            group_index = with_counts.filter(
                hash_fraction("group") * col("groups") <= sample_size
            ).drop("groups")
        cross_component_probes = self._met(probes, component_index, "token").filter(
            "own <> other"
        )
        return (
            checkpoint(
                self._compare(
                    self._open(self._met(cross_component_probes, group_index, *keys))
                )
            ),
            is_complete,
        )

    def all_links(self) -> DataFrame:
        """Run :meth:`_compare` on every query and all of its candidate groups."""
        probes = self._probes()
        return self._compare(
            self._open(
                self._met(probes, _build_token_index(probes, group="home"), "token")
            )
        )

    def _probes(self) -> DataFrame:
        """Explode members' prefix tokens, each with its size bound (``room``), group (``home``) and group size (``crowd``)."""
        members = self.groups.select(
            col("group").alias("home"),
            F.size("rarest").alias("crowd"),
            inline("rarest"),
        )
        return members.select("home", "crowd", "doc_id", "n_shingles", inline("tokens"))

    def _met(self, probes: DataFrame, index: DataFrame, *keys: str) -> DataFrame:
        """Join probes to the :func:`_build_token_index` entries that may contain a match no larger than the query."""
        size_filter = "least <= least(room, n_shingles) AND n_shingles <= most"
        return (
            join_sized(probes, index, keys, self.index_bytes)
            .filter(size_filter)
            .drop("least", "most")
        )

    def _open(self, candidates: DataFrame) -> DataFrame:
        """Pair each candidate group's ``members`` with the ``queries`` that pass its upper-bound filter, per source group."""
        group_pairs = checkpoint(
            candidates.groupBy("home", "group").agg(
                collect_set("doc_id").alias("asking")
            )
        )
        with_union = join_skewed(
            group_pairs, self.groups.select("group", "union", "smallest"), ["group"]
        )
        queries = F.filter(
            "members", lambda member: array_contains("asking", member["doc_id"])
        )
        blocks = with_union.join(
            self.groups.select(col("group").alias("home"), "members"), "home"
        )
        blocks = blocks.select("group", queries.alias("queries"), "union", "smallest")
        schema = blocks.select("group", "queries").schema.toDDL()
        filtered_blocks = checkpoint(
            map_batches(
                blocks,
                partial(_filter_by_upper_bound, threshold=self.threshold),
                schema,
            )
        )
        return join_skewed(
            filtered_blocks, self.groups.select("group", "members"), ["group"]
        ).select("queries", "members")

    def _compare(self, blocks: DataFrame) -> DataFrame:
        """Return one row per matched document in a block, not per pair: ``node``, local ``root`` and match count ``links``."""
        return map_batches(
            blocks,
            partial(_find_edges, threshold=self.threshold),
            "node long, root long, links long",
        )


def _build_token_index(probes: DataFrame, **keys: str) -> DataFrame:
    """Build an inverted index by token and ``keys``, with the minimum set size (``least``) and maximum size bound (``most``)."""
    by_keys = probes.filter(_IS_INDEXED).groupBy(
        "token", *(col(key).alias(name) for name, key in keys.items())
    )
    return by_keys.agg(F.min("n_shingles").alias("least"), F.max("room").alias("most"))


def _filter_by_upper_bound(batches: Batches, threshold: Fraction) -> Batches:
    """Keep the queries whose Jaccard upper bound, from their overlap with the group's token union, meets the threshold."""
    for batch in batches:
        masks, counts = [], []
        for queries, union, min_size in _iter_rows(
            batch, "queries", "union", "smallest"
        ):
            max_overlaps = np.array(
                [
                    query["weights"][_locate_tokens(query, union)[1]].sum()
                    for query in queries
                ]
            )
            masks.append(
                _meets_threshold(
                    max_overlaps,
                    _field_to_array(queries, "n_shingles"),
                    np.maximum(max_overlaps, min_size),
                    threshold,
                )
            )
            counts.append(masks[-1].sum())
        filtered_queries = to_list_array(
            batch["queries"].flatten().filter(np.concatenate(masks)), np.array(counts)
        )
        yield pa.record_batch(
            {"group": batch["group"], "queries": filtered_queries}
        ).filter(np.array(counts) > 0)


def _find_edges(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        block_edges = [
            _find_block_edges(queries, members, threshold)
            for queries, members in _iter_rows(batch, "queries", "members")
        ]
        yield pa.record_batch(
            dict(zip(("node", "root", "links"), np.hstack(block_edges)))
        )


def _find_block_edges(
    queries: Sequence[Member], members: Sequence[Member], threshold: Fraction
) -> np.ndarray:
    union = np.unique(np.concatenate([member["tokens"] for member in members]))
    overlaps = (
        _build_weight_matrix(union, queries)
        @ np.sign(_build_weight_matrix(union, members)).T
    ).astype(np.int64)
    all_sets = [*queries, *members]
    ids, sizes, copies = (
        _field_to_array(all_sets, name) for name in ("doc_id", "n_shingles", "copies")
    )
    left, right = np.nonzero(
        _meets_threshold(
            overlaps, sizes[: len(queries), None], sizes[len(queries) :], threshold
        )
    )
    right = right + len(queries)
    nodes, node_indices = np.unique(ids, return_inverse=True)
    roots = nodes[label_components(len(nodes), node_indices[left], node_indices[right])]
    # A pair may appear in two blocks. Count it only where the larger set is the query, as that direction is always found.
    is_canonical = (sizes[left] > sizes[right]) | (
        (sizes[left] == sizes[right]) & (ids[left] > ids[right])
    )
    match_counts = np.zeros(len(nodes), np.int64)
    np.add.at(
        match_counts, node_indices[left[is_canonical]], copies[right[is_canonical]]
    )
    np.add.at(
        match_counts, node_indices[right[is_canonical]], copies[left[is_canonical]]
    )
    return np.stack([nodes, roots, match_counts])[
        :, (roots != nodes) | (match_counts > 0)
    ]


def _meets_threshold(
    overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _build_weight_matrix(union: np.ndarray, members: Sequence[Member]) -> np.ndarray:
    matrix = np.zeros((len(members), len(union)))
    for row, member in zip(matrix, members):
        indices, is_present = _locate_tokens(member, union)
        row[indices[is_present]] = member["weights"][is_present]
    return matrix


def _locate_tokens(member: Member, union: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted ``union`` for a member's tokens, returning their indices and a membership mask."""
    indices = np.minimum(np.searchsorted(union, member["tokens"]), len(union) - 1)
    return indices, union[indices] == member["tokens"]


def _field_to_array(members: Sequence[Member], name: str) -> np.ndarray:
    return np.array([member[name] for member in members], np.int64)


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch[column].to_numpy(zero_copy_only=False) for column in columns))
