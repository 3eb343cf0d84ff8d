"""Rank products for a batch of queries by joining on shared terms in an inverted index."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    inline,
    lit,
    log,
    struct,
)

from larder.functions.numbers import hash_fraction
from larder.functions.text import fill_null_text
from larder.scale.batch import RequestBatch
from larder.scale.best_first import QUERY_COLUMNS, keep_top_k, search_best_first
from larder.scale.joins import join_skewed, estimate_row_bytes
from larder.scale.ranking import top_per_group
from larder.scale.settings import BROADCAST_BYTES, FIRST_PASS_DEPTH
from larder.scale.substring import SubstringSearch
from larder.scale.workspace import checkpoint

# Up to this many queries, scoring every candidate is cheaper than scanning the catalog in multiple passes.
_SMALL_BATCH_QUERIES = 8
# Each posting list is split into blocks, within which impacts differ by at most this factor.
_IMPACT_STEP = 1.15
# Posting lists are also split into tiers in tie-break order. Tier sizes grow by this factor.
_TIER_GROWTH = 4.0
_MAX_TIERS = 64
_SAMPLES_PER_TIER = 16
_BLOCK_KEYS = ("level", "bonus", "place")


@dataclass(frozen=True)
class SearchFilter:
    """A predicate (``test``) over named query (``form``) and ``product`` columns. Combine filters with ``&``.

    The other fields support block pruning. Products in a block share the same values for ``keys``, ``summary``
    defines per-block aggregates, and ``may_pass`` is a predicate on both that must be true if any product in the
    block passes ``test``. Product columns may reference the hits from ``searches``.
    """

    form: Mapping[str, Column] = field(default_factory=dict)
    product: Mapping[str, Column] = field(default_factory=dict)
    test: Column = field(default_factory=lambda: lit(True))
    keys: tuple[str, ...] = ()
    summary: Mapping[str, Column] = field(default_factory=dict)
    may_pass: Column = field(default_factory=lambda: lit(True))
    searches: Mapping[str, SubstringSearch] = field(default_factory=dict)

    def __and__(self, other: SearchFilter) -> SearchFilter:
        return SearchFilter(
            {**self.form, **other.form},
            {**self.product, **other.product},
            self.test & other.test,
            self.keys + other.keys,
            {**self.summary, **other.summary},
            self.may_pass & other.may_pass,
            {**self.searches, **other.searches},
        )

    @property
    def columns(self) -> list[Column]:
        """The product columns, aliased for use in ``select``."""
        return [column.alias(name) for name, column in self.product.items()]


def match_all_terms() -> Column:
    """Return a map of the empty term to 0. Add it to both weights and impacts to also rank unmatched products."""
    return create_map(lit(""), lit(0.0))


def rank_by_terms(
    batch: RequestBatch,
    products: DataFrame,
    score_pairs: Callable[[DataFrame], DataFrame],
    search_filter: SearchFilter,
    scopes: Sequence[str] = (),
    keep: Sequence[str] = (),
    tie_break_col: str = "code",
) -> DataFrame:
    """Return each query's top products among those that share a term with it, with ``rank`` and ``score``.

    Queries have ``weights`` and products have ``impacts``, both maps from term to a non-negative number.
    For each of the ``scopes``, the query's value must be in the product's ``<scope>_hits`` array.
    Scopes are part of the join key, so out-of-scope products add no cost to a query. Neither do blocks
    pruned by ``search_filter``. ``products`` must already contain the filter's columns.

    ``score_pairs`` receives query-product pairs, drops those that fail a filter and adds a
    ``score``, which must not exceed the dot product of weights and impacts plus the product's
    ``bonus``. Ties are broken by the product's ``standing``, ``tie_break_col`` and code. ``bonus`` and
    ``standing`` are optional and must have low cardinality. ``keep`` lists extra output columns.

    Small batches use a single join. Larger batches use best-first search.
    """
    products = products.withColumns(
        {name: lit(0) for name in ("bonus", "standing") if name not in products.columns}
    )
    tie_breakers = list(dict.fromkeys([tie_break_col, "code"]))
    columns = list(dict.fromkeys(["score", "place", *tie_breakers, *keep]))

    if batch.form_count <= _SMALL_BATCH_QUERIES:
        probes, probe_bytes = _probes(batch, scopes)
        pairs = batch.pair_through(
            _postings(products, scopes, lit(0)), probes, [*scopes, "term"], probe_bytes
        )
        return keep_top_k(
            score_pairs(pairs).select("form_id", "max_results", *columns),
            batch,
            tie_breakers,
        )

    products = checkpoint(products)
    postings = _postings(products, scopes, _tie_break_tier(products, tie_break_col))

    def score_blocks(scheduled_blocks: DataFrame, scheduled_bytes: int) -> DataFrame:
        pairs = batch.pair_through(
            postings,
            scheduled_blocks,
            [*scopes, "term", *_BLOCK_KEYS, *search_filter.keys],
            scheduled_bytes,
        )
        return score_pairs(pairs).select(*QUERY_COLUMNS, *columns)

    return search_best_first(
        batch,
        _find_candidate_blocks(batch, postings, scopes, search_filter),
        score_blocks,
        tie_breakers,
    )


def _probes(batch: RequestBatch, fields: Sequence[str]) -> tuple[DataFrame, int]:
    """Return one row per query and term with the given fields, plus the estimated total size in bytes."""
    probes = batch.forms.select(
        "form_id", *fields, explode("weights").alias("term", "weight")
    )
    return probes, probes.select(F.sum(estimate_row_bytes(probes))).first()[0] or 0


def _postings(products: DataFrame, scopes: Sequence[str], tier: Column) -> DataFrame:
    """Explode products into one posting per combination of scope values and term, with its block keys."""
    postings = products.withColumn("place", col("standing") * _MAX_TIERS + tier)
    # With a plain explode, Spark infers a separate non-empty filter and runs the text matching twice.
    for scope in scopes:
        postings = postings.withColumn(scope, explode_outer(f"{scope}_hits"))
    level = coalesce(floor(log(_IMPACT_STEP, "impact")), lit(0))
    return postings.select(
        "*", explode_outer("impacts").alias("term", "impact")
    ).withColumn("level", level)


def _find_candidate_blocks(
    batch: RequestBatch,
    postings: DataFrame,
    scopes: Sequence[str],
    search_filter: SearchFilter,
) -> DataFrame:
    """Return each query's posting blocks that may pass the filter, with a score upper bound (``ceiling``).

    A product is always reachable through the rarest term it shares with the query, so a block's
    upper bound only needs to cover its own term and more frequent ones. This orders the long posting
    lists of frequent terms last, where they are usually pruned.
    """
    term_keys = [*scopes, "term"]
    block_keys = [*_BLOCK_KEYS, *search_filter.keys]
    probes, probe_bytes = _probes(batch, [*scopes, *search_filter.form])
    fits_broadcast = probe_bytes <= BROADCAST_BYTES.of(probes)
    if fits_broadcast:
        postings = postings.join(
            broadcast(probes.select(*term_keys)), term_keys, "left_semi"
        )
    block_aggs = {
        "cost": count("*"),
        "impact": F.max("impact"),
        **search_filter.summary,
    }
    # A term has one block per distinct combination of block keys, regardless of its product count.
    term_stats = (
        postings.groupBy(*term_keys, *block_keys)
        .agg(*(column.alias(name) for name, column in block_aggs.items()))
        .groupBy(*term_keys)
        .agg(
            F.sum("cost").alias("frequency"),
            F.max("impact").alias("top_impact"),
            collect_list(struct(*block_keys, *block_aggs)).alias("blocks"),
        )
    )
    more_frequent_window = (
        Window.partitionBy("form_id")
        .orderBy(desc("frequency"), "term")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    if fits_broadcast:
        matched_terms = term_stats.join(broadcast(probes), term_keys)
    else:
        matched_terms = join_skewed(probes, term_stats, term_keys)
    return (
        matched_terms.withColumn(
            "from_others",
            F.sum(col("weight") * col("top_impact")).over(more_frequent_window),
        )
        .select("*", inline("blocks"))
        .filter(search_filter.may_pass)
        .withColumn(
            "ceiling", expr("weight * impact + coalesce(from_others, 0) + bonus")
        )
        .select("form_id", *term_keys, *block_keys, "cost", "ceiling")
    )


def _tie_break_tier(products: DataFrame, tie_break_col: str) -> Column:
    """Assign products to tiers of increasing size. Tier 0 holds the first few thousand by ``tie_break_col``.

    In a 1-in-n sample, the 16th product is near position 16 * n of the full catalog, so progressively
    sparser samples approximate the tier boundaries without a global sort.
    """
    sort_key = fill_null_text(tie_break_col)
    base_sample_rate = _SAMPLES_PER_TIER / (8 * FIRST_PASS_DEPTH.of(products))
    sample_level = floor(log(_TIER_GROWTH, base_sample_rate / hash_fraction("code")))
    samples = products.select(
        sample_level.alias("thinness"), sort_key.alias("text")
    ).filter("thinness >= 0")
    top_samples = top_per_group(samples, ["thinness"], ["text"], _SAMPLES_PER_TIER)
    boundary_checks = [
        sort_key > row.text
        for row in top_samples.filter(col("rank") == _SAMPLES_PER_TIER).collect()
    ]
    return reduce(
        operator.add, [check.cast("int") for check in boundary_checks], lit(0)
    )
