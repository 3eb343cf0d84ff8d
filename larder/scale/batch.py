"""Process requests in batches, deduplicating them so each distinct query runs only once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)

from larder.functions.arrays import ColumnOrName
from larder.scale.joins import join_sized, join_skewed, estimate_row_bytes
from larder.scale.ranking import max_limit_by_bucket, top_per_group_bucketed
from larder.scale.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from larder.scale.substring import SubstringSearch, with_hits
from larder.scale.workspace import checkpoint_with_metrics


@dataclass(frozen=True)
class RequestBatch:
    """Requests deduplicated into distinct queries. Requests that differ only in result limit share a query.

    ``requests`` holds each request's id, ``max_results`` and normalized ``fields``. ``forms`` has one
    row per query, with its fields, a ``form_id`` and the largest ``max_results``. The numeric attributes
    are statistics about those queries.
    """

    requests: DataFrame
    forms: DataFrame
    id_column: str
    fields: Sequence[str]
    form_count: int
    total_bytes: int
    longest_lists: Sequence[int | None]
    most_repeats: int

    @classmethod
    def of(
        cls,
        requests: DataFrame,
        fields: Mapping[str, Column],
        default_results: int = 0,
        required: Column | None = None,
        derived: Mapping[str, Column] | None = None,
        id_column: str = "request_id",
        spare_results: int = 0,
    ) -> RequestBatch:
        """Build a batch by grouping requests on their normalized ``fields``.

        ``required`` is a predicate on those fields; requests that fail it are dropped.
        ``derived`` columns are computed from the fields in order, once per query. ``spare_results``
        is added to every query's limit to make up for results that individual requests will skip.
        """
        valid_requests = requests.select(
            id_column,
            coalesce("max_results", lit(default_results)).alias("max_results"),
            *(field.alias(name) for name, field in fields.items()),
        ).filter("max_results > 0")
        if required is not None:
            valid_requests = valid_requests.filter(required)
        result_limit = F.max("max_results").cast("long") + spare_results
        queries = valid_requests.groupBy(*fields).agg(
            result_limit.alias("max_results"), count("*").alias("repeats")
        )
        for name, column in (derived or {}).items():
            queries = queries.withColumn(name, column)
        # Checkpointing also pins the generated ids, which could change on recomputation.
        queries, metrics = checkpoint_with_metrics(
            queries.withColumn("form_id", monotonically_increasing_id()),
            form_count=count("*"),
            total_bytes=F.sum(estimate_row_bytes(queries)),
            longest_lists=max_limit_by_bucket(col("max_results")),
            most_repeats=F.max("repeats"),
        )
        return cls(
            valid_requests, queries.drop("repeats"), id_column, list(fields), **metrics
        )

    @property
    def longest_list(self) -> int:
        """The largest result limit of any query."""
        return max(limit or 0 for limit in self.longest_lists)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the queries are small enough to broadcast."""
        return self.total_bytes <= BROADCAST_BYTES.of(self.forms)

    def with_hits(self, products: DataFrame, **searches: SubstringSearch) -> DataFrame:
        """Annotate each product with the query terms it contains."""
        return with_hits(products, self.forms, self.total_bytes, **searches)

    def pair_with(self, products: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join products to queries on ``keys``."""
        return join_sized(products, self.forms, keys, self.total_bytes)

    def pair_through(
        self,
        products: DataFrame,
        probes: DataFrame,
        keys: Sequence[str],
        probe_bytes: int,
    ) -> DataFrame:
        """Join products to queries through ``probes``, which maps each ``form_id`` to its join keys.

        The joined pairs are never shuffled, regardless of the size of the queries and probes.
        """
        queries = self.forms.drop(*keys)
        if not self.fits_broadcast or probe_bytes > BROADCAST_BYTES.of(probes):
            # Filter out products that match no probe before they are shuffled.
            probe_keys = probes.select(*keys).distinct()
            probe_keys, metrics = checkpoint_with_metrics(
                probe_keys, bytes=F.sum(estimate_row_bytes(probe_keys))
            )
            if metrics["bytes"] <= BROADCAST_BYTES.of(probes):
                products = products.join(broadcast(probe_keys), list(keys), "left_semi")
        if self.fits_broadcast:
            return join_sized(products, probes, keys, probe_bytes).join(
                broadcast(queries), "form_id"
            )
        return join_skewed(products, probes.join(queries, "form_id"), keys)

    def rank(
        self, pairs: DataFrame, order: Sequence[ColumnOrName], dense: bool = False
    ) -> DataFrame:
        """Return the top ``max_results`` pairs for each query, with a ``rank`` column."""
        return top_per_group_bucketed(
            pairs, ["form_id"], order, col("max_results"), self.longest_lists, dense
        )

    def answer(
        self, ranked: DataFrame, *columns: ColumnOrName, skip: Column | None = None
    ) -> DataFrame:
        """Join each query's ranked results back to its requests and apply each request's limit.

        Returns the request id, ``rank`` and ``columns``, which may also reference the query's fields.
        Rows matching ``skip`` are dropped and the remaining rows are renumbered.
        """
        query_key = struct(*self.fields).alias("form")
        query_results = ranked.drop(*self.fields).join(
            self.forms.select("form_id", *self.fields), "form_id"
        )
        join_fn = (
            join_skewed
            if self.most_repeats > HOT_KEY_ROWS.of(ranked)
            else DataFrame.join
        )
        results = join_fn(
            self.requests.select(query_key, self.id_column, "max_results"),
            query_results.select(query_key, "rank", *columns),
            ["form"],
        )
        if skip is not None:
            request_window = Window.partitionBy(self.id_column).orderBy("rank")
            results = results.filter(~skip).withColumn(
                "rank", row_number().over(request_window)
            )
        return results.filter("rank <= max_results").drop("form", "max_results")
