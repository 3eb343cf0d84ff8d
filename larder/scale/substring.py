"""Multi-pattern substring matching that avoids testing every term against every text.

This turns ``text contains term`` from a nested loop join condition into an equi-join key.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    create_map,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from larder.functions.arrays import ColumnOrName, as_column, or_empty
from larder.functions.text import contained
from larder.scale.joins import join_skewed
from larder.scale.settings import AUTOMATON_BYTES, get_core_count
from larder.scale.workspace import checkpoint

# Up to this many terms, checking each term directly is cheaper than running the Aho-Corasick UDF.
_AUTOMATON_TERM_THRESHOLD = 32
_MIN_SHARD_BYTES = 512
_BLOCK_BYTES = 16 << 20
_TEXTS_PER_BATCH = 1_000


@dataclass(frozen=True)
class SubstringSearch:
    """A text column and the terms to search for in it.

    ``text`` is a non-null column of the searched rows and ``terms`` is an array column of the queries.
    The empty term matches every text.
    """

    text: ColumnOrName
    terms: ColumnOrName


def with_hits(
    rows: DataFrame, queries: DataFrame, query_bytes: int, **searches: SubstringSearch
) -> DataFrame:
    """Add a column named after each search with the sorted, distinct terms found in the row's text.

    Term sets small enough to fit in each task are matched in one pass with no shuffle. Larger sets are
    split into shards of bounded size. Both strategies scan the full text and return the same matches.
    """
    terms_by_search = create_map(
        *(col for name, s in searches.items() for col in (lit(name), s.terms))
    )
    terms = queries.select(explode(terms_by_search).alias("search", "terms")).select(
        "search", explode("terms").alias("term")
    )
    term_bytes, max_bytes = {}, AUTOMATON_BYTES.of(rows)
    if query_bytes > max_bytes:
        terms = checkpoint(terms.distinct())
        term_bytes = dict(
            terms.groupBy("search").agg(F.sum(octet_length("term"))).collect()
        )
    small_term_sets = {
        name: set() for name in searches if term_bytes.get(name, 0) <= max_bytes
    }
    for name, term in terms.filter(F.col("search").isin(*small_term_sets)).collect():
        small_term_sets[name].add(term)

    for name, search in searches.items():
        text = as_column(search.text)
        if name not in small_term_sets:
            num_shards = term_bytes[name] // max(max_bytes, _MIN_SHARD_BYTES) + 1
            rows = _match_by_shards(
                rows, text, terms.filter(F.col("search") == name), num_shards, name
            )
        else:
            rows = rows.withColumn(name, _match(text, small_term_sets[name]))
    return rows


def _match(text: Column, terms: Collection[str]) -> Column:
    return (
        _match_by_automaton if len(terms) > _AUTOMATON_TERM_THRESHOLD else contained
    )(text, sorted(terms))


def _match_by_automaton(text: Column, terms: Sequence[str]) -> Column:
    """Match terms with Aho-Corasick. Scan time depends on text length and match count, not on the number of terms."""

    @arrow_udf("array<string>")
    def contained_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in filter(None, terms):
            automaton.add_word(term, term)
        automaton.make_automaton()
        always_matched = {""}.intersection(terms)
        for batch in batches:
            texts = batch.dictionary_encode()
            hits = [
                sorted(
                    always_matched.union(
                        [term for _, term in automaton.iter(distinct_text)]
                    )
                )
                for distinct_text in texts.dictionary.to_pylist()
            ]
            yield pa.array(hits, pa.list_(pa.string())).take(texts.indices)

    return contained_terms(text)


def _match_by_shards(
    rows: DataFrame, text: Column, terms: DataFrame, num_shards: int, output_col: str
) -> DataFrame:
    """Scan the distinct texts once per term shard. Each task loads one shard and one block of texts."""
    rows = checkpoint(
        rows.withColumn("_text", text).withColumn("_text_id", unhex(sha2("_text", 256)))
    )
    texts = checkpoint(rows.select("_text_id", "_text").distinct())
    text_bytes = (
        texts.agg(F.sum(octet_length("_text") + octet_length("_text_id"))).first()[0]
        or 0
    )
    num_blocks = max(text_bytes // _BLOCK_BYTES + 1, get_core_count(rows) // num_shards)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, block in (
            pair for batch in batches for pair in zip(batch["shard"], batch["block"])
        ):
            shard_terms = shard.values.field("term").to_pylist()
            automaton = ahocorasick.Automaton()
            for term in filter(None, shard_terms):
                automaton.add_word(term, term)
            automaton.make_automaton()
            always_matched = {""}.intersection(shard_terms)
            iter_matches = automaton.iter if len(automaton) else lambda _: ()
            for start in range(0, len(block), _TEXTS_PER_BATCH):
                chunk = block.values.slice(start, _TEXTS_PER_BATCH)
                contained_terms = [
                    list(
                        always_matched.union(
                            term for _, term in iter_matches(distinct_text)
                        )
                    )
                    for distinct_text in chunk.field("_text").to_pylist()
                ]
                term_lists = pa.array(contained_terms, pa.list_(pa.string()))
                yield pa.record_batch(
                    {"_text_id": chunk.field("_text_id"), "terms": term_lists}
                )

    def replicate_to_tasks(buckets: DataFrame, task_ids_expr: str) -> DataFrame:
        replicated = buckets.withColumn("_task", explode(expr(task_ids_expr))).drop(
            "_bundle"
        )
        return replicated.repartitionById(num_shards * num_blocks, "_task")

    term_shards = replicate_to_tasks(
        _collect_into_buckets(terms.select("term"), "term", num_shards, "shard"),
        f"sequence(_bundle * {num_blocks}, (_bundle + 1) * {num_blocks} - 1)",
    )
    text_blocks = replicate_to_tasks(
        _collect_into_buckets(texts, "_text_id", num_blocks, "block"),
        f"sequence(_bundle, {num_shards * num_blocks - 1}, {num_blocks})",
    )
    # Force a sort-merge join so that Spark does not broadcast either side.
    pairs = term_shards.hint("merge").join(text_blocks, "_task")
    shard_hits = pairs.mapInArrow(match_batches, "_text_id binary, terms array<string>")
    hits = shard_hits.select("_text_id", explode("terms").alias("term"))
    hits_by_text = hits.groupBy("_text_id").agg(
        sort_array(collect_list("term")).alias(output_col)
    )
    joined = join_skewed(rows.drop("_text"), hits_by_text, ["_text_id"], "left")
    return joined.withColumn(output_col, or_empty(output_col)).drop("_text_id")


def _collect_into_buckets(
    rows: DataFrame, key: str, num_buckets: int, output_col: str
) -> DataFrame:
    """Hash rows by ``key`` into at most ``num_buckets`` arrays, with the bucket ID in ``_bundle``."""
    bucketed = rows.withColumn(
        "_bundle", pmod(xxhash64(key), lit(num_buckets)).cast("int")
    )
    grouped = bucketed.repartitionById(num_buckets, "_bundle").groupBy("_bundle")
    return checkpoint(
        grouped.agg(collect_list(struct(*rows.columns)).alias(output_col))
    )
