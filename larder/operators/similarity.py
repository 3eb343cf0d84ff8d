"""Exact nearest-neighbor search by cosine similarity of ingredient vectors, and recommendations built on it."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    floor,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    row_number,
    shiftleft,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from larder.functions.arrays import array_literal
from larder.functions.grades import GRADES, UNKNOWN, grade_label
from larder.operators.seeds import rank_excluding_seed, seed_batch, with_seed_fields
from larder.operators.tfidf import INGREDIENT_TFIDF_SETTINGS
from larder.scale.best_first import search_best_first
from larder.scale.ranking import first_rows, top_per_group
from larder.scale.tiles import VECTOR_COLUMNS, repartition_products, nearest_in_blocks
from larder.scale.workspace import checkpoint, repartition_small_input

MIN_ALTERNATIVE_SIMILARITY = 0.2
_NORM_LEVELS = 16
_PADDING_TERM = -1
# Duplicate vectors and padding rows are tiered by rank, this many bits per tier. A query reads only the tiers it needs.
_TIER_BITS = 6
# Shuffling a product to a tile dominates the cost here, and is amortized over roughly this many seeds.
_PAIRS_PER_CANDIDATE = 4


def ingredient_vectors(products: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Return each product's code, name, grade and L2-normalized ingredient TF-IDF vector."""
    model = replace(INGREDIENT_TFIDF_SETTINGS, normalize=True).fit(products, stop_words)
    return checkpoint(
        model.transform(repartition_small_input(products)).select(
            "code", "product_name", "nutriscore_grade", *VECTOR_COLUMNS
        )
    )


def _suffix_norms() -> Column:
    """Pair each term with its suffix norm (``reach``): the L2 norm over that term and all more frequent terms."""

    def append_norm(acc: Column, weight: Column) -> Column:
        previous = element_at(acc, -1)
        return array_append(acc, sqrt(previous * previous + weight * weight))

    norms = F.slice(
        aggregate("term_weights", array(lit(0.0)), append_norm), 2, size("term_weights")
    )
    return arrays_zip(col("term_indices").alias("term"), norms.alias("reach"))


def _tier(rank_col: str) -> Column:
    return floor((length(F.bin(rank_col)) - 1) / _TIER_BITS)


def _quantized_suffix_norms() -> Column:
    """Round each term's suffix norm up to a discrete level that fits in one byte."""
    return transform(
        _suffix_norms(), lambda entry: ceil(entry["reach"] * _NORM_LEVELS).cast("byte")
    )


def _block(term: Column, level: Column) -> Column:
    """Pack the term, the row's ``tier`` and the suffix norm level into a block ID that sorts in that order."""
    return shiftleft(term.cast("long"), 32) + shiftleft("tier", 24) + level


def nearest_products(
    seeds: DataFrame, vectors: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each seed's nearest neighbors, excluding itself, with their ``similarity`` and the ``keep`` columns.

    Two vectors are matched on their rarest shared term. The product of their suffix norms at that term is an
    upper bound on their cosine similarity (Anastasiu and Karypis, ICDE 2014), so frequent terms are rarely
    scanned. Products with no shared terms score 0 and pad short result lists in code order.
    """
    batch = seed_batch(seeds, vectors, {name: col(name) for name in VECTOR_COLUMNS})
    # Duplicate vectors tie and ties are broken by code, so only the first longest_list of each group can be returned.
    # The hash is only there to avoid array comparisons in the sort.
    hashed = vectors.withColumn("hash", xxhash64("term_indices"))
    pruned = top_per_group(
        hashed, ["hash", *VECTOR_COLUMNS], ["code"], batch.longest_list
    )
    partitioned = repartition_products(
        pruned.select("code", *keep, *VECTOR_COLUMNS, _tier("rank").alias("tier")),
        vectors.count(),
    )
    candidates = checkpoint(
        partitioned.withColumn("levels", _quantized_suffix_norms())
    ).withColumn("terms", col("term_indices"))
    padding = struct(lit(_PADDING_TERM).alias("term"), lit(0.0).alias("reach"))

    def build_padding_rows(tier: int) -> DataFrame:
        padding_rows = first_rows(
            candidates, ["code"], min(batch.longest_list, 1 << _TIER_BITS * (tier + 1))
        )
        return padding_rows.withColumns(
            {
                "terms": array(padding["term"]),
                "levels": array(lit(0)),
                "tier": lit(tier),
            }
        )

    candidate_count = candidates.count()
    tier_count = -(-min(batch.longest_list, candidate_count).bit_length() // _TIER_BITS)
    padded_candidates = reduce(
        DataFrame.unionByName, map(build_padding_rows, range(tier_count)), candidates
    )
    term, level = col("term"), col("level")
    max_suffix_norm = least(level / _NORM_LEVELS, lit(1.0))
    # At most one block per vocabulary term, level and tier, regardless of catalog size.
    block_sizes = (
        padded_candidates.select(
            "tier", inline(arrays_zip("terms", "levels")).alias("term", "level")
        )
        .groupBy("term", "tier", "level")
        .agg(count("*").alias("rows"))
        .select(
            "term",
            "tier",
            _block(term, level).alias("block"),
            "rows",
            max_suffix_norm.alias("top_reach"),
        )
    )
    blocks = (
        batch.forms.select(
            "form_id", "max_results", inline(array_append(_suffix_norms(), padding))
        )
        .join(broadcast(block_sizes), "term")
        .filter(col("tier") <= _tier("max_results"))
        .withColumn("cost", ceil(col("rows") / _PAIRS_PER_CANDIDATE))
        .withColumns({"ceiling": col("reach") * col("top_reach"), "place": lit(0)})
        .drop("max_results", "reach", "top_reach")
    )
    products = padded_candidates.withColumn(
        "blocks", zip_with("terms", "levels", _block)
    )
    ranked = search_best_first(
        batch,
        blocks,
        lambda blocks_to_scan, _: nearest_in_blocks(
            blocks_to_scan, batch, products, candidate_count, keep
        ),
    )
    return rank_excluding_seed(batch, ranked, *keep, col("score").alias("similarity"))


def _nearest_candidates(seeds: DataFrame, vectors: DataFrame, factor: int) -> DataFrame:
    """Return the nearest ``factor * max_results`` products with their own grade and the ``seed_grade``."""
    overfetch_seeds = seeds.withColumn(
        "max_results", col("max_results").cast("long") * factor
    )
    seed_grades = with_seed_fields(
        seeds, vectors, col("nutriscore_grade").alias("seed_grade")
    )
    return nearest_products(overfetch_seeds, vectors, ["nutriscore_grade"]).join(
        seed_grades, "seed_code"
    )


def _grades_differ() -> Column:
    return lower("nutriscore_grade") != lower("seed_grade")


def _rerank_and_limit(candidates: DataFrame, *order: Column | str) -> DataFrame:
    rank = row_number().over(Window.partitionBy("seed_code").orderBy(*order))
    return candidates.withColumn("rank", rank).filter(col("rank") <= col("max_results"))


def similar_with_different_grade(seeds: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return products whose grade differs from the seed's, selected from its ``2 * max_results`` nearest neighbors."""
    ranked = _rerank_and_limit(
        _nearest_candidates(seeds, vectors, 2).filter(_grades_differ()), "rank"
    )
    return ranked.select("seed_code", "rank", "code", "nutriscore_grade", "similarity")


def healthier_alternatives(seeds: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return similar products with a better grade, selected from the ``3 * max_results`` nearest neighbors.

    Remaining slots are filled with neighbors of any other grade, so each row has an ``is_healthier`` flag.
    """

    def get_grade_rank(grade_col: str) -> Column:
        return nullif(
            array_position(array_literal([*GRADES, UNKNOWN]), grade_label(grade_col)),
            lit(0),
        )

    is_healthier = coalesce(
        get_grade_rank("nutriscore_grade") < get_grade_rank("seed_grade"), lit(False)
    )
    is_preferred = col("is_healthier") & (
        col("similarity") > MIN_ALTERNATIVE_SIMILARITY
    )
    remaining_slots = col("max_results") - count_if(is_preferred).over(
        Window.partitionBy("seed_code")
    )
    candidates = (
        _nearest_candidates(seeds, vectors, 3)
        .withColumn("is_healthier", is_healthier)
        .withColumn("open_places", remaining_slots)
        .filter(
            is_preferred | (_grades_differ() & (col("rank") <= col("open_places") * 2))
        )
    )
    return _rerank_and_limit(candidates, is_preferred.desc(), "rank").select(
        "seed_code", "rank", "code", "similarity", "is_healthier"
    )
