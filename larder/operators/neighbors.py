"""Approximate nearest neighbour search over the whole catalog, validated against an exact sample.

Products are sorted by a weighted MinHash of their terms, which puts similar vectors close together,
and compared only within small blocks of that order. Each additional hash function adds work linear
in the catalog size, regardless of how many products are duplicates. Hash functions are added until
the exact neighbours of a sample confirm that the quality target is met.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    broadcast,
    col,
    count,
    percentile_approx,
    sqrt,
    stddev_pop,
)

from larder.functions.numbers import quantize_score, hash_fraction
from larder.operators.seeds import as_seeds
from larder.operators.similarity import nearest_products
from larder.scale.ranking import top_per_group
from larder.scale.settings import TILE_ROWS, tasks_for
from larder.scale.tiles import VECTOR_COLUMNS, nearest_pairs, normalized_entries
from larder.scale.workspace import checkpoint

logger = logging.getLogger(__name__)

_PAIR_SCHEMA = "seed_code string, code string, score double"
_BLOCK_SIZE = 256
# Terms per signature and bits per term. A signature packs the hash id and these terms into one long.
_SIGNATURE_TERMS, _TERM_BITS = 4, 13
# Ids of the hash functions added in each round.
_HASH_ROUNDS = (range(0, 6), range(6, 12), range(12, 24), range(24, 48), range(48, 96))
# If the last round misses the target, recompute these cumulative fractions of the lowest-scoring seeds exactly.
_RECOMPUTE_FRACTIONS = (1 / 64, 1 / 16, 1 / 4, 1.0)
_AUDIT_SAMPLE_SIZE = 400
_STANDARD_ERRORS = 3


def approximate_neighbors(
    vectors: DataFrame, k: int = 5, quality: float = 0.95
) -> DataFrame:
    """Return up to ``k`` neighbours per product with their exact cosine ``similarity``, keeping only positive scores.

    The total similarity is at least ``quality`` times that of the exact neighbours,
    as estimated from a sample with a margin of three standard errors.
    """
    vectors = vectors.filter(array_max("term_weights") > 0).select(
        "code", *VECTOR_COLUMNS
    )
    vector_count = vectors.count()
    exact_totals = _sample_exact_totals(vectors, vector_count, k)
    neighbors = None
    for hash_ids in _HASH_ROUNDS:
        num_partitions = tasks_for(vectors, vector_count * len(hash_ids))
        candidates = _find_block_neighbors(vectors, hash_ids, k, num_partitions)
        pairs = (
            candidates
            if neighbors is None
            else candidates.unionByName(neighbors.drop("rank"))
        )
        # Each task emits about one neighbour list per seed, so ranking before the shuffle would not reduce the data.
        neighbors = checkpoint(
            _top_k_neighbors(pairs.repartition(num_partitions, "seed_code"), k)
        )
        if _meets_quality_target(neighbors, exact_totals, quality):
            return neighbors.withColumnRenamed("score", "similarity")
        logger.info("%d orders are too few for a quality of %s", hash_ids.stop, quality)
    for seeds in _seed_batches_by_lowest_score(vectors, neighbors, k):
        candidates = nearest_products(seeds, vectors).withColumnRenamed(
            "similarity", "score"
        )
        neighbors = checkpoint(
            neighbors.join(seeds, "seed_code", "left_anti").unionByName(
                candidates.filter("score > 0")
            )
        )
        if _meets_quality_target(neighbors, exact_totals, quality):
            break
    return neighbors.withColumnRenamed("score", "similarity")


def _seed_batches_by_lowest_score(
    vectors: DataFrame, neighbors: DataFrame, k: int
) -> Iterator[DataFrame]:
    """Yield disjoint seed batches of increasing size, starting with the lowest total neighbour scores."""
    totals = neighbors.groupBy("seed_code").agg(F.sum("score").alias("total"))
    seeds = (
        as_seeds(vectors, k).join(totals, "seed_code", "left").fillna({"total": 0.0})
    )
    # Hash-based jitter breaks ties between equal totals, such as those of seeds with no neighbours.
    seeds = checkpoint(
        seeds.withColumn("total", col("total") + hash_fraction("seed_code") / 1e6)
    )
    quantiles = seeds.select(
        percentile_approx("total", list(_RECOMPUTE_FRACTIONS))
    ).first()[0]
    for fraction, low, high in zip(_RECOMPUTE_FRACTIONS, [0.0, *quantiles], quantiles):
        logger.info(
            "searching exactly for the weakest %.0f %% of the lists", fraction * 100
        )
        yield seeds.filter((col("total") > low) & (col("total") <= high)).drop("total")


def _with_signatures(vectors: DataFrame, hash_ids: range) -> DataFrame:
    """Emit each vector once per hash function, with a weighted MinHash ``signature`` of sampled terms.

    Sampling favours high-weight terms and uses the same random values for all vectors, so similar
    vectors get similar signatures.
    """

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, terms, weights = normalized_entries(pa.table(batch))
            offsets = np.searchsorted(rows, np.arange(len(batch)))
            for hash_id in hash_ids:
                random_values = np.random.default_rng(hash_id).exponential(
                    size=terms.max() + 1
                )
                priorities = weights * weights / random_values[terms]
                signature = np.full(len(batch), hash_id)
                for _ in range(_SIGNATURE_TERMS):
                    is_max = (
                        priorities == np.maximum.reduceat(priorities, offsets)[rows]
                    )
                    signature = signature << _TERM_BITS | np.maximum.reduceat(
                        terms * is_max, offsets
                    ) % (1 << _TERM_BITS)
                    priorities[is_max] = 0
                yield batch.append_column("signature", pa.array(signature))

    return vectors.mapInArrow(
        add_signatures, vectors.schema.toNullable().add("signature", "long")
    )


def _find_block_neighbors(
    vectors: DataFrame, hash_ids: range, k: int, num_partitions: int
) -> DataFrame:
    """Find each product's nearest neighbours within its signature-sorted block, for each hash function."""
    block_size = min(_BLOCK_SIZE, TILE_ROWS.of(vectors))

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = (
                pa.table(batch.slice(start, block_size))
                for start in range(0, len(batch), block_size)
            )
            pairs = pa.concat_tables(
                nearest_pairs(tile.rename_columns({"code": "seed_code"}), tile, k + 1)
                for tile in tiles
            )
            yield from pairs.filter(
                pc.not_equal(pairs["seed_code"], pairs["code"])
            ).combine_chunks().to_batches()

    partitioned = _with_signatures(vectors, hash_ids).repartitionByRange(
        num_partitions, "signature", "code"
    )
    return (
        partitioned.sortWithinPartitions("signature")
        .drop("signature")
        .mapInArrow(score_blocks, _PAIR_SCHEMA)
    )


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    candidates = pairs.filter("code <> seed_code AND score > 0")
    ranked = top_per_group(
        candidates,
        ["seed_code"],
        [quantize_score("score").desc(), "code"],
        k,
        dense=True,
    )
    return ranked.groupBy("seed_code", "rank", "code").agg(
        F.max("score").alias("score")
    )


def _sample_exact_totals(vectors: DataFrame, vector_count: int, k: int) -> DataFrame:
    """Return the total similarity of each seed's ``exact`` neighbours for a fixed-size sample."""
    oversampled = vectors.filter(
        hash_fraction("code") * vector_count < 2 * _AUDIT_SAMPLE_SIZE
    ).orderBy(hash_fraction("code"))
    sample = (
        oversampled.limit(_AUDIT_SAMPLE_SIZE)
        .withColumnRenamed("code", "seed_code")
        .toArrow()
    )
    tile_size = TILE_ROWS.of(vectors)

    def score_against_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), tile_size):
                tile = pa.table(batch.slice(start, tile_size))
                yield from nearest_pairs(sample, tile, k + 1).to_batches()

    nearest = _top_k_neighbors(
        vectors.mapInArrow(score_against_sample, _PAIR_SCHEMA), k
    )
    return checkpoint(nearest.groupBy("seed_code").agg(F.sum("score").alias("exact")))


def _meets_quality_target(
    neighbors: DataFrame, exact_totals: DataFrame, quality: float
) -> bool:
    sample_scores = neighbors.join(
        broadcast(exact_totals), "seed_code", "left_semi"
    ).select("seed_code", "score")
    totals = (
        sample_scores.unionByName(exact_totals, allowMissingColumns=True)
        .fillna(0.0)
        .groupBy("seed_code")
        .agg((F.sum("score") - F.sum("exact") * quality).alias("surplus"))
    )
    margin = stddev_pop("surplus") / sqrt(count("*")) * _STANDARD_ERRORS
    lower_bound = totals.select(quantize_score(avg("surplus") - margin)).first()[0]
    return lower_bound is None or lower_bound >= 0
