"""Quality filtering with two fixed rules and an isolation forest over common text-quality statistics.

The forest needs no per-statistic thresholds. It detects outliers, documents that a few random splits
isolate from the corpus, and the anomaly score threshold is tuned on labelled rows.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, greatest, lit, when

from larder.llm.frames import sample_by_hash, select_id_and_text, materialize
from larder.llm.tasks import (
    Batches,
    apply_arrow_udf,
    map_batches,
    lists_to_matrix,
    slice_batches_by_text,
)
from larder.llm.trees import Forest, fit_isolation_forest
from larder.llm.words import Words, mix64
from larder.scale.workspace import repartition_small_input

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
FOREST_TRAINING_ROWS = 20_000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_capital_words",
    "n_exclamations",
    "n_letterless_words",
)
_SCORE_STEPS = 1_000


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, the ``STATISTICS`` counts over its full text, and ``base_failed``.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts non-blank lines that equal an
    earlier line. ``n_repeat_words`` counts the words covered by any repeated 5-word shingle, compared by
    64-bit hash. ``n_stutters`` counts words equal to the previous word. A text fails the base rules if it has
    fewer than 10 words or more than 20% repeated words. Null and empty texts have zero counts, so they fail.
    Rows are processed independently, and other columns are ignored.
    """

    def compute_batch_statistics(batches: Batches) -> Batches:
        for batch, texts in slice_batches_by_text(batches):
            counts = _compute_text_statistics(texts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **{name: counts[name] for name in STATISTICS},
                }
            )

    schema = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    return map_batches(
        repartition_small_input(select_id_and_text(documents)),
        compute_batch_statistics,
        schema,
    ).withColumn("base_failed", base_failed)


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score threshold at or above which a document is rejected."""

    forest: Forest
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        forest_rows: int = FOREST_TRAINING_ROWS,
    ) -> "QualityModel":
        """Fit on the rows from :func:`compute_rule_statistics` that pass the base rules.

        The forest is trained on ``forest_rows`` documents, sampled by hash from the whole corpus. The threshold
        minimizes classification errors over all rows of ``labels`` (``doc_id``, ``quality`` 0 or 1); ties resolve
        to the middle candidate. Null labels are skipped. With no low-quality examples, the forest rejects nothing.
        """
        passing = statistics.filter(~col("base_failed"))
        training_sample = sample_by_hash(
            passing, forest_rows, "doc_id", *STATISTICS
        ).select(array(*_ratio_features()))
        forest = fit_isolation_forest(
            lists_to_matrix(training_sample.toArrow()[0], len(_ratio_features()))
        )

        valid_labels = labels.select(
            col("doc_id").cast("long"), (col("quality").cast("int") > 0).alias("good")
        ).dropna()
        score_bin = floor(_anomaly_score(passing, forest) * _SCORE_STEPS).alias("step")
        gain = F.sum(when(col("good"), -1).otherwise(1))
        gains = np.zeros(_SCORE_STEPS + 1)
        for bin_index, bin_gain in (
            passing.join(valid_labels.distinct(), "doc_id")
            .groupBy(score_bin)
            .agg(gain)
            .collect()
        ):
            gains[bin_index] = bin_gain
        cumulative_gains = np.cumsum(gains[::-1])[::-1]
        best_bins = np.flatnonzero(cumulative_gains == cumulative_gains.max())
        return cls(
            forest,
            (
                float(best_bins[len(best_bins) // 2]) / _SCORE_STEPS
                if cumulative_gains.max() > 0
                else math.inf
            ),
        )

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add an ``anomaly`` score (0 to 1) and a ``kept`` flag (passes the base rules and is below the threshold)."""
        scored = statistics.withColumn(
            "anomaly", _anomaly_score(statistics, self.forest)
        )
        return scored.withColumn(
            "kept", ~col("base_failed") & (col("anomaly") < self.threshold)
        )


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, forest_rows: int = FOREST_TRAINING_ROWS
) -> DataFrame:
    """Fit and apply a :class:`QualityModel` to :func:`compute_rule_statistics` output. Empty input returns no rows."""
    statistics = materialize(compute_rule_statistics(documents), "rule-statistics")
    return QualityModel.fit(statistics, labels, forest_rows).judge(statistics)


def _ratio_features() -> list[Column]:
    """Return counts per word and words per character, so length alone does not make a document an outlier."""
    per_word_ratios = [
        col(name) / greatest("n_words", lit(1)) for name in STATISTICS[2:]
    ]
    return [*per_word_ratios, col("n_words") / greatest("word_chars", lit(1))]


def _anomaly_score(statistics: DataFrame, forest: Forest) -> Column:
    features = _ratio_features()
    num_features = len(features)
    return apply_arrow_udf(
        statistics,
        lambda vectors: pa.array(
            2 ** -forest.total(lists_to_matrix(vectors, num_features))
        ),
        "double",
        array(*features),
    )


def _compute_text_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    word_lengths = np.asarray(pc.utf8_length(words.vocabulary))
    repeats_previous = np.zeros(len(words.codes), bool)
    repeats_previous[1:] = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    return {
        "n_words": words.counts,
        "word_chars": words.total(word_lengths),
        "n_symbols": words.total(words.characters_among(SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": words.sum_by_text(_repeated_window_mask(words)),
        "n_stutters": words.sum_by_text(repeats_previous),
        "n_capital_words": words.total(
            np.asarray(pc.utf8_is_upper(words.vocabulary)) & (word_lengths > 2)
        ),
        "n_exclamations": words.total(words.characters_among("!")),
        "n_letterless_words": words.total(
            words.characters_among(string.punctuation + string.digits) == word_lengths
        ),
    }


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[codes]
    text_indices = pc.list_parent_indices(lines).to_numpy()[is_non_blank]
    distinct_line_text_indices = np.unique(
        codes[is_non_blank] * len(texts) + text_indices
    ) % len(texts)
    return np.bincount(text_indices, minlength=len(texts)) - np.bincount(
        distinct_line_text_indices, minlength=len(texts)
    )


def _repeated_window_mask(words: Words) -> np.ndarray:
    hashes, starts = words.shingles(WINDOW_WORDS)
    hashes += mix64(np.arange(len(words.counts)))[words.owners[starts]]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    mask = np.zeros(len(words.codes), bool)
    mask[
        starts[order[np.concatenate([duplicate_indices, duplicate_indices + 1])], None]
        + np.arange(WINDOW_WORDS)
    ] = True
    return mask
