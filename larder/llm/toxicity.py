"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is learned from the labels, so no word list ties the model to a language. Training features
use out-of-fold lexicons, and calibration uses out-of-fold tree scores. This avoids target leakage, so
both stages are fitted on inputs like those they will see for new documents.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod

from larder.llm.frames import sample_labelled_documents
from larder.llm.tasks import (
    Batches,
    lengths_to_offsets,
    map_batches,
    lists_to_matrix,
    matrix_to_lists,
    run_starts,
    slice_batches_by_text,
    apply_text_udf,
)
from larder.llm.trees import Forest, Isotonic, fit_boosted_trees
from larder.llm.words import Words
from larder.scale.workspace import checkpoint, repartition_small_input

TOXICITY_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
MAX_LEXICON_TERMS = 20_000

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself you're u du dich dir dein deine euch tu toi ton vous votre tú usted ustedes vosotros"
).split()
# Maps leetspeak characters back to letters and strips separators from obfuscated words.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".*_-")
_OBFUSCATION_PATTERN = r"\pL[013457@$!*]+\pL|\pL[._-]\pL[._-]\pL"

_NUM_FOLDS = 5
# A term is a whole word plus a trailing space, or a prefix of one of these lengths to match inflections.
_STEM_LENGTHS = (4, 5, 6, 7)
# Each occurrence of a term is one vote, capped at this many per document.
_MAX_VOTES = 4
# Pseudocount added to each term's clean votes to down-weight spurious correlations.
_SMOOTHING = 4
# Minimum strength (smoothed fraction of votes from toxic documents) for each lexicon tier.
_TIER_THRESHOLDS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.35)
_CONTEXT_WINDOW_WORDS = 3
_PASSAGE_WORDS = 200
_FEATURE_COUNT = 3 * len(_TIER_THRESHOLDS) + 7


@dataclass(frozen=True)
class Lexicon:
    """Terms and their strength as indicators of toxicity, from 0 to 1."""

    terms: pa.StringArray
    strengths: np.ndarray

    @classmethod
    def from_votes(
        cls,
        terms: pa.StringArray,
        toxic_votes: np.ndarray,
        clean_votes: np.ndarray,
        toxic_doc_counts: np.ndarray,
    ) -> "Lexicon":
        """Build a lexicon of terms that occur in at least two toxic documents and reach the lowest tier."""
        strengths = toxic_votes / (toxic_votes + clean_votes + _SMOOTHING)
        is_selected = (toxic_doc_counts >= 2) & (strengths >= min(_TIER_THRESHOLDS))
        return cls(terms.filter(is_selected), strengths[is_selected])

    def strength_of(self, normalized_words: pa.StringArray) -> np.ndarray:
        """Return the maximum strength among each word's matching terms, or 0 if none match."""
        padded_strengths = np.append(self.strengths, 0)
        return np.max(
            [
                padded_strengths[pc.index_in(terms, self.terms).fill_null(-1)]
                for terms in _iter_terms(normalized_words)
            ],
            0,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining a lexicon, boosted trees and calibration. Scores depend only on the text."""

    lexicon: Lexicon
    trees: Forest
    calibration: Isotonic

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_terms: int = MAX_LEXICON_TERMS,
    ) -> "ToxicityModel":
        """Train on at most ``max_rows`` documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

        Null labels and texts are ignored, and duplicates or near-duplicates count once. If there are no toxic
        examples, every score is 0.
        """
        sample = sample_labelled_documents(
            documents, labels, (col("toxic").cast("int") > 0).cast("int"), max_rows
        )
        duplicate_groups = sample.groupBy(
            apply_text_udf(sample, _compute_min_hashes, "long").alias("family"), "label"
        )
        fold_col = pmod("family", lit(_NUM_FOLDS)).alias("fold")
        sample = checkpoint(
            duplicate_groups.agg(F.min("text").alias("text")).select("*", fold_col)
        )
        terms, votes = _count_votes_by_fold(sample, max_terms)
        total_votes = votes.sum(2)
        out_of_fold_lexicons = [
            Lexicon.from_votes(terms, *(total_votes - votes[:, :, fold]))
            for fold in range(_NUM_FOLDS)
        ]
        feature_matrix, targets, folds = _build_training_matrix(
            sample, out_of_fold_lexicons
        )
        margins = np.zeros(len(feature_matrix))
        for fold in range(_NUM_FOLDS):
            margins[folds == fold] = fit_boosted_trees(
                feature_matrix[folds != fold], targets[folds != fold]
            ).total(feature_matrix[folds == fold])
        return cls(
            Lexicon.from_votes(terms, *total_votes),
            fit_boosted_trees(feature_matrix, targets),
            Isotonic.fit(margins, targets),
        )

    def score(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0) columns.

        Texts are never truncated. Null text is treated as empty, and a text without words scores 0. Rows are
        scored independently, so duplicates get the same score and empty input gives empty output. Existing
        columns with these two names are overwritten, and others pass through.
        """
        score = self._score(documents)
        return repartition_small_input(documents).withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows whose :meth:`score` is below ``threshold``, unchanged."""
        return repartition_small_input(documents).where(
            self._score(documents) < threshold
        )

    def _score(self, documents: DataFrame) -> Column:
        def score_batch(texts: pa.StringArray) -> pa.Array:
            words = Words.of(texts)
            return pa.array(
                self.calibration(self.trees.total(features(words, self.lexicon)))
                * (words.counts > 0)
            )

        return apply_text_udf(documents, score_batch, "double")


def features(words: Words, lexicon: Lexicon) -> np.ndarray:
    """Build a feature matrix with one row per text.

    The first three column groups have one column per lexicon tier: maximum matches in any passage, distinct
    matched words, and match density. The remaining columns are counts normalized by word count: matches near
    a second-person pronoun, second-person pronouns, uppercase words, uppercase letters, exclamation marks,
    punctuation, and words obfuscated with digits or symbols.
    """
    normalized_words, is_obfuscated = _normalize_words(words.vocabulary)
    strengths = lexicon.strength_of(normalized_words)
    num_texts = len(words.counts)
    text_lengths = np.maximum(words.counts, 1)
    match_positions = np.flatnonzero((strengths > 0)[words.codes])
    text_indices = words.owners[match_positions]
    match_strengths = strengths[words.codes[match_positions]]
    is_first = ~pd.Index(
        text_indices * len(strengths) + words.codes[match_positions]
    ).duplicated()
    passage_counts = []
    distinct_counts = []
    densities = []
    for tier_threshold in _TIER_THRESHOLDS:
        in_tier = match_strengths >= tier_threshold
        padded_positions = (
            match_positions[in_tier] + text_indices[in_tier] * _PASSAGE_WORDS
        )
        max_matches = np.zeros(num_texts, np.int64)
        np.maximum.at(
            max_matches,
            text_indices[in_tier],
            np.searchsorted(padded_positions, padded_positions + _PASSAGE_WORDS)
            - np.arange(len(padded_positions)),
        )
        passage_counts.append(max_matches)
        distinct_counts.append(
            np.bincount(text_indices[in_tier & is_first], minlength=num_texts)
        )
        densities.append(
            np.bincount(text_indices[in_tier], minlength=num_texts) / text_lengths
        )

    is_pronoun = np.asarray(
        pc.is_in(normalized_words, pa.array(SECOND_PERSON_PRONOUNS))
    )
    pronoun_cumsum = lengths_to_offsets(is_pronoun[words.codes])
    text_offsets = lengths_to_offsets(words.counts)
    window_starts = np.maximum(
        match_positions - _CONTEXT_WINDOW_WORDS, text_offsets[text_indices]
    )
    window_ends = np.minimum(
        match_positions + _CONTEXT_WINDOW_WORDS + 1, text_offsets[text_indices + 1]
    )
    counts = (
        np.bincount(
            text_indices[pronoun_cumsum[window_ends] > pronoun_cumsum[window_starts]],
            minlength=num_texts,
        ),
        np.diff(pronoun_cumsum[text_offsets]),
        words.total(
            pc.and_(
                pc.utf8_is_upper(words.vocabulary),
                pc.greater(pc.binary_length(normalized_words), 2),
            )
        ),
        words.total(words.characters_among(string.ascii_uppercase)),
        words.total(words.characters_among("!")),
        words.total(words.characters_among(string.punctuation)),
        words.total(is_obfuscated),
    )
    return np.column_stack(
        [
            *passage_counts,
            *distinct_counts,
            *densities,
            *(count / text_lengths for count in counts),
        ]
    )


def _normalize_words(
    vocabulary: pa.StringArray,
) -> tuple[pa.StringArray, pa.BooleanArray]:
    """Lowercase words, trim outer punctuation and deobfuscate them. Also return a mask of obfuscated words."""
    trimmed = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
    deobfuscated = [
        word.translate(_LEETSPEAK_TABLE)
        for word in trimmed.filter(is_obfuscated).to_pylist()
    ]
    return (
        pc.replace_with_mask(
            trimmed, is_obfuscated, pa.array(deobfuscated, pa.string())
        ),
        is_obfuscated,
    )


def _iter_terms(normalized_words: pa.StringArray) -> Iterator[pa.StringArray]:
    yield pc.binary_join_element_wise(normalized_words, "", " ")
    word_lengths = pc.utf8_length(normalized_words)
    for stem_length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(word_lengths, stem_length),
            pc.utf8_slice_codeunits(normalized_words, 0, stem_length),
            None,
        )


def _compute_min_hashes(texts: pa.StringArray) -> pa.Array:
    words = Words.of(texts)
    hashes, shingle_starts = words.shingles(5)
    group_starts = run_starts(words.owners[shingle_starts])
    min_hashes = np.zeros(len(texts), np.uint64)
    min_hashes[words.owners[shingle_starts[group_starts]]] = np.minimum.reduceat(
        hashes, group_starts
    )
    return pa.array(min_hashes.view(np.int64))


def _count_votes_by_fold(
    sample: DataFrame, max_terms: int
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the top candidate terms and their toxic votes, clean votes and toxic document counts per fold."""

    def count_votes(batches: Batches) -> Batches:
        for batch, texts in slice_batches_by_text(batches):
            words = Words.of(texts)
            is_toxic, folds = batch["label"].to_numpy() == 1, batch["fold"].to_numpy()
            for terms in _iter_terms(_normalize_words(words.vocabulary)[0]):
                encoded = terms.dictionary_encode(null_encoding="encode")
                term_text_keys = (
                    encoded.indices.to_numpy().astype(np.int64)[words.codes]
                    * len(texts)
                    + words.owners
                )
                unique_keys, counts = np.unique(term_text_keys, return_counts=True)
                term_indices, text_indices = np.divmod(unique_keys, len(texts))
                votes, term_fold_indices = (
                    np.minimum(counts, _MAX_VOTES),
                    term_indices * _NUM_FOLDS + folds[text_indices],
                )
                fold_counts = [
                    np.bincount(
                        term_fold_indices, weights, len(encoded.dictionary) * _NUM_FOLDS
                    ).reshape(-1, _NUM_FOLDS)
                    for weights in (
                        votes * is_toxic[text_indices],
                        votes * ~is_toxic[text_indices],
                        is_toxic[text_indices],
                    )
                ]
                yield pa.record_batch(
                    [encoded.dictionary, *np.hstack(fold_counts).T.astype(np.int32)],
                    ["term", *count_columns],
                )

    metrics = ("toxic", "clean", "voters")
    count_columns = [
        f"{metric}_{fold}" for metric in metrics for fold in range(_NUM_FOLDS)
    ]
    toxic_votes, clean_votes, toxic_doc_counts = (
        sum(col(f"{metric}_{fold}") for fold in range(_NUM_FOLDS)) for metric in metrics
    )
    # Filter on an upper bound of the out-of-fold strength, so a fold's labels don't leak into its term selection.
    max_strength = toxic_votes / (
        toxic_votes
        + clean_votes
        - greatest(*(f"clean_{fold}" for fold in range(_NUM_FOLDS)))
        + _SMOOTHING
    )
    table = (
        map_batches(
            sample,
            count_votes,
            ", ".join(["term string", *(f"{name} int" for name in count_columns)]),
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .where(
            col("term").isNotNull()
            & (toxic_doc_counts >= 2)
            & (max_strength >= min(_TIER_THRESHOLDS))
        )
        .orderBy(max_strength.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    votes = np.array([table[name].to_numpy() for name in count_columns]).reshape(
        len(metrics), _NUM_FOLDS, len(table)
    )
    return table["term"].combine_chunks().cast(pa.string()), votes.transpose(0, 2, 1)


def _build_training_matrix(
    sample: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, label and fold of each sampled document, in a deterministic order."""

    def extract_features(batches: Batches) -> Batches:
        for batch, texts in slice_batches_by_text(batches):
            for fold in pc.unique(batch["fold"]).to_pylist():
                in_fold = pc.equal(batch["fold"], fold)
                feature_matrix = features(
                    Words.of(texts.filter(in_fold)), out_of_fold_lexicons[fold]
                )
                yield batch.select(["family", "label", "fold"]).filter(
                    in_fold
                ).append_column("features", matrix_to_lists(feature_matrix))

    schema = "family long, label int, fold long, features array<double>"
    featurized = map_batches(
        sample.sortWithinPartitions("fold"), extract_features, schema
    )
    table = featurized.toArrow().sort_by(
        [("family", "ascending"), ("label", "ascending")]
    )
    return (
        lists_to_matrix(table["features"], _FEATURE_COUNT),
        table["label"].to_numpy(),
        table["fold"].to_numpy(),
    )
