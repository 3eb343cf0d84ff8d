"""A text classifier that predicts posterior probabilities over domains."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, nullif

from larder.llm.frames import sample_labelled_documents
from larder.llm.tasks import lists_to_matrix, matrix_to_lists, apply_text_udf
from larder.llm.words import mix64, utf8_bytes

MAX_TRAINING_ROWS = 5_000

_NUM_BUCKETS = 512
_BYTE_PAIR_TO_BUCKET = (mix64(np.arange(1 << 16)) % np.uint64(_NUM_BUCKETS)).astype(
    np.uint16
)
_NUM_ITERATIONS = 300
_LEARNING_RATE = 4.0
_MOMENTUM = 0.95
_REG_PARAM = 1e-5


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression on the hashed byte pairs of the whole text."""

    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        max_rows: int = MAX_TRAINING_ROWS,
    ) -> "DomainClassifier":
        """Train on at most ``max_rows`` documents, labelled by ``labels`` (``doc_id``, ``domain``).

        Labels that are null or not in ``domains`` are skipped. A domain without training examples is never
        predicted; if there are no examples at all, the posterior is uniform.
        """
        label_index = (
            nullif(array_position(lit(list(domains)), col("domain")), lit(0)) - 1
        )
        sample = sample_labelled_documents(documents, labels, label_index, max_rows)
        features_col = apply_text_udf(
            sample,
            lambda texts: matrix_to_lists(
                _byte_pair_features(texts).astype(np.float32)
            ),
            "array<float>",
        )
        table = (
            sample.select("doc_id", "label", features_col.alias("pairs"))
            .toArrow()
            .sort_by("doc_id")
        )
        if not len(table):
            return cls(
                tuple(domains),
                np.zeros((_NUM_BUCKETS, len(domains))),
                np.zeros(len(domains)),
            )
        features = lists_to_matrix(table["pairs"], _NUM_BUCKETS)
        targets = np.eye(len(domains))[table["label"].to_numpy()]
        features, targets = _augment_with_mixup(features, targets)
        feature_means = features.mean(0)
        features -= feature_means
        weights = np.zeros((_NUM_BUCKETS, len(domains)))
        intercepts = np.where(targets.any(0), 0, -np.inf)
        velocity = np.zeros_like(weights)
        for _ in range(_NUM_ITERATIONS):
            errors = (targets - _softmax(features @ weights + intercepts)) / len(
                features
            )
            velocity = _MOMENTUM * velocity + _LEARNING_RATE * (
                features.T @ errors - _REG_PARAM * weights
            )
            weights += velocity
            intercepts += errors.sum(0)
        return cls(tuple(domains), weights, intercepts - feature_means @ weights)

    def posteriors(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability of each domain, with one row per text."""
        return _softmax(_byte_pair_features(texts) @ self.weights + self.intercepts)


def _byte_pair_features(texts: pa.StringArray) -> np.ndarray:
    """Return the square roots of each text's hashed byte-pair frequencies: a unit vector, or zeros if it has no pairs."""
    data, offsets = utf8_bytes(texts)
    buckets = _BYTE_PAIR_TO_BUCKET[data[:-1].astype(np.uint16) << 8 | data[1:]]
    spans = zip(offsets[:-1].tolist(), np.maximum(offsets[1:] - 1, 0).tolist())
    counts = np.array(
        [
            np.bincount(buckets[start:end], minlength=_NUM_BUCKETS)
            for start, end in spans
        ]
    )
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _augment_with_mixup(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append mixup examples, so that a mixed-domain document's posterior reflects its domain proportions."""
    rng = np.random.default_rng(0)
    permutation = rng.permutation(len(features))
    mix_ratio = rng.random((len(features), 1))
    mixed_features = np.sqrt(
        mix_ratio * features**2 + (1 - mix_ratio) * features[permutation] ** 2
    )
    return np.vstack([features, mixed_features]), np.vstack(
        [targets, mix_ratio * targets + (1 - mix_ratio) * targets[permutation]]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(1, keepdims=True))
    return exp_logits / exp_logits.sum(1, keepdims=True)
