"""Resample a corpus to target domain weights using soft domain assignments.

Document ``i`` has ``t[i]`` tokens and a posterior ``p[i]`` over the domains. With sampling rates ``r[i]``, the
expected token counts per domain are ``sum(r[i] * t[i] * p[i])``. Projected gradient descent minimises the
squared distance between these totals and their targets, with rates bounded between 0 and a maximum.

Each document's gradient is its posterior times a small vector shared by all documents. Each step therefore
takes one aggregation over the corpus. Only the shared vectors are stored, and a document's rate is recomputed
by replaying them. Nothing is grouped by source or domain, so a dominant one cannot become a hot key.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    col,
    element_at,
    floor,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from larder.llm.domains import MAX_TRAINING_ROWS, DomainClassifier
from larder.llm.frames import select_id_and_text, materialize
from larder.llm.tasks import (
    Batches,
    apply_arrow_udf,
    map_batches,
    lists_to_matrix,
    matrix_to_lists,
    slice_batches_by_text,
    apply_text_udf,
)
from larder.llm.tokens import SharedTokenizer
from larder.llm.words import Words
from larder.scale.workspace import repartition_small_input

logger = logging.getLogger(__name__)

MAX_RATE = 4.0
TOLERANCE = 0.001
MAX_ITERATIONS = 40

# The smallest step size guarantees descent. Larger ones help once many rates are clipped at a bound.
_STEP_SIZES = 2.0 ** np.arange(8)
# Damps steps along directions in which the posteriors barely vary.
_DAMPING = 0.02
# Treat the targets as infeasible if a step barely changes the totals and reduces the loss by less than this fraction.
_MIN_PROGRESS = 0.002
# A domain whose corpus share is below this fraction of its target weight does not reduce the budget.
_SCARCITY_THRESHOLD = 0.1
# If a smaller budget reduces the deviation by less than this fraction, the budget is not the limiting factor.
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class SamplingRates:
    """Sampling rates defined by a uniform initial rate and a sequence of projected gradient steps."""

    start: float
    limit: float
    steps: tuple[np.ndarray, ...] = ()

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute each document's sampling rate from its posterior."""
        rates = np.full(len(posteriors), self.start)
        for step in self.steps:
            rates = np.clip(rates + posteriors @ step, 0, self.limit)
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target (``wanted``) and ``expected`` token counts per domain."""

    classifier: DomainClassifier
    memberships: DataFrame
    rates: SamplingRates
    wanted: Mapping[str, float]
    expected: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        weights: Mapping[str, float],
        budget: float | None = None,
        max_rate: float = MAX_RATE,
        tokenizer: SharedTokenizer | None = None,
        training_rows: int = MAX_TRAINING_ROWS,
    ) -> "Mixture":
        """Fit sampling rates over all documents to split ``budget`` tokens across domains according to ``weights``.

        The classifier is trained on at most ``training_rows`` documents from ``labels`` (``doc_id``, ``domain``).
        Tokens are words unless a tokenizer is given. The budget defaults to the corpus size, or less if a domain
        would be exhausted at ``max_rate``. If the fit then exceeds ``TOLERANCE``, the default budget is reduced by the
        measured shortfall, provided this satisfies the weights. A domain whose corpus share is under a tenth of its
        target does not reduce the budget, since meeting its weight could drop nearly all documents. Infeasible targets
        are met as closely as rates allow, with a warning for each one missed by over ``TOLERANCE`` of the budget.
        Null or empty texts have no tokens and do not affect the fit; duplicate rows are counted separately.
        Texts are not truncated, and other columns are ignored. If the corpus has no tokens, every rate is 1.
        """
        shares = np.array(list(weights.values()), float)
        if max_rate <= 0 or (shares < 0).any() or not shares.sum() > 0:
            raise ValueError(
                "max_rate and some weight must be positive, and no weight negative"
            )
        shares /= shares.sum()
        classifier = DomainClassifier.fit(
            documents, labels, list(weights), training_rows
        )
        memberships = materialize(
            _compute_memberships(documents, classifier, tokenizer), "memberships"
        )
        gram = _weighted_token_sums(
            memberships, len(shares), lambda posteriors: posteriors, len(shares)
        )
        if budget is None:
            budget, rates, totals = _find_max_feasible_budget(
                memberships, gram, shares, max_rate
            )
        else:
            rates, totals = _descend(memberships, gram, budget * shares, max_rate)
        targets, expected = (
            dict(zip(weights, tokens.tolist())) for tokens in (budget * shares, totals)
        )
        for domain in weights:
            if abs(targets[domain] - expected[domain]) > TOLERANCE * budget:
                logger.warning(
                    "%s misses its weight: %.0f tokens for %.0f wanted",
                    domain,
                    expected[domain],
                    targets[domain],
                )
        return cls(classifier, memberships, rates, targets, expected)

    def plan(self, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``posteriors``, ``domain``, ``rate`` and ``copies`` for each fitted row.

        ``domain`` is the most likely domain, with ties going to the first listed. Empty input returns no rows.
        """
        df = self.memberships
        rates = self.rates
        num_domains = len(self.classifier.domains)
        rate = apply_arrow_udf(
            df,
            lambda lists: pa.array(rates.of(lists_to_matrix(lists, num_domains))),
            "double",
            "posteriors",
        )
        argmax_position = array_position("posteriors", array_max("posteriors")).cast(
            "int"
        )
        domain = element_at(lit(list(self.classifier.domains)), argmax_position)
        return df.withColumns(
            {"domain": domain, "rate": rate, "copies": _stochastic_round(rate, seed)}
        )

    def sample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Emit each row unchanged, as many times as its ``copies`` in :meth:`plan`. The texts are not shuffled.

        The random draw is a hash of ``doc_id``, so it is identical across runs and for rows with equal or null ids.
        """
        classifier, rates = self.classifier, self.rates
        rate = apply_text_udf(
            documents,
            lambda texts: pa.array(rates.of(classifier.posteriors(texts))),
            "double",
        )
        return repartition_small_input(documents).select(
            inline(array_repeat(struct("*"), _stochastic_round(rate, seed)))
        )


def _stochastic_round(rate: Column, seed: int) -> Column:
    """Randomly round ``rate`` up or down, preserving its expected value."""
    uniform_draw = pmod(
        xxhash64(lit(seed), col("doc_id").cast("long")), lit(1 << 32)
    ) / (1 << 32)
    return floor(rate + uniform_draw).cast("int")


def _compute_memberships(
    documents: DataFrame,
    classifier: DomainClassifier,
    tokenizer: SharedTokenizer | None,
) -> DataFrame:
    def classify_batches(batches: Batches) -> Batches:
        encoder = tokenizer and tokenizer.encoder()
        for batch, texts in slice_batches_by_text(batches):
            token_counts = (
                encoder.encode(texts)[1] if encoder else Words.of(texts).counts
            )
            posteriors = matrix_to_lists(classifier.posteriors(texts))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    "posteriors": posteriors,
                }
            )

    schema = "doc_id long, n_tokens long, posteriors array<double>"
    return map_batches(
        repartition_small_input(select_id_and_text(documents)), classify_batches, schema
    )


def _find_max_feasible_budget(
    memberships: DataFrame, gram: np.ndarray, shares: np.ndarray, max_rate: float
) -> tuple[float, SamplingRates, np.ndarray]:
    """Return the largest budget found to satisfy ``shares``, or else the initial budget, with its rates and totals.

    Some of a domain's tokens are spread across other domains' documents and cannot be sampled separately,
    so a fit may fall short even when enough tokens are available. The budget is never reduced to meet the
    target of a scarce or zero-weight domain.
    """
    available_tokens = gram.sum(0)
    is_eligible = (shares > 0) & (
        available_tokens >= _SCARCITY_THRESHOLD * shares * available_tokens.sum()
    )
    budget = np.min(
        max_rate * available_tokens[is_eligible] / shares[is_eligible],
        initial=available_tokens.sum(),
    )
    rates, totals = _descend(memberships, gram, budget * shares, max_rate)
    initial_fit = (budget, rates, totals)
    prev_deviation = np.inf
    if (np.abs(budget * shares - totals)[~is_eligible] > TOLERANCE * budget).any():
        return initial_fit
    while (deviation := _max_target_deviation(budget * shares, totals)) > TOLERANCE:
        next_budget = np.min(totals[is_eligible] / shares[is_eligible], initial=budget)
        if not 0 < next_budget < budget or deviation > (1 - _MIN_GAIN) * prev_deviation:
            return initial_fit
        budget, prev_deviation = next_budget, deviation
        rates, totals = _descend(memberships, gram, budget * shares, max_rate)
    return budget, rates, totals


def _max_target_deviation(targets: np.ndarray, totals: np.ndarray) -> float:
    """Return the largest absolute deviation of a domain's total from its target, as a fraction of the budget."""
    return np.abs(targets - totals).max() / (targets.sum() or 1)


def _descend(
    memberships: DataFrame, gram: np.ndarray, targets: np.ndarray, max_rate: float
) -> tuple[SamplingRates, np.ndarray]:
    """Run projected gradient descent and return the fitted rates and their expected token totals.

    The loss is weighted by the inverse of ``gram``, the token-weighted second moments of the posteriors.
    This preconditioning balances large and small domains and makes a step size of 1 safe.
    """
    available_tokens = gram.sum(0)
    if not available_tokens.sum():
        return SamplingRates(min(1.0, max_rate), max_rate), available_tokens
    rates = SamplingRates(
        min(targets.sum() / available_tokens.sum(), max_rate), max_rate
    )
    totals = rates.start * available_tokens
    preconditioner = np.linalg.pinv(
        gram + _DAMPING * np.diag(np.maximum(available_tokens, targets))
    )

    def compute_loss(expected: np.ndarray) -> float:
        return (targets - expected) @ preconditioner @ (targets - expected)

    for _ in range(MAX_ITERATIONS):
        if _max_target_deviation(targets, totals) <= TOLERANCE:
            break
        steps = np.outer(_STEP_SIZES, preconditioner @ (targets - totals))
        candidate_totals = _evaluate_candidate_steps(memberships, rates, steps)
        best_idx = np.argmin(
            [compute_loss(candidate) for candidate in candidate_totals]
        )
        is_stable = (
            np.abs(candidate_totals[best_idx] - totals).max()
            <= TOLERANCE * targets.sum()
        )
        is_stalled = is_stable and compute_loss(candidate_totals[best_idx]) > (
            1 - _MIN_PROGRESS
        ) * compute_loss(totals)
        rates = replace(rates, steps=(*rates.steps, steps[best_idx]))
        totals = candidate_totals[best_idx]
        if is_stalled:
            break
    return rates, totals


def _evaluate_candidate_steps(
    memberships: DataFrame, rates: SamplingRates, steps: np.ndarray
) -> np.ndarray:
    """Compute the expected token counts per domain for each candidate step."""

    def compute_candidate_rates(posteriors: np.ndarray) -> np.ndarray:
        return np.clip(
            rates.of(posteriors)[:, None] + posteriors @ steps.T, 0, rates.limit
        )

    return _weighted_token_sums(
        memberships, steps.shape[1], compute_candidate_rates, len(steps)
    )


def _weighted_token_sums(
    memberships: DataFrame,
    num_domains: int,
    weight_fn: Callable[[np.ndarray], np.ndarray],
    num_weights: int,
) -> np.ndarray:
    """Sum ``weight * n_tokens * posterior`` over the corpus for each of the ``num_weights`` per-document weights."""

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros((num_weights, num_domains))
        for batch in batches:
            posteriors = lists_to_matrix(batch["posteriors"], num_domains)
            sums += weight_fn(posteriors).T @ (
                posteriors * batch["n_tokens"].to_numpy()[:, None]
            )
        yield pa.record_batch({"place": np.arange(sums.size), "sum": sums.ravel()})

    partial_sums = map_batches(
        memberships.select("n_tokens", "posteriors"),
        sum_partition,
        "place long, sum double",
    )
    totals = np.zeros(num_weights * num_domains)
    for idx, total in partial_sums.groupBy("place").sum("sum").collect():
        totals[idx] = total
    return totals.reshape(num_weights, num_domains)
