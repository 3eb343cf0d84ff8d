"""Tests for domain mixing, using synthetic languages with overlapping alphabets."""

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from larder.llm import queries
from larder.llm.mixing import TOLERANCE, Mixture
from larder.llm.tokens import SharedTokenizer
from larder.queries.tables import table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

DOMAIN_ALPHABETS = {"big": "abcdefgh", "middle": "efghijkl", "small": "klmnopqa"}
WEIGHTS = {"big": 2, "middle": 1, "small": 1}
DOMAIN_LABEL_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of single-domain documents (the first 150 labelled), then mixed documents and edge cases."""
    rng = random.Random(3)
    domains = rng.choices(list(DOMAIN_ALPHABETS), [7, 2, 1], k=1_500)
    texts = [
        " ".join(generate_words(rng, rng.randrange(20, 80), DOMAIN_ALPHABETS[domain]))
        for domain in domains
    ]
    texts += [" ".join(rng.sample(texts, 2)) for _ in range(200)] + EDGE_CASE_TEXTS
    labels_df = create_df(
        spark,
        DOMAIN_LABEL_SCHEMA,
        [*enumerate(domains[:150]), (None, "big"), (200, None), (201, "unlisted")],
    )
    return create_documents(spark, texts), labels_df, domains


def domain_tokens(plan, multiplier_col):
    return (plan[multiplier_col] * plan["n_tokens"]).to_numpy() @ np.stack(
        plan["posteriors"]
    )


def test_expected_and_sampled_token_counts_match_targets(corpus):
    docs_df, labels_df, domains = corpus
    mixture = Mixture.fit(with_conflicting_columns(docs_df), labels_df, WEIGHTS)
    plan = mixture.plan().toPandas().sort_values("doc_id")
    target_tokens = plan["n_tokens"].sum() * np.array([0.5, 0.25, 0.25])
    assert (plan["domain"][150:1_500] == domains[150:]).mean() > 0.99
    assert (np.stack(plan["posteriors"]).max(1) < 0.9).sum() > 20 and plan[
        "rate"
    ].between(0, 4).all()
    assert domain_tokens(plan, "rate") == pytest.approx(list(mixture.expected.values()))
    assert domain_tokens(plan, "rate") == pytest.approx(target_tokens, rel=0.005)
    assert domain_tokens(plan, "copies") == pytest.approx(target_tokens, rel=0.06)

    sampled_df = mixture.sample(with_conflicting_columns(docs_df).repartition(5))
    assert [doc_id for (doc_id,) in collect_tuples(sampled_df, "doc_id")] == np.repeat(
        plan["doc_id"], plan["copies"]
    ).tolist()
    assert_conflicting_columns_preserved(sampled_df)


def test_smallest_domain_limits_budget_without_upsampling(corpus):
    plan = (
        Mixture.fit(*corpus[:2], {"big": 1, "middle": 0, "small": 1}, max_rate=1)
        .plan()
        .toPandas()
        .assign(once=1)
    )
    big_tokens, middle_tokens, small_tokens = domain_tokens(plan, "rate")
    assert (
        plan["rate"].between(0, 1).all()
        and small_tokens > 0.95 * domain_tokens(plan, "once")[2]
    )
    assert (
        big_tokens == pytest.approx(small_tokens, rel=0.06)
        and middle_tokens < 0.04 * small_tokens
    )


def test_corpus_matching_target_weights_is_unchanged(spark):
    # Without labels, every document has equal posterior probability for both domains.
    docs_df = create_documents(spark, ["a b"] * 300)
    mixture = Mixture.fit(
        docs_df, create_df(spark, DOMAIN_LABEL_SCHEMA, []), {"x": 1, "y": 1}, max_rate=1
    )
    assert collect_tuples(mixture.sample(docs_df), "doc_id") == collect_tuples(
        docs_df, "doc_id"
    )


def test_uses_largest_budget_that_satisfies_weights(spark, rng):
    big_text, small_text = (
        " ".join(generate_words(rng, 100, DOMAIN_ALPHABETS[domain]))
        for domain in ("big", "small")
    )
    docs_df = create_documents(
        spark,
        [big_text, small_text]
        + [small_text] * 8
        + [f"{big_text} {big_text} {big_text} {small_text}"] * 25,
    )
    labels_df = create_df(spark, DOMAIN_LABEL_SCHEMA, [(0, "big"), (1, "small")])
    plan = (
        Mixture.fit(docs_df, labels_df, {"big": 1, "small": 1}, max_rate=1)
        .plan()
        .toPandas()
    )
    totals = domain_tokens(plan, "rate")
    assert totals / totals.sum() == pytest.approx([0.5, 0.5], abs=2 * TOLERANCE)

    # The largest balanced sample has every "small" document, plus enough mixed documents to equalize the domains.
    pure_tokens, mixed_tokens = (
        domain_tokens(plan.query(predicate).assign(once=1), "once")
        for predicate in ("0 < doc_id < 10", "doc_id > 9")
    )
    max_budget = pure_tokens.sum() + mixed_tokens.sum() * (
        pure_tokens[1] - pure_tokens[0]
    ) / (mixed_tokens[0] - mixed_tokens[1])
    assert totals.sum() == pytest.approx(max_budget, rel=0.01)


def test_infeasible_targets_get_best_effort_rates(corpus):
    mixture = Mixture.fit(
        *corpus[:2],
        {"small": 1, "absent": 1, "big": 0, "middle": 0},
        budget=10**7,
        max_rate=2,
    )
    rates = mixture.plan().toPandas().groupby("domain")["rate"].median()
    assert (
        rates["small"] == 2
        and mixture.expected["absent"] == 0
        and np.isfinite(rates).all()
    )


@pytest.mark.parametrize(
    ("weight", "warnings"),
    [(0, []), (1, ["absent misses its weight: 0 tokens for 10 wanted"])],
)
def test_missing_domain_preserves_budget_and_warns_if_weighted(
    spark, caplog, weight, warnings
):
    labels_df = create_df(spark, DOMAIN_LABEL_SCHEMA, [(0, "big")])
    mixture = Mixture.fit(
        create_documents(spark, ["a b"] * 50),
        labels_df,
        {"big": 9, "absent": weight},
        max_rate=1,
    )
    assert sum(mixture.wanted.values()) == pytest.approx(100)
    assert [
        message
        for name, _, message in caplog.record_tuples
        if name == "larder.llm.mixing"
    ] == warnings


def test_unlabelled_duplicate_and_long_rows_are_each_sampled_once(spark):
    docs_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": 1, "text": "a.b"}] * 2 + [{"text": "a " * 10**6}, {}],
    )
    mixture = Mixture.fit(
        docs_df,
        create_df(spark, DOMAIN_LABEL_SCHEMA, []),
        {"x": 1, "y": 1},
        tokenizer=SharedTokenizer.load(spark),
    )
    assert collect_tuples(mixture.plan(), "n_tokens", "copies") == [
        (0, 1),
        (3, 1),
        (3, 1),
        (10**6, 1),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_tokens_keeps_all_rows(spark, corpus, texts):
    docs_df = create_documents(spark, texts)
    assert Mixture.fit(docs_df, corpus[1], WEIGHTS).sample(docs_df).count() == len(
        texts
    )


def test_domain_mixture_query_matches_target_weights(spark, data_dir):
    plan = queries.domain_mixture(spark, data_dir).toPandas()
    totals = domain_tokens(plan, "rate")
    assert totals / totals.sum() == pytest.approx(
        list(queries.DOMAIN_WEIGHTS.values()), abs=0.002
    )


@pytest.mark.parametrize("job", ["query", "stage"])
def test_packing_tokenizer_counts_match_target_weights(
    spark, data_dir, monkeypatch, job
):
    docs_df = table(spark, data_dir, "documents")
    monkeypatch.setattr(Mixture, "sample", lambda mixture, _: mixture.plan())
    is_stage = job == "stage"
    plan = (
        corpus_pipeline.mix_domains(spark, docs_df, data_dir)
        if is_stage
        else queries.domain_mixture(spark, data_dir)
    )
    plan = plan.join(docs_df.select("doc_id", "text"), "doc_id").toPandas()
    _, token_counts = (
        SharedTokenizer.load(spark)
        .encoder()
        .encode(pa.array(plan["text"].fillna("").tolist(), pa.string()))
    )
    totals = domain_tokens(plan.assign(n_tokens=token_counts), "rate")
    assert totals / totals.sum() == pytest.approx(
        list(queries.DOMAIN_WEIGHTS.values()), abs=0.002
    )
