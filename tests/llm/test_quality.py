"""Tests comparing quality rule statistics with a Python reference, and filter decisions with held-out labels."""

import re
from collections import Counter

import pytest

from larder.llm import queries
from larder.llm.quality import evaluate_quality, compute_rule_statistics
from larder.queries.tables import table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_rule_statistics_match_python_reference(spark, rng):
    fragments = ["a ", "a ", "A ", "é🍋 ", "<#> ", "\n", "\n", "\r\n", "\t", "b\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)),
    ]
    threshold_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts += [
        threshold_text,
        threshold_text.replace(" 7 ", " "),
        " ".join(generate_words(rng, 200_000)),
    ]
    stats_df = compute_rule_statistics(
        with_conflicting_columns(create_documents(spark, texts))
    )
    assert collect_tuples(stats_df, *BASE_COLUMNS) == [
        reference_quality_metrics(doc_id, text) for doc_id, text in enumerate(texts)
    ]


def test_forest_rejects_low_quality_documents_missed_by_base_rules(spark, data_root):
    labels_df, docs_df = (
        table(spark, str(data_root / "sf0.1"), name) for name in ("labels", "documents")
    )
    evaluated_df = evaluate_quality(docs_df, labels_df.where("doc_id % 2 = 0")).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    retention_rates = (
        evaluated_df.where("NOT base_failed")
        .toPandas()
        .groupby("quality")["kept"]
        .mean()
    )
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.1


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_only_base_rules_apply_without_low_quality_examples(spark, copies):
    docs_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [{"doc_id": 1, "text": "a b c d e f g h i #"}, {"text": "short"}] * copies,
    )
    evaluated_df = evaluate_quality(
        docs_df, create_df(spark, LABEL_SCHEMA, [(1, None, None), (None, 0, 0)])
    )
    assert (
        collect_tuples(evaluated_df, "doc_id", "kept")
        == [(None, False)] * copies + [(1, True)] * copies
    )


def test_quality_verdicts_query_matches_reference_for_all_documents(spark, data_dir):
    results_df = queries.quality_verdicts(spark, data_dir)
    documents = collect_tuples(table(spark, data_dir, "documents"), "doc_id", "text")
    assert collect_tuples(results_df, *BASE_COLUMNS) == [
        reference_quality_metrics(*row) for row in documents
    ]
    assert results_df.where("base_failed AND kept").isEmpty()
