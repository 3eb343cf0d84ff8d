"""Tests for toxicity scoring on held-out documents. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from larder.llm import queries
from larder.llm.toxicity import Lexicon, ToxicityModel, features
from larder.llm.words import Words
from larder.queries.tables import table
from tests.llm.corpus import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    create_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import create_df, collect_tuples

INSULTS = ["zworgle", "phlegwyx", "quozzix"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    word_lists = [
        generate_words(rng, rng.randrange(10, 150))
        + rng.choices(INSULTS, k=3 * (doc_id % 5 == 0))
        for doc_id in range(400)
    ]
    labels = [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (None, 1, 1),
        (1, None, None),
        (400, 1, 1),
    ]
    return ToxicityModel.fit(
        create_documents(spark, [*map(" ".join, word_lists), None]),
        create_df(spark, LABEL_SCHEMA, labels * 2),
        300,
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["zworgle "]), np.array([0.95]))
    toxic_features, empty_features = features(
        Words.of(pa.array(["You ZW0RGLE! a b c d zworgle, e", ""])), lexicon
    ).tolist()
    assert toxic_features[:-7] == [2] * 12 + [2 / 8] * 6 and not any(empty_features)
    assert [value * 8 for value in toxic_features[-7:]] == [1, 1, 1, 7, 1, 2, 1]


def test_detects_insults_when_obfuscated_or_at_end_of_long_text(spark, rng, model):
    clean_text = " ".join(generate_words(rng, 60))
    long_text = " ".join(generate_words(rng, 100_000))
    texts = [
        f"{clean_text} Zw0rgle! QU0ZZ1X p.h.l.e.g.w.y.x",
        f"{long_text} {' '.join(INSULTS * 2)}",
        clean_text,
        long_text,
        *EDGE_CASE_TEXTS,
    ]
    scored_rows = collect_tuples(
        model.score(with_conflicting_columns(create_documents(spark, texts))),
        "doc_id",
        "predicted",
        "score",
    )
    assert [predicted for _, predicted, _ in scored_rows] == [1, 1] + [0] * (
        len(texts) - 2
    )
    assert [score for _, _, score in scored_rows[4:7]] == [0, 0, 0]


def test_drop_toxic_preserves_duplicate_rows_and_all_columns(spark, model):
    docs_df = with_conflicting_columns(
        create_documents(spark, [" ".join(INSULTS), "a", None]).withColumn(
            "doc_id", lit(None).cast("long")
        )
    )
    filtered_df = model.drop_toxic(docs_df.union(docs_df))
    assert (
        collect_tuples(filtered_df, "text") == [(None,), (None,), ("a",), ("a",)]
        and model.drop_toxic(docs_df.limit(0)).isEmpty()
    )
    assert_conflicting_columns_preserved(filtered_df)


@pytest.mark.parametrize("labels", [[], [(0, 1, 0), (1, 1, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, labels):
    docs_df = create_documents(spark, ["zworgle", ""])
    assert collect_tuples(
        ToxicityModel.fit(docs_df, create_df(spark, LABEL_SCHEMA, labels)).score(
            docs_df
        ),
        "score",
    ) == [(0.0,), (0.0,)]


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    scores_df = queries.toxicity_scores(spark, data_dir).checkpoint()
    labelled_df = table(spark, data_dir, "labels").join(scores_df, "doc_id")
    held_out_pdf = labelled_df.where("held_out").toPandas()
    positive_rates = held_out_pdf.groupby("toxic")["predicted"].mean()
    assert (
        len(held_out_pdf) > 100
        and positive_rates[1] >= 0.75
        and positive_rates[0] <= 0.02
        and held_out_pdf["score"].between(0, 1).all()
    )

    corrupted_labels_df = labelled_df.select(
        "doc_id", when(col("held_out"), 1).otherwise(col("toxic")).alias("toxic")
    )
    corrupted_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    texts_df = table(spark, data_dir, "documents").select("doc_id", "text")
    texts_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_tuples(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_tuples(scores_df)
