"""Tests for the ML models, evaluated on the holdout set."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from larder.functions.ingredients import TRUTHY_VALUES
from larder.operators import learning
from larder.operators.learning import Classifier, is_held_out
from larder.operators.segments import MAX_PLAUSIBLE_AMOUNTS, nutrition_segments
from larder.queries import models, tables
from larder.schema import PRODUCT_SCHEMA
from tests.support import assert_same_rows, create_df, collect_tuples


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


def corrupt_holdout_labels(df, label_col, value):
    """Overwrite holdout labels with a constant and repartition, to expose label leakage or partition dependence."""
    return df.withColumn(
        label_col, when(is_held_out(), value).otherwise(col(label_col))
    ).repartition(5)


def test_grade_prediction_is_accurate_without_label_leakage(spark, data_dir):
    predictions_df = models.grade_prediction(spark, data_dir)
    predictions_pdf = predictions_df.toPandas()
    holdout = predictions_pdf[predictions_pdf["held_out"]].dropna()
    errors = (
        holdout["predicted_grade"].map(ord) - holdout["declared_grade"].map(ord)
    ).abs()
    assert (
        predictions_pdf["predicted_grade"].isin(list("abcde")).all()
        and len(holdout) >= 400
    )
    assert (errors == 0).mean() >= 0.55 and (errors <= 1).mean() >= 0.9

    corrupted_df = corrupt_holdout_labels(
        tables.products(spark, data_dir), "nutriscore_grade", "a"
    ).drop("nutriscore_score")
    refit_df = learning.predict_grades(
        corrupted_df, learning.fit_grade_classifier(corrupted_df)
    )
    assert collect_tuples(refit_df, "code", "predicted_grade") == collect_tuples(
        predictions_df, "code", "predicted_grade"
    )


def test_category_prediction_is_accurate_without_label_leakage(spark, data_dir):
    corrupted_df = corrupt_holdout_labels(
        tables.products(spark, data_dir), "main_category", "en:soups"
    ).drop("categories")
    classifier = learning.fit_category_classifier(corrupted_df)
    predictions_df = models.category_prediction(spark, data_dir)
    predictions_pdf = predictions_df.toPandas()
    holdout = predictions_pdf[
        predictions_pdf["held_out"]
        & predictions_pdf["main_category"].isin(classifier.classes)
    ]
    assert (
        len(classifier.classes) == 20
        and predictions_pdf["predicted_category"].isin(classifier.classes).all()
    )
    assert (
        len(holdout) >= 200
        and (holdout["predicted_category"] == holdout["main_category"]).mean() >= 0.75
    )
    refit_df = learning.predict_categories(corrupted_df, classifier)
    assert collect_tuples(refit_df, "code", "predicted_category") == collect_tuples(
        predictions_df, "code", "predicted_category"
    )


def test_allergen_prediction_is_accurate_without_label_leakage(spark, data_dir):
    predictions_pdf = models.allergen_prediction(spark, data_dir).toPandas()
    assert (
        len(predictions_pdf) == 9 * predictions_pdf["code"].nunique()
        and predictions_pdf["probability"].between(0, 1).all()
    )
    checks = (
        tables.table(spark, data_dir, "allergen_checks")
        .toPandas()
        .merge(predictions_pdf[predictions_pdf["held_out"]])
    )
    is_positive = checks["verdict"].isin(TRUTHY_VALUES)
    assert (checks["predicted"] == is_positive).mean() >= 0.85 and checks.loc[
        is_positive, "predicted"
    ].mean() >= 0.6

    checks, products = tables.load_with_products(spark, data_dir, "allergen_checks")
    refit_df = learning.predict_allergens(
        products,
        learning.fit_allergen_classifier(
            corrupt_holdout_labels(checks, "verdict", "yes"), products
        ),
    )
    merged_pdf = predictions_pdf.merge(refit_df.toPandas(), on=["code", "allergen"])
    assert np.allclose(
        merged_pdf["probability_x"], merged_pdf["probability_y"], atol=1e-6
    )


def test_classifiers_handle_empty_training_set(spark, tmp_path):
    holdout_product = {
        "code": "10",
        "nutriscore_grade": "a",
        "main_category": "en:soups",
        "ingredients_text": "milk",
    }
    products = create_df(spark, PRODUCT_SCHEMA, [holdout_product])
    checks = create_df(
        spark, "code string, allergen string, verdict string", [("10", "soy", "yes")]
    )
    learning.fit_grade_classifier(products).save(spark, str(tmp_path))
    assert (
        learning.predict_grades(products, Classifier.load(spark, str(tmp_path)))
        .first()
        .predicted_grade
        is None
    )
    assert (
        learning.predict_categories(
            products, learning.fit_category_classifier(products)
        )
        .first()
        .predicted_category
        is None
    )
    allergens = learning.predict_allergens(
        products, learning.fit_allergen_classifier(checks, products)
    )
    assert collect_tuples(allergens.where("predicted"), "allergen", "probability") == [
        ("milk", 1.0)
    ]


def test_classifiers_handle_single_training_example(spark):
    example = {"code": "2", "nutriscore_grade": "a", "main_category": "x"}
    products = create_df(spark, PRODUCT_SCHEMA, [example, {"code": "3"}])
    checks = create_df(
        spark, "code string, allergen string, verdict string", [("2", "soy", "no")]
    )
    assert (
        collect_tuples(
            learning.predict_grades(products, learning.fit_grade_classifier(products)),
            "predicted_grade",
        )
        == [("a",)] * 2
    )
    categories = learning.predict_categories(
        products, learning.fit_category_classifier(products)
    )
    assert collect_tuples(categories, "predicted_category") == [("x",)] * 2
    allergens = learning.predict_allergens(
        products, learning.fit_allergen_classifier(checks, products)
    )
    assert allergens.where("probability BETWEEN 0 AND 1").count() == 18


def test_segments_are_compact_and_deterministic(spark, data_dir):
    products = tables.products(spark, data_dir)
    segments = models.nutrition_segments(spark, data_dir)
    assignments = products.toPandas().merge(segments.toPandas())
    amounts = assignments[list(MAX_PLAUSIBLE_AMOUNTS)]
    standardized = (amounts - amounts.mean()) / amounts.std(ddof=0)
    centroids = standardized.groupby(assignments["segment"]).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert centroids.index.tolist() == list(range(8))
    assert np.allclose(
        assignments["distance"],
        distances[np.arange(len(assignments)), assignments["segment"]],
    )
    assert (distances.argmin(axis=1) == assignments["segment"]).mean() >= 0.99
    assert (assignments["distance"] ** 2).mean() <= len(MAX_PLAUSIBLE_AMOUNTS) / 2
    assert_same_rows(nutrition_segments(products.repartition(7)), segments)


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 8])
def test_no_empty_segments_with_mostly_duplicate_points(spark, distinct_points):
    amounts = [
        *range(distinct_points),
        *[0] * 300 * bool(distinct_points),
        101,
        float("nan"),
    ]
    rows = [
        {"code": str(i), **dict.fromkeys(MAX_PLAUSIBLE_AMOUNTS, float(amount))}
        for i, amount in enumerate(amounts)
    ]
    assignments = nutrition_segments(create_df(spark, PRODUCT_SCHEMA, rows)).toPandas()
    assert len(assignments) == len(rows) - 2 and sorted(
        assignments["segment"].unique()
    ) == list(range(distinct_points))
    assert np.allclose(assignments["distance"], 0)
