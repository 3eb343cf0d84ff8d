"""Check hashed, sampled and sketch-based results against their error bounds using exact computations."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from larder.operators import neighbors, quality
from larder.operators.similarity import ingredient_vectors
from larder.queries import features, models, reports, similar, tables
from larder.queries.registry import load_reference_sql
from larder.scale import settings
from tests.support import session_settings, run_duckdb_sql, collect_tuples


def similarity_ratio_to_exact(neighbors_pdf: pd.DataFrame, vectors) -> float:
    """Validate the neighbor lists and return their total similarity divided by that of the exact top 5."""
    rows = vectors.collect()
    index_by_code = {row.code: i for i, row in enumerate(rows)}
    matrix = np.zeros(
        (len(rows), 1 + max(index for row in rows for index in row.term_indices))
    )
    for dense_row, row in zip(matrix, rows):
        dense_row[row.term_indices] = row.term_weights
    cosines = matrix @ matrix.T
    np.fill_diagonal(cosines, 0)

    exact_cosines = cosines[
        neighbors_pdf["seed_code"].map(index_by_code),
        neighbors_pdf["code"].map(index_by_code),
    ]
    assert (
        np.allclose(neighbors_pdf["similarity"], exact_cosines, rtol=0, atol=1e-9)
        and (exact_cosines > 0).all()
    )
    assert (
        not neighbors_pdf.duplicated(["seed_code", "code"]).any()
        and neighbors_pdf["rank"].max() == 5
    )
    sorted_pdf = neighbors_pdf.assign(
        order=-neighbors_pdf["similarity"].round(9)
    ).sort_values(["order", "code"])
    assert (sorted_pdf.groupby("seed_code").cumcount() + 1 == sorted_pdf["rank"]).all()
    return exact_cosines.sum() / np.sort(cosines)[:, -5:].sum()


def test_approximate_neighbors_meet_quality_threshold(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    vectors = ingredient_vectors(
        tables.products(spark, data_dir), tables.stop_words(spark, data_dir)
    )
    assert (
        similarity_ratio_to_exact(
            similar.all_product_neighbors(spark, data_dir).toPandas(), vectors
        )
        >= 0.95
    )


@pytest.mark.parametrize("stretch", [4, 1], ids=["more orders", "exact search"])
def test_neighbors_meet_quality_threshold_when_hashing_has_low_recall(
    spark, products, stop_words, stretch, caplog
):
    vectors = ingredient_vectors(products.where("code > '27'"), stop_words)
    with session_settings(spark, {settings.TILE_ROWS.key: stretch}), caplog.at_level(
        "INFO", "larder"
    ):
        result = neighbors.approximate_neighbors(vectors).toPandas()
    assert "too few" in caplog.text
    assert similarity_ratio_to_exact(result, vectors) >= 0.95


def test_hashed_tfidf_differs_from_exact_only_by_collisions(
    spark, products, stop_words, odd_dir
):
    expected = Counter(
        (code, token)
        for code, *texts in collect_tuples(
            products, "code", "ingredients_text", "main_category"
        )
        for text in texts
        for token in re.sub(
            r"[^a-z,\s]", "", (text or "").lower(), flags=re.ASCII
        ).split()
        if token not in stop_words
    )
    result = models.hashed_tfidf(spark, odd_dir).toPandas()
    assert (
        len(result) == len(expected)
        and result.set_index(["code", "term"])["term_count"].to_dict() == expected
    )
    assert (
        result["bucket"].between(0, 1_999).all()
        and result.groupby("term")["bucket"].nunique().max() == 1
    )
    assert (
        result.groupby("bucket")["term"].nunique().max()
        <= 10 + 3 * result["term"].nunique() / 2_000
    )
    bucket_tf = result.groupby(["code", "bucket"])["term_count"].transform("sum")
    doc_freq = result.groupby("bucket")["code"].transform("nunique")
    assert np.allclose(
        result["bucket_weight"],
        bucket_tf * np.log((products.count() + 1) / (doc_freq + 1)),
    )


def test_imputed_values_approximate_the_median(spark, products, odd_dir):
    result = features.impute_median(spark, odd_dir).toPandas()
    assert (
        len(result) == 7 * products.count()
        and (result["is_imputed"] == result["original"].isna()).all()
    )
    for _, rows in result.groupby("nutrient"):
        observed = rows.dropna(subset="original")
        (median,) = rows.loc[rows["is_imputed"], "filled"].unique()
        assert (
            np.isfinite(observed["original"]).all()
            and (observed["filled"] == observed["original"]).all()
        )
        assert (observed["original"] < median).mean() <= 0.51 and (
            observed["original"] <= median
        ).mean() >= 0.49
        assert median in observed["original"].to_numpy()


def test_approx_distinct_counts_are_within_tolerance(spark, data_root, odd_dir):
    for data_dir in (odd_dir, str(data_root / "sf0.1")):
        exact = (
            run_duckdb_sql(load_reference_sql("data_quality"), data_dir)
            .to_pandas()
            .set_index("column_name")
            .sort_index()
        )
        approx = (
            reports.data_quality_approx(spark, data_dir)
            .toPandas()
            .set_index("column_name")
            .sort_index()
        )
        assert approx[["total_rows", "null_count"]].equals(
            exact[["total_rows", "null_count"]]
        )
        error = (approx["approx_distinct"] - exact["distinct_count"]).abs()
        assert (error <= 0.05 * exact["distinct_count"]).all()


def test_small_catalog_sample_includes_all_usable_products(spark, odd_dir):
    usable_count = run_duckdb_sql(load_reference_sql("coverage_stats"), odd_dir)[
        "usable_products"
    ][0].as_py()
    assert reports.sample_catalog(spark, odd_dir).count() == usable_count


def test_sample_is_near_target_size_and_independent_of_partitioning(spark, data_root):
    catalog = tables.products(spark, str(data_root / "sf0.1"))
    sample = collect_tuples(quality.sample_catalog(catalog), "code")
    assert abs(len(sample) - 3_000) <= 5 * math.sqrt(3_000)
    assert (
        collect_tuples(quality.sample_catalog(catalog.repartition(5)), "code") == sample
    )
    assert collect_tuples(quality.sample_catalog(catalog, seed=1), "code") != sample
