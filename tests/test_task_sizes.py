"""Tests for task sizes and shuffle volume, which result comparisons alone cannot verify."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, map_from_arrays, spark_partition_id

from larder.operators import content, neighbors, recipes, recommend, similarity
from larder.operators.seeds import as_seeds
from larder.operators.vectors import ServingModel
from larder.plans import models, serving
from larder.scale import settings, tiles
from larder.scale.batch import RequestBatch
from larder.scale.joins import estimate_row_bytes
from larder.schema import PRODUCT_SCHEMA, RECIPE_REQUEST_SCHEMA
from larder.sources.files import write_parquet
from tests.support import (
    create_df,
    physical_plan,
    recorded_scans,
    session_settings,
    collect_tuples,
)

PRODUCTS, TASK_ROWS = 600, 60
# Allow for skew: hash and sampled range partitioning do not distribute rows evenly.
MAX_ROWS_PER_TASK = 3 * TASK_ROWS


@pytest.fixture(scope="module")
def catalog(spark):
    # Synthetic products for these tests.
    rng = random.Random(5)
    ingredients = [f"item{i:02d}" for i in range(30)]
    rows = [
        {
            "code": f"{i:03d}",
            "ingredients_text": " ".join(rng.sample(ingredients, 10)),
            "main_category": rng.choice("xy"),
            "nutriscore_grade": rng.choice(["a", "B", "c", "e", None]),
            "fat_100g": rng.uniform(1, 30),
            "salt_100g": rng.uniform(0, 3),
        }
        for i in range(PRODUCTS)
    ]
    return create_df(spark, PRODUCT_SCHEMA, rng.sample(rows, PRODUCTS))


@pytest.fixture(scope="module")
def model(catalog):
    return ServingModel.fit(catalog, [])


@pytest.fixture
def seeds(catalog):
    return as_seeds(catalog.filter("code < '040'"), 4)


@pytest.fixture
def shares(spark, monkeypatch):
    """Record the per-partition row counts of every repartitioned vector DataFrame."""
    partition_sizes = []
    df_class = type(spark.range(0))

    def make_spy(repartition):
        def spy(df, *args):
            repartitioned_df = repartition(df, *args)
            if "term_weights" in df.columns:
                partition_sizes.append(
                    [
                        size
                        for _, size in repartitioned_df.groupBy(spark_partition_id())
                        .count()
                        .collect()
                    ]
                    or [0]
                )
            return repartitioned_df

        return spy

    for name in ("repartition", "repartitionByRange", "repartitionById"):
        monkeypatch.setattr(df_class, name, make_spy(getattr(df_class, name)))
    with session_settings(
        spark, {settings.TASK_ROWS.key: TASK_ROWS, settings.CELL_ROWS.key: 4}
    ):
        yield partition_sizes


def exact_neighbors(vectors_df, seed_count, k):
    """Return brute-force top-k cosine neighbors for the first `seed_count` (code, weight map) rows in code order."""
    codes, weights = zip(*sorted(vectors_df.collect()))
    features = sorted(set().union(*weights))
    matrix = np.array(
        [
            [row_weights.get(feature, 0.0) for feature in features]
            for row_weights in weights
        ]
    )
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    cosines = (matrix[:seed_count] @ matrix.T).round(9)
    np.fill_diagonal(cosines, -2)
    nearest = np.argsort(-cosines, kind="stable")[:, :k]
    return [
        (codes[seed], position + 1, codes[neighbor])
        for (seed, position), neighbor in np.ndenumerate(nearest)
    ]


def test_content_search_is_exact_with_bounded_partitions(catalog, model, shares):
    result_df = content.content_similar(as_seeds(catalog, 4), catalog, model)
    assert collect_tuples(result_df, "seed_code", "rank", "code") == exact_neighbors(
        model.features(catalog), PRODUCTS, 4
    )
    assert max(map(max, shares)) <= MAX_ROWS_PER_TASK


@pytest.mark.parametrize("held", [1, 6, 100])
def test_task_retains_top_k_for_any_buffer_limit(monkeypatch, held):
    def make_vectors(*weights, **columns):
        return pa.table(
            {
                **columns,
                "term_indices": [[0, 1]] * len(weights),
                "term_weights": list(weights),
            }
        )

    monkeypatch.setattr(tiles, "_HELD_WINNERS", held)
    query = make_vectors([1.0, 0.0], form_id=[7], max_results=[2])
    near = [1.0, 1.0]
    far = [1.0, 9.0]
    candidate_batches = [
        make_vectors(near, far, code=list(codes)) for codes in ("xa", "xb", "zc", "yd")
    ]
    codes = pa.concat_tables(
        tiles.nearest_over_tiles((query, batch) for batch in candidate_batches)
    )["code"].to_pylist()
    assert codes == list("xaxbzcyd" if held == 1 else "xy")


def test_saved_model_is_built_and_served_with_bounded_partitions(
    catalog, model, seeds, shares, tmp_path
):
    models.ensure_content_index(catalog, [], str(tmp_path))
    result_df = serving.recommend(seeds, catalog, str(tmp_path))
    assert collect_tuples(result_df, "seed_code", "rank", "code") == exact_neighbors(
        model.features(catalog), 40, 4
    )
    assert max(map(max, shares)) <= MAX_ROWS_PER_TASK


def test_saved_model_looks_up_each_seed_once(
    spark, catalog, seeds, monkeypatch, tmp_path
):
    stored_df = write_parquet(catalog, str(tmp_path / "products"))
    with recorded_scans(monkeypatch, spark) as build_scans:
        models.ensure_content_index(
            stored_df.filter("code >= '020'"), [], str(tmp_path)
        )
    with recorded_scans(monkeypatch, spark) as serving_scans:
        result_df = serving.recommend(seeds, stored_df, str(tmp_path))
        assert collect_tuples(result_df.groupBy("source").count()) == [
            ("category", 80),
            ("model", 80),
        ]
    assert (
        build_scans["products"],
        serving_scans["products"],
        serving_scans["vectors.parquet"],
    ) == (4, 3, 4)


def test_index_build_with_stale_model_sizes_tasks_for_current_catalog(
    catalog, monkeypatch, tmp_path
):
    row_counts, tasks_for = [], content.tasks_for
    monkeypatch.setattr(
        content,
        "tasks_for",
        lambda df, count: row_counts.append(count) or tasks_for(df, count),
    )
    models.load_or_build_serving_model(
        catalog.filter("code < '100'"), [], str(tmp_path)
    )
    models.build_content_index(catalog, [], str(tmp_path))
    assert row_counts == [PRODUCTS]


def test_saved_model_handles_null_duplicate_and_unknown_seeds(spark, catalog, tmp_path):
    models.ensure_content_index(catalog, [], str(tmp_path))
    # Synthetic products loaded after training.
    new_products = [
        ("n1", "z", "One"),
        ("n2", "z", None),
        ("n3", "", "Three"),
        ("n4", None, "Four"),
    ]
    new_products = create_df(
        spark, "code string, main_category string, product_name string", new_products
    )
    seed_rows = [
        ("n1", 5),
        ("n1", 5),
        ("n2", 5),
        ("n3", 5),
        ("n4", 5),
        ("gone", 5),
        (None, 5),
    ]
    seed_rows += [("001", 0), ("002", None), ("003", 2), ("003", 0)]
    seeds_df = create_df(spark, "seed_code string, max_results int", seed_rows)
    result_df = serving.recommend(
        seeds_df,
        catalog.unionByName(new_products, allowMissingColumns=True),
        str(tmp_path),
    )
    assert collect_tuples(
        result_df.filter("source = 'model'"), "seed_code", "rank"
    ) == [("003", 1), ("003", 2)]
    by_category = collect_tuples(
        result_df.filter("source = 'category'"),
        "seed_code",
        "rank",
        "code",
        "product_name",
    )
    assert by_category == [
        ("n1", 1, "n2", "N/A"),
        ("n1", 1, "n2", "N/A"),
        ("n2", 1, "n1", "One"),
    ]


def test_requests_with_varying_limits_use_bounded_partitions(
    spark, catalog, model, shares
):
    rows = [(i, f"{i:03d}", "similarity", i + 1) for i in range(40)]
    requests_df = create_df(
        spark,
        "request_id long, product_code string, strategy string, max_results int",
        rows,
    )
    result_df = recommend.recommend_by_strategy(requests_df, catalog, model)
    expected = [
        (int(seed), rank, code)
        for seed, rank, code in exact_neighbors(model.features(catalog), 40, 40)
    ]
    assert collect_tuples(result_df, "request_id", "rank", "code") == [
        row for row in expected if row[1] <= row[0] + 1
    ]
    assert max(map(max, shares)) <= MAX_ROWS_PER_TASK


def test_full_catalog_neighbor_search_uses_bounded_partitions(spark, catalog, shares):
    with session_settings(spark, {settings.TASK_ROWS.key: 300}):
        result_df = neighbors.approximate_neighbors(
            similarity.ingredient_vectors(catalog, [])
        )
    assert result_df.count() == 5 * PRODUCTS and max(map(max, shares)) <= 2 * 300


def test_hybrid_recommend_uses_bounded_partitions(catalog, model, seeds, shares):
    result_df = recommend.hybrid_recommend(seeds, catalog, model).filter(
        "strategy = 'similarity'"
    )
    assert collect_tuples(result_df, "seed_code", "rank", "code") == exact_neighbors(
        model.features(catalog), 40, 2
    )
    assert max(map(max, shares)) <= MAX_ROWS_PER_TASK


def test_product_page_lists_use_bounded_partitions(catalog, model, seeds, shares):
    result_df = recommend.product_page_lists(seeds, catalog, model).filter(
        "strategy = 'similarity'"
    )
    assert collect_tuples(result_df, "seed_code", "rank", "code") == exact_neighbors(
        model.features(catalog), 40, 4
    )
    assert max(map(max, shares)) <= MAX_ROWS_PER_TASK


@pytest.fixture
def shuffled_products(spark, monkeypatch):
    """Record the product count of every vector DataFrame that is grouped or repartitioned by ID."""
    counts, df_class = [], type(spark.range(0))

    def make_spy(shuffle):
        def spy(df, *args):
            if {"code", "term_weights"} <= set(df.columns):
                counts.append(df.filter("code IS NOT NULL").count())
            return shuffle(df, *args)

        return spy

    for name in ("groupBy", "repartitionById"):
        monkeypatch.setattr(df_class, name, make_spy(getattr(df_class, name)))
    return counts


def exact_ingredient_neighbors(vectors_df, seed_count, k):
    return exact_neighbors(
        vectors_df.select("code", map_from_arrays(*tiles.VECTOR_COLUMNS)), seed_count, k
    )


def test_nearest_products_shuffles_each_product_once_per_pass_regardless_of_matching_terms(
    catalog, seeds, shuffled_products
):
    vectors_df = similarity.ingredient_vectors(catalog, [])
    result_df = similarity.nearest_products(seeds, vectors_df)
    assert collect_tuples(
        result_df, "seed_code", "rank", "code"
    ) == exact_ingredient_neighbors(vectors_df, 40, 4)
    assert max(shuffled_products) < 1.1 * PRODUCTS


@pytest.mark.usefixtures("large_table_plans")
def test_nearest_products_is_exact_when_seeds_span_multiple_tasks(catalog, shares):
    vectors_df = similarity.ingredient_vectors(catalog.filter("code < '200'"), [])
    result_df = similarity.nearest_products(
        as_seeds(vectors_df.filter("code < '150'"), 4), vectors_df
    )
    assert collect_tuples(
        result_df, "seed_code", "rank", "code"
    ) == exact_ingredient_neighbors(vectors_df, 150, 4)
    assert max(map(max, shares)) <= MAX_ROWS_PER_TASK


def test_shopping_list_aggregates_matches_without_sorting(spark, catalog):
    requests_df = create_df(
        spark,
        RECIPE_REQUEST_SCHEMA,
        [{"request_id": 1, "ingredients": ["item07", "saffron"]}],
    )
    with session_settings(spark, {settings.TASK_ROWS.key: TASK_ROWS}):
        result_df = recipes.shopping_list(requests_df, catalog)
    matches = collect_tuples(
        catalog.filter("ingredients_text LIKE '%item07%'"), "code", "nutriscore_grade"
    )
    best_match = min(row for row in matches if row[1] == "a")
    assert collect_tuples(result_df) == [
        (1, "item07", len(matches), *best_match),
        (1, "saffron", 0, None, None),
    ]
    assert "SortAggregate" not in physical_plan(result_df)


def test_healthier_alternatives_shuffles_each_product_once_per_pass(
    catalog, seeds, shuffled_products
):
    vectors_df = similarity.ingredient_vectors(catalog, [])
    pairs = set(
        collect_tuples(
            similarity.healthier_alternatives(seeds, vectors_df), "seed_code", "code"
        )
    )
    assert pairs and pairs <= {
        (seed, code) for seed, _, code in exact_ingredient_neighbors(vectors_df, 40, 12)
    }
    assert max(shuffled_products) < 1.1 * PRODUCTS


def test_similar_with_different_grade_shuffles_each_product_once_per_pass(
    catalog, seeds, shuffled_products
):
    vectors_df = similarity.ingredient_vectors(catalog, [])
    pairs = set(
        collect_tuples(
            similarity.similar_with_different_grade(seeds, vectors_df),
            "seed_code",
            "code",
        )
    )
    assert pairs and pairs <= {
        (seed, code) for seed, _, code in exact_ingredient_neighbors(vectors_df, 40, 8)
    }
    assert max(shuffled_products) < 1.1 * PRODUCTS


def test_saved_model_batches_cell_probes_into_arrays(
    spark, catalog, model, seeds, monkeypatch, tmp_path
):
    probe_row_counts = []
    meet_in_tasks = content.meet_in_tasks

    def record_probe_row_counts(*args):
        output_df = meet_in_tasks(*args)
        if "score" not in output_df.columns:
            probe_row_counts.extend(
                size for _, size in output_df.groupBy("form_id").count().collect()
            )
        return output_df

    monkeypatch.setattr(content, "meet_in_tasks", record_probe_row_counts)
    with session_settings(spark, {settings.CELL_ROWS.key: 4}):
        models.ensure_content_index(catalog, [], str(tmp_path))
    result_df = serving.recommend(seeds, catalog, str(tmp_path))
    assert collect_tuples(result_df, "seed_code", "rank", "code") == exact_neighbors(
        model.features(catalog), 40, 4
    )
    assert max(probe_row_counts) <= settings.get_task_count(catalog)


@pytest.mark.parametrize(
    ("held", "lists"),
    [(0, [[0], [1], [2], [3]]), (2, [[0, 1], [2], [3]]), (9, [[0, 1], [2, 3]])],
)
def test_all_probes_are_emitted_for_any_buffer_limit(monkeypatch, held, lists):
    monkeypatch.setattr(content, "_HELD_VISITS", held)
    monkeypatch.setattr(
        content,
        "_promising",
        lambda query_id, cell: pa.table({"form_id": [query_id], "cell": [cell]}),
    )
    probes = pa.concat_tables(
        content._generate_region_probes(
            [(7, cell) for cell in range(4)], regions=2, cell_count=4
        )
    )
    assert probes.to_pylist() == [
        {"form_id": 7, "region": cells[0] // 2, "blocks": cells} for cells in lists
    ]


def test_candidates_below_score_threshold_are_pruned_before_ranking(
    spark, catalog, model, monkeypatch
):
    min_scores, original_rank = [], RequestBatch.rank

    def record_min_scores(batch, pairs_df, *args, **kwargs):
        ranked_df = original_rank(batch, pairs_df, *args, **kwargs)
        if "z_scores" in batch.fields:
            min_scores.append(
                [
                    dict(df.groupBy("form_id").min("score").collect())
                    for df in (pairs_df, ranked_df)
                ]
            )
        return ranked_df

    monkeypatch.setattr(RequestBatch, "rank", record_min_scores)
    rows = [(i, f"{i:03d}", "similarity", 4) for i in range(40)]
    requests_df = create_df(
        spark,
        "request_id long, product_code string, strategy string, max_results int",
        rows,
    )
    result_df = recommend.recommend_by_strategy(requests_df, catalog, model)
    expected = [
        (int(seed), rank, code)
        for seed, rank, code in exact_neighbors(model.features(catalog), 40, 4)
    ]
    assert collect_tuples(result_df, "request_id", "rank", "code") == expected
    (_, thresholds), (min_candidate_scores, _) = min_scores
    assert len(thresholds) == 40 and all(
        min_candidate_scores[query_id] >= threshold - 1e-9
        for query_id, threshold in thresholds.items()
    )


def test_hybrid_recommend_looks_up_seeds_without_shuffling_catalog(
    spark, catalog, model, seeds, monkeypatch
):
    plans, seed_batch = [], content.seed_batch

    def record_lookup_plan(*args):
        *other_args, materialize = args
        return seed_batch(
            *other_args, lambda df: plans.append(physical_plan(df)) or materialize(df)
        )

    monkeypatch.setattr(content, "seed_batch", record_lookup_plan)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = recommend.hybrid_recommend(seeds, catalog, model).filter(
            "strategy = 'similarity'"
        )
    assert collect_tuples(result_df, "seed_code", "rank", "code") == exact_neighbors(
        model.features(catalog), 40, 2
    )
    assert (
        len(plans) == 1
        and "SortMergeJoin" not in plans[0]
        and "Exchange hashpartitioning" not in plans[0]
    )


@pytest.mark.usefixtures("shares")
def test_coarse_cell_merge_parallelism_scales_with_catalog_size(spark, catalog, model):
    with session_settings(
        spark, {settings.SHUFFLE_PARTITIONS.key: 1, settings.CELL_ROWS.key: 1}
    ):
        coarse_cells_df = content.ContentIndex.build(catalog, model).cells.filter(
            "level = 1"
        )
        partition_sizes = [
            size
            for _, size in coarse_cells_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert (
        sum(partition_sizes) == -(-PRODUCTS // content._BRANCHING_FACTOR)
        and max(partition_sizes) * content._BRANCHING_FACTOR <= MAX_ROWS_PER_TASK
    )


def test_index_build_does_not_shuffle_vectors_or_leaf_cells(catalog, model, shares):
    index = content.ContentIndex.build(catalog, model)
    assert sum(map(sum, shares)) < index.cell_count / 4


@pytest.mark.usefixtures("shares")
def test_duplicate_products_are_indexed_with_bounded_partitions(catalog, model):
    duplicates_df = catalog.withColumns(
        {"ingredients_text": lit("item01"), "fat_100g": lit(2.0), "salt_100g": lit(1.0)}
    )
    vectors_df = content.ContentIndex.build(duplicates_df, model).vectors
    partition_sizes = [
        size for _, size in vectors_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == PRODUCTS and max(partition_sizes) <= MAX_ROWS_PER_TASK
    )


def test_cells_are_unsplit_and_have_exact_bounds_with_edge_case_products(
    spark, catalog, model
):
    # Synthetic edge cases: no text or nutrients, out-of-vocabulary terms, a duplicate code and null codes.
    edge_cases = [
        {"code": "a"},
        {"code": "b", "brands": "unheard", "fat_100g": float("nan")},
        {"code": "007"},
        *[{}] * 9,
    ]
    with session_settings(
        spark,
        {settings.CELL_ROWS.key: 4, "spark.sql.execution.arrow.maxRecordsPerBatch": 7},
    ):
        index = content.ContentIndex.build(
            catalog.union(create_df(spark, PRODUCT_SCHEMA.toNullable(), edge_cases)),
            model,
        )
    vectors = index.vectors.collect()
    cells = index.cells.collect()
    spans = [content._BRANCHING_FACTOR**level for level in range(index.levels)]
    cell_keys = {
        (level, row.cell // span) for row in vectors for level, span in enumerate(spans)
    }
    assert len(vectors) == PRODUCTS + len(edge_cases) and sorted(
        (cell.level, cell.cell) for cell in cells
    ) == sorted(cell_keys)
    for cell in cells:
        cell_rows = [
            row for row in vectors if row.cell // spans[cell.level] == cell.cell
        ]
        outlines = np.array([row.outline for row in cell_rows])
        max_weights = dict(
            sorted(
                entry
                for row in cell_rows
                for entry in zip(row.term_indices, row.term_weights)
            )
        )
        assert (cell.low, cell.high) == (list(outlines.min(0)), list(outlines.max(0)))
        assert dict(zip(cell.term_indices, cell.term_weights)) == max_weights
        assert cell.code == min(
            (row.code for row in cell_rows if row.code), default=None
        )


def test_healthier_alternatives_partitions_catalog_once_across_passes(
    spark, catalog, seeds, shuffled_products
):
    vectors_df = similarity.ingredient_vectors(catalog, [])
    single_pass_rows = collect_tuples(
        similarity.healthier_alternatives(seeds, vectors_df)
    )
    shuffled_products.clear()
    with session_settings(
        spark, {settings.FIRST_PASS_DEPTH.key: 32, settings.LAST_PASS_PAIRS.key: 0}
    ):
        assert (
            single_pass_rows
            and collect_tuples(similarity.healthier_alternatives(seeds, vectors_df))
            == single_pass_rows
        )
    assert shuffled_products == [PRODUCTS]


def test_similar_with_different_grade_has_bounded_checkpoint_overhead(
    catalog, seeds, monkeypatch
):
    vectors_df = similarity.ingredient_vectors(catalog, [])
    checkpoint_sizes = []
    checkpoint = similarity.checkpoint

    def estimate_bytes(df):
        return df.select(F.sum(estimate_row_bytes(df))).first()[0]

    def record_checkpoint_size(df):
        checkpoint_sizes.append(estimate_bytes(df))
        return checkpoint(df)

    monkeypatch.setattr(similarity, "checkpoint", record_checkpoint_size)
    pairs = set(
        collect_tuples(
            similarity.similar_with_different_grade(seeds, vectors_df),
            "seed_code",
            "code",
        )
    )
    assert pairs and pairs <= {
        (seed, code) for seed, _, code in exact_ingredient_neighbors(vectors_df, 40, 8)
    }
    assert 0 < sum(checkpoint_sizes) < 1.25 * estimate_bytes(vectors_df)
