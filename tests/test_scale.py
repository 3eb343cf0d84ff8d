"""Tests that compare the large-table primitives with plain Python implementations on random, skewed input."""

import random
import re
import statistics
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, spark_partition_id, when

from larder.functions.arrays import dot_product
from larder.scale import joins, ranking, settings, workspace
from larder.scale.batch import RequestBatch
from larder.scale.joins import join_sized, join_skewed
from larder.scale.ranking import (
    first_rows,
    exact_medians_per_group,
    top_per_group_bucketed,
    top_per_group,
    with_running_total,
)
from larder.scale.substring import SubstringSearch, with_hits
from larder.scale.term_search import SearchFilter, rank_by_terms
from tests.support import (
    create_df,
    physical_plan,
    recorded_results,
    session_settings,
    collect_tuples,
)


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def skewed_rows(rng):
    """Return rows where about half share one hot key and some have a null key."""
    return [
        (
            row_id,
            rng.choice(["hot"] * 12 + [None, *"abcdefghijk"]),
            rng.randrange(50) / 4,
        )
        for row_id in range(600)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return create_df(spark, "id long, key string, value double", skewed_rows)


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    small_df = create_df(
        spark,
        "key string, tag int",
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
    )
    assert collect_tuples(
        join_skewed(skewed, small_df, ["key"], how)
    ) == collect_tuples(skewed.join(small_df, "key", how))


@pytest.mark.usefixtures("large_table_plans")
def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    with session_settings(spark, {settings.SHUFFLE_PARTITIONS.key: 16}):
        joined_df = join_skewed(
            skewed, create_df(spark, "key string", [("hot",)]), ["key"]
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 3


@pytest.mark.usefixtures("large_table_plans")
def test_hot_keys_beyond_named_key_limit_are_salted(spark, monkeypatch):
    monkeypatch.setattr(joins, "_NAMED_HOT_KEYS", 2)
    large_df = spark.range(600).withColumn("key", col("id") % 6)
    small_df = spark.range(6).toDF("key")
    with session_settings(spark, {settings.SHUFFLE_PARTITIONS.key: 8}):
        key_partitions = collect_tuples(
            join_skewed(large_df, small_df, ["key"]).select(
                "key", spark_partition_id().alias("task")
            )
        )
    assert len(key_partitions) == 600 and max(Counter(key_partitions).values()) < 50


def test_join_broadcasts_only_within_size_limit(spark, skewed):
    small_df = create_df(spark, "key string, text string", [("hot", "x" * 5_000)])
    for limit, expected in ((10_000, True), (1_000, False)):
        with session_settings(
            spark,
            {
                settings.BROADCAST_BYTES.key: limit,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            },
        ):
            assert (
                "BroadcastHashJoin"
                in physical_plan(join_sized(skewed, small_df, ["key"]))
            ) == expected


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("limit", [0, 2, 40, 2**40])
def test_top_per_group(skewed, skewed_rows, limit):
    expected = set()
    for key in {key for _, key, _ in skewed_rows}:
        ordered = sorted(
            (-value, row_id) for row_id, row_key, value in skewed_rows if row_key == key
        )
        expected |= {
            (row_id, rank) for rank, (_, row_id) in enumerate(ordered[:limit], 1)
        }
    assert (
        set(
            collect_tuples(
                top_per_group(skewed, ["key"], [desc("value"), "id"], limit),
                "id",
                "rank",
            )
        )
        == expected
    )


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.usefixtures("large_table_plans")
def test_large_top_n_is_ranked_in_multiple_chunks(
    spark, skewed, skewed_rows, monkeypatch, dense
):
    chunked_dfs = []
    original_chunker = ranking.in_ordered_chunks
    monkeypatch.setattr(
        ranking,
        "in_ordered_chunks",
        lambda *args: chunked_dfs.append(original_chunker(*args)) or chunked_dfs[-1],
    )
    expected = set()
    for key in {key for _, key, _ in skewed_rows}:
        sort_keys = {
            row_id: (-value, 0 if dense else row_id)
            for row_id, row_key, value in skewed_rows
            if row_key == key
        }
        top_keys = sorted(set(sort_keys.values()))[: 280 if key == "hot" else 12]
        expected |= {
            (row_id, top_keys.index(sort_key) + 1)
            for row_id, sort_key in sort_keys.items()
            if sort_key in top_keys
        }
    order_by = [desc("value"), *([] if dense else ["id"])]
    limit = when(col("key") == "hot", 280).otherwise(12)
    with session_settings(spark, {settings.LIST_ROWS.key: 100}):
        ranked_df = top_per_group_bucketed(
            skewed, ["key"], order_by, limit, [280], dense
        )
    assert collect_tuples(ranked_df, "id", "rank") == sorted(
        expected
    ) and ranked_df.dtypes == [*skewed.dtypes, ("rank", "int")]
    assert len(set(collect_tuples(chunked_dfs[0].filter("key = 'hot'"), "chunk"))) > 1


def test_first_rows_with_large_limit_is_correct_without_take_ordered(spark):
    df = spark.range(30_000, numPartitions=4)
    with session_settings(spark, {settings.SHUFFLE_PARTITIONS.key: 500}):
        top_df = first_rows(df, [desc("id")], 5_000)
        assert "TakeOrdered" not in physical_plan(top_df)
        assert [row.id for row in top_df.collect()] == list(range(29_999, 24_999, -1))


def test_group_limit_is_applied_before_shuffle(skewed):
    plan = physical_plan(top_per_group(skewed, ["key"], ["id"], 5))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.usefixtures("large_table_plans")
def test_running_totals_continue_across_chunks(skewed, skewed_rows):
    totals_by_key, expected = Counter(), []
    for row_id, key, value in skewed_rows:
        totals_by_key[key] += value
        expected += [(row_id, totals_by_key[key])] if key else []
    totals_df = with_running_total(skewed.dropna(), ["key"], ["id"], col("value"))
    assert collect_tuples(totals_df, "id", "running_total") == expected


@pytest.mark.usefixtures("large_table_plans")
def test_medians_are_exact(skewed, skewed_rows):
    medians = collect_tuples(exact_medians_per_group(skewed.dropna(), ["key"], "value"))
    assert len(medians) == 12
    for key, lower, upper in medians:
        values = [value for _, row_key, value in skewed_rows if row_key == key]
        assert (lower, upper) == (
            statistics.median_low(values),
            statistics.median_high(values),
        )


@pytest.mark.parametrize(
    ("term_count", "automaton_bytes"), [(0, 10**6), (8, 10**6), (150, 10**6), (150, 0)]
)
def test_all_matching_strategies_find_same_substrings(
    spark, rng, term_count, automaton_bytes
):
    def generate_text(length_bound):
        return "".join(rng.choices("aab é🍋", k=rng.randrange(length_bound)))

    texts = [generate_text(40) for _ in range(60)] + ["", "a" * 3_000 + "end"] * 2
    terms = (["", "aaend"] + [generate_text(9) for _ in range(term_count)])[:term_count]
    texts_df = create_df(spark, "id long, text string", enumerate(texts))
    terms_df = create_df(spark, "terms array<string>", [(terms[:5],), (terms,), ([],)])
    with session_settings(spark, {settings.AUTOMATON_BYTES.key: automaton_bytes}):
        actual = collect_tuples(
            with_hits(texts_df, terms_df, 10**4, hits=SubstringSearch("text", "terms")),
            "id",
            "hits",
        )
    assert actual == [
        (row_id, sorted({term for term in terms if term in text}))
        for row_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("texts", [[], ["", "a <7> and <599>", "<7>", "x" * 3_001]])
def test_sharded_terms_are_never_collected(spark, monkeypatch, texts):
    terms = ["", "x" * 3_000, *(f"<{i}>" for i in range(600))]
    texts_df = create_df(spark, "id long, text string", enumerate(texts))
    terms_df = create_df(spark, "terms array<string>", [(terms,)])
    with recorded_results(monkeypatch, texts_df) as results, session_settings(
        spark, {settings.AUTOMATON_BYTES.key: 2_000}
    ):
        matched_df = with_hits(
            texts_df, terms_df, 10**4, hits=SubstringSearch("text", "terms")
        )
    assert not re.search(r"<\d+>", repr(results))
    expected = [
        (row_id, sorted(term for term in terms if term in text))
        for row_id, text in enumerate(texts)
    ]
    assert collect_tuples(matched_df, "id", "hits") == expected


def search(spark, requests, products, score_fn):
    requests_df = create_df(
        spark,
        "request_id long, max_results int, terms array<string>, scope string",
        requests,
    )
    weights = expr(
        "map_from_arrays(terms, transform(terms, (term, at) -> 1D + at % 2))"
    )
    batch = RequestBatch.of(
        requests_df,
        {name: col(name) for name in ("terms", "scope")},
        derived={"weights": weights},
    )
    schema = "code string, impacts map<string, double>, bonus double, standing int, scope_hits array<string>"
    ranked_df = rank_by_terms(
        batch, create_df(spark, schema, products), score_fn, SearchFilter(), ["scope"]
    )
    return batch.answer(ranked_df, "code", "score")


def with_score(pairs):
    return pairs.withColumn("score", dot_product("weights", "impacts") + col("bonus"))


@pytest.mark.parametrize(
    ("first_depth", "broadcast_bytes"),
    [(2, 10**8), (16, 12_000), (16, 4_000), (10**6, 10**8)],
)
def test_block_skipping_preserves_ranking(spark, rng, first_depth, broadcast_bytes):
    def sample_terms(count):
        return sorted(
            set(rng.choices("abcdefghij", [2**-rank for rank in range(10)], k=count))
        )

    products = [
        (
            f"{i:04d}",
            {term: rng.choice([0.5, 1.0, 1.0625, 3.0]) for term in sample_terms(4)},
            rng.choice([0.0, 0.5]),
            rng.randrange(3),
            ["", rng.choice("xy")],
        )
        for i in range(1_500)
    ]
    requests = [
        (
            i,
            rng.choice([1, 5, 60]),
            sample_terms(rng.randrange(12)),
            rng.choice(["", "x", "z"]),
        )
        for i in range(80)
    ]
    expected = []
    for request_id, max_results, query_terms, scope in requests:
        ranked = sorted(
            (
                -bonus
                - sum(
                    (1 + i % 2) * impacts.get(term, 0)
                    for i, term in enumerate(query_terms)
                ),
                tiebreaker,
                code,
            )
            for code, impacts, bonus, tiebreaker, scopes in products
            if scope in scopes
            and impacts.keys() & query_terms
            and not code.endswith("3")
        )
        expected += [
            (request_id, rank, code, -neg_score)
            for rank, (neg_score, _, code) in enumerate(ranked[:max_results], 1)
        ]

    conf_overrides = {
        settings.FIRST_PASS_DEPTH.key: first_depth,
        settings.BROADCAST_BYTES.key: broadcast_bytes,
        settings.LAST_PASS_PAIRS.key: 0,
    }
    with session_settings(spark, conf_overrides):
        result = search(
            spark,
            requests,
            products,
            lambda pairs: with_score(pairs.filter("code NOT LIKE '%3'")),
        )
        assert collect_tuples(result) == expected


def test_search_prunes_candidates_when_term_matches_all_products(spark):
    products = [(f"{i:05d}", {"a": 1.0}, 0.0, 0, [""]) for i in range(20_000)]
    requests = [
        (request_id, 3, ["a", f"unknown {request_id}"], "") for request_id in range(10)
    ]
    pair_counts = []

    def count_and_score(pairs):
        pair_counts.append(pairs.count())
        return with_score(pairs)

    with session_settings(
        spark, {settings.FIRST_PASS_DEPTH.key: 16, settings.LAST_PASS_PAIRS.key: 0}
    ):
        actual = collect_tuples(
            search(spark, requests, products, count_and_score), "request_id", "code"
        )
    assert actual == [
        (request_id, f"0000{rank}") for request_id in range(10) for rank in range(3)
    ]
    assert sum(pair_counts) < len(requests) * len(products) / 20


def test_oversized_probes_from_small_requests_are_not_broadcast(spark, monkeypatch):
    scope = "s" * 500
    original_broadcast = broadcast
    broadcast_dfs = []
    requests = [
        (request_id, 1, [f"{request_id}-{i}" for i in range(40)], scope)
        for request_id in range(10)
    ]
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    with session_settings(spark, {settings.BROADCAST_BYTES.key: 50_000}):
        result = search(
            spark, requests, [("p", {"3-0": 1.0}, 0.0, 0, [scope])], with_score
        )
        assert collect_tuples(result) == [(3, 1, "p", 1.0)]
    assert broadcast_dfs and all(
        (df.select(F.sum(joins.estimate_row_bytes(df))).first()[0] or 0) <= 50_000
        for df in broadcast_dfs
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)
