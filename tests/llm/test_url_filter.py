"""Tests comparing URL rule matching with a linear scan of all rules."""

import pyarrow as pa
import pytest
import xxhash

from larder.llm import queries
from larder.llm.url_filter import DigestArray, UrlFilter
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    recorded_results,
    run_duckdb_sql,
)

RULE_SCHEMA = "host string, path string, verdict string"
# Each case is a URL followed by its expected host, path, matching rule and verdict.
URL_CASES = [
    (
        "https://WWW.Example.com/en/a?b=/c#d",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("://Ä.NET/fr/http://x.com/\n", "Ä.net", "/fr/http://x.com/\n", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    (
        f"x://{'a.' * 9_000}net/es/{'b' * 90_000}",
        f"{'a.' * 9_000}net",
        f"/es/{'b' * 90_000}",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_url_cases_with_duplicate_rows_and_conflicting_columns(spark):
    url_filter = UrlFilter.compile(create_df(spark, RULE_SCHEMA, queries.URL_RULES))
    pages_df = create_df(
        spark,
        "url string, verdict int, host int, key int",
        [(url, 1, 2, 3) for url, *_ in URL_CASES] * 2,
    )
    results_df = url_filter.judge(pages_df).select(
        "url", "host", "path", "rule", "verdict", "key"
    )
    assert [tuple(row) for row in results_df.collect()] == [
        (*row, 3) for row in URL_CASES
    ] * 2
    assert (
        "Exchange" not in physical_plan(results_df)
        and url_filter.judge(pages_df.limit(0)).isEmpty()
    )


@pytest.mark.parametrize("rule_count", [0, 1, 150])
def test_sharded_rule_lookup_matches_linear_scan(spark, rng, rule_count):
    def generate_host_and_path(segment_limit):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randrange(1, segment_limit))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/é"], k=rng.randrange(segment_limit))
        )

    rules = [
        (*generate_host_and_path(4), rng.choice(["allow", "block"]))
        for _ in range(rule_count)
    ]
    urls = [generate_host_and_path(6) for _ in range(400)]
    expected = []
    for host, path in urls:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2] == "block"),
            default=None,
        )
        expected.append(
            (best_match[0] + best_match[1], best_match[2])
            if best_match
            else (None, "block")
        )
    invalid_rules = [
        (None, "/", "allow"),
        ("", "", "allow"),
        ("a", "/", None),
        ("a", "b", "allow"),
    ]
    url_filter = UrlFilter.compile(
        create_df(spark, RULE_SCHEMA, rules + invalid_rules),
        file_bytes=30 * rule_count // 4 + 20,
    )
    pages_df = create_df(
        spark, "url string", [(f"http://{host}{path}",) for host, path in urls]
    )
    assert [
        (row.rule, row.verdict)
        for row in url_filter.judge(pages_df, default="block").collect()
    ] == expected
    assert len(url_filter.file_names) > 1 or not rules


def test_compile_does_not_collect_rules_and_allows_empty_files(spark, monkeypatch):
    rules_df = create_df(spark, RULE_SCHEMA, [("listed.example", "/a", "block")])
    with recorded_results(monkeypatch, rules_df) as collected_rows:
        url_filter = UrlFilter.compile(rules_df, file_bytes=15)
    assert (
        "listed.example" not in repr(collected_rows) and len(url_filter.file_names) == 6
    )
    pages_df = create_df(
        spark,
        "url string",
        [("http://listed.example/a",), ("http://listed.example/b",)],
    )
    assert [row.verdict for row in url_filter.judge(pages_df).collect()] == [
        "block",
        "allow",
    ]


def test_lookup_compares_keys_on_hash_collision(tmp_path):
    # Simulate hash collisions by storing unrelated keys under the digests of "a/" and "b/".
    digests = {
        key: int.from_bytes(xxhash.xxh64_digest(key.encode(), 42), signed=True)
        for key in ("a/", "b/")
    }
    entries = [
        (digests["a/"], "x/", "allow"),
        (digests["a/"], "a/", "block"),
        (digests["b/"], "y/", "block"),
    ]
    batch = pa.record_batch(
        list(zip(*sorted(entries, key=lambda entry: entry[0]))),
        ["digest", "key", "verdict"],
    )
    with pa.ipc.new_file(tmp_path / "rules", batch.schema) as writer:
        writer.write_batch(batch)
    assert DigestArray([str(tmp_path / "rules")]).verdicts(
        ["a/", "b/", "c/"]
    ).tolist() == ["block", None, None]


def test_url_verdicts_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.url_verdicts(spark, data_dir),
        run_duckdb_sql(queries.get_reference_sql("url_verdicts"), data_dir),
    )
