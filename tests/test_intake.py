"""Tests for ingesting malformed delivery files and raw dumps. All files and their defects are synthetic."""

import csv
import gzip
import random
import re

import pytest

from larder.operators.cleaning import REQUIRED_FIELDS
from larder.operators.loading import classify_records
from larder.plans.extract import extract_markets
from larder.plans.intake import ingest_files
from larder.queries import ingest, tables
from larder.sources import files
from larder.sources.records import read_lines, read_records, recover_records
from tests.support import create_df, session_settings, collect_tuples

WELL_FORMED_PATTERN = re.compile(r'(?:,(?:"(?:[^"]|"")*"|[^",\n]*))+')


def parse_records_sequentially(text):
    """Parse CSV text sequentially, yielding each record's first line number, line count and raw text."""
    lines, start = text.split("\n")[:-1], 0
    while start < len(lines):
        end = start + 1
        quote_count = lines[start].count('"')
        while quote_count % 2 and end < len(lines):
            end, quote_count = end + 1, quote_count + lines[end].count('"')
        if not WELL_FORMED_PATTERN.fullmatch(
            "," + "\n".join(lines[start:end]).removesuffix("\r")
        ):
            end = start + 1
        yield start + 1, end - start, "\n".join(lines[start:end]).removesuffix("\r")
        start = end


def test_malformed_line_does_not_affect_other_records(spark, tmp_path):
    expected = [
        ("code,product_name\r", "header", 2, None),
        ('2,"cut inside', "broken_quoting", None, None),
        ("3,three", "accepted", 2, "3"),
        (" 4.0 ,lone\rreturn", "accepted", 2, "4"),
        ('5,"five, ok"', "accepted", 2, "5"),
        ('6,"two\r\n""good""\nlines",x\r', "accepted", 3, "6"),
        ('7,bad"quote', "broken_quoting", None, None),
        ("8" + "," * 22, "too_many_fields", 23, None),
        ("9" + "," * 22 + ",hidden", "too_many_fields", 24, None),
        ("", "keyless", 1, None),
        ("10" + "," * 21, "accepted", 22, "10"),
    ]
    input_path = tmp_path / "delivery.csv"
    output = str(tmp_path / "out")
    input_path.write_bytes("\n".join(text for text, *_ in expected).encode())
    result = collect_tuples(
        ingest_files(spark, str(input_path), output),
        "first_line",
        "status",
        "field_count",
        "code",
    )
    assert result == [
        (line, *row[1:])
        for line, row in zip([1, 2, 3, 4, 5, 6, 9, 10, 11, 12, 13], expected)
    ]

    accepted = dict(
        collect_tuples(
            spark.read.parquet(f"{output}/accepted.parquet"), "code", "product_name"
        )
    )
    assert accepted == {
        "3": "three",
        " 4.0 ": "lone\rreturn",
        "5": "five, ok",
        "6": 'two\r\n"good"\nlines',
        "10": "",
    }
    quarantined = collect_tuples(
        spark.read.parquet(f"{output}/quarantine.parquet"), "raw_record", "reason"
    )
    assert quarantined == sorted(
        row[:2] for row in expected if row[1] not in ("header", "accepted")
    )
    classified_df = classify_records(
        read_records(spark, str(input_path)), create_df(spark, "code string", [])
    )
    assert {
        code
        for (code,) in collect_tuples(
            classified_df.filter("status = 'inserted'"), "code"
        )
    } == {"3", "4", "5", "6", "10"}


def test_parsing_across_chunks_and_splits_matches_sequential_parsing(spark, tmp_path):
    rng, expected = random.Random(4), []
    for name in "ab":
        lines = rng.choices(
            [
                '"',
                '"',
                'a,"b',
                'c",d',
                '","',
                ',"',
                '""',
                "plain",
                "",
                'x"y',
                '"z"',
                '"\r',
            ],
            k=1_500,
        )
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
        expected += parse_records_sequentially((tmp_path / name).read_bytes().decode())
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1_000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines = read_lines(spark, str(tmp_path), lines_per_chunk=3)
    result = collect_tuples(
        recover_records(lines), "record_id", "first_line", "line_count", "raw_record"
    )
    assert [row[1:] for row in result] == expected and lines.select(
        "split"
    ).distinct().count() > 3


def test_intake_query_accounts_for_every_line(spark, odd_dir):
    text_by_file = {}
    for _, name, record in collect_tuples(
        tables.table(spark, odd_dir, "load_records"),
        "record_id",
        "file_name",
        "raw_record",
    ):
        text_by_file[name] = text_by_file.get(name, "") + record + "\n"
    expected = []
    for name, text in sorted(text_by_file.items()):
        for first_line, line_count, record in parse_records_sequentially(text):
            status = "broken_quoting"
            field_count = None
            code = None
            if WELL_FORMED_PATTERN.fullmatch(f",{record}"):
                fields = next(csv.reader([record])) or [""]
                field_count = len(fields)
                first_field = fields[0].strip(" \t\r\n").removesuffix(".0")
                code_status = {"code": "header", "": "keyless", "nan": "keyless"}.get(
                    first_field, "accepted"
                )
                status = "too_many_fields" if field_count > 22 else code_status
                code = first_field if status == "accepted" else None
            expected.append((name, first_line, line_count, status, field_count, code))
    assert collect_tuples(ingest.delivery_file_intake(spark, odd_dir)) == expected


@pytest.mark.parametrize("name", ["dump.tsv", "dump.tsv.gz"])
def test_single_file_dump_with_unescaped_quotes_is_fully_read_into_multiple_partitions(
    spark, tmp_path, name
):
    names = ['"Big cookie', 'A 12" pizza', '"Quoted"', "back\\"] * 100
    defaults = {**dict.fromkeys(REQUIRED_FIELDS, "1"), "countries_tags": "en:spain"}
    content = "\n".join(
        map(
            "\t".join,
            [
                defaults,
                *({**defaults, "product_name": name}.values() for name in names),
            ],
        )
    ).encode()
    dump = tmp_path / name
    output = tmp_path / "extract"
    dump.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 5_000}):
        assert files.read_dump(spark, str(dump), None).rdd.getNumPartitions() >= 3
        extract = extract_markets(spark, str(dump), str(output), schema=None)
    assert (
        collect_tuples(extract, "product_name") == sorted(zip(names))
        and len(list(output.glob("part-*"))) >= 3
    )
