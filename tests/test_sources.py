"""Tests for file formats and KeyedTable. The malformed records are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from larder.operators.loading import classify_records, parse_products
from larder.schema import PRODUCT_FIELDS
from larder.sources import files, storage
from larder.sources.keyed_table import KeyedTable
from larder.sources.records import read_records
from tests.support import create_df, collect_tuples

TEXTS = [
    "007",
    " padded\t",
    'say "hi", \\"',
    "back\\",
    "a\nb\r\nc\rd",
    "#comment",
    "حليب 🍋",
    '"',
    "nan",
    None,
]


@pytest.fixture
def texts(spark):
    return create_df(
        spark, "a string, b string", zip(TEXTS, reversed(TEXTS))
    ).repartition(3)


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trip(spark, texts, tmp_path, single_file):
    files.write_csv(texts, str(tmp_path / "out.csv"), single_file)
    assert collect_tuples(
        files.read_table(spark, str(tmp_path / "out.csv"))
    ) == collect_tuples(texts)
    assert (len(list(tmp_path.glob("out.csv/part-*"))) == 1) == single_file


def test_dump_round_trip(spark, texts, tmp_path):
    files.write_dump(texts, str(tmp_path / "dump"))
    assert {path.suffix for path in tmp_path.glob("dump/part-*")} == {".gz"}
    assert collect_tuples(
        files.read_dump(spark, str(tmp_path / "dump"), texts.schema, quoted=True)
    ) == collect_tuples(texts)


def test_json_round_trip(texts, tmp_path):
    assert collect_tuples(
        files.write_json(texts, str(tmp_path / "out"))
    ) == collect_tuples(texts)


def test_reads_fallback_only_when_primary_path_is_missing(spark, tmp_path):
    primary_path = str(tmp_path / "main.parquet")
    fallback_path = str(tmp_path / "fallback.parquet")
    with pytest.raises(FileNotFoundError):
        files.read_table(spark, primary_path, fallback_path)
    files.write_parquet(spark.range(2), fallback_path)
    assert files.read_table(spark, primary_path, fallback_path).count() == 2
    files.write_parquet(spark.range(1), primary_path)
    assert files.read_table(spark, primary_path, fallback_path).count() == 1


def test_rejects_unsupported_formats(spark, tmp_path):
    (tmp_path / "products.xlsx").touch()
    with pytest.raises(ValueError, match="neither"):
        files.read_table(spark, str(tmp_path / "products.xlsx"))


def test_rejects_output_path_that_would_overwrite_input(spark):
    storage.validate_output_path(spark, "/data/dump", "/data/dump-extract")
    for output_path in ("/data/dump/", "file:///data"):
        with pytest.raises(ValueError, match="would replace"):
            storage.validate_output_path(spark, "/data/dump", output_path)


def test_csv_files_are_read_leniently_and_in_order(spark, tmp_path):
    header = ",".join(PRODUCT_FIELDS)
    (tmp_path / "a.csv").write_text(
        f'{header}\n01,"Two\nlines, ""quoted"""\n02{"," * 22}surplus\n'
    )
    (tmp_path / "b.csv").write_text(
        f"{header}\n01,A longer file that names the same code again\n,Keyless\n03.0\n"
    )
    classified_df = classify_records(
        read_records(spark, str(tmp_path)), create_df(spark, "code string", [])
    )
    statuses = [
        status for _, status in collect_tuples(classified_df, "record_id", "status")
    ]
    assert statuses == [
        "header",
        "inserted",
        "malformed",
        "header",
        "failed",
        "keyless",
        "inserted",
    ]
    products = parse_products(classified_df.filter("status = 'inserted'"))
    assert collect_tuples(products, "code", "product_name") == [
        ("01", 'Two\nlines, "quoted"'),
        ("03", None),
    ]


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path / "table"), ["key"], "key string, value int"
        )

    @staticmethod
    def rows(table, *pairs):
        return create_df(table.spark, table.schema, pairs)

    def test_is_empty_before_first_write(self, table):
        assert not table.exists()
        assert table.read().isEmpty() and table.read().columns == ["key", "value"]

    def test_upsert_keeps_latest_value_per_key(self, table):
        table.upsert(self.rows(table, ("a", 1), (None, 1)))
        table.insert(self.rows(table, ("b", 1), ("c", 1)))
        table.upsert(self.rows(table, ("b", 2), (None, 2), ("d", 2)))
        table.upsert(self.rows(table, ("b", 3)))
        expected = [(None, 2), ("a", 1), ("b", 3), ("c", 1), ("d", 2)]
        assert collect_tuples(table.read()) == expected
        table.compact()
        assert collect_tuples(table.read()) == expected
        assert (
            len({Path(file_path).parent for file_path in table.read().inputFiles()})
            == 1
        )

    def test_reads_are_snapshot_isolated(self, table):
        table.replace(self.rows(table, ("a", 1)))
        snapshot_df = table.read()
        table.replace(self.rows(table, ("b", 2)))
        assert (collect_tuples(snapshot_df), collect_tuples(table.read())) == (
            [("a", 1)],
            [("b", 2)],
        )

    def test_failed_write_leaves_table_unchanged(self, table):
        table.replace(self.rows(table, ("a", 1)))
        failing_df = table.read().withColumn(
            "value", raise_error("the executor was lost").cast("int")
        )
        with pytest.raises(SparkRuntimeException):
            table.replace(failing_df)
        assert collect_tuples(table.read()) == [("a", 1)]
        table.upsert(self.rows(table, ("a", 2)))
        assert collect_tuples(table.read()) == [("a", 2)]
