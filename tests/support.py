"""Shared test helpers for creating DataFrames, running DuckDB queries and comparing rows."""

import io
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.scale import settings

# Lower the thresholds so that a few hundred rows trigger the plans for tables too large for a single node.
LARGE_TABLE_CONF = {
    settings.BROADCAST_BYTES.key: 0,
    settings.AUTOMATON_BYTES.key: 0,
    settings.HOT_KEY_ROWS.key: 5,
    settings.FIRST_PASS_DEPTH.key: 16,
    settings.LAST_PASS_PAIRS.key: 0,
    settings.TILE_ROWS.key: 20,
    settings.CELL_ROWS.key: 8,
    settings.WINDOW_LIMIT.key: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "CODEGEN_ONLY",
}


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def recorded_results(
    monkeypatch: pytest.MonkeyPatch, rows: DataFrame
) -> Iterator[list]:
    """Within the context, record rows collected to the driver by any DataFrame of the same class as ``rows``."""
    collected_rows, df_class = [], type(rows)
    original_collect = df_class.collect

    def wrap_action(action):
        def wrapper(self, *args, **kwargs):
            collected_rows.extend(original_collect(self))
            return action(self, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
        yield collected_rows


@contextmanager
def recorded_scans(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession
) -> Iterator[Counter]:
    """Within the context, count file scans by directory name for every checkpoint, count, collect or write."""
    scan_counts = Counter()
    df_class = type(spark.range(0))

    def wrap_action(action):
        def wrapper(rows, *args, **kwargs):
            scan_counts.update(
                re.findall(r"Location: [^\]]*/([^/\]]+)\]", physical_plan(rows))
            )
            return action(rows, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch, session_settings(
        spark, {"spark.sql.maxMetadataStringLength": 10_000}
    ):
        for name in ("checkpoint", "count", "collect"):
            patch.setattr(df_class, name, wrap_action(getattr(df_class, name)))
        patch.setattr(df_class, "write", property(wrap_action(df_class.write.fget)))
        yield scan_counts


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Fields missing from a mapping are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(
    spark: SparkSession,
    expression: Column,
    values: Iterable,
    value_type: str = "string",
) -> list:
    """Evaluate the expression for each input value, supplied in column ``x``."""
    df = create_df(spark, f"x {value_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic sort order."""
    return sorted(
        (tuple(row) for row in rows.select(*(columns or rows.columns)).collect()),
        key=_sort_key,
    )


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


def run_duckdb_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "8GB", "temp_directory": ""}
    ) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    actual_rows, expected_rows = (
        sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _column_types(rows: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list<{format_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in rows.schema]


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return (True, tuple(map(_sort_key, value)))
    return (value is not None, round(value, 6) if isinstance(value, float) else value)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
