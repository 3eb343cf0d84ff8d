"""Parquet, CSV, TSV and JSON I/O. Text is read without type inference to preserve leading zeros in barcodes."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from larder.scale.settings import get_task_count
from larder.schema import DUMP_SCHEMA
from larder.sources.storage import total_file_bytes, first_existing

_COMPRESSED_BYTES_PER_TASK = 32 << 20

# RFC 4180: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising an error if the path does not exist."""
    return spark.read.parquet(first_existing(spark, path))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: object
) -> DataFrame:
    """Read CSV with a header row, allowing multiline fields.

    The header must match the schema. Without a schema, columns are named from the header and read as strings.
    """
    reader = spark.read.options(
        **{**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False, **options}
    )
    return reader.csv(first_existing(spark, path), schema=schema)


def read_dump(
    spark: SparkSession,
    path: str,
    schema: StructType | None = DUMP_SCHEMA,
    quoted: bool = False,
) -> DataFrame:
    """Read the raw export: TSV files with a header row, optionally gzipped.

    The published export has one row per line and treats quotes as literals. Files from :func:`write_dump` are
    ``quoted``, so their fields may contain tabs and line breaks. Only uncompressed, unquoted files are splittable.
    Any other file is read by a single task, so the rows are repartitioned right away if there are few such files.
    """
    df = read_csv(
        spark,
        path,
        schema,
        sep="\t",
        **({} if quoted else {"quote": "", "multiLine": False}),
    )
    unsplittable_files = [
        name for name in df.inputFiles() if quoted or name.endswith(".gz")
    ]
    if not 0 < len(unsplittable_files) < get_task_count(df):
        return df
    return df.repartition(
        max(
            get_task_count(df),
            total_file_bytes(spark, unsplittable_files) // _COMPRESSED_BYTES_PER_TASK,
        )
    )


def read_table(
    spark: SparkSession, path: str, fallback_path: str | None = None
) -> DataFrame:
    """Read a ``.parquet`` or ``.csv`` table from ``path``, or from ``fallback_path`` if ``path`` does not exist."""
    resolved_path = first_existing(spark, path, fallback_path).rstrip("/")
    if resolved_path.endswith(".parquet"):
        return spark.read.parquet(resolved_path)
    if resolved_path.endswith(".csv"):
        return read_csv(spark, resolved_path)
    raise ValueError(f"{resolved_path} is neither .parquet nor .csv")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Overwrite a Parquet table, range-partitioned and sorted by ``keys`` so that lookups skip most files.

    Range partitioning evaluates the input twice, so checkpoint it first if it is expensive to compute.
    """
    return write_parquet(df.repartitionByRange(*keys).sortWithinPartitions(*keys), path)


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, **options: str
) -> None:
    """Overwrite a directory of CSV files with header rows. Nested columns are serialized as JSON.

    ``single_file`` writes all rows from one task, so use it only for extracts that fit on one machine.
    """
    nested_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    serialized_df = df.withColumns({name: to_json(name) for name in nested_columns})
    if single_file:
        serialized_df = serialized_df.repartition(1)
    serialized_df.write.mode("overwrite").options(**_CSV_OPTIONS, **options).csv(path)


def write_dump(df: DataFrame, path: str) -> None:
    """Overwrite a directory of files in the raw export format (gzipped TSV), quoting fields where needed."""
    write_csv(df, path, sep="\t", compression="gzip")


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory of JSON Lines files and read it back."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows without starting Python workers. Missing fields are null."""
    row_type = (
        schema.simpleString() if isinstance(schema, StructType) else f"struct<{schema}>"
    )
    parsed = from_json(
        lit(json.dumps(list(rows))), f"array<{row_type}>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_request_df(
    spark: SparkSession, schema: StructType, **fields: object
) -> DataFrame:
    """Create a single-row request DataFrame for any operator that accepts the given request schema."""
    unknown_fields = set(fields) - set(schema.names)
    if unknown_fields:
        raise ValueError(f"unknown request fields: {', '.join(sorted(unknown_fields))}")
    return create_local_df(spark, [{"request_id": 0, **fields}], schema)
