"""Ingest a directory of delivered, possibly malformed CSV files and account for every line."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode

from larder.operators.loading import QUARANTINED_STATUSES, validate_records
from larder.schema import RECORD_SCHEMA
from larder.sources import files, storage
from larder.sources.records import read_lines, recover_records, parse_fields

logger = logging.getLogger(__name__)


def ingest_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Recover records from the files and return each with its line range, ``status``, ``field_count`` and ``code``.

    Writes three tables under ``output_path``: ``records.parquet`` (all records), ``accepted.parquet`` (the
    product fields of accepted records) and ``quarantine.parquet`` (the raw text of invalid records).
    """
    storage.validate_output_path(spark, input_path, output_path)
    lines = read_lines(spark, input_path)
    records = files.write_parquet(
        validate_records(recover_records(lines)), f"{output_path}/records.parquet"
    )
    _validate_line_coverage(lines, records)

    status = col("status")
    accepted_df = parse_fields(
        records.filter(status == "accepted").select("raw_record"),
        "raw_record",
        RECORD_SCHEMA,
    )
    files.write_parquet(accepted_df, f"{output_path}/accepted.parquet")
    invalid_df = records.filter(status.isin(*QUARANTINED_STATUSES))
    quarantine_df = invalid_df.select(
        "file_name", "first_line", status.alias("reason"), "raw_record"
    )
    files.write_parquet(quarantine_df, f"{output_path}/quarantine.parquet")
    logger.info("the accepted and the quarantined records are in %s", output_path)
    return records.select(
        "file_name", "first_line", "line_count", "status", "field_count", "code"
    )


def _validate_line_coverage(lines: DataFrame, records: DataFrame) -> None:
    """Raise if the line ranges of a file's records overlap or leave a gap.

    After adding a wraparound span from the end of the file to line 1, span starts and ends must balance at every line.
    """
    spans = records.select(
        "file_name",
        array("first_line", col("first_line") + col("line_count")).alias("span"),
    )
    wraparound_spans = lines.groupBy("file_name").agg(
        array(count("*") + 1, lit(1)).alias("span")
    )
    boundaries = spans.unionByName(wraparound_spans).select(
        "file_name", posexplode("span").alias("is_end", "line")
    )
    balances = boundaries.groupBy("file_name", "line").agg(
        F.sum(col("is_end") * 2 - 1).alias("balance")
    )
    if mismatch := balances.filter("balance <> 0").first():
        raise RuntimeError(
            f"the records of {mismatch.file_name} overlap or leave a gap at line {mismatch.line}"
        )
