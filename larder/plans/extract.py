"""Filter the raw worldwide dump to complete product records in the target markets."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, sha2, to_json, unhex
from pyspark.sql.types import StructType

from larder.operators.cleaning import (
    TARGET_MARKETS,
    filter_complete_rows,
    conform,
    filter_by_markets,
    rename_aliases,
    select_columns,
)
from larder.scale.workspace import checkpoint
from larder.schema import (
    DETAIL_FIELDS,
    DUMP_SCHEMA,
    PRODUCT_FIELDS,
    RECORD_SCHEMA,
    string_schema,
)
from larder.sources import files, storage

logger = logging.getLogger(__name__)

REPORT_FILENAME = "_report.json"


def row_hash() -> Column:
    """Return the SHA-256 hash of a row's 22 product fields."""
    return unhex(sha2(to_json(array(*PRODUCT_FIELDS)), 256)).alias("row_key")


def extract_markets(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    markets: Sequence[str] = TARGET_MARKETS,
    single_file: bool = False,
    schema: StructType | None = DUMP_SCHEMA,
    quoted: bool = False,
    details_path: str | None = None,
) -> DataFrame:
    """Overwrite the CSV directory at ``output_path`` with the extract, and return it as written.

    Values are kept as raw strings. Row and column counts after each step are logged and saved in the
    directory as ``_report.json``. With ``schema=None``, column names come from the dump's header; for
    ``quoted`` see :func:`files.read_dump`. If ``details_path`` is set, the detail fields outside the 22 columns
    are written there as Parquet, keyed by :func:`row_hash`.
    """
    storage.validate_output_path(spark, input_path, output_path)
    market_rows = filter_by_markets(
        rename_aliases(files.read_dump(spark, input_path, schema, quoted)), markets
    )
    # Parsing the dump is the expensive step, so the counts and the export share a single scan.
    columns = [*PRODUCT_FIELDS, *(DETAIL_FIELDS if details_path else ())]
    parsed = checkpoint(select_columns(market_rows, columns))
    complete_rows = filter_complete_rows(parsed, columns)
    extract = conform(complete_rows, RECORD_SCHEMA)
    files.write_csv(extract, output_path, single_file)
    if details_path:
        detail_cols = [name for name in DETAIL_FIELDS if name in complete_rows.columns]
        details = conform(
            complete_rows, string_schema([*PRODUCT_FIELDS, *detail_cols])
        ).select(row_hash(), *detail_cols)
        files.write_parquet(details, details_path)

    report = {
        "in_markets": {"rows": parsed.count(), "columns": len(market_rows.columns)},
        "complete": {"rows": extract.count(), "columns": len(extract.columns)},
    }
    logger.info("market extract: %s", report)
    storage.write_json_document(spark, f"{output_path}/{REPORT_FILENAME}", report)
    return files.read_csv(spark, output_path, extract.schema)
