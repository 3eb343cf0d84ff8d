"""Read CSV records as raw text, one per row, so that a malformed record cannot fail a load."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    get,
    last,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nvl2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from larder.functions.arrays import ColumnOrName
from larder.scale.workspace import checkpoint
from larder.sources.files import read_parquet
from larder.sources.storage import first_existing

# RFC 4180 patterns for quoted content and a single field. Possessive quantifiers prevent backtracking.
_QUOTED = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED}"|[^",\n]*+'
# Match from the start of a field to the end of the line, ending outside or inside quotes respectively.
_CLOSED_RECORD_PATTERN = rf"(?:(?:{_FIELD}),)*+(?:{_FIELD})\r?\z"
_OPEN_RECORD_PATTERN = rf'(?:(?:{_FIELD}),)*+"{_QUOTED}\z'

LINES_PER_CHUNK = 200_000
_CHUNK_KEYS = ("file_name", "split", "part")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the input as rows of ``record_id``, ``file_name`` and ``raw_record``.

    A ``.parquet`` path is expected to have this schema already. Other paths go through :func:`recover_records`.
    """
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path)
    return recover_records(read_lines(spark, path)).select(
        "record_id", "file_name", "raw_record"
    )


def read_lines(
    spark: SparkSession, path: str, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Read each line of a file or directory into ``text``, in ordered chunks. LF is the only line separator."""
    lines = spark.read.text(
        first_existing(spark, path), lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
    )
    return checkpoint(lines.withColumn("part", expr(f"place div {lines_per_chunk}")))


def recover_records(lines: DataFrame) -> DataFrame:
    """Reassemble CSV records from the output of :func:`read_lines`.

    Returns ``record_id``, ``file_name``, ``first_line``, ``line_count`` and ``raw_record``.

    A line with an unclosed quote is merged with the lines up to the closing quote only if the result is validly
    quoted. Otherwise it becomes its own record, so an unmatched quote does not corrupt the following lines.
    IDs increase by file name, then by line number. Each chunk is processed by its own task, which needs only
    a few aggregates from the file's other chunks.
    """
    text, closes = col("text"), col("closes")
    # For a line starting inside quotes, "closes" is null if it also ends inside them, else whether it validly ends the record.
    stays_open = text.rlike(rf'\A{_QUOTED}(?:\z|",{_OPEN_RECORD_PATTERN})')
    lines = lines.withColumn(
        "closes",
        when(
            ~stays_open, text.rlike(rf'\A{_QUOTED}"(?:\r?\z|,{_CLOSED_RECORD_PATTERN})')
        ),
    )
    numbered_lines = _with_line_numbers_and_lookahead(lines)
    is_start_candidate = text.rlike(rf"\A{_OPEN_RECORD_PATTERN}") & col("will_close")
    annotated_lines = _with_record_start(
        numbered_lines.withColumns(
            {
                "link": is_start_candidate.cast("long"),
                "ends_chain": closes & ~is_start_candidate,
            }
        )
    )

    multiline_id = coalesce(
        "open_link", when(col("link") == 1, col("links_before") + 1)
    )
    is_last_line = col("open_link").isNotNull() & closes
    fragments = checkpoint(
        annotated_lines.select(
            "file_name",
            "record_id",
            "first_line",
            multiline_id.alias("whole"),
            when(
                multiline_id.isNull() | is_last_line, regexp_replace(text, r"\r\z", "")
            )
            .otherwise(text)
            .alias("raw_record"),
        )
    )
    sorted_fragments = sort_array(collect_list(struct("first_line", "raw_record")))[
        "raw_record"
    ]
    multiline_records = (
        fragments.dropna(subset="whole")
        .groupBy("file_name", "whole")
        .agg(
            F.min("record_id").alias("record_id"),
            F.min("first_line").alias("first_line"),
            array_join(sorted_fragments, "\n").alias("raw_record"),
            count("*").cast("int").alias("line_count"),
        )
    )
    single_line_records = fragments.filter(col("whole").isNull()).withColumn(
        "line_count", lit(1)
    )
    return single_line_records.unionByName(multiline_records).select(
        "record_id", "file_name", "first_line", "line_count", "raw_record"
    )


def _with_line_numbers_and_lookahead(lines: DataFrame) -> DataFrame:
    """Add per-file and global line numbers, and ``will_close``: whether an open quote is validly closed later."""
    file_window = Window.partitionBy("file_name")
    line_count = col("count")
    chunk_stats = (
        lines.groupBy(*_CHUNK_KEYS)
        .agg(
            count("*").alias("count"),
            min_by("closes", nvl2("closes", "place", lit(None))).alias("closes"),
        )
        .select(
            *_CHUNK_KEYS,
            (F.sum(line_count).over(Window.orderBy(*_CHUNK_KEYS)) - line_count).alias(
                "ids_before"
            ),
            (
                F.sum(line_count).over(file_window.orderBy("split", "part"))
                - line_count
            ).alias("lines_before"),
            last("closes", True)
            .over(_preceding_rows(file_window.orderBy(desc("split"), desc("part"))))
            .alias("later"),
        )
    )
    chunk_window = Window.partitionBy(*_CHUNK_KEYS)
    row_number = F.row_number().over(chunk_window.orderBy("place"))
    next_closes = last("closes", True).over(
        _preceding_rows(chunk_window.orderBy(desc("place")))
    )
    return lines.join(chunk_stats, list(_CHUNK_KEYS)).withColumns(
        {
            "will_close": coalesce(next_closes, "later", lit(False)),
            "record_id": col("ids_before") + row_number,
            "first_line": col("lines_before") + row_number,
        }
    )


def _with_record_start(lines: DataFrame) -> DataFrame:
    """Add ``open_link``: for a continuation line, the ordinal of the start candidate that opened its record.

    A start candidate (``link``) is a line that could open a multiline record. A closing line can also look like
    a candidate, so in an unbroken run of candidates the odd-numbered ones open a record and the others close it.
    """
    preceding_lines = _preceding_rows(Window.partitionBy(*_CHUNK_KEYS).orderBy("place"))
    lines = lines.withColumn(
        "own_links", coalesce(F.sum("link").over(preceding_lines), lit(0))
    )
    candidates_at_run_end = F.max(when(col("ends_chain"), col("own_links")))
    preceding_chunks = _preceding_rows(
        Window.partitionBy("file_name").orderBy("split", "part")
    )
    chunk_stats = (
        lines.groupBy(*_CHUNK_KEYS)
        .agg(F.sum("link").alias("links"), candidates_at_run_end.alias("at_chain_end"))
        .withColumn("offset", coalesce(F.sum("links").over(preceding_chunks), lit(0)))
        .select(
            *_CHUNK_KEYS,
            "offset",
            F.max(col("offset") + col("at_chain_end"))
            .over(preceding_chunks)
            .alias("carried"),
        )
    )
    candidates_before_line = col("offset") + col("own_links")
    candidates_before_run = coalesce(
        col("offset") + candidates_at_run_end.over(preceding_lines), "carried", lit(0)
    )
    opening_candidate = when(
        (candidates_before_line - candidates_before_run) % 2 == 1,
        candidates_before_line,
    )
    return lines.join(chunk_stats, list(_CHUNK_KEYS)).withColumns(
        {"links_before": candidates_before_line, "open_link": opening_candidate}
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def is_well_formed(record: ColumnOrName, schema: StructType | None = None) -> Column:
    """Check that a record is validly quoted and has no more fields than the schema, if one is given.

    Spark's CSV parser is lenient about malformed quoting, so it cannot tell a truncated record from a short one.
    """
    quantifier = f"{{0,{len(schema) - 1}}}" if schema else "*"
    return rlike(
        record, lit(rf"\A(?:{_FIELD})(?:,(?:{_FIELD})){quantifier}+(?:\r?\n)?\z")
    )


def field_count(record: ColumnOrName) -> Column:
    """Count the fields in a well-formed record, including empty ones."""
    return regexp_count(concat(lit(","), record), lit(f",(?:{_FIELD})"))


def first_field(record: ColumnOrName) -> Column:
    """Extract the first field of a well-formed record."""
    return _unquote(regexp_extract(record, rf"\A({_FIELD})", 1))


def parse_fields(df: DataFrame, record_col: str, schema: StructType) -> DataFrame:
    """Replace a column of well-formed records with the schema's fields, padding short records with nulls."""
    fields = regexp_extract_all(concat(lit(","), record_col), lit(f",({_FIELD})"), 1)
    field_columns = {
        name: get(record_col, position) for position, name in enumerate(schema.names)
    }
    return (
        df.withColumn(record_col, transform(fields, _unquote))
        .withColumns(field_columns)
        .drop(record_col)
    )


def _unquote(field: Column) -> Column:
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
