"""Detect credentials and classify them as live or example by their distribution across owners.

A value used by many unrelated owners was likely copied from documentation. A value confined to one owner,
in any number of repositories, is probably real. Everything here runs as Spark SQL, and only hashes of the
values are shuffled or stored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from larder.functions.arrays import bind_once
from larder.llm.frames import left_join_as_struct
from larder.scale.joins import join_sized
from larder.scale.workspace import checkpoint, repartition_small_input

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 5
MASK = "[SECRET]"

_BLOCK_LENGTH = 512


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. ``group`` captures the value, which must end the match and match ``required`` somewhere."""

    name: str
    pattern: str
    group: int = 0
    required: str = ""


# Always reported, regardless of the corpus-level verdict.
BASE_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        ".{6}",
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY-----"
# Reported unless classified as examples or placeholders.
EXTENDED_PATTERNS = (
    SecretPattern(
        "vendor",
        r"(?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
        required=r"\d",
    ),
    SecretPattern("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretPattern(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}[A-Za-z0-9+/=\s]++-----END {_KEY_LABEL}",
    ),
    SecretPattern("url_password", r"://[^\s:/@]++:([^\s:/@]{6,}+)(?=@)", 1),
    SecretPattern(
        "random", "[A-Za-z0-9]{32,}", required=r"^(?=.*[a-z])(?=.*[A-Z])(?:\D*+\d){3}"
    ),
)
SECRET_PATTERNS = (*BASE_PATTERNS, *EXTENDED_PATTERNS)

# Common placeholder values: known keywords, template brackets, or a short repeated sequence.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx|^[\[<{$]|^(.{1,3})\1{5}"


def find_secrets(
    documents: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    min_example_owners: int = EXAMPLE_OWNERS,
    min_example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return one row per span: ``doc_id``, ``kind``, ``start``, ``end``, ``value_start``, corpus counts and verdict.

    Spans are the leftmost non-overlapping matches of each pattern, as zero-based, end-exclusive code point
    offsets. ``n_owners`` and ``n_repositories`` are distinct counts per ``value_hash``. The ``verdict`` is
    ``example`` if both counts reach their thresholds, else ``placeholder`` if the value matches the
    placeholder pattern, else ``live`` for one owner and ``shared`` for several.

    Texts are scanned in full; null and empty texts have no spans. Spans of different kinds may overlap.
    All null owners count as one, as do an owner's null repositories. Spans are deduplicated across rows
    with the same id and text; ``text_key`` distinguishes different texts that share an id.
    Empty input returns no rows, and other columns are ignored.
    """
    candidates = checkpoint(
        _find_candidates(documents, owner_column, repository_column)
    )
    value_counts = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    verdict = (
        when(
            (col("n_owners") >= min_example_owners)
            & (col("n_repositories") >= min_example_repositories),
            "example",
        )
        .when(col("is_placeholder"), "placeholder")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    spans = join_sized(
        candidates.drop("owner", "repository").distinct(), value_counts, ["value_hash"]
    )
    return (
        spans.withColumn("verdict", verdict)
        .filter(_is_base_kind(col("kind")) | col("verdict").isin("live", "shared"))
        .select(
            "doc_id",
            "text_key",
            "kind",
            "start",
            "end",
            "value_start",
            *value_counts.columns,
            "verdict",
        )
    )


def with_spans(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with its ``spans``, sorted by start, then ``SECRET_PATTERNS`` order."""
    rank = array_position(
        lit([secret_pattern.name for secret_pattern in SECRET_PATTERNS]), col("kind")
    ).alias("rank")
    span = struct(
        "start",
        rank,
        "kind",
        "end",
        "value_start",
        "verdict",
        _is_base_kind(col("kind")).alias("is_base"),
    )
    id_key = coalesce(col("doc_id").cast("long"), lit(0))
    spans_by_document = secrets.groupBy(id_key.alias("id_key"), "text_key").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    joined = left_join_as_struct(
        documents, {"id_key": id_key, "text_key": _text_key()}, spans_by_document
    )
    return joined.select("row", coalesce("spans", array()).alias("spans"))


def redact(
    documents: DataFrame,
    secrets: DataFrame,
    mask: str = MASK,
    length_column: str | None = None,
) -> DataFrame:
    """Replace the secret values in the given spans with ``mask``. Overlapping values share one mask.

    ``length_column`` is updated for redacted texts. Rows without spans (including null texts) and all
    other columns are unchanged. The cost scales with the text length plus the number of spans.
    """
    masked = when(size("spans") > 0, _mask_spans(col("row.text"), col("spans"), mask))
    updates = {"text": col("masked"), length_column: length("masked")}

    def build_output_column(name: str) -> Column:
        original = col("row")[name]
        return (
            coalesce(updates[name], original) if name in updates else original
        ).alias(name)

    return (
        with_spans(documents, secrets)
        .withColumn("masked", masked)
        .select(*map(build_output_column, documents.columns))
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the text segments outside the secret values, using the mask as the separator.

    With starts and ends sorted independently, each segment runs from an end to the next start; negative-length
    segments are dropped. Locating a code point requires a string scan, so segments are read from short blocks.
    """
    segment_starts = array_prepend(sort_array(spans["end"]), 0).alias("start")
    segment_ends = array_append(sort_array(spans["value_start"]), length(text)).alias(
        "end"
    )
    segments = F.filter(
        arrays_zip(segment_starts, segment_ends),
        lambda segment: segment["start"] <= segment["end"],
    )

    def extract_segment(blocks: Column, segment: Column) -> Column:
        first_block, last_block = (
            floor(segment[bound] / _BLOCK_LENGTH).cast("int")
            for bound in ("start", "end")
        )
        block_text = array_join(
            transform(
                sequence(first_block, last_block), lambda index: get(blocks, index)
            ),
            "",
        )
        return block_text.substr(
            segment["start"] % _BLOCK_LENGTH + 1, segment["end"] - segment["start"]
        )

    def join_segments(blocks: Column) -> Column:
        return array_join(
            transform(segments, lambda segment: extract_segment(blocks, segment)), mask
        )

    return bind_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_LENGTH}}}"), 0), join_segments
    )


def _find_candidates(
    documents: DataFrame, owner_column: str, repository_column: str
) -> DataFrame:
    """Return each candidate's offsets, owner and repository. Extraction only runs on texts that match the pattern."""
    text = col("text")
    texts = documents.select(
        col("doc_id").cast("long"),
        _text_key().alias("text_key"),
        col(owner_column).alias("owner"),
        col(repository_column).alias("repository"),
        text.cast("string"),
    )
    keys = ("doc_id", "text_key", "owner", "repository", "kind")
    matched_kinds = array(
        *(
            when(text.rlike(secret_pattern.pattern), secret_pattern.name)
            for secret_pattern in SECRET_PATTERNS
        )
    )
    texts_by_kind = (
        repartition_small_input(texts)
        .withColumn("kind", explode(matched_kinds))
        .filter(col("kind").isNotNull())
    )
    matches = coalesce(
        *(
            when(
                col("kind") == secret_pattern.name,
                _extract_matches(text, secret_pattern),
            )
            for secret_pattern in SECRET_PATTERNS
        )
    )
    value = col("found.value")
    match_metadata = texts_by_kind.select(
        *keys, posexplode(matches).alias("number", "found")
    ).select(
        *keys,
        "number",
        length("found.gap").alias("gap"),
        length("found.match").alias("length"),
        length(value).alias("value_length"),
        sha2(value, 256).alias("value_hash"),
        value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
        coalesce(
            *(
                when(
                    col("kind") == secret_pattern.name,
                    value.rlike(secret_pattern.required),
                )
                for secret_pattern in SECRET_PATTERNS
            )
        ).alias("passes"),
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = col("end")
    return (
        match_metadata.distinct()
        .withColumn(
            "end", F.sum(col("gap") + col("length")).over(cumulative_window).cast("int")
        )
        .filter("passes")
        .withColumns(
            {"start": end - col("length"), "value_start": end - col("value_length")}
        )
        .select(*keys, "start", "end", "value_start", "value_hash", "is_placeholder")
    )


def _extract_matches(text: Column, secret_pattern: SecretPattern) -> Column:
    """Return each match with its value and preceding gap. The trailing text has a null match and value."""
    return arrays_zip(
        split(text, secret_pattern.pattern).alias("gap"),
        regexp_extract_all(text, lit(secret_pattern.pattern), 0).alias("match"),
        regexp_extract_all(
            text, lit(secret_pattern.pattern), secret_pattern.group
        ).alias("value"),
    )


def _is_base_kind(kind: Column) -> Column:
    return kind.isin([secret_pattern.name for secret_pattern in BASE_PATTERNS])


def _text_key() -> Column:
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string"))
