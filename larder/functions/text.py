"""Trimming, tokenisation and substring matching. Whitespace always means ASCII whitespace."""

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_remove,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    concat_ws,
    contains,
    exists,
    greatest,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    zip_with,
)

from larder.functions.arrays import ColumnOrName, array_literal, bind_once, or_empty

WHITE_SPACE = " \t\n\x0b\f\r"

# Search terms are lowercase, so an uppercase separator prevents matches across field boundaries.
FIELD_SEPARATOR = "X"
# Longer word lists would bloat the query plan, so they are sent to the tasks as a set in a UDF closure.
_MAX_LITERALS = 5_000


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in ``trim`` leaves tabs and line breaks."""
    return btrim(text, lit(WHITE_SPACE))


def fill_null_text(text: ColumnOrName, default: str = "") -> Column:
    """Replace null text with ``default``."""
    return coalesce(text, lit(default))


def missing_as_null(text: Column) -> Column:
    """Convert empty strings and ``nan``, the missing-value placeholder in exports, to null."""
    return nullif(nullif(text, lit("")), lit("nan"))


def clean_value(text: ColumnOrName) -> Column:
    """Trim a raw value, returning null if the result is empty or ``nan``."""
    return missing_as_null(trim(text))


def clean_code(code: ColumnOrName) -> Column:
    """Clean a raw barcode, removing the ``.0`` suffix left by float conversion and preserving leading zeros."""
    return missing_as_null(regexp_replace(trim(code), r"\.0\z", ""))


def split_list(text: ColumnOrName) -> Column:
    """Split a comma-separated string into trimmed, non-empty items, in order. Returns null for null input."""
    return array_remove(transform(split(text, ","), trim), "")


def piece_count(text: ColumnOrName) -> Column:
    """Count the items in a comma-separated string, including empty ones. Returns null for null input."""
    return octet_length(text) - octet_length(replace(text, lit(","))) + 1


def clean_text(text: ColumnOrName) -> Column:
    """Lowercase the text, replace each run of characters outside a-z and 0-9 with one space, and trim."""
    return F.trim(
        regexp_replace(
            lower(fill_null_text(text)),
            f"[^{string.ascii_lowercase}{string.digits}]+",
            " ",
        )
    )


def letters_only(text: ColumnOrName) -> Column:
    """Lowercase the text and keep only a-z, commas and whitespace. Returns null for null input."""
    # Java matches an enumerated character class with one lookup, many times faster than ranges and escapes.
    return regexp_replace(lower(text), f"[^{string.ascii_lowercase},{WHITE_SPACE}]", "")


def words(*texts: ColumnOrName) -> Column:
    """Split the texts on whitespace into lowercase tokens, preserving punctuation."""
    return regexp_extract_all(lower(concat_ws(" ", *texts)), lit(r"\S+"), 0)


def word_runs(*texts: ColumnOrName) -> Column:
    """Extract lowercase tokens of two or more Unicode letters, numbers or underscores."""
    return regexp_extract_all(
        lower(concat_ws(" ", *texts)), lit(r"[\p{L}\p{N}_]{2,}"), 0
    )


def remove_words(tokens: Column, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    if len(stop_words) <= _MAX_LITERALS:
        return (
            F.filter(tokens, lambda token: ~token.isin(*stop_words))
            if stop_words
            else tokens
        )
    stop_word_set = frozenset(stop_words)

    @arrow_udf("array<string>")
    def remove_stop_words(batch: pa.Array) -> pa.Array:
        filtered_rows = [
            row and [token for token in row if token not in stop_word_set]
            for row in batch.to_pylist()
        ]
        return pa.array(filtered_rows, batch.type)

    return remove_stop_words(tokens)


def with_bigrams(tokens: ColumnOrName) -> Column:
    """Append space-joined bigrams to the token array."""
    num_bigrams = greatest(size(tokens) - 1, lit(0))
    left_tokens = F.slice(tokens, 1, num_bigrams)
    right_tokens = F.slice(tokens, 2, num_bigrams)
    return concat(
        tokens,
        zip_with(
            left_tokens, right_tokens, lambda left, right: concat(left, lit(" "), right)
        ),
    )


def build_search_text(*texts: ColumnOrName) -> Column:
    """Concatenate fields into lowercase text that contains a term if and only if a field does. Never returns null."""
    return concat_ws(FIELD_SEPARATOR, *(lower(text) for text in texts))


def build_search_text_from_tags(tags: ColumnOrName, *texts: ColumnOrName) -> Column:
    """Build search text like :func:`build_search_text` from a tag array and any additional fields."""
    return concat_ws(
        FIELD_SEPARATOR, normalize_tags(tags), *(lower(text) for text in texts)
    )


def normalize_tags(tags: ColumnOrName) -> Column:
    """Lowercase and deduplicate a tag array, dropping null elements."""
    return array_distinct(transform(array_compact(tags), lambda tag: lower(tag)))


def wanted(text: ColumnOrName) -> Column:
    """Normalise a request field to a search term. A blank field becomes an empty term, which matches any text."""
    return lower(trim(fill_null_text(text)))


def to_search_terms(texts: ColumnOrName) -> Column:
    """Convert an array of request values to search terms, dropping nulls and blanks but keeping duplicates."""
    return array_remove(transform(or_empty(texts), wanted), "")


def to_distinct_search_terms(texts: ColumnOrName) -> Column:
    """Convert an array of request values to sorted, distinct search terms."""
    return sort_array(array_distinct(to_search_terms(texts)))


def contained(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return the keywords that occur as substrings of the text, in ``keywords`` order."""
    keyword_array = array_literal(keywords)
    if not any(keywords):
        return keyword_array
    return bind_once(
        fill_null_text(text),
        lambda value: F.filter(keyword_array, lambda keyword: contains(value, keyword)),
    )


def contains_any(text: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any of the keywords. Never returns null, and is much faster than a regex."""
    if not keywords:
        return lit(False)
    keyword_array = array_literal(keywords)
    return bind_once(
        fill_null_text(text),
        lambda value: exists(keyword_array, lambda keyword: contains(value, keyword)),
    )


def contains_none(text: ColumnOrName, terms: ColumnOrName) -> Column:
    """Check that the text contains none of the terms in an array column."""
    return ~exists(terms, lambda term: contains(text, term))


def is_allowed(value: ColumnOrName, allowlist: ColumnOrName) -> Column:
    """Check whether the value is in the allowlist array. An empty allowlist matches every value."""
    return (size(allowlist) == 0) | array_contains(allowlist, fill_null_text(value))
