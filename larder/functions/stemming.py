"""Accent folding and light English stemming, so that a search for "creme" matches accented and plural forms."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    translate,
    when,
)

from larder.functions.arrays import ColumnOrName, bind_once

# Maps each accented lowercase Latin letter to its ASCII base letter.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x1F00))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}
_LIGATURES = {"œ": "oe", "æ": "ae", "ß": "ss"}

_WORD_END = r"(?![\p{L}\p{N}_])"
# Suffix patterns and replacements, applied in order: plurals, participles, doubled consonants, final e and y.
# Based on the inflection steps of the Porter stemmer (1980); derivational suffixes are not stripped.
_SUFFIX_RULES = (
    ("s(?<=[a-z]{2}[a-rtv-z]s)", ""),
    ("ied", "i"),
    ("ed(?<=[aeiouy][a-z]{0,3}[a-df-z]ed)", ""),
    ("ing(?<=[aeiouy][a-z]{0,4}ing)", ""),
    (r"([bdfgmnprt])\1", "$1"),
    ("e(?<=[a-z]{3})", ""),
    ("y(?<=[a-z]{3})", "i"),
)


def fold_accents(lowered_text: ColumnOrName) -> Column:
    """Strip precomposed and combining accents from lowercase text and expand ligatures."""

    def strip_accents(text: Column) -> Column:
        folded = translate(
            text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
        )
        for ligature, replacement in _LIGATURES.items():
            folded = replace(folded, lit(ligature), lit(replacement))
        is_ascii = octet_length(text) == length(text)
        return when(is_ascii, text).otherwise(regexp_replace(folded, r"\p{Mn}+", ""))

    return bind_once(lowered_text, strip_accents)


def stem_words(lowered_text: ColumnOrName) -> Column:
    """Stem each English word in lowercase text so that its inflected forms match."""
    for suffix, replacement in _SUFFIX_RULES:
        lowered_text = regexp_replace(lowered_text, suffix + _WORD_END, replacement)
    return lowered_text
