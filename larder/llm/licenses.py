"""Detect each file's licence from its own notice, falling back to the nearest ancestor licence file.

Notices and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors of unigrams and
bigrams. Inheritance is resolved by joining each directory's ancestors to the directories containing a licence file.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
)

from larder.llm.frames import materialize
from larder.llm.license_templates import PROPRIETARY, standard_templates
from larder.llm.tasks import apply_text_udf
from larder.scale.joins import join_sized
from larder.scale.workspace import repartition_small_input

MIN_SIMILARITY = 0.6
UNRECOGNISED = "NOASSERTION"

# Keywords indicating that a line may be part of a legal notice.
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]e|copyright|rights reserved|permission|redistribut|warrant|\bliab(le|ility)"
    r"|public domain|creative commons|\bcc[ -]?(by|0)"
)
# Keyword lines at most this many lines apart are grouped into one notice.
_NOTICE_GAP = 6
_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[sc]e|copying)([-_.](?!(py|js|ts|go|rs|c|h|cpp|java|rb|php|json)$).*)?$"
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
_SENTENCE_END = re.compile(r"\.\s+(?=\D)")
_MATCH_TYPE = pa.struct({"license": pa.string(), "similarity": pa.float64()})


class TemplateIndex:
    """Inverted index over the L2-normalised TF-IDF vectors of licence templates.

    IDF is computed over licences, so a match does not depend on the rest of the corpus.
    """

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        doc_freqs = Counter(
            term
            for texts in templates.values()
            for term in set().union(*map(_count_terms, texts))
        )
        self._rarity = {
            term: 1 + math.log(len(templates) / count)
            for term, count in doc_freqs.items()
        }
        self._names = [name for name, texts in sorted(templates.items()) for _ in texts]
        postings = defaultdict(list)
        for template_id, text in enumerate(
            text for _, texts in sorted(templates.items()) for text in texts
        ):
            for term, weight in self._vector(text).items():
                postings[term].append((template_id, weight))
        self._postings = {
            term: tuple(map(np.array, zip(*entries)))
            for term, entries in postings.items()
        }

    def closest(self, passage: str) -> tuple[str, float]:
        """Return the best-matching licence and its cosine similarity, breaking ties by name."""
        similarities = np.zeros(len(self._names))
        for term, weight in self._vector(passage).items():
            if term in self._postings:
                template_ids, weights = self._postings[term]
                similarities[template_ids] += weight * weights
        best_idx = int(np.argmax(similarities.round(9)))
        return self._names[best_idx], round(similarities[best_idx], 9)

    def match(self, texts: pa.StringArray, min_similarity: float) -> pa.StructArray:
        """Return the best match among each text's passages, if it reaches ``min_similarity``.

        Open licences often include "All rights reserved", so a proprietary match is used only as a fallback.
        """
        cached_closest = cache(self.closest)
        matches: list[tuple[str | None, float | None]] = [(None, None)] * len(texts)
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, _LICENSE_KEYWORD_PATTERN)
        ):
            hits = [
                hit
                for hit in map(
                    cached_closest, _iter_candidate_passages(texts[row].as_py())
                )
                if hit[1] >= min_similarity
            ]
            matches[row] = max(
                hits,
                key=lambda hit: (hit[0] != PROPRIETARY, hit[1]),
                default=(None, None),
            )
        return pa.array(matches, _MATCH_TYPE)

    def _vector(self, text: str) -> dict[str, float]:
        """Build a unit TF-IDF vector. Out-of-vocabulary terms, such as the holder's name, get the minimum IDF."""
        weights = {
            term: (1 + math.log(count)) * self._rarity.get(term, 1)
            for term, count in _count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence of each file, given its ``doc_id``, ``repository``, ``path`` and ``text``.

    Returns the first three columns plus ``license``, ``similarity``, ``origin`` and ``license_path``, the file
    that declares the licence. The origin is ``notice`` for a match anywhere in the file's own text,
    ``license_file`` for a file named like LICENSE or COPYING, and ``inherited`` for the nearest such file in the
    same or an ancestor directory. All four are null if no licence is found. An empty or unmatched licence file
    yields ``NOASSERTION`` and overrides those in ancestor directories. If a directory has several licence
    files, the highest similarity wins, with ties broken by path.

    Null text is treated as empty. Rows with a null repository or path are excluded from inheritance.
    Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    index = TemplateIndex(templates or standard_templates())
    match = apply_text_udf(
        files,
        lambda texts: index.match(texts, min_similarity),
        "license string, similarity double",
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    dir_parts = F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0)))
    directory = concat(array(col("repository").cast("string")), dir_parts)
    is_license_file = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )
    name = coalesce(match["license"], when(is_license_file, UNRECOGNISED))
    own_license = struct(
        name.alias("license"),
        match["similarity"].alias("similarity"),
        col("path").alias("license_path"),
    )
    matched = materialize(
        repartition_small_input(
            files.select("doc_id", "repository", "path", "text")
        ).select(
            "doc_id",
            "repository",
            "path",
            when(col("repository").isNotNull(), directory).alias("directory"),
            is_license_file.alias("is_license_file"),
            when(name.isNotNull(), own_license).alias("own"),
        ),
        "license-matches",
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("own").isNotNull(), "notice")
        .when(col("above").isNotNull(), "inherited")
    )
    return (
        join_sized(
            matched, _find_nearest_license_files(matched), ["directory"], how="left"
        )
        .withColumns({"origin": origin, "found": coalesce("own", "above")})
        .select(
            "doc_id",
            "repository",
            "path",
            "found.license",
            "found.similarity",
            "origin",
            "found.license_path",
        )
    )


def _find_nearest_license_files(matched: DataFrame) -> DataFrame:
    """Map each ``directory`` (repository plus path segments) to the nearest licence file in or ``above`` it, if any."""
    sort_key = struct(-coalesce("own.similarity", lit(0.0)), "path", "own.license")
    by_directory = matched.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    dir_licenses = by_directory.agg(min_by("own", sort_key).alias("own"))
    exploded_depth = explode(sequence(lit(1), array_size("directory")))
    depths = matched.select("directory").distinct().withColumn("depth", exploded_depth)
    ancestors = depths.withColumn("ancestor", F.slice("directory", 1, col("depth")))
    return (
        join_sized(ancestors, dir_licenses, ["ancestor"])
        .groupBy("directory")
        .agg(max_by("own", "depth").alias("above"))
    )


def _count_terms(text: str) -> Counter[str]:
    words = _WORD.findall(text.lower().replace("licence", "license"))
    return Counter([*words, *map(" ".join, pairwise(words))])


def _iter_candidate_passages(text: str) -> Iterator[str]:
    """Yield each full notice, then each keyword line alone, joined with the next line, and split into sentences."""
    lines = text.split("\n")
    hit_indices = [
        idx
        for idx, line in enumerate(lines)
        if re.search(_LICENSE_KEYWORD_PATTERN, line)
    ]
    for notice in (
        np.split(hit_indices, np.flatnonzero(np.diff(hit_indices) > _NOTICE_GAP) + 1)
        if hit_indices
        else ()
    ):
        yield " ".join(lines[max(notice[0] - 1, 0) : notice[-1] + _NOTICE_GAP // 2])
    for idx in hit_indices:
        yield lines[idx]
        yield " ".join(lines[idx : idx + 2])
        yield from _SENTENCE_END.split(lines[idx])
