"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones. The magnitude depends on how often tokens with that name and
zone occur in the main text of labelled pages: a paragraph tag in an article and a word in a menu both score
close to zero. A single linear scan then finds the contiguous span of tokens with the highest total score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from larder.llm.frames import sample_by_hash
from larder.llm.html_tokens import (
    ARTICLE,
    BESIDE,
    BLOCKS,
    FURNITURE,
    NAMED,
    PLAIN,
    Token,
    tokenize,
)
from larder.llm.tasks import Batches, map_batches, apply_text_udf, sanitize_utf8
from larder.scale.settings import get_core_count
from larder.scale.workspace import checkpoint, repartition_small_input

MAX_TRAINING_PAGES = 2_000

# Block elements typically used for prose.
_PROSE_TAGS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 p pre".split())
_LIST_TAGS = frozenset(
    "caption dd dl dt figcaption figure li ol tbody td th thead tr ul".split()
)
# Rough prior probabilities of being main text, by zone: (word, link word, prose tag, list tag, other block tag).
_PRIORS = {
    ARTICLE: (0.95, 0.95, 0.95, 0.95, 0.95),
    NAMED: (0.8, 0.02, 0.9, 0.8, 0.2),
    PLAIN: (0.6, 0.02, 0.9, 0.7, 0.02),
    BESIDE: (0.001, 0.001, 0.5, 0.5, 0.02),
    FURNITURE: (0.001, 0.001, 0.5, 0.5, 0.5),
}
# Smoothing pseudo-count: a feature's prior carries the weight of this many labelled observations.
_PRIOR_WEIGHT = 20
_WHITE_SPACE = re.compile(r"[ \t-\r]+")

Feature = tuple[str, str]


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the ``[start, end)`` range of the first maximum-sum subarray; empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = (start, index + 1)
            best_sum = running_sum
    return best_span


def label_by_markup(pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES) -> DataFrame:
    """Sample up to ``max_pages`` pages by hash and return their ``html`` with a ``main_text`` label.

    The label is taken from the page's article markup, if any, so a crawl needs no manual labelling.
    """

    def extract_article_texts(html_batch: pa.StringArray) -> pa.Array:
        articles = (
            [token for token in tokenize(html) if token.zone == ARTICLE]
            for html in html_batch.to_pylist()
        )
        return pa.array(
            ["\n".join(_extract_block_texts(tokens).values()) for tokens in articles],
            pa.string(),
        )

    keyed = pages.select(xxhash64("html").alias("key"), "html").dropna()
    sampled_keys = sample_by_hash(
        checkpoint(keyed.select("key").distinct()), max_pages, "key"
    )
    sample = (
        keyed.join(broadcast(sampled_keys), "key")
        .distinct()
        .repartition(get_core_count(pages), "key")
    )
    return sample.select(
        "html",
        apply_text_udf(sample, extract_article_texts, "string", "html").alias(
            "main_text"
        ),
    )


@dataclass(frozen=True)
class Extractor:
    """Main text extractor. ``counts`` maps each token feature to its (main text, total) counts in labelled pages."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, labelled_pages: DataFrame) -> "Extractor":
        """Count token features over all rows of ``html`` and ``main_text`` (one block per line).

        A page is skipped if either column is null or no line of ``main_text`` matches a block. Unseen features
        fall back to weights from a rough prior.
        """

        def count_features(batches: Batches) -> Batches:
            counts: Counter[tuple[str, str, bool]] = Counter()
            for batch in batches:
                for html, main_text in zip(*batch.to_pydict().values()):
                    _update_feature_counts(
                        tokenize(html), set(main_text.split("\n")), counts
                    )
            if counts:
                yield pa.record_batch(
                    [*zip(*counts), list(counts.values())],
                    ["name", "zone", "is_main", "count"],
                )

        pages = labelled_pages.select(
            sanitize_utf8("html"), sanitize_utf8("main_text")
        ).dropna()
        partial_counts = map_batches(
            pages,
            count_features,
            "name string, zone string, is_main boolean, count long",
        )
        main_count_col = F.sum(col("count") * col("is_main").cast("int"))
        totals = partial_counts.groupBy("name", "zone").agg(
            main_count_col, F.sum("count")
        )
        return cls(
            {
                (name, zone): (main_count, total_count)
                for name, zone, main_count, total_count in totals.collect()
            }
        )

    def weight(self, feature: Feature) -> float:
        """Return the score for one occurrence of ``feature``: positive for a word, negative for a tag."""
        main_count, total_count = self.counts.get(feature, (0, 0))
        probability = (main_count + _PRIOR_WEIGHT * _prior_probability(*feature)) / (
            total_count + _PRIOR_WEIGHT
        )
        return (
            -math.log1p(-probability)
            if feature[0] in ("text", "link")
            else math.log(probability)
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main text extracted from each row's full ``html``.

        Blocks are trimmed and joined by newlines, with whitespace collapsed and character references decoded.
        Boilerplate inside the best span, such as an advert between paragraphs, is removed. A null page or one
        without main text yields an empty string. Ties between spans go to the first.
        Rows are processed independently, so duplicates get the same result and empty input gives empty output.
        An existing ``text`` column is overwritten; other columns pass through.
        """

        def extract_main_texts(html_batch: pa.StringArray) -> pa.Array:
            cached_weight, texts = cache(self.weight), []
            for html in html_batch.to_pylist():
                tokens = tokenize(html)
                start, end = find_max_subarray(
                    cached_weight(_token_feature(token)) * _token_size(token)
                    for token in tokens
                )
                main_blocks = (
                    range(tokens[start].block, tokens[end - 1].block + 1)
                    if end
                    else range(0)
                )
                texts.append(
                    "\n".join(
                        _extract_block_texts(
                            token for token in tokens if token.block in main_blocks
                        ).values()
                    )
                )
            return pa.array(texts, pa.string())

        return repartition_small_input(pages).withColumn(
            "text", apply_text_udf(pages, extract_main_texts, "string", "html")
        )


def _token_feature(token: Token) -> Feature:
    """Return the token's (name, zone) feature. Inline and unknown tags share one name to bound the model size."""
    return (
        token.name if token.text is not None or token.name in BLOCKS else "inline"
    ), token.zone


def _token_size(token: Token) -> int:
    return 1 if token.text is None else len(token.text.split())


def _prior_probability(name: str, zone: str) -> float:
    """Return a rough prior probability that a token is part of the main text."""
    category_matches = (
        name == "text",
        name == "link",
        name == "inline" or name in _PROSE_TAGS,
        name in _LIST_TAGS,
        True,
    )
    return _PRIORS[zone][category_matches.index(True)]


def _extract_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Map each block index to its text, excluding boilerplate and empty blocks."""
    text_tokens = (
        token for token in tokens if token.text is not None and token.zone != FURNITURE
    )
    blocks = (
        (block, "".join(token.text for token in group))
        for block, group in groupby(text_tokens, lambda token: token.block)
    )
    return {
        block: line
        for block, text in blocks
        if (line := _WHITE_SPACE.sub(" ", text).strip(" "))
    }


def _update_feature_counts(
    tokens: Sequence[Token],
    main_lines: set[str],
    counts: Counter[tuple[str, str, bool]],
) -> None:
    main_blocks = [
        block
        for block, line in _extract_block_texts(tokens).items()
        if line in main_lines
    ]
    for token in tokens if main_blocks else ():
        is_main = main_blocks[0] <= token.block <= main_blocks[-1] and (
            token.text is None or token.zone != FURNITURE
        )
        counts[*_token_feature(token), is_main] += _token_size(token)
