"""Full-text search over an inverted index, scored by BM25 (Robertson and Zaragoza, 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    lit,
    log,
    lower,
    map_concat,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from larder.functions.arrays import ColumnOrName, dot_product, map_from_keys
from larder.functions.stemming import fold_accents, stem_words
from larder.functions.text import (
    fill_null_text,
    build_search_text,
    build_search_text_from_tags,
    trim,
    wanted,
    remove_words,
    word_runs,
)
from larder.operators import restrictions
from larder.operators.filters import NUTRIENT_BOUNDS
from larder.operators.tfidf import SEARCH_FIELDS, term_counts
from larder.scale.batch import RequestBatch
from larder.scale.joins import join_sized, join_skewed, estimate_row_bytes
from larder.scale.settings import get_task_count
from larder.scale.substring import SubstringSearch
from larder.scale.term_search import SearchFilter, match_all_terms, rank_by_terms
from larder.scale.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    repartition_small_input,
)

# Term frequency saturation (k1) and document length normalization (b).
BM25_K1, BM25_B = 1.2, 0.75
DEFAULT_RESULTS = 20
_SMALL_BATCH_MAX_BYTES = 2_000

# Query syntax: a quoted phrase or a single word, negated by a minus sign at the start of a word.
_QUERY_TOKEN_PATTERN = r'(?:(?<!\S)-)?"[^"]*"|[^\s"]+'
_CURLY_QUOTES = "“”„"


def plain_tokens(stop_words: Sequence[str], *texts: ColumnOrName) -> Column:
    """Tokenize the texts into lowercase, unstemmed words, removing stop words."""
    return remove_words(word_runs(*texts), stop_words)


def stemmed_tokens(stop_words: Sequence[str], *texts: ColumnOrName) -> Column:
    """Tokenize and stem the texts, removing accents and stop words."""
    tokens = plain_tokens(stop_words, fold_accents(lower(concat_ws(" ", *texts))))
    return array_remove(split(stem_words(array_join(tokens, " ")), " "), "")


def tokenize_products(
    products: DataFrame, stop_words: Sequence[str], stemmed: bool
) -> DataFrame:
    """Return each product's ``code`` and the ``tokens`` to index it by."""
    tokens = (stemmed_tokens if stemmed else plain_tokens)(stop_words, *SEARCH_FIELDS)
    return products.select("code", tokens.alias("tokens"))


@dataclass(frozen=True)
class TextIndex:
    """Inverted index: ``postings`` (term, code, term_count, product_length), document ``lengths`` and corpus totals."""

    postings: DataFrame
    lengths: DataFrame
    product_count: int
    token_count: int
    stop_words: Sequence[str]
    stemmed: bool

    @classmethod
    def build(
        cls, products: DataFrame, stop_words: Sequence[str], stemmed: bool = False
    ) -> TextIndex:
        """Index product name, ingredients, categories and brands with equal weight."""
        tokenized = checkpoint(
            tokenize_products(repartition_small_input(products), stop_words, stemmed)
        )
        postings, lengths = _postings_and_lengths(tokenized)
        product_count, token_count = lengths.select(
            count("*"), F.sum("product_length")
        ).first()
        return cls(
            postings, lengths, product_count, token_count or 0, stop_words, stemmed
        )

    def changes_for(self, products: DataFrame) -> DataFrame:
        """Tokenize new or updated products without reading any of the index's tables."""
        return tokenize_products(products, self.stop_words, self.stemmed)

    def with_changes(self, changes: DataFrame) -> TextIndex:
        """Return a new index with the output of :meth:`changes_for` upserted, equivalent to a full rebuild."""
        changes, metrics = checkpoint_with_metrics(
            changes, bytes=F.sum(estimate_row_bytes(changes.select("code")))
        )
        changed_codes = changes.select("code", lit(True).alias("is_replaced"))

        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unchanged = join_sized(
                existing, changed_codes, ["code"], metrics["bytes"], "left"
            ).filter(col("is_replaced").isNull())
            return unchanged.select(*updates.columns).union(updates)

        postings, lengths = map(
            upsert, (self.postings, self.lengths), _postings_and_lengths(changes)
        )
        product_count, token_count = lengths.select(
            count("*"), F.sum("product_length")
        ).first()
        return TextIndex(
            postings,
            lengths,
            product_count,
            token_count or 0,
            self.stop_words,
            self.stemmed,
        )

    def terms_of(self, query: ColumnOrName) -> Column:
        """Return the query's distinct terms, tokenized the same way as the indexed text."""
        return _sorted_distinct(
            (stemmed_tokens if self.stemmed else plain_tokens)(self.stop_words, query)
        )

    def with_frequencies(self) -> DataFrame:
        """Return the postings with each term's document frequency, ``df``."""
        return join_skewed(
            self.postings, _document_frequencies(self.postings), ["term"]
        )

    def impacts(self, batch: RequestBatch, terms: ColumnOrName = "terms") -> DataFrame:
        """Return a map of matched term to BM25 score for each product containing any of the batch's query terms."""
        query_terms = batch.forms.select(explode(terms).alias("term")).distinct()
        postings = self.postings.drop("df")
        if batch.total_bytes <= _SMALL_BATCH_MAX_BYTES:
            # An IN filter is pushed down to the files of a stored index, which are sorted by term.
            postings = postings.filter(
                col("term").isin([row.term for row in query_terms.collect()])
            )
        postings = checkpoint(
            join_sized(postings, query_terms, ["term"], batch.total_bytes)
        )
        doc_freq = col("df")
        term_freq = col("term_count")
        idf = log(1 + (self.product_count - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = col("product_length") * (
            self.product_count / max(self.token_count, 1)
        )
        score = (
            idf
            * (BM25_K1 + 1)
            * term_freq
            / (term_freq + BM25_K1 * (1 - BM25_B + BM25_B * relative_length))
        )
        return (
            join_sized(
                postings, _document_frequencies(postings), ["term"], batch.total_bytes
            )
            .repartition(get_task_count(postings), "code")
            .groupBy("code")
            .agg(map_from_entries(collect_list(struct("term", score))).alias("impacts"))
        )


def _postings_and_lengths(tokenized: DataFrame) -> tuple[DataFrame, DataFrame]:
    with_lengths = tokenized.withColumn("product_length", size("tokens"))
    postings = term_counts(with_lengths).select(
        "term", "code", "term_count", "product_length"
    )
    return postings, with_lengths.select("code", "product_length")


def _document_frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(count("*").alias("df"))


def _sorted_distinct(tokens: Column) -> Column:
    return sort_array(array_distinct(tokens))


def _exact_or_wildcard_scopes(value: Column) -> Column:
    """Return the filter values that match a product: its exact value and the empty-string wildcard."""
    return array_distinct(array(lit(""), value))


def _rank_by_relevance(
    batch: RequestBatch,
    index: TextIndex,
    candidates: DataFrame,
    search_filter: SearchFilter,
    scopes: Sequence[str],
) -> DataFrame:
    def score_pairs(pairs: DataFrame) -> DataFrame:
        return pairs.filter(search_filter.test).withColumn(
            "score", dot_product("weights", "impacts")
        )

    candidates = candidates.select(
        "code",
        "impacts",
        *(f"{scope}_hits" for scope in scopes),
        *search_filter.columns,
    )
    return rank_by_terms(batch, candidates, score_pairs, search_filter, scopes)


def _build_quick_search_batch(
    requests: DataFrame, terms: Column, search_filter: SearchFilter
) -> RequestBatch:
    exact_match_fields = {
        name: trim(fill_null_text(name)) for name in ("category", "grade")
    }
    return RequestBatch.of(
        requests,
        {
            "terms": terms,
            **exact_match_fields,
            "brand": wanted("brand"),
            **search_filter.form,
        },
        DEFAULT_RESULTS,
        derived={"weights": map_from_keys("terms", 1.0)},
    )


def _run_quick_search(
    batch: RequestBatch,
    products: DataFrame,
    index: TextIndex,
    terms: Column,
    search_filter: SearchFilter,
    **searches: SubstringSearch,
) -> DataFrame:
    brand_search = SubstringSearch(build_search_text("brands"), array("brand"))
    candidates = (
        batch.with_hits(
            repartition_small_input(products), brand_hits=brand_search, **searches
        )
        .withColumn(
            "category_hits", _exact_or_wildcard_scopes(fill_null_text("main_category"))
        )
        .withColumn(
            "grade_hits", _exact_or_wildcard_scopes(fill_null_text("nutriscore_grade"))
        )
        .join(index.impacts(batch, terms), "code")
    )
    ranked = _rank_by_relevance(
        batch, index, candidates, search_filter, ["category", "grade", "brand"]
    )
    return batch.answer(ranked, "code", "score")


def fulltext_search(
    requests: DataFrame, products: DataFrame, index: TextIndex
) -> DataFrame:
    """Return the most relevant products for each query, matching any of its terms.

    ``grade`` and ``category`` must equal the product's grade and main category exactly, and
    ``brand`` must be a substring of its brands.
    """
    search_filter = SearchFilter()
    batch = _build_quick_search_batch(
        requests, index.terms_of("query_text"), search_filter
    )
    return _run_quick_search(batch, products, index, col("terms"), search_filter)


def phrase_search(
    requests: DataFrame, products: DataFrame, index: TextIndex
) -> DataFrame:
    """Extend :func:`fulltext_search` with ``"phrases"``, ``-words`` and ``-"phrases"``. Intended for a stemmed index.

    A product must contain every phrase and none of the negated words or phrases. Phrases match within a single
    field, unstemmed and ignoring case and accents. A query with only negations returns no results.
    """

    def extract_matches(pattern: str) -> Column:
        return _sorted_distinct(
            array_remove(
                transform("parts", lambda part: regexp_extract(part, pattern, 1)), ""
            )
        )

    def extract_phrases(pattern: str) -> Column:
        return transform(extract_matches(pattern), fold_accents)

    search_filter = SearchFilter(
        form={
            "phrases": extract_phrases(r'\A"([^"]*)"'),
            "banned_phrases": extract_phrases(r'\A-"([^"]*)"'),
            "banned_terms": index.terms_of(extract_matches(r'\A-([^"]+)')),
        },
        product={"phrase_hits": col("phrase_hits")},
        test=forall("phrases", lambda phrase: array_contains("phrase_hits", phrase))
        & ~arrays_overlap("banned_phrases", "phrase_hits")
        & ~arrays_overlap("banned_terms", map_keys("impacts")),
    )
    query = translate(wanted("query_text"), _CURLY_QUOTES, '"' * len(_CURLY_QUOTES))
    requests = requests.withColumn(
        "parts", regexp_extract_all(query, lit(_QUERY_TOKEN_PATTERN), 0)
    )
    batch = _build_quick_search_batch(
        requests, index.terms_of(extract_matches(r"(?s)\A([^-].*)")), search_filter
    )
    phrase_matcher = SubstringSearch(
        fold_accents(build_search_text(*SEARCH_FIELDS)),
        concat("phrases", "banned_phrases"),
    )
    return _run_quick_search(
        batch,
        products,
        index,
        concat("terms", "banned_terms"),
        search_filter,
        phrase_hits=phrase_matcher,
    )


def faceted_search(
    requests: DataFrame, products: DataFrame, index: TextIndex
) -> DataFrame:
    """Return products matching each request's country, grade, category, brand and nutrient filters.

    Results are ranked by relevance if there is a query, otherwise ordered by code with a null score.
    Requests with every field blank return no results.
    """
    scopes = ["country", "category", "grade", "brand"]
    has_criteria = trim(concat_ws("", "query_text", *scopes, *NUTRIENT_BOUNDS)) != ""
    search_filter = restrictions.nutrient_restriction()
    batch = RequestBatch.of(
        requests.filter(has_criteria),
        {
            "has_query": wanted("query_text") != "",
            "terms": index.terms_of("query_text"),
            **{scope: wanted(scope) for scope in scopes},
            **search_filter.form,
        },
        DEFAULT_RESULTS,
        derived={
            "weights": when(col("has_query"), map_from_keys("terms", 1.0)).otherwise(
                match_all_terms()
            )
        },
    )
    candidates = (
        batch.with_hits(
            repartition_small_input(products),
            country_hits=SubstringSearch(
                build_search_text_from_tags("countries_tags"), array("country")
            ),
            category_hits=SubstringSearch(
                build_search_text("main_category"), array("category")
            ),
            brand_hits=SubstringSearch(build_search_text("brands"), array("brand")),
        )
        .withColumn(
            "grade_hits",
            _exact_or_wildcard_scopes(build_search_text("nutriscore_grade")),
        )
        .join(index.impacts(batch), "code", "left")
        .withColumn(
            "impacts",
            coalesce(map_concat("impacts", match_all_terms()), match_all_terms()),
        )
    )
    ranked = _rank_by_relevance(batch, index, candidates, search_filter, scopes)
    return batch.answer(
        ranked, "code", when(col("has_query"), col("score")).alias("score")
    )
