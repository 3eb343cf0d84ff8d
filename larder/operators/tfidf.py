"""TF-IDF models. Fitting is one aggregation; applying a model needs no shuffle and works on streams."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    unwrap_udt,
    when,
)

from larder.functions.arrays import array_literal
from larder.functions.text import (
    letters_only,
    with_bigrams,
    remove_words,
    word_runs,
    words,
)
from larder.scale.ranking import first_rows
from larder.scale.workspace import repartition_small_input
from larder.sources.files import create_local_df

# Words too common on food labels to tell products apart.
FOOD_STOP_WORDS = (
    "water",
    "salt",
    "sugar",
    "contains",
    "may",
    "contain",
    "product",
    "food",
    "ingredients",
    "natural",
    "artificial",
    "flavor",
    "flavour",
    "color",
    "colour",
)


def english_stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words, for callers without a custom list."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def stop_word_list(stop_words: DataFrame) -> tuple[str, ...]:
    """Collect the distinct words of a stop word table. Models fitted with them store them in their settings."""
    return tuple(
        sorted(set(stop_words.select("word").dropna().toArrow()["word"].to_pylist()))
    )


@dataclass(frozen=True)
class TfidfSettings:
    """Input fields, vocabulary selection and term weighting for a TF-IDF model.

    A term's weight is ``count_factor * count * (ln((N + 1) / (df + 1)) + idf_offset)``.
    """

    fields: Sequence[str]
    max_terms: int
    min_df: int = 1
    max_df_share: float = 1.0
    keep_punctuation: bool = True
    bigrams: bool = False
    stop_words: Sequence[str] = ()
    count_factor: int = 1
    idf_offset: float = 0.0
    normalize: bool = False

    def tokenize(self, documents: DataFrame) -> DataFrame:
        """Tokenize each row's combined text fields into a ``tokens`` column."""
        tokenizer = words if self.keep_punctuation else word_runs
        documents = documents.withColumn(
            "tokens", remove_words(tokenizer(*self.fields), self.stop_words)
        )
        return (
            documents.withColumn("tokens", with_bigrams("tokens"))
            if self.bigrams
            else documents
        )

    def fit(self, documents: DataFrame, stop_words: Sequence[str] = ()) -> TfidfModel:
        """Select the most frequent terms, breaking ties by code point. At most ``max_terms`` rows are collected."""
        settings = replace(self, stop_words=(*self.stop_words, *stop_words))
        document_count = documents.count()
        # Prepending a row's distinct tokens to its full token list gives document and term frequencies in one pass.
        exploded = (
            settings.tokenize(repartition_small_input(documents))
            .withColumn("once", array_distinct("tokens"))
            .select(
                size("once").alias("kinds"),
                posexplode(concat("once", "tokens")).alias("at", "term"),
            )
        )
        in_distinct_prefix = col("at") < col("kinds")
        eligible_terms = (
            exploded.groupBy("term")
            .agg(
                (count_if(~in_distinct_prefix) * self.count_factor).alias(
                    "occurrences"
                ),
                count_if(in_distinct_prefix).alias("df"),
            )
            .filter(col("df").between(self.min_df, self.max_df_share * document_count))
        )
        top_terms = first_rows(
            eligible_terms, [desc("occurrences"), "term"], self.max_terms
        ).collect()
        return TfidfModel(
            settings,
            document_count,
            terms=[row.term for row in top_terms],
            occurrences=[row.occurrences for row in top_terms],
            document_frequencies=[row.df for row in top_terms],
        )


CONTENT_FIELDS = ("product_name", "main_category", "ingredients_text")
SEARCH_FIELDS = ("product_name", "ingredients_text", "categories", "brands")

INGREDIENT_TFIDF_SETTINGS = TfidfSettings(
    ("ingredients_text",), max_terms=5_000, min_df=5
)
# The content text repeats its three fields, so every occurrence counts twice.
CONTENT_TFIDF_SETTINGS = TfidfSettings(
    CONTENT_FIELDS,
    max_terms=2_000,
    min_df=3,
    max_df_share=0.8,
    stop_words=FOOD_STOP_WORDS,
    count_factor=2,
)
SERVING_TFIDF_SETTINGS = TfidfSettings(
    SEARCH_FIELDS,
    max_terms=5_000,
    keep_punctuation=False,
    bigrams=True,
    idf_offset=1.0,
    normalize=True,
)
EXPORT_TFIDF_SETTINGS = replace(
    SERVING_TFIDF_SETTINGS,
    fields=CONTENT_FIELDS,
    min_df=3,
    max_df_share=0.8,
    bigrams=False,
)


@dataclass(frozen=True)
class TfidfModel:
    """A fitted vocabulary, most frequent term first."""

    settings: TfidfSettings
    document_count: int
    terms: Sequence[str]
    occurrences: Sequence[int]
    document_frequencies: Sequence[int]

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> TfidfModel:
        """Deserialize a model from the output of ``dataclasses.asdict``."""
        return cls(**{**data, "settings": TfidfSettings(**data["settings"])})

    @property
    def idf(self) -> list[float]:
        """The inverse document frequency of each term."""
        offset = self.settings.idf_offset
        return [
            math.log((self.document_count + 1) / (doc_freq + 1)) + offset
            for doc_freq in self.document_frequencies
        ]

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Return the terms with their index, counts and inverse document frequency."""
        term_stats = zip(
            self.terms, self.occurrences, self.document_frequencies, self.idf
        )
        rows = (
            {
                "term": term,
                "term_index": index,
                "occurrences": occurrences,
                "df": doc_freq,
                "idf": idf,
            }
            for index, (term, occurrences, doc_freq, idf) in enumerate(term_stats)
        )
        return create_local_df(
            spark,
            rows,
            "term string, term_index int, occurrences long, df long, idf double",
        )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add ``tokens`` and each row's sparse vector, as ascending ``term_indices`` and their ``term_weights``."""
        documents = self.settings.tokenize(documents)
        if not self.terms:
            empty_vector = {
                "term_indices": array_literal([], "int"),
                "term_weights": array_literal([], "double"),
            }
            return documents.withColumns(empty_vector)
        scaling_vector = Vectors.dense(
            [idf * self.settings.count_factor for idf in self.idf]
        )
        documents = (
            self._counter(documents.sparkSession)
            .setInputCol("tokens")
            .setOutputCol("_counts")
            .transform(documents)
        )
        documents = ElementwiseProduct(
            scalingVec=scaling_vector, inputCol="_counts", outputCol="_weights"
        ).transform(documents)
        if self.settings.normalize:
            documents = Normalizer(inputCol="_weights", outputCol="_unit").transform(
                documents
            )
        return (
            documents.withColumn(
                "_sparse",
                unwrap_udt("_unit" if self.settings.normalize else "_weights"),
            )
            .withColumns(
                {
                    "term_indices": col("_sparse.indices"),
                    "term_weights": col("_sparse.values"),
                }
            )
            .drop("_counts", "_weights", "_unit", "_sparse")
        )

    def term_names(self, prefix: str = "") -> Column:
        """Look up the vocabulary terms for a transformed row's ``term_indices``."""
        names = array_literal(prefix + term for term in self.terms)
        return F.transform("term_indices", lambda index: names[index])

    def weighted_terms(self) -> Column:
        """Return a transformed row's vector as a map from term to weight."""
        return map_from_arrays(self.term_names(), "term_weights")

    def _counter(self, spark: SparkSession) -> CountVectorizerModel:
        # CountVectorizerModel.from_vocabulary makes one JVM call per term; this sends all terms in a single call.
        terms = spark._jvm.java.util.regex.Pattern.compile("\n").split(
            "\n".join(self.terms)
        )
        return CountVectorizerModel(
            spark._jvm.org.apache.spark.ml.feature.CountVectorizerModel(terms)
        )


def term_weights(
    documents: DataFrame, model: TfidfModel, key: str = "code"
) -> DataFrame:
    """Return one row per key and vocabulary term in its text, with the term's ``weight``."""
    return model.transform(repartition_small_input(documents)).select(
        key, explode(model.weighted_terms()).alias("term", "weight")
    )


def term_counts(documents: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per distinct ``term`` with its ``term_count``, without a shuffle."""
    tokens = col("tokens")
    run_ends = F.transform(
        tokens,
        lambda token, index: when(~token.eqNullSafe(get(tokens, index + 1)), index),
    )
    previous_end = coalesce(get("_ends", col("_run") - 1), lit(-1))
    return (
        documents.withColumn("tokens", sort_array(tokens))
        .withColumn("_ends", array_compact(run_ends))
        .select("*", posexplode_outer("_ends").alias("_run", "_end"))
        .filter(col("_end").isNotNull())
        .withColumns(
            {"term": get(tokens, "_end"), "term_count": col("_end") - previous_end}
        )
        .drop("tokens", "_ends", "_run", "_end")
    )


def hashed_tfidf(
    products: DataFrame, stop_words: Sequence[str], buckets: int = 2_000
) -> DataFrame:
    """Compute TF-IDF with feature hashing. Returns each product's terms with ``bucket`` and ``bucket_weight``."""

    def hash_to_bucket(term: Column) -> Column:
        return pmod(F.hash(term), lit(buckets))

    tokens = remove_words(
        words(letters_only("ingredients_text"), letters_only("main_category")),
        stop_words,
    )
    tokenized = repartition_small_input(products).select("code", tokens.alias("tokens"))
    tokenized = tokenized.withColumn("buckets", F.transform("tokens", hash_to_bucket))
    # At most one row per bucket, regardless of catalog size.
    idf = (
        tokenized.select(explode(array_distinct("buckets")).alias("bucket"))
        .groupBy("bucket")
        .agg(log((products.count() + 1) / (count("*") + 1)).alias("idf"))
    )
    bucket_frequency = size("buckets") - size(array_remove("buckets", col("bucket")))
    return (
        term_counts(tokenized)
        .withColumn("bucket", hash_to_bucket(col("term")))
        .join(broadcast(idf), "bucket")
        .select(
            "code",
            "term",
            "term_count",
            "bucket",
            (bucket_frequency * col("idf")).alias("bucket_weight"),
        )
    )
