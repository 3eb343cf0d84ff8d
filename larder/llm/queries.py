"""Predefined queries that run the corpus operators on a directory of tables."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
    when,
)

from larder.llm import jaccard, packing, quality, secret_scan
from larder.llm.html_text import Extractor, label_by_markup
from larder.llm.mixing import Mixture
from larder.llm.multi_index import MultiIndex
from larder.llm.tokens import SharedTokenizer
from larder.llm.toxicity import ToxicityModel
from larder.llm.url_filter import ALLOW, BLOCK, UrlFilter
from larder.queries.tables import table
from larder.sources.files import create_local_df

URL_RULES = (
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
)
LOW_QUALITY = "low_quality"
# Target proportions of high-quality text per language, and of low-quality text across all languages.
DOMAIN_WEIGHTS = {"en": 0.48, "de": 0.17, "fr": 0.17, "es": 0.12, LOW_QUALITY: 0.06}
QUERY_SAMPLE_INTERVAL = 100


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning each piece's position and token id checksum."""
    documents = table(spark, data_dir, "documents")
    pieces = packing.split_into_pieces(documents, SharedTokenizer.load(spark))
    checksummed = pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return packing.pack_pieces(checksummed, packing.estimate_shard_count(documents))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES`` and allow/block verdict."""
    url_filter = UrlFilter.compile(
        create_local_df(spark, URL_RULES, "host string, path string, verdict string")
    )
    return url_filter.judge(table(spark, data_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and verdict.

    Each source is treated as an owner, and each of its documents as a repository.
    """
    documents = table(spark, data_dir, "documents")
    documents_with_spans = secret_scan.with_spans(
        documents.select("doc_id", "text"), secret_scan.find_secrets(documents)
    )

    def count_spans(field: str, value: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return documents_with_spans.select(
        "row.doc_id",
        *(
            count_spans("kind", secret_pattern.name)
            for secret_pattern in secret_scan.BASE_PATTERNS
        ),
        sha2(format_spans(F.filter("spans", lambda span: span["is_base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and near-duplicate cluster at a Jaccard threshold of 0.75."""
    return jaccard.near_duplicates(table(spark, data_dir, "documents"))


def domain_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, and its sampling rate and copy count to match ``DOMAIN_WEIGHTS``."""
    documents = table(spark, data_dir, "documents")
    labels = domain_labels(spark, data_dir)
    return Mixture.fit(
        documents, labels, DOMAIN_WEIGHTS, tokenizer=SharedTokenizer.load(spark)
    ).plan()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents = table(spark, data_dir, "documents")
    scored = ToxicityModel.fit(documents, training_labels(spark, data_dir)).score(
        documents.select("doc_id", "text")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    scored = quality.evaluate_quality(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "anomaly")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding among all other embeddings."""
    embeddings = table(spark, data_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages whose markup identifies the article."""
    pages = table(spark, data_dir, "pages")
    extracted = Extractor.fit(label_by_markup(pages)).extract(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def get_reference_sql(name: str) -> str:
    """Return brute-force DuckDB reference SQL for the named query. Only available for queries expressible in SQL."""
    return (resources.files("larder.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split: the two thirds of the labels that are not held out."""
    return table(spark, data_dir, "labels").filter(~_is_held_out())


def domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a domain to each quality-labelled document: its language if high quality, else ``LOW_QUALITY``."""
    languages = table(spark, data_dir, "documents").select("doc_id", "lang")
    domain = when(col("quality") == 1, col("lang")).when(
        col("quality") == 0, LOW_QUALITY
    )
    labelled = (
        table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .join(languages, "doc_id")
    )
    return labelled.select("doc_id", domain.alias("domain"))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
