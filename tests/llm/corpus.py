"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï çödé 🍋 a\u00a0b \u0301x ΟΔΟΣ it's",
    "a\x00b\x1c c <|endoftext|> d",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row score predicted fold family label copies node root fingerprint is_copy spans id_key text_key kind start end "
    "owner rate posteriors n_tokens piece length ids offset sequence_id anomaly cell shard own _key _salt _pieces"
).split()


def generate_words(
    rng: random.Random, count: int, alphabet: str = "aeioubdklmnrst"
) -> list[str]:
    """Generate ``count`` random words, biased toward short ones."""
    return [
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 2, 3, 4, 6, 8])))
        for _ in range(count)
    ]


def create_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, None, None, text and len(text) or 0)
            for doc_id, text in enumerate(texts)
        ],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert [
        set(row) for row in df.select(*CONFLICTING_COLUMNS).distinct().collect()
    ] == [{"mine"}]
