"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the previous stage's output and processes the full text without truncation. Null and
empty texts pass the filters and, if sampled, produce a single EOS token. Deduplication keeps the smallest id
among identical texts, keeps or drops repeated rows together, and never treats a row with a null id as a
duplicate. Empty input yields empty output, and extra columns of any name are passed through until packing.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from larder.llm import jaccard, packing, secret_scan
from larder.llm.frames import materialize
from larder.llm.mixing import Mixture
from larder.llm.queries import DOMAIN_WEIGHTS, domain_labels, training_labels
from larder.llm.tokens import SharedTokenizer
from larder.llm.toxicity import ToxicityModel
from larder.queries.tables import table
from larder.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it flags."""
    return ToxicityModel.fit(
        table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    ).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return jaccard.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secret values in every document and update ``n_chars``."""
    return secret_scan.redact(
        docs, secret_scan.find_secrets(docs), length_column="n_chars"
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample matching the target token weights, without replacement to avoid new duplicates."""
    labels = domain_labels(spark, sf_dir)
    tokenizer = SharedTokenizer.load(spark)
    return Mixture.fit(
        docs, labels, DOMAIN_WEIGHTS, max_rate=1, tokenizer=tokenizer
    ).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document into chunks of token ids, each tagged with its sequence and offset."""
    return packing.pack_documents(docs, SharedTokenizer.load(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.input)).write.parquet(
        arguments.output
    )
