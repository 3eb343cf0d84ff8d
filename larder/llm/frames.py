"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct

from larder.functions.numbers import hash_fraction
from larder.llm.tasks import sanitize_utf8
from larder.scale.joins import join_sized
from larder.scale.settings import get_core_count
from larder.scale.workspace import checkpoint, new_scratch_path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared scratch directory and read it back, so it is computed only once."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with an operator's internal columns."""
    return documents.select(col("doc_id").cast("long"), sanitize_utf8("text"))


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def left_join_as_struct(
    df: DataFrame, join_keys: Mapping[str, Column], lookup: DataFrame
) -> DataFrame:
    """Pack each row of ``df`` into the struct ``row`` and left-join ``lookup`` on ``join_keys``.

    The struct prevents name collisions between the caller's columns and those of ``lookup``. As long as
    ``lookup`` is small enough to broadcast, ``df`` is not shuffled.
    """
    keyed = df.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in join_keys.items())
    )
    return join_sized(keyed, lookup, list(join_keys), how="left")


def sample_by_hash(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest key hashes, deterministically across partitionings and retries.

    Rows are pre-filtered by hash, so only about twice ``max_rows`` reach the final single-task sort.
    """
    key_hash = hash_fraction(*keys)
    return (
        df.filter(key_hash * df.count() <= 2 * max_rows + 100)
        .orderBy(key_hash)
        .limit(max_rows)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: Column, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` labelled documents, sampled by id hash.

    Rows with a null id, text or label are dropped. Rows are deduplicated by id, keeping the maximum label.
    """
    texts = select_id_and_text(documents)
    valid_labels = labels.select(
        col("doc_id").cast("long"), label_col.alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = checkpoint(
        valid_labels.join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample = texts.dropna().join(
        broadcast(sample_by_hash(matched_labels, max_rows, "doc_id")), "doc_id"
    )
    by_document = sample.repartition(get_core_count(documents), "doc_id").groupBy(
        "doc_id", "label"
    )
    return by_document.agg(F.max("text").alias("text"))
