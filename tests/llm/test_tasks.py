"""Tests for the slicing and sampling utilities shared by all corpus operators."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit

from larder.llm.frames import sample_by_hash
from larder.llm.tasks import SLICE_BYTES, rebatch, apply_text_udf, iter_text_slices
from tests.support import collect_tuples


def test_slices_preserve_texts_and_have_bounded_size():
    texts = ["a" * 100_000] * 70 + [None, "b" * 2 * SLICE_BYTES, ""] + ["c"] * 10_000
    slices = [
        text_slice.to_pylist() for _, text_slice in iter_text_slices(pa.array(texts))
    ]
    assert [text for text_slice in slices for text in text_slice] == [
        text or "" for text in texts
    ]
    assert all(
        sum(map(len, text_slice[:-1])) <= 1.5 * SLICE_BYTES and len(text_slice) < 5_000
        for text_slice in slices
    )


def test_rebatch_preserves_row_order():
    batches = [
        pa.record_batch({"x": range(start, end)})
        for start, end in ((0, 1), (1, 9), (9, 10))
    ]
    assert [batch["x"].to_pylist() for batch in rebatch(4, batches)] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9],
    ]


def test_text_udf_replaces_invalid_utf8(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    df = spark.range(1).select(lit(b"A\xffB").cast("string").alias("text"))
    assert collect_tuples(
        df.select(apply_text_udf(df, pc.utf8_lower, "string").alias("text"))
    ) == [("a�b",)]


def test_hash_sample_has_exact_size_and_ignores_partitioning(spark):
    first_sample, second_sample = (
        collect_tuples(
            sample_by_hash(spark.range(5_000, numPartitions=num_partitions), 40, "id")
        )
        for num_partitions in (1, 7)
    )
    assert first_sample == second_sample and len(first_sample) == 40
