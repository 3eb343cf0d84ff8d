"""Run streaming queries over Parquet directories, and replay static tables as streams."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from larder.operators.cleaning import conform
from larder.scale.settings import SHUFFLE_PARTITIONS, get_core_count
from larder.sources.files import create_local_df
from larder.sources.storage import exists

# Messages can be redelivered at any time, so deduplication state is never evicted. RocksDB keeps it off the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory, reading at most ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def read_sink_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a stream's Parquet sink, or return an empty DataFrame if no batch has been written yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else create_local_df(spark, [], schema)
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults while a query starts, without overriding explicit session settings."""
    defaults = {
        **_ROCKSDB_STATE_CONF,
        SHUFFLE_PARTITIONS.key: spark.sparkContext.defaultParallelism,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str
) -> None:
    """Process all input that arrived since the last checkpoint in ``job_dir``, then stop."""
    with _stream_defaults(spark):
        query = (
            writer.option("checkpointLocation", f"{job_dir}/progress")
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, job_dir: str, batch_handler: Callable[[DataFrame, int], None]
) -> None:
    """Call :func:`run_available_now` with a ``foreachBatch`` handler. The last batch may be retried after a restart."""
    run_available_now(
        stream.sparkSession, stream.writeStream.foreachBatch(batch_handler), job_dir
    )


def replay(
    df: DataFrame,
    schema: StructType,
    input_dir: str,
    job: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replay a static table through a streaming job and return the job's final result.

    The rows arrive in two writes and three micro-batches. The job stops after processing the first write
    and restarts from its checkpoint, as it would when run on a schedule.
    """
    conformed_df = conform(df, schema)
    files_per_batch = get_core_count(df)
    bucket = pmod(xxhash64(schema.names[0]), lit(3))
    for bucket_ids in ([0, 1], [2]):
        conformed_df.filter(bucket.isin(bucket_ids)).repartition(
            files_per_batch * len(bucket_ids)
        ).write.mode("append").parquet(input_dir)
        result = job(
            read_parquet_stream(df.sparkSession, input_dir, schema, files_per_batch)
        )
    return result
