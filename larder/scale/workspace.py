"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import io
import tempfile
import uuid
import zipfile
from pathlib import Path
from typing import Any
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from larder.scale.settings import get_core_count
from larder.sources.storage import total_file_bytes, write_bytes

CHECKPOINT_DIR = "spark.checkpoint.dir"
_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000
# Parquet files larger than this contain multiple row groups, which Spark reads in parallel.
_ROW_GROUP_BYTES = 128 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session gets one of its own if none is."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="larder-"))
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed."""
    context = spark.sparkContext
    if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, 'package')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` and return the result with its aggregate metrics. Null metrics become 0."""
    # An Observation would save a job, but in Spark 4.1 it leaves the session unusable for MLlib models.
    checkpointed = checkpoint(rows)
    return checkpointed, {
        name: value or 0
        for name, value in zip(metrics, checkpointed.select(*metrics.values()).first())
    }


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work.

    Each Parquet row group is read by a single task. Inputs with many or large files are returned unchanged.
    """
    num_files = 0 if rows.isStreaming else len(rows.inputFiles())
    if (
        not 0 < num_files < get_core_count(rows)
        or total_file_bytes(rows.sparkSession, rows.inputFiles())
        > num_files * _ROW_GROUP_BYTES
    ):
        return rows
    return rows.repartition(get_core_count(rows))


def repartition_deterministically(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition, sort and checkpoint the rows so that their layout depends only on their unique keys.

    MLlib generates random numbers per partition. With this layout, the same rows produce the
    same model on any cluster, regardless of input file splits. The key defaults to ``code``.
    """
    keys = keys or ("code",)
    num_partitions = max(_MIN_PARTITIONS, rows.count() // _ROWS_PER_PARTITION)
    return checkpoint(
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )
