"""Helpers for paths and small JSON documents on any Hadoop-compatible file system."""

import json
from collections.abc import Iterable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def first_existing(spark: SparkSession, *paths: str | None) -> str:
    """Return the first path that exists, or raise ``FileNotFoundError`` if none does."""
    candidates = [path for path in paths if path]
    for path in candidates:
        if exists(spark, path):
            return path
    raise FileNotFoundError(f"no input at {' or '.join(candidates)}")


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def total_file_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size of the files in bytes, given URIs as returned by ``DataFrame.inputFiles``."""
    files = (_resolve(spark, unquote(uri)) for uri in uris)
    return sum(
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in files
    )


def validate_output_path(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if overwriting the output path would delete the input."""

    def qualify_path(path: str) -> str:
        file_system, hadoop_path = _resolve(spark, path)
        return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    if qualify_path(input_path).startswith(qualify_path(output_path)):
        raise ValueError(
            f"the output {output_path} would replace the input {input_path}"
        )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small payload to a single file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json_document(
    spark: SparkSession, path: str, document: dict[str, Any]
) -> None:
    """Write a small manifest, report or model as a single JSON file."""
    write_bytes(
        spark, path, json.dumps(document, indent=1, ensure_ascii=False).encode()
    )


def read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by :func:`write_json_document`."""
    file_system, hadoop_path = _resolve(spark, first_existing(spark, path))
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
