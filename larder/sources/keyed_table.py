"""A merge-on-read Parquet table with one row per key, supporting inserts and upserts without a full rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from larder.scale.joins import build_key_filter
from larder.scale.ranking import first_per_group
from larder.scale.settings import LIVE_FOLDERS
from larder.sources import storage
from larder.sources.files import create_local_df

_SNAPSHOT = "snapshot"
_INSERTS = "inserts"
_UPSERTS = "upserts"
_VERSION = "_version"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as versioned folders under ``path``: a snapshot followed by inserts and upserts.

    Each write goes to a new folder that becomes visible only once Spark adds its ``_SUCCESS`` marker. An
    interrupted write therefore leaves the table unchanged, and previously read DataFrames never change.
    Nothing is deleted. Concurrent writers are not supported. ``schema`` is a DDL string.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    schema: str

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_folders())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write.

        If ``keys_df`` is given, return only rows that match it on the key columns it contains. The filter
        is applied during the scan, so the rest of the table is never shuffled.
        """
        folders = self._current_folders()
        reader = self.spark.read.schema(f"{self.schema}, {_VERSION} int")
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        filter_by_keys = (
            (lambda df: df) if keys_df is None else build_key_filter(keys_df)
        )
        df = filter_by_keys(
            reader.parquet(
                *(folder for folder in folders if not folder.endswith(_UPSERTS))
            )
        )
        upsert_folders = [folder for folder in folders if folder.endswith(_UPSERTS)]
        if upsert_folders:
            upserts = filter_by_keys(reader.parquet(*upsert_folders))
            latest_upserts = (
                first_per_group(upserts, self.keys, [desc(_VERSION)])
                if upsert_folders[1:]
                else upserts
            )
            join_condition = [df[key].eqNullSafe(upserts[key]) for key in self.keys]
            df = df.join(upserts, join_condition, "left_anti").unionByName(
                latest_upserts
            )
        return df.drop(_VERSION)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with a new snapshot."""
        self._write(df, _SNAPSHOT)

    def insert(self, df: DataFrame) -> None:
        """Append rows. Their keys must be unique and not already in the table."""
        self._write(df, _INSERTS)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows, which must have unique keys. This operation is idempotent."""
        self._write(df, _UPSERTS if self.exists() else _SNAPSHOT)

    def compact(self) -> None:
        """Merge all changes into a new snapshot, after which older folders are no longer read."""
        self.replace(self.read())

    def compact_if_scattered(self) -> None:
        """Compact the table if frequent writes have pushed the number of active folders above ``LIVE_FOLDERS``."""
        if len(self._current_folders()) > LIVE_FOLDERS.in_session(self.spark):
            self.compact()

    def _folder_names(self) -> list[str]:
        names = storage.list_directory(self.spark, self.path)
        return [name for name in names if name.partition("-")[0].isdigit()]

    def _current_folders(self) -> list[str]:
        folders = []
        for name in reversed(self._folder_names()):
            if storage.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                folders.append(f"{self.path}/{name}")
                if name.endswith(_SNAPSHOT):
                    break
        return folders

    def _write(self, df: DataFrame, write_type: str) -> None:
        version = (
            max(
                (int(name.partition("-")[0]) for name in self._folder_names()),
                default=0,
            )
            + 1
        )
        writer = df.withColumn(_VERSION, lit(version)).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.path}/{version:09d}-{write_type}"
        )
