"""The persisted catalog and its load, merge and validation jobs."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from larder.operators import loading
from larder.operators.cleaning import (
    TARGET_MARKETS,
    conform,
    drop_missing_codes,
    normalize_code,
)
from larder.operators.stats import dimension_table
from larder.plans.extract import extract_markets, row_hash
from larder.scale.settings import get_task_count
from larder.scale.workspace import checkpoint
from larder.schema import CATALOG_SCHEMA, DUMP_SCHEMA, PRODUCT_SCHEMA
from larder.sources import files, storage
from larder.sources.keyed_table import KeyedTable

logger = logging.getLogger(__name__)

MAX_BRANDS = 1_000
DUMP_LOAD, DELIVERY_LOAD = "dump", "delivery"


def rebuild_dimensions(products: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the dimension tables for all categories and the top brands. Returns them keyed by dimension."""
    return {
        "category": files.write_parquet(
            dimension_table(products, "category"), f"{output_dir}/categories.parquet"
        ),
        "brand": files.write_parquet(
            dimension_table(products, "brand", MAX_BRANDS),
            f"{output_dir}/brands.parquet",
        ),
    }


@dataclass(frozen=True)
class Catalog:
    """A directory containing the products table (keyed by code), its dimension tables and load reports."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> KeyedTable:
        """The products table."""
        return KeyedTable(
            self.spark, f"{self.path}/products", ["code"], CATALOG_SCHEMA.toDDL()
        )

    def products(self) -> DataFrame:
        """Read the current product snapshot, which is empty before the first write."""
        return self.table.read()

    def start_from(self, products: DataFrame) -> Catalog:
        """Overwrite the catalog with the given products."""
        self.table.replace(conform(products, CATALOG_SCHEMA))
        return self

    def finish_load(self, load_id: str, source: DataFrame, **report: object) -> dict:
        """Rebuild the dimensions, reconcile the source's codes against the catalog and write the report."""
        products = self.products()
        rebuild_dimensions(products, self.path)
        report["validation"] = loading.reconcile(source, products).first().asDict()
        logger.info("load %s: %s", load_id, report)
        storage.write_json_document(
            self.spark, f"{self.path}/reports/{load_id}.json", report
        )
        if report["validation"]["missing_codes"]:
            raise RuntimeError(
                f"load {load_id} left {report['validation']['missing_codes']} delivered codes unstored"
            )
        return report


class CatalogLoad:
    """An insert-only load of delivered records whose code is not yet in the catalog.

    Inserted rows are tagged with the ``load_id``. To resume an interrupted load, rerun it on the full input
    with the same ID: its own rows are not treated as pre-existing, so the counters cover the entire load.
    """

    def __init__(
        self, catalog: Catalog, records: DataFrame, load_id: str, loaded_at: datetime
    ) -> None:
        self.catalog = catalog
        self.load_id = load_id
        self.loaded_at = loaded_at
        existing_products = catalog.products().filter(
            ~col("load_id").eqNullSafe(load_id)
        )
        self.classified = checkpoint(
            loading.classify_records(records, existing_products)
        )

    def inserted(self) -> DataFrame:
        """Return the rows that this load has inserted so far."""
        return self.catalog.products().filter(col("load_id") == self.load_id)

    def insert_batches(self, batches: int) -> Iterator[int]:
        """Insert the pending products in batches, yielding each batch index after its commit."""
        if batches < 1:
            raise ValueError("a load needs at least one batch")
        new_records = self.classified.filter(col("status") == "inserted")
        pending = new_records.join(self.inserted(), "code", "left_anti").repartition(
            get_task_count(new_records)
        )
        products = loading.parse_products(pending)
        catalog_rows = checkpoint(
            loading.to_catalog_rows(products, lit(self.loaded_at), self.load_id)
        )
        for batch in range(batches):
            self.catalog.table.insert(
                catalog_rows.filter(pmod(xxhash64("code"), lit(batches)) == batch)
            )
            yield batch

    def run(self, batches: int = 1) -> dict:
        """Insert all pending products, rebuild the dimensions and validate. Returns the load report."""
        for batch in self.insert_batches(batches):
            logger.info(
                "load %s: batch %d of %d is stored", self.load_id, batch + 1, batches
            )
        counters = loading.count_by_status(self.classified, by=[]).first().asDict()
        return self.catalog.finish_load(
            self.load_id, self.classified, counters=counters
        )


def validate_load(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return a one-row reconciliation of delivered records against stored products. Nothing is written."""
    return loading.reconcile(loading.extract_record_codes(records), products)


def build_from_dump(
    catalog: Catalog,
    dump_path: str,
    loaded_at: datetime,
    markets: Sequence[str] = TARGET_MARKETS,
    schema: StructType | None = DUMP_SCHEMA,
    quoted: bool = False,
) -> DataFrame:
    """Overwrite the catalog with the dump's latest version of each complete product in the given markets.

    The 22-column extract is saved as ``extract.csv``. The sidecar ``extract_details.parquet`` holds the
    modification time, allergens and other optional fields. Returns the normalized code of each extracted row.
    """
    spark, load_id = catalog.spark, DUMP_LOAD
    extract_path = f"{catalog.path}/extract.csv"
    details_path = f"{catalog.path}/extract_details.parquet"
    extract = extract_markets(
        spark, dump_path, extract_path, markets, False, schema, quoted, details_path
    )
    latest_versions = loading.get_latest_versions(
        extract.select("*", row_hash()), files.read_parquet(spark, details_path)
    )
    catalog.start_from(
        loading.to_catalog_rows(latest_versions, lit(loaded_at), load_id)
    )
    codes = drop_missing_codes(normalize_code(extract)).select("code")
    catalog.finish_load(load_id, codes)
    return codes


def merge_feed(catalog: Catalog, feed: DataFrame) -> DataFrame:
    """Atomically upsert the feed's new products and newer versions of existing ones.

    Only the changed rows are written. Returns their ``code`` and ``outcome``.
    """
    changes = checkpoint(
        loading.compute_feed_upserts(
            loading.clean_feed_messages(feed), catalog.products()
        )
    )
    catalog.table.upsert(conform(changes, CATALOG_SCHEMA))
    return changes.select("code", "outcome")


def export_products(catalog: Catalog, output_path: str) -> None:
    """Export the current product snapshot to a new, plain Parquet table."""
    if not catalog.table.exists():
        raise FileNotFoundError(f"no catalog at {catalog.path}")
    conform(catalog.products(), PRODUCT_SCHEMA).write.parquet(output_path)
