"""Queries that ingest raw exports, delivered files and the product feed into the catalog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, regexp_extract, sha2

from larder.functions.numbers import finite
from larder.functions.text import fill_null_text
from larder.operators import cleaning
from larder.operators.loading import SUMMARY_FIELDS, count_by_status
from larder.plans.answers import rebuild_catalog_and_recommend
from larder.plans.catalog import (
    DELIVERY_LOAD,
    Catalog,
    CatalogLoad,
    build_from_dump,
    merge_feed,
    rebuild_dimensions,
    validate_load,
)
from larder.plans.extract import extract_markets
from larder.plans.intake import ingest_files
from larder.queries import tables
from larder.scale.joins import join_sized
from larder.scale.workspace import new_scratch_path, repartition_small_input
from larder.schema import OPTIONAL_FIELDS, PRODUCT_FIELDS
from larder.sources.files import write_dump

LOAD_TIME = datetime(2024, 4, 1, tzinfo=UTC)


def _prepare_dump_files(spark: SparkSession, data_dir: str) -> str:
    """Write the dump in its published format (gzipped TSV files) and return the path."""
    path = new_scratch_path(spark, "dump")
    write_dump(
        repartition_small_input(tables.table(spark, data_dir, "product_dump")), path
    )
    return path


def market_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dump's complete products for five markets to CSV and read them back."""
    return extract_markets(
        spark,
        _prepare_dump_files(spark, data_dir),
        new_scratch_path(spark, "extract"),
        quoted=True,
    )


def clean_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump rows that have a code, with trimmed text, finite numbers and tag arrays."""
    dump = repartition_small_input(tables.table(spark, data_dir, "product_dump"))
    return cleaning.clean_products(
        cleaning.select_columns(dump, [*PRODUCT_FIELDS, *OPTIONAL_FIELDS])
    )


def delivery_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record recovered from the delivered files, with its line range and status."""
    records = tables.table(spark, data_dir, "load_records")
    scratch_dir = new_scratch_path(spark, "intake")
    # Partition by a hash of the file name, since the name itself may contain any character.
    keyed_df = records.withColumn("file", sha2("file_name", 256))
    sorted_df = keyed_df.repartition("file").sortWithinPartitions("file", "record_id")
    sorted_df.select("file", "raw_record").write.partitionBy("file").text(
        f"{scratch_dir}/files"
    )
    ingested_df = ingest_files(spark, f"{scratch_dir}/files", f"{scratch_dir}/result")
    keyed_results = ingested_df.withColumn(
        "file", regexp_extract("file_name", r"file=(\w+)/[^/]+$", 1)
    ).drop("file_name")
    return join_sized(
        keyed_results, keyed_df.select("file", "file_name").distinct(), ["file"]
    ).select(*ingested_df.columns)


def catalog_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Load the delivered records into the catalog and return the inserted products."""
    records = tables.table(spark, data_dir, "load_records")
    load = CatalogLoad(
        tables.create_catalog_copy(spark, data_dir), records, DELIVERY_LOAD, loaded_at
    )
    load.run()
    return load.inserted().select(*PRODUCT_FIELDS, "created_at", "updated_at")


def catalog_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by file and status for a load that is interrupted after its first batch and then resumed."""
    catalog = tables.create_catalog_copy(spark, data_dir)
    records = tables.table(spark, data_dir, "load_records")
    next(CatalogLoad(catalog, records, DELIVERY_LOAD, LOAD_TIME).insert_batches(3))
    resumed_load = CatalogLoad(catalog, records, DELIVERY_LOAD, LOAD_TIME)
    resumed_load.run(batches=2)
    return count_by_status(resumed_load.classified)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the delivered records against the stored catalog without modifying it."""
    return validate_load(*tables.load_with_products(spark, data_dir, "load_records"))


def dimension_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the category and brand dimension tables and return their union."""
    dimensions = rebuild_dimensions(
        tables.products(spark, data_dir), new_scratch_path(spark, "dimensions")
    )
    categories, brands = (
        df.select(lit(name).alias("dimension"), "*") for name, df in dimensions.items()
    )
    return categories.unionByName(brands)


def dump_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new catalog from the dump and return each product with its count of extracted source rows."""
    catalog = Catalog(spark, new_scratch_path(spark, "catalog"))
    codes = build_from_dump(
        catalog, _prepare_dump_files(spark, data_dir), LOAD_TIME, quoted=True
    )
    source_counts = codes.groupBy("code").agg(count("*").alias("source_rows"))
    return (
        catalog.products().select("code", *SUMMARY_FIELDS).join(source_counts, "code")
    )


def dump_to_recipe_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new catalog from the dump and delivered records, then recommend products for the recipe requests."""
    catalog = Catalog(spark, new_scratch_path(spark, "catalog"))
    dump_path = _prepare_dump_files(spark, data_dir)
    records, requests = (
        tables.table(spark, data_dir, name)
        for name in ("load_records", "recipe_requests")
    )
    return rebuild_catalog_and_recommend(
        catalog, dump_path, records, requests, LOAD_TIME, quoted=True
    ).select(
        "request_id",
        "rank",
        "code",
        "source",
        "product_name",
        "allergens",
        "match_score",
        "relevance_score",
    )


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the catalog and return each product with its outcome: inserted, updated or kept."""
    catalog = tables.create_catalog_copy(spark, data_dir)
    outcomes = merge_feed(catalog, tables.table(spark, data_dir, "product_feed"))
    return (
        catalog.products()
        .join(outcomes, "code", "left")
        .withColumns(
            {
                "outcome": fill_null_text("outcome", "kept"),
                "energy_100g": finite("energy_100g"),
            }
        )
        .select("code", "outcome", *SUMMARY_FIELDS, "created_at", "updated_at")
    )
