"""Validate source records and feed messages, and compute the resulting catalog inserts and updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    least,
    lit,
    sha2,
    struct,
    substring,
    try_divide,
    when,
)

from larder.functions.text import clean_code, clean_value
from larder.operators.cleaning import (
    clean_products,
    clean_strings,
    coerce_numeric,
    conform,
    mark_unknown_allergens,
)
from larder.operators.stats import nutrient_means
from larder.scale.joins import join_skewed
from larder.scale.ranking import first_per_group
from larder.scale.workspace import checkpoint, repartition_small_input
from larder.schema import (
    ALLERGENS_UNKNOWN,
    CATALOG_SCHEMA,
    VERSION_FIELD,
    PRODUCT_FIELDS,
    RECORD_SCHEMA,
)
from larder.sources.records import (
    field_count,
    first_field,
    is_well_formed,
    parse_fields,
)

REJECTED_STATUSES = ("malformed", "header", "keyless")
PROCESSED_STATUSES = ("skipped", "failed", "inserted")
QUARANTINED_STATUSES = ("broken_quoting", "too_many_fields", "keyless")
# Load id assigned to products inserted by a feed merge.
FEED_LOAD_ID = "feed"
# Fields shown in product listings; also used to break ties between versions with the same timestamp.
SUMMARY_FIELDS = (
    "product_name",
    "brands",
    "main_category",
    "nutriscore_grade",
    "energy_100g",
)
_VERSION_TIEBREAKERS = (
    *SUMMARY_FIELDS,
    "ingredients_text",
    "allergens",
    "countries",
    "packaging",
    "country_list",
)
_SAMPLE_SIZE = 5


def _with_code(records: DataFrame) -> DataFrame:
    """Add each record's ``code``, or a ``rejection`` reason if it has no valid code."""
    code = col("code")
    rejection = (
        when(~is_well_formed("raw_record", RECORD_SCHEMA), "malformed")
        .when(code == "code", "header")
        .when(code.isNull(), "keyless")
    )
    return (
        repartition_small_input(records)
        .withColumn("code", clean_code(first_field("raw_record")))
        .withColumn("rejection", rejection)
        .withColumn("code", when(col("rejection").isNull(), code))
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Validate each record's raw text, adding its ``field_count``, ``status`` and, if accepted, ``code``."""
    num_fields = when(is_well_formed("raw_record"), field_count("raw_record"))
    parse_error = when(num_fields.isNull(), "broken_quoting").when(
        num_fields > len(RECORD_SCHEMA), "too_many_fields"
    )
    status = coalesce(parse_error, "rejection", lit("accepted"))
    return (
        _with_code(records)
        .withColumns({"field_count": num_fields, "status": status})
        .drop("rejection")
    )


def extract_record_codes(records: DataFrame) -> DataFrame:
    """Return each record's ``code``; null for rejected records."""
    return _with_code(records).select("code")


def classify_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each record's ``code`` and its ``status`` for an incremental load against the stored products.

    Records whose code is already stored are skipped. Among duplicates of a new code, the first is
    inserted and the others fail.
    """
    keyed_records = checkpoint(_with_code(records))
    codes = (
        keyed_records.groupBy("code")
        .agg(F.min("record_id").alias("first_id"))
        .join(stored.select("code", lit(True).alias("is_stored")), "code", "left")
    )
    outcome = (
        when(col("is_stored"), "skipped")
        .when(col("record_id") > col("first_id"), "failed")
        .otherwise("inserted")
    )
    return join_skewed(keyed_records, codes, ["code"], "left").select(
        *records.columns, "code", coalesce("rejection", outcome).alias("status")
    )


def parse_products(records: DataFrame) -> DataFrame:
    """Parse well-formed records into cleaned products."""
    return clean_products(
        parse_fields(records.select("raw_record"), "raw_record", RECORD_SCHEMA)
    )


def count_by_status(
    classified: DataFrame, by: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Return the total, per-status and processed record counts for each group."""
    status = col("status")
    return classified.groupBy(*by).agg(
        count("*").alias("records"),
        *(
            count_if(status == name).alias(name)
            for name in (*REJECTED_STATUSES, *PROCESSED_STATUSES)
        ),
        count_if(status.isin(*PROCESSED_STATUSES)).alias("processed"),
    )


def reconcile(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return a single-row report comparing the non-null source codes with the stored products."""
    source_counts = (
        source.groupBy("code")
        .agg(count("code").alias("deliveries"))
        .filter("deliveries > 0")
    )
    joined = source_counts.join(
        stored.withColumn("is_stored", lit(True)), "code", "full"
    )
    source_records = coalesce(F.sum("deliveries"), lit(0))
    target_records = count("is_stored")
    return joined.select(
        source_records.alias("source_records"),
        target_records.alias("target_records"),
        coalesce(try_divide(target_records * 100, source_records), lit(0.0)).alias(
            "success_rate"
        ),
        count_if(col("is_stored").isNull()).alias("missing_codes"),
        least(target_records, lit(_SAMPLE_SIZE)).cast("int").alias("sample_size"),
        *nutrient_means(),
    )


def _deterministic_object_id() -> Column:
    """Hash the code into a 24-character id that is stable across reloads."""
    return substring(sha2("code", 256), 1, 24)


def to_catalog_rows(
    products: DataFrame, stored_at: Column, load_id: str | None = None
) -> DataFrame:
    """Conform cleaned products to the catalog schema, adding an id and audit timestamps."""
    audit_columns = {
        "object_id": _deterministic_object_id(),
        "created_at": stored_at,
        "updated_at": stored_at,
        "load_id": lit(load_id),
    }
    return conform(
        mark_unknown_allergens(products).withColumns(audit_columns), CATALOG_SCHEMA
    )


def get_latest_versions(extract: DataFrame, details: DataFrame) -> DataFrame:
    """Clean and deduplicate an extract, keeping the most recently modified row for each code.

    ``details`` holds the timestamp and optional fields of the extract's rows, keyed by ``row_key``.
    Ties go to the smallest values, field by field, so the result never depends on row order.
    """

    def keep_latest(df: DataFrame, key: str) -> DataFrame:
        sort_columns = [
            name
            for name in dict.fromkeys(
                [VERSION_FIELD, *_VERSION_TIEBREAKERS, *df.columns]
            )
            if name in df.columns
        ]
        order = [
            desc_nulls_last(name) if name == VERSION_FIELD else asc_nulls_last(name)
            for name in sort_columns
        ]
        return first_per_group(df, [key], order)

    latest_details = keep_latest(
        coerce_numeric(clean_strings(details), [VERSION_FIELD]), "row_key"
    )
    versions = extract.distinct().join(latest_details, "row_key", "left")
    return keep_latest(
        clean_products(
            versions.withColumn("country_list", clean_value("countries_tags"))
        ),
        "code",
    )


def clean_feed_messages(feed: DataFrame) -> DataFrame:
    """Clean feed messages for merging, dropping those without a code or timestamp."""
    return clean_products(
        repartition_small_input(feed).filter(col("sent_at").isNotNull())
    )


def compute_feed_upserts(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute catalog upserts from :func:`clean_feed_messages` output, with an ``outcome`` of inserted or updated.

    The latest message for each code replaces the stored product only if it is newer. Fields absent
    from messages, such as ids and declared allergens, keep their stored values. Merging a feed
    in batches, in any order, gives the same catalog as merging it all at once.
    """
    first_seen = messages.groupBy("code").agg(F.min("sent_at").alias("first_sent_at"))
    latest_messages = first_per_group(
        messages, ["code"], [desc("sent_at"), desc("feed_id")]
    )
    old, sent_at = col("old"), col("sent_at")
    is_new = old.isNull()
    wins_tiebreak = (sent_at == old["updated_at"]) & (col("feed_id") > old["merged_id"])
    should_apply = is_new | (sent_at > old["updated_at"]) | wins_tiebreak
    should_set_created_at = is_new | (
        (old["load_id"] == FEED_LOAD_ID) & (col("first_sent_at") < old["created_at"])
    )
    updates = {
        **{name: when(should_apply, col(name)) for name in PRODUCT_FIELDS},
        "updated_at": when(should_apply, sent_at),
        "merged_id": when(should_apply, col("feed_id")),
        "created_at": when(should_set_created_at, col("first_sent_at")),
        "object_id": when(is_new, _deterministic_object_id()),
        "load_id": when(is_new, FEED_LOAD_ID),
        ALLERGENS_UNKNOWN: when(is_new, True),
    }
    fields = (
        updates[name].otherwise(old[name]) if name in updates else old[name]
        for name in CATALOG_SCHEMA.names
    )
    return (
        latest_messages.join(first_seen, "code")
        .join(
            conform(stored, CATALOG_SCHEMA).select("code", struct("*").alias("old")),
            "code",
            "left",
        )
        .filter(should_apply | should_set_created_at)
        .select(when(is_new, "inserted").otherwise("updated"), *fields)
        .toDF("outcome", *CATALOG_SCHEMA.names)
    )
