"""Data quality reporting: column profiles, coverage, audits and sampling for analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    lower,
    median,
    posexplode,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from larder.functions.arrays import array_literal
from larder.functions.completeness import completeness_score, is_usable
from larder.functions.grades import UNKNOWN, normalize_grade
from larder.functions.ingredients import FLAGGED_ALLERGENS, allergen_flag, is_positive
from larder.functions.numbers import finite_or, hash_fraction
from larder.functions.nutrition import MIN_HEALTHY_SCORE, healthy_score
from larder.functions.text import letters_only, fill_null_text
from larder.operators.features import SCORED_NUTRIENTS, usable_products, with_nutriscore
from larder.scale.workspace import repartition_small_input

# Log2 of the number of HyperLogLog registers, giving a typical error of 0.6 percent.
_SKETCH_BITS = 15


def _cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with its column ``position`` and its ``value`` as a string."""
    renamed = repartition_small_input(df).toDF(
        *(f"column_{position}" for position in range(len(df.columns)))
    )
    values = [col(name).cast("string") for name in renamed.columns]
    return renamed.select(posexplode(array(*values)).alias("position", "value"))


def _counts_by_column_name(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Key the counts by ``column_name`` instead of position, returning zeros if the table is empty."""
    positions = df.sparkSession.range(len(df.columns), numPartitions=1)
    return (
        counts.unionByName(
            positions.select(col("id").cast("int").alias("position")),
            allowMissingColumns=True,
        )
        .groupBy(get(array_literal(df.columns), "position").alias("column_name"))
        .agg(
            *(
                coalesce(F.max(name), lit(0)).alias(name)
                for name in counts.columns
                if name != "position"
            )
        )
    )


def _percentage(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator * 100, denominator)


def null_report(df: DataFrame) -> dict[str, dict[str, float]]:
    """Return the count and percentage of nulls in each column."""
    total, *non_null_counts = df.select(F.count("*"), *map(F.count, df.columns)).first()
    return {
        name: {
            "null_count": total - count,
            "null_percentage": 100 * (total - count) / total if total else 0.0,
        }
        for name, count in zip(df.columns, non_null_counts)
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, fill rate and exact distinct count (including null) in one scan."""
    counts = (
        _cells(df)
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
            F.count("*").alias("distinct_count"),
        )
    )
    total = col("total_rows")
    nulls = col("null_count")
    return _counts_by_column_name(df, counts).select(
        "column_name",
        total,
        lit(len(df.columns)).alias("total_columns"),
        nulls,
        (total - nulls).alias("non_null_count"),
        "distinct_count",
        _percentage(nulls, total).alias("null_percentage"),
        _percentage(total - nulls, total).alias("fill_rate"),
    )


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Compute each column's null count and approximate distinct count. Only fixed-size sketches are shuffled."""
    # Hash the values first, because the sketch ignores nulls and empty strings.
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("value"), _SKETCH_BITS))
    counts = (
        _cells(df)
        .groupBy("position")
        .agg(
            F.count("*").alias("total_rows"),
            count_if(col("value").isNull()).alias("null_count"),
            least(estimate, F.count("*")).alias("approx_distinct"),
        )
    )
    return _counts_by_column_name(df, counts)


def completeness_distribution(products: DataFrame, bins: int = 15) -> DataFrame:
    """Count usable products per completeness score and assign each score a histogram bin."""
    # Completeness is a multiple of 1/8, so the window below covers at most nine rows.
    score_counts = (
        usable_products(products)
        .groupBy("completeness")
        .agg(F.count("*").alias("product_count"))
    )
    lowest, highest = (
        agg_fn("completeness").over(Window.partitionBy()) for agg_fn in (F.min, F.max)
    )
    position = coalesce(
        try_divide((col("completeness") - lowest) * bins, highest - lowest),
        lit(bins / 2),
    )
    return score_counts.withColumn(
        "histogram_bin", least(floor(position) + 1, lit(bins)).cast("int")
    )


def coverage_stats(products: DataFrame) -> DataFrame:
    """Return a single-row summary of recommendable products: count, distinct categories and completeness."""
    # Spark's median keeps a count for each distinct value, and completeness has at most nine.
    agg_fns = {"mean": avg, "median": median, "min": F.min, "max": F.max}
    category_count = (
        products.filter(is_usable())
        .select("main_category")
        .distinct()
        .select(F.count("*"))
    )
    totals = products.select(
        when(is_usable(), completeness_score()).alias("completeness")
    ).select(
        F.count("*").alias("total_products"),
        F.count("completeness").alias("usable_products"),
        *(
            agg_fn("completeness").alias(f"{name}_completeness")
            for name, agg_fn in agg_fns.items()
        ),
    )
    return totals.select(
        *totals.columns[:2],
        category_count.scalar().alias("categories"),
        *totals.columns[2:],
    )


def feature_quality_report(products: DataFrame) -> DataFrame:
    """Return a single-row report on ingredient text retained after cleaning and the health score distribution."""
    with_text_count = count_if(col("ingredients_text") != "")
    retained_count = count_if(lower("ingredients_text").rlike("[a-z]"))
    return products.withColumn("healthy_score", healthy_score()).select(
        F.count("*").alias("product_count"),
        with_text_count.alias("with_ingredients"),
        _percentage(retained_count, with_text_count).alias("cleaned_percentage"),
        avg("healthy_score").alias("healthy_mean"),
        stddev_samp("healthy_score").alias("healthy_stddev"),
        count_if(col("healthy_score") >= MIN_HEALTHY_SCORE).alias("healthy_products"),
    )


def nutriscore_agreement(products: DataFrame) -> DataFrame:
    """Cross-tabulate declared grades against the grades computed from nutrients."""
    # Six declared by five computed grades: the window below covers at most thirty rows.
    grade_counts = (
        with_nutriscore(
            products, {name: finite_or(f"{name}_100g") for name in SCORED_NUTRIENTS}
        )
        .groupBy(
            fill_null_text(normalize_grade(), UNKNOWN).alias("declared_grade"),
            col("grade").alias("computed_grade"),
        )
        .agg(
            F.count("*").alias("product_count"), avg("raw_points").alias("mean_points")
        )
    )
    declared_total = F.sum("product_count").over(Window.partitionBy("declared_grade"))
    return grade_counts.withColumn("share", col("product_count") / declared_total)


def count_check_results(checks: DataFrame) -> DataFrame:
    """Count pack check ``positives`` and ``negatives`` for each code and flagged allergen."""
    positive = is_positive("verdict")
    return (
        checks.filter(col("allergen").isin(*FLAGGED_ALLERGENS))
        .groupBy("code", "allergen")
        .agg(
            count_if(positive).alias("positives"),
            count_if(~positive).alias("negatives"),
        )
    )


def allergen_flag_audit(checks: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the keyword flag's confusion matrix and accuracy per allergen, using pack checks as ground truth."""
    flag = allergen_flag(letters_only("ingredients_text"), col("allergen"))
    is_set = col("flag")
    is_unset = 1 - col("flag")
    positives = col("positives")
    negatives = col("negatives")
    return (
        count_check_results(checks)
        .join(products, "code")
        .withColumn("flag", flag)
        .groupBy("allergen")
        .agg(
            F.sum(is_set * positives).alias("true_positives"),
            F.sum(is_set * negatives).alias("false_positives"),
            F.sum(is_unset * positives).alias("false_negatives"),
            F.sum(is_unset * negatives).alias("true_negatives"),
            (
                F.sum(is_set * positives + is_unset * negatives)
                / F.sum(positives + negatives)
            ).alias("accuracy"),
        )
    )


def sample_catalog(
    products: DataFrame, target_size: int = 3_000, seed: int = 42
) -> DataFrame:
    """Sample about ``target_size`` usable products, hashing the code so the sample is reproducible."""
    usable = usable_products(products)
    fraction = target_size / max(usable.count(), 1)
    return usable.filter(hash_fraction(lit(seed), "code") < fraction).select(
        "code",
        "product_name",
        "brands",
        "main_category",
        "nutriscore_grade",
        "completeness",
    )
