"""Numeric and categorical features that depend on catalog-wide statistics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_pop,
    stddev_samp,
    struct,
    when,
)

from larder.functions.arrays import count_where, l2_normalize
from larder.functions.grades import UNKNOWN
from larder.functions.ingredients import allergen_flag
from larder.functions.numbers import finite, finite_or
from larder.functions.text import letters_only, fill_null_text
from larder.operators.cleaning import CATEGORICAL_FIELDS
from larder.operators.features import derived_features
from larder.scale.joins import join_sized
from larder.scale.ranking import lower_medians, with_running_total
from larder.scale.workspace import checkpoint, repartition_small_input
from larder.schema import NUMERIC_FIELDS, PRODUCT_FIELDS, VECTOR_NUTRIENTS, short_name

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_MEDIAN_ACCURACY = 1_000


@dataclass(frozen=True)
class Scaler:
    """Per-column means and standard deviations for z-score scaling."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Mapping[str, Column],
        stddev_fn: Callable[[str], Column] = stddev_pop,
    ) -> Scaler:
        """Compute each column's mean and standard deviation in one aggregation, ignoring nulls."""
        # Merging partial aggregates can give a constant column a tiny standard deviation, hence the min/max check.
        aggregations = [
            array(avg(name), when(F.min(name) < F.max(name), stddev_fn(name))).alias(
                name
            )
            for name in columns
        ]
        stats = df.withColumns(dict(columns)).select(*aggregations).first().asDict()
        return cls(
            means={name: mean or 0.0 for name, (mean, _) in stats.items()},
            deviations={name: stddev or 0.0 for name, (_, stddev) in stats.items()},
        )

    def z_scores(self, columns: Mapping[str, Column]) -> dict[str, Column]:
        """Return the standardised columns; 0 for columns with zero variance."""
        return {
            name: (
                (column - self.means[name]) / self.deviations[name]
                if self.deviations[name]
                else lit(0.0)
            )
            for name, column in columns.items()
        }


def scaled_features(products: DataFrame) -> DataFrame:
    """Return the derived features and the z-scores of ten median-imputed numeric features."""
    derived = derived_features()
    numeric = {
        f"z_{short_name(name)}": finite(name)
        for name in PRODUCT_FIELDS
        if name in NUMERIC_FIELDS
    }
    numeric["z_ingredient_count"] = derived["ingredient_count"].cast("double")
    numeric["z_contains_gluten"] = allergen_flag(
        letters_only("ingredients_text"), "gluten"
    ).cast("double")
    features = checkpoint(
        repartition_small_input(products)
        .withColumns(derived | numeric)
        .select("code", *derived, *numeric)
    )

    columns = {name: col(name) for name in numeric}
    imputed = features.fillna(lower_medians(features, columns))
    return imputed.withColumns(
        Scaler.fit(imputed, columns, stddev_samp).z_scores(columns)
    )


def approximate_medians(
    products: DataFrame, nutrients: Sequence[str] = VECTOR_NUTRIENTS
) -> dict[str, float | None]:
    """Estimate the median of each nutrient's finite values, using one quantile sketch per nutrient."""
    sketches = [
        percentile_approx(finite(name), 0.5, _MEDIAN_ACCURACY).alias(name)
        for name in nutrients
    ]
    return products.select(*sketches).first().asDict()


def impute_nutrients(
    products: DataFrame, medians: Mapping[str, float | None]
) -> DataFrame:
    """Return one row per product and nutrient, with the ``original`` and median-imputed ``filled`` values."""
    nutrient_structs = [
        struct(
            lit(name).alias("nutrient"),
            finite(name).alias("original"),
            finite(name).isNull().alias("is_imputed"),
            finite_or(name, median).alias("filled"),
        )
        for name, median in medians.items()
    ]
    return products.select("code", inline(array(*nutrient_structs)))


def nutrient_medians(products: DataFrame) -> dict[str, float]:
    """Compute the exact lower median of each nutrient in the nutrition vector."""
    return lower_medians(products, {name: finite(name) for name in VECTOR_NUTRIENTS})


def nutrition_vector(medians: Mapping[str, float]) -> Column:
    """Build an L2-normalised nutrient vector, imputing missing values with their medians."""
    return l2_normalize(
        array(*(finite_or(name, median) for name, median in medians.items()))
    )


def nutrition_vectors(products: DataFrame) -> DataFrame:
    """Return each product's nutrition vector as ``unit_`` columns, with the number of imputed values."""
    medians = nutrient_medians(products)
    return products.withColumn("vector", nutrition_vector(medians)).select(
        "code",
        count_where(array(*map(finite, medians)), lambda amount: amount.isNull()).alias(
            "imputed_count"
        ),
        *(
            get("vector", index).alias(f"unit_{short_name(name)}")
            for index, name in enumerate(medians)
        ),
    )


def one_hot_categories(
    products: DataFrame, fields: Sequence[str] = CATEGORICAL_FIELDS
) -> DataFrame:
    """Return each product's label per field, with its index in the field and in the concatenated one-hot vector.

    Within a field, labels are indexed by descending frequency.
    """
    labels = products.select(
        "code",
        posexplode(array(*(fill_null_text(name, UNKNOWN) for name in fields))).alias(
            "field_no", "label"
        ),
    )
    counts = labels.groupBy("field_no", "label").count()
    ranked_labels = with_running_total(counts, ["field_no"], [desc("count"), "label"])
    cardinalities = dict(counts.groupBy("field_no").count().collect())
    offsets = lit(
        [
            sum(cardinalities.get(i, 0) for i in range(field_index))
            for field_index in range(len(fields))
        ]
    )
    index = col("running_total") - 1
    return join_sized(
        labels,
        ranked_labels.select("field_no", "label", "running_total"),
        ["field_no", "label"],
    ).select(
        "code",
        get(lit(list(fields)), "field_no").alias("field_name"),
        "label",
        index.cast("int").alias("label_index"),
        (get(offsets, "field_no") + index).cast("int").alias("vector_index"),
    )
