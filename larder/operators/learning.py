"""Train classifiers to predict missing grades, categories and allergens.

Products whose code ends in 0 or 1 are held out of all training for evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_repeat,
    col,
    concat,
    create_map,
    desc,
    explode,
    flatten,
    get,
    lit,
    replace,
    split,
    substring,
    transform,
)

from larder.functions.arrays import array_literal
from larder.functions.grades import GRADES, grade_rank, normalize_grade
from larder.functions.ingredients import FLAGGED_ALLERGENS, allergen_flag
from larder.functions.numbers import finite_or
from larder.functions.text import letters_only, trim, word_runs
from larder.operators.features import SCORED_NUTRIENTS, with_nutriscore
from larder.operators.quality import count_check_results
from larder.scale.workspace import (
    checkpoint,
    repartition_deterministically,
    repartition_small_input,
)
from larder.schema import NUTRIENTS
from larder.sources import storage

_MISSING_NUTRIENT_SENTINEL = -1.0


@dataclass(frozen=True)
class Classifier:
    """A fitted pipeline and its class names. The pipeline is None if the training set was empty."""

    classes: Sequence[str]
    pipeline: PipelineModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        classes: Sequence[str],
        *stages: Estimator | Transformer,
    ) -> Classifier:
        """Fit the stages on training examples whose ``label`` is an index into ``classes``."""
        return cls(
            classes,
            None if examples.isEmpty() else Pipeline(stages=list(stages)).fit(examples),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by :meth:`save`."""
        metadata = storage.read_json_document(spark, f"{path}/classes.json")
        return cls(
            metadata["classes"],
            PipelineModel.load(f"{path}/pipeline") if metadata["fitted"] else None,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a directory, overwriting any existing one."""
        if self.pipeline:
            self.pipeline.write().overwrite().save(f"{path}/pipeline")
        metadata = {"classes": list(self.classes), "fitted": self.pipeline is not None}
        storage.write_json_document(spark, f"{path}/classes.json", metadata)

    def with_class(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted class as ``output_col``; null if there is no fitted pipeline."""
        if not self.pipeline:
            return df.withColumn(output_col, lit(None).cast("string"))
        predicted = get(array_literal(self.classes), col("prediction").cast("int"))
        return self.pipeline.transform(df).withColumn(output_col, predicted)


def is_held_out() -> Column:
    """Return whether the product belongs to the holdout set."""
    return substring("code", -1, 1).isin("0", "1")


def _with_words(products: DataFrame) -> DataFrame:
    """Add the distinct name and ingredient tokens as ``words``. Name tokens are prefixed and counted twice."""
    name_words = transform(
        array_distinct(word_runs("product_name")),
        lambda word: concat(lit("name:"), word),
    )
    boosted_words = flatten(array_repeat(name_words, 2))
    return products.withColumn(
        "words", concat(boosted_words, array_distinct(word_runs("ingredients_text")))
    )


def _with_nutrient_features(products: DataFrame) -> DataFrame:
    """Add a ``features`` vector of the nine nutrients and their Nutri-Score points.

    The points are a sum of step functions, which a shallow tree could not learn on its own.
    """
    scored = with_nutriscore(
        products, {name: finite_or(f"{name}_100g") for name in SCORED_NUTRIENTS}
    )
    values = array(
        "raw_points",
        "negative_points",
        *(finite_or(name, _MISSING_NUTRIENT_SENTINEL) for name in NUTRIENTS),
    )
    return scored.withColumn("features", array_to_vector(values))


def fit_grade_classifier(products: DataFrame) -> Classifier:
    """Fit a decision tree that predicts the declared grade from nutrients."""
    graded = products.filter(~is_held_out() & normalize_grade().isNotNull())
    examples = repartition_deterministically(
        _with_nutrient_features(graded).select(
            "code", "features", grade_rank().alias("label")
        )
    )
    tree = DecisionTreeClassifier(
        maxDepth=6, maxBins=64, minInstancesPerNode=5, seed=42
    )
    return Classifier.fit(examples, GRADES, tree)


def predict_grades(products: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each product's declared and predicted grade."""
    return classifier.with_class(
        _with_nutrient_features(products), "predicted_grade"
    ).select(
        "code",
        is_held_out().alias("held_out"),
        normalize_grade().alias("declared_grade"),
        "predicted_grade",
    )


def fit_category_classifier(products: DataFrame, class_count: int = 20) -> Classifier:
    """Fit Naive Bayes on name and ingredient tokens, with the most frequent main categories as classes.

    The complement variant (Rennie et al., ICML 2003) reduces the bias towards large categories.
    """
    labelled = products.filter(~is_held_out() & (trim("main_category") != ""))
    top_categories = (
        labelled.groupBy("main_category")
        .count()
        .orderBy(desc("count"), "main_category")
        .take(class_count)
    )
    classes = [row.main_category for row in top_categories]
    label = array_position(array_literal(classes), col("main_category")) - 1
    examples = checkpoint(
        _with_words(repartition_small_input(labelled.filter(label >= 0))).select(
            "words", label.alias("label")
        )
    )
    hashing_tf = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 14)
    return Classifier.fit(
        examples, classes, hashing_tf, NaiveBayes(modelType="complement")
    )


def predict_categories(products: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each product's declared and predicted main category."""
    return classifier.with_class(
        _with_words(repartition_small_input(products)), "predicted_category"
    ).select(
        "code", is_held_out().alias("held_out"), "main_category", "predicted_category"
    )


def _with_hashed_words(products: DataFrame) -> DataFrame:
    """Add hashed name and ingredient tokens as ``words``, and the letters-only ingredient list as ``listed``.

    Sentences after the list, such as "May contain nuts" or "Free from gluten", have a different meaning,
    so their tokens are hashed in a separate namespace.
    """

    def hash_words(namespace: str, *texts: Column | str) -> Column:
        return transform(
            array_distinct(word_runs(*texts)), lambda word: F.hash(lit(namespace), word)
        )

    # Ingredient text marks allergens with surrounding underscores.
    sentences = split(replace("ingredients_text", lit("_"), lit(" ")), r"\.\s", 2)
    ingredients = get("sentences", 0)
    notes = get("sentences", 1)
    words = concat(
        hash_words("list", "product_name", ingredients), hash_words("notes", notes)
    )
    return products.withColumn("sentences", sentences).withColumns(
        {"words": words, "listed": letters_only(ingredients)}
    )


def _with_allergen_features(pairs: DataFrame) -> DataFrame:
    """Add ``evidence`` for each product-allergen pair: the keyword flag and hashed token-allergen feature crosses.

    The crosses let a single regression learn separate token weights for all nine allergens.
    """
    feature_crosses = transform(
        concat("words", array("flag")), lambda word: F.hash(word, "allergen")
    )
    flagged = pairs.withColumn("flag", allergen_flag("listed", col("allergen")))
    return flagged.withColumn("evidence", concat(feature_crosses, array("flag")))


def fit_allergen_classifier(checks: DataFrame, products: DataFrame) -> Classifier:
    """Fit a logistic regression that predicts pack check verdicts from name and ingredient tokens."""
    counts_by_label = create_map(lit(0), "negatives", lit(1), "positives")
    checked = _with_hashed_words(
        products.join(count_check_results(checks.filter(~is_held_out())), "code")
    )
    labelled = checked.select(
        "*", explode(counts_by_label).alias("label", "checks")
    ).filter("checks > 0")
    keys = ["code", "allergen", "label"]
    examples = repartition_deterministically(
        _with_allergen_features(labelled).select(*keys, "evidence", "checks"), *keys
    )
    hashing_tf = HashingTF(
        inputCol="evidence", outputCol="features", numFeatures=1 << 16
    )
    regression = LogisticRegression(
        weightCol="checks",
        regParam=2e-4,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=30,
    )
    return Classifier.fit(examples, ("absent", "present"), hashing_tf, regression)


def predict_allergens(products: DataFrame, classifier: Classifier) -> DataFrame:
    """Predict each allergen's probability per product, falling back to the keyword flag if no model was fitted."""
    pairs = _with_hashed_words(repartition_small_input(products)).withColumn(
        "allergen", explode(array_literal(FLAGGED_ALLERGENS))
    )
    pairs = _with_allergen_features(pairs)
    probability = col("flag").cast("double")
    if classifier.pipeline:
        pairs = classifier.pipeline.transform(pairs)
        probability = vector_to_array(col("probability"))[1]
    return pairs.select(
        "code",
        "allergen",
        is_held_out().alias("held_out"),
        probability.alias("probability"),
    ).withColumn("predicted", col("probability") >= 0.5)
