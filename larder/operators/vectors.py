"""Models that encode a product as a single vector of text, nutrition and categorical features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    concat,
    explode,
    lit,
    map_filter,
    map_from_arrays,
)

from larder.functions.arrays import array_literal, l2_normalize
from larder.functions.grades import UNKNOWN
from larder.functions.ingredients import allergen_flags
from larder.functions.numbers import finite_or
from larder.functions.text import letters_only, fill_null_text
from larder.operators.cleaning import CATEGORICAL_FIELDS
from larder.operators.numeric import Scaler, nutrient_medians, nutrition_vector
from larder.operators.tfidf import (
    CONTENT_TFIDF_SETTINGS,
    SERVING_TFIDF_SETTINGS,
    TfidfModel,
)
from larder.scale.workspace import repartition_small_input
from larder.schema import HEADLINE_NUTRIENTS


def explode_features(vectors: DataFrame) -> DataFrame:
    """Explode the ``features`` map into one row per product and feature."""
    return vectors.select("code", explode("features").alias("feature", "weight"))


@dataclass(frozen=True)
class ContentModel:
    """TF-IDF, nutrition, one-hot labels and allergen flags, concatenated and L2-normalized."""

    BLOCKS: ClassVar = ("text", "nutrition", "labels", "allergens")

    text: TfidfModel
    medians: Mapping[str, float]

    @classmethod
    def fit(cls, products: DataFrame, stop_words: Sequence[str]) -> ContentModel:
        """Fit the vocabulary and the medians used to impute missing nutrients."""
        return cls(
            CONTENT_TFIDF_SETTINGS.fit(products, stop_words), nutrient_medians(products)
        )

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> ContentModel:
        """Deserialize a model from the output of ``dataclasses.asdict``."""
        return cls(TfidfModel.from_dict(data["text"]), data["medians"])

    def features(self, products: DataFrame) -> DataFrame:
        """Return each product's ``code`` and ``features``, a map from feature name to non-zero weight."""
        flags = allergen_flags("ingredients_filtered")
        labels = [
            concat(lit(f"{name}="), fill_null_text(name, UNKNOWN))
            for name in CATEGORICAL_FIELDS
        ]
        names = concat(
            self.text.term_names("term:"),
            array_literal(f"nutrient:{name}" for name in self.medians),
            array(*labels),
            array_literal(flags),
        )
        weights = concat(
            "term_weights",
            nutrition_vector(self.medians),
            array_repeat(lit(1.0), len(labels)),
            array(*flags.values()).cast("array<double>"),
        )
        features = map_filter(
            map_from_arrays(names, l2_normalize("weights")),
            lambda _, weight: weight != 0,
        )
        return (
            self.text.transform(repartition_small_input(products))
            .withColumn("ingredients_filtered", letters_only("ingredients_text"))
            .withColumn("weights", weights)
            .select("code", features.alias("features"))
        )


@dataclass(frozen=True)
class ServingModel:
    """L2-normalized TF-IDF of unigrams and bigrams, followed by six standardized nutrition values."""

    NUMBERS: ClassVar = (*HEADLINE_NUTRIENTS, "nutriscore_score")
    MIN_PRODUCTS: ClassVar = 100

    text: TfidfModel
    scaler: Scaler

    @classmethod
    def fit(cls, products: DataFrame, stop_words: Sequence[str]) -> ServingModel | None:
        """Fit the vocabulary and scaler. Returns ``None`` if there are fewer than ``MIN_PRODUCTS`` products."""
        text_model = SERVING_TFIDF_SETTINGS.fit(products, stop_words)
        if text_model.document_count < cls.MIN_PRODUCTS:
            return None
        return cls(text_model, Scaler.fit(products, cls._numbers()))

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> ServingModel:
        """Deserialize a model from the output of ``dataclasses.asdict``."""
        return cls(TfidfModel.from_dict(data["text"]), Scaler(**data["scaler"]))

    @classmethod
    def _numbers(cls) -> dict[str, Column]:
        return {name: finite_or(name) for name in cls.NUMBERS}

    def z_scores(self) -> Column:
        """Return a product's standardized nutrition values as an array."""
        return array(*self.scaler.z_scores(self._numbers()).values())

    def transform(self, products: DataFrame) -> DataFrame:
        """Return each product's ``code``, sparse text vector and ``z_scores`` array, without a shuffle."""
        return self.text.transform(products).select(
            "code", "term_indices", "term_weights", self.z_scores().alias("z_scores")
        )

    def features(self, products: DataFrame) -> DataFrame:
        """Return each product's ``code`` and ``features``, a map from feature name to weight."""
        names = concat(
            self.text.term_names("term:"),
            array_literal(f"z:{name}" for name in self.NUMBERS),
        )
        features = map_from_arrays(names, concat("term_weights", "z_scores"))
        return self.transform(repartition_small_input(products)).select(
            "code", features.alias("features")
        )
