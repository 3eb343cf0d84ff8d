"""Scores computed from nutrients per 100 g."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

from larder.functions.arrays import array_literal
from larder.functions.grades import GRADES
from larder.functions.numbers import finite, count_thresholds_exceeded

# Nutri-Score tables: an amount scores one point for every threshold that it strictly exceeds.
# Energy is in kJ, sodium in mg, fruit and vegetables in percent, the others in grams.
# The last fruit and vegetable threshold is repeated so that the score jumps from 2 points to 5.
POINT_THRESHOLDS = {
    "energy": range(335, 3351, 335),
    "sugars": (4.5, 9, 13.5, 18, 22.5, 27, 31, 36, 40, 45),
    "saturated_fat": range(1, 11),
    "sodium": range(90, 901, 90),
    "fiber": (0.9, 1.9, 2.8, 3.7, 4.7),
    "proteins": (1.6, 3.2, 4.8, 6.4, 8),
    "fruits_vegetables": (40, 60, 80, 80, 80),
}
# Inclusive upper bounds on the points for grades a, b, c and d.
GRADE_THRESHOLDS = (-1, 2, 10, 18)
# At or above this many negative points, protein only counts if fruit points are at the maximum.
PROTEIN_CUTOFF = 11
MAX_FRUIT_POINTS = 5
SODIUM_MG_PER_SALT_GRAM = 400

# Health score: nutrient thresholds for subscores of 10, 7 and 4. Anything else scores 1.
HEALTH_SUBSCORES = (10, 7, 4)
HEALTH_THRESHOLDS = {
    "fat_100g": (operator.le, (3, 10, 20)),
    "sugars_100g": (operator.le, (5, 15, 30)),
    "salt_100g": (operator.le, (0.3, 1, 2)),
    "proteins_100g": (operator.ge, (20, 10, 5)),
}
MIN_HEALTHY_SCORE = 7.0

# Lower bounds of energy classes 1, 2 and 3, and kcal per gram of fat and carbohydrate.
ENERGY_CLASS_BOUNDS = (100, 300, 500)
KCAL_PER_GRAM = {"fat_100g": 9, "carbohydrates_100g": 4}


def nutrient_points(nutrient: str, column: str) -> Column:
    """Compute the Nutri-Score points for a nutrient in ``POINT_THRESHOLDS`` from the amount in the named column."""
    return count_thresholds_exceeded(column, POINT_THRESHOLDS[nutrient])


def negative_points(points: Mapping[str, Column]) -> Column:
    """Sum the points for energy, sugars, saturated fat and sodium."""
    return (
        points["energy"] + points["sugars"] + points["saturated_fat"] + points["sodium"]
    )


def raw_points(points: Mapping[str, Column]) -> Column:
    """Subtract fiber, fruit and any eligible protein points from the negative points. Lower is better."""
    negative_total = negative_points(points)
    fruit_points = points["fruits_vegetables"]
    include_protein = (negative_total < PROTEIN_CUTOFF) | (
        fruit_points >= MAX_FRUIT_POINTS
    )
    return (
        negative_total
        - points["fiber"]
        - fruit_points
        - when(include_protein, points["proteins"]).otherwise(0)
    )


def grade_for_points(column: str) -> Column:
    """Map the raw points in the named column to a letter grade."""
    return get(
        array_literal(GRADES), count_thresholds_exceeded(column, GRADE_THRESHOLDS)
    )


def healthy_score() -> Column:
    """Average the fat, sugar, salt and protein subscores into a score from 1 to 10."""
    return reduce(operator.add, map(_health_subscore, HEALTH_THRESHOLDS)) / len(
        HEALTH_THRESHOLDS
    )


def _health_subscore(nutrient: str) -> Column:
    compare, thresholds = HEALTH_THRESHOLDS[nutrient]
    amount = finite(nutrient)
    branches = [
        when(compare(amount, threshold), score)
        for threshold, score in zip(thresholds, HEALTH_SUBSCORES)
    ]
    return coalesce(*branches, lit(1))


def energy_ratio(nutrient: str) -> Column:
    """Divide a nutrient's kcal by the product's energy; return 0 if energy is missing or not positive.

    Energy is in kJ, so this is a model feature and not a true share of the energy.
    """
    energy = finite("energy_100g")
    return when(
        energy > 0, finite(nutrient) * KCAL_PER_GRAM[nutrient] / energy
    ).otherwise(0.0)


def energy_category() -> Column:
    """Bucket energy into classes 0 to 3; return null if energy is null or not finite."""
    energy = finite("energy_100g")
    return reduce(
        operator.add, [(energy >= bound).cast("int") for bound in ENERGY_CLASS_BOUNDS]
    )
