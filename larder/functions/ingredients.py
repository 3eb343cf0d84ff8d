"""Allergen detection, diet checks and name extraction for ingredient text.

The filters match English keywords as substrings: "graham" fails vegetarian and "lait" passes
dairy-free. They only narrow search results and do not guarantee that a product is allergen-free.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    length,
    lower,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from larder.functions.arrays import ColumnOrName, as_column
from larder.functions.text import (
    clean_text,
    contained,
    contains_any,
    fill_null_text,
    to_search_terms,
    remove_words,
    word_runs,
)

# Allergens with a flag column derived from the ingredient text.
FLAGGED_ALLERGENS = (
    "gluten",
    "milk",
    "eggs",
    "nuts",
    "peanuts",
    "soy",
    "fish",
    "shellfish",
    "sesame",
)

# Keywords matched against a product's declared allergens.
DECLARED_ALLERGENS = (
    "gluten",
    "milk",
    "egg",
    "nut",
    "peanut",
    "soy",
    "fish",
    "shellfish",
    "sesame",
    "sulfite",
    "mustard",
    "celery",
    "lupin",
)

# Allergen exclusion options offered in request forms.
ALLERGEN_CHOICES = (
    "gluten",
    "milk",
    "eggs",
    "nuts",
    "peanuts",
    "sesame",
    "soy",
    "fish",
    "crustaceans",
    "molluscs",
    "celery",
    "mustard",
    "lupin",
    "sulphites",
)

# Ingredient keywords excluded by each diet.
DIET_EXCLUDED_INGREDIENTS = {
    "vegan": (
        "milk",
        "eggs",
        "meat",
        "fish",
        "chicken",
        "beef",
        "pork",
        "dairy",
        "cheese",
        "butter",
        "cream",
        "whey",
        "casein",
        "gelatin",
        "honey",
    ),
    "vegetarian": (
        "meat",
        "fish",
        "chicken",
        "beef",
        "pork",
        "lamb",
        "turkey",
        "bacon",
        "ham",
        "salmon",
        "tuna",
    ),
    "gluten_free": ("wheat", "barley", "rye", "gluten", "flour", "bread", "pasta"),
    "dairy_free": (
        "milk",
        "dairy",
        "cheese",
        "butter",
        "cream",
        "whey",
        "casein",
        "lactose",
    ),
}

# Recipe stop words: cooking terms that are not ingredients.
COOKING_WORDS = (
    "cook",
    "bake",
    "fry",
    "boil",
    "steam",
    "roast",
    "grill",
    "saute",
    "simmer",
    "mix",
    "blend",
    "chop",
    "slice",
    "dice",
    "mince",
    "stir",
    "heat",
    "cool",
    "recipe",
    "dish",
    "meal",
    "serve",
    "add",
    "remove",
    "pour",
    "cups",
    "tbsp",
    "tsp",
    "minutes",
    "hours",
    "degrees",
    "temperature",
    "oven",
    "pan",
    "pot",
)

# String values treated as true in flags and labels.
TRUTHY_VALUES = ("1", "1.0", "true", "True", "yes", "Yes")

_DIET_BITS = {
    diet: 1 << position for position, diet in enumerate(DIET_EXCLUDED_INGREDIENTS)
}


def allergen_flag(filtered_text: ColumnOrName, allergen: Column | str) -> Column:
    """Return 1 if the letters-only ingredient text contains the allergen, otherwise 0."""
    return fill_null_text(filtered_text).contains(allergen).cast("int")


def allergen_flags(filtered_text: ColumnOrName) -> dict[str, Column]:
    """Build a ``contains_`` column for each allergen in ``FLAGGED_ALLERGENS``."""
    return {
        f"contains_{name}": allergen_flag(filtered_text, name)
        for name in FLAGGED_ALLERGENS
    }


def detect_allergens(filtered_text: ColumnOrName) -> Column:
    """Return the ``FLAGGED_ALLERGENS`` found in the letters-only ingredient text."""
    return contained(filtered_text, FLAGGED_ALLERGENS)


def declared_allergens(allergens: ColumnOrName) -> Column:
    """Return the known allergens found in the allergen declaration, in ``DECLARED_ALLERGENS`` order."""
    return contained(lower(allergens), DECLARED_ALLERGENS)


def is_positive(flag: ColumnOrName) -> Column:
    """Check whether a flag or label of any type matches ``TRUTHY_VALUES``. Null is treated as false."""
    return fill_null_text(as_column(flag).cast("string")).isin(*TRUTHY_VALUES)


def violates_diet(lowered_text: ColumnOrName, diet: str) -> Column:
    """Check whether lowercase ingredient text contains a keyword excluded by the diet."""
    return contains_any(lowered_text, DIET_EXCLUDED_INGREDIENTS[diet])


def violated_diets_mask(lowered_text: ColumnOrName) -> Column:
    """Build a bitmask of the diets that the lowercase ingredient text violates."""
    return _build_diet_mask(
        {diet: violates_diet(lowered_text, diet) for diet in DIET_EXCLUDED_INGREDIENTS}
    )


def requested_diets_mask(diet_names: ColumnOrName) -> Column:
    """Build a bitmask of the requested diets, treating hyphens as underscores and ignoring unknown names."""
    normalized_names = transform(
        to_search_terms(diet_names), lambda name: translate(name, "-", "_")
    )
    return _build_diet_mask(
        {
            diet: array_contains(normalized_names, diet)
            for diet in DIET_EXCLUDED_INGREDIENTS
        }
    )


def satisfies_diets(
    violated_mask: ColumnOrName, requested_mask: ColumnOrName
) -> Column:
    """Check that none of the requested diets is violated."""
    return as_column(violated_mask).bitwiseAND(as_column(requested_mask)) == 0


def _build_diet_mask(conditions: dict[str, Column]) -> Column:
    return reduce(
        operator.add,
        [
            when(condition, _DIET_BITS[diet]).otherwise(0)
            for diet, condition in conditions.items()
        ],
    )


def extract_ingredient_names(text: ColumnOrName, limit: int) -> Column:
    """Extract the first ``limit`` cleaned ingredient names, with percentages removed."""

    def clean_name(raw_name: Column) -> Column:
        without_brackets = regexp_replace(raw_name, r"\([^)%]*+%[^)]*+\)", "")
        return clean_text(regexp_replace(without_brackets, r"\d+%", ""))

    names = transform(split(text, "[,;.]"), clean_name)
    return F.slice(F.filter(names, lambda name: length(name) > 1), 1, limit)


def recipe_keywords(description: ColumnOrName, limit: int = 10) -> Column:
    """Extract the first ``limit`` distinct candidate ingredient keywords from a recipe."""
    tokens = F.filter(word_runs(description), lambda word: word.rlike(r"^[a-z]{3,}\z"))
    return F.slice(array_distinct(remove_words(tokens, COOKING_WORDS)), 1, limit)
