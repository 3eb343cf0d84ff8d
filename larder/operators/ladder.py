"""Build chains of better-graded substitutes within a category, minimising the energy difference at each hop."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from larder.functions.grades import grade_from_value, grade_value
from larder.functions.numbers import finite
from larder.scale.joins import join_skewed
from larder.scale.ranking import in_ordered_chunks
from larder.scale.workspace import checkpoint

# Products with the same key share a substitution chain.
_NODE_KEY = ("main_category", "value", "energy")
# Each round doubles the path length, and five grades allow at most four hops.
_POINTER_JUMPING_ROUNDS = 2


def healthier_ladder(products: DataFrame) -> DataFrame:
    """Return each graded product's next substitute and the final product in its substitution chain.

    The next substitute is the better-graded product in the same category that is nearest in energy.
    Ties are broken by code.
    """
    graded_products = products.select(
        "code",
        "main_category",
        grade_value().alias("value"),
        finite("energy_100g").alias("energy"),
    ).filter(
        (col("main_category") != "") & (col("value") > 0) & col("energy").isNotNull()
    )

    paths = _find_next_substitutes(graded_products).select(
        *_NODE_KEY,
        col("next.code").alias("next_code"),
        col("next").alias("end"),
        lit(1).alias("hops"),
    )
    for _ in range(_POINTER_JUMPING_ROUNDS):
        paths = _extend_paths(checkpoint(paths))
    return join_skewed(graded_products, paths, _NODE_KEY, "left").select(
        "code",
        "next_code",
        coalesce("end.code", "code").alias("final_code"),
        grade_from_value(coalesce("end.value", "value")).alias("final_grade"),
        coalesce("hops", lit(0)).alias("hops"),
    )


def _find_next_substitutes(graded_products: DataFrame) -> DataFrame:
    """Return the ``next`` substitute for each node that has one.

    For each category and grade, the nodes and all better-graded candidates are sorted by energy, and
    each node takes the nearer of the preceding and following candidates. The sorted rows are processed
    in chunks, each joined with the nearest candidates outside its boundaries.
    """
    own_grade = col("own_value")
    group_keys = ["main_category", "value"]
    candidate = when(
        own_grade > col("value"), struct("energy", "code", own_grade.alias("value"))
    )
    nodes = (
        graded_products.withColumnRenamed("value", "own_value")
        .withColumn("value", explode(sequence(lit(1), own_grade)))
        .groupBy(*_NODE_KEY)
        .agg(
            F.min(candidate).alias("offer"),
            bool_or(own_grade == col("value")).alias("is_rung"),
        )
    )
    chunks = in_ordered_chunks(nodes, _NODE_KEY)

    def preceding_window(order: Column) -> WindowSpec:
        return (
            Window.partitionBy(*group_keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    boundary_candidates = (
        chunks.groupBy(*group_keys, "chunk")
        .agg(F.min("offer").alias("lowest"), F.max("offer").alias("highest"))
        .select(
            *group_keys,
            "chunk",
            F.max("highest").over(preceding_window(asc("chunk"))).alias("before"),
            F.min("lowest").over(preceding_window(desc("chunk"))).alias("after"),
        )
    )
    chunk_window = Window.partitionBy(*group_keys, "chunk")
    below = coalesce(F.max("offer").over(chunk_window.orderBy(asc("energy"))), "before")
    above = coalesce(F.min("offer").over(chunk_window.orderBy(desc("energy"))), "after")

    def distance_sort_key(neighbor: Column) -> Column:
        distance = F.abs(neighbor["energy"] - col("energy")).alias("distance")
        return when(
            neighbor.isNotNull(),
            struct(distance, neighbor["code"].alias("code"), neighbor.alias("offer")),
        )

    return (
        chunks.join(boundary_candidates, [*group_keys, "chunk"])
        .withColumns({"below": below, "above": above})
        .withColumn(
            "next",
            least(distance_sort_key(col("below")), distance_sort_key(col("above")))[
                "offer"
            ],
        )
        .filter(col("is_rung") & col("next").isNotNull())
    )


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with the path that starts at its end node (one round of pointer jumping)."""
    join_keys = ["main_category", "end_value", "end_energy"]
    next_paths = paths.select(*_NODE_KEY, "end", "hops").toDF(
        *join_keys, "further_end", "further_hops"
    )
    keyed_paths = paths.withColumns(
        {"end_value": col("end.value"), "end_energy": col("end.energy")}
    )
    return join_skewed(keyed_paths, next_paths, join_keys, "left").select(
        *_NODE_KEY,
        "next_code",
        coalesce("further_end", "end").alias("end"),
        (col("hops") + coalesce("further_hops", lit(0))).alias("hops"),
    )
