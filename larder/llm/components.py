"""Connected components of a graph stored as an edge DataFrame."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
)

from larder.llm.tasks import Batches, map_batches
from larder.scale.joins import join_sized
from larder.scale.workspace import checkpoint

EDGES_PER_TASK = 1_000_000
BYTES_PER_EDGE = 32
_EDGE_SCHEMA = "node long, root long"


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component, given the edges ``(left[i], right[i])``."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_component_roots(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    ``edges`` holds undirected edges in the columns ``node`` and ``root``. In each iteration, tasks of about
    ``links_per_task`` edges contract their partition to stars, both before and after a shuffle. Pointer jumping
    then replaces each root with its own root, which halves long chains. Edges are partitioned by their larger
    endpoint, so the many edges to the root of a giant component do not cause skew.
    """
    oriented = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    edges = checkpoint(oriented.filter(col("node") != col("root")))
    num_edges = edges.count()
    while True:
        num_partitions = num_edges // links_per_task + 1
        shuffled = map_batches(
            edges.coalesce(num_partitions), _contract_to_stars, _EDGE_SCHEMA
        ).repartition(num_partitions, "node")
        stars = checkpoint(map_batches(shuffled, _contract_to_stars, _EDGE_SCHEMA))
        num_edges, num_unconverged = _convergence_stats(stars)
        if not num_unconverged:
            return stars
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "ahead")
        with_grandparents = join_sized(
            stars, parents, ["root"], num_edges * BYTES_PER_EDGE, "left"
        )
        edges = with_grandparents.select(
            "node", coalesce("ahead", "root").alias("root")
        )


def _contract_to_stars(batches: Batches) -> Batches:
    endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        roots = nodes[label_components(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots != nodes], "root": roots[roots != nodes]}
        )


def _convergence_stats(stars: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes, which have a root but also appear in another edge."""
    endpoints = stars.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.sum("has_root").alias("roots"), count("*").alias("links")
    )
    num_edges, num_unconverged = degrees.agg(
        F.sum("roots"), count_if((col("roots") > 0) & (col("links") > 1))
    ).first()
    return num_edges or 0, num_unconverged
