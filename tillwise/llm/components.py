"""Connected components by iterative graph contraction, without collecting any component on a single machine."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from tillwise.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) component assignments for the edges (one, other). Omitted nodes are their own label.

    Each iteration maps every node to the minimum of itself and its neighbours, then relabels the edges. Iterations
    alternate between id order, which collapses a star centred on its smallest node in one step, and a new random
    order, which shrinks any graph by a constant fraction (Bögeholz, Brand and Todor 2020).
    """
    edges = materialize(edges.select("one", "other").filter(col("one") != col("other")))
    mappings = []
    for iteration in count():
        if edges.isEmpty():
            break
        endpoints = array("one", "other")
        candidates = edges.select(explode(endpoints).alias("node"), "*").select(
            "node", explode(endpoints).alias("choice")
        )
        sort_key = (
            xxhash64("choice", lit(iteration)) if iteration % 2 else col("choice")
        )
        mapping = candidates.groupBy("node").agg(
            min_by("choice", sort_key).alias("label")
        )
        mappings.append(materialize(mapping.filter(col("node") != col("label"))))
        relabeled_edges = relabel_nodes(
            relabel_nodes(edges, "one", mappings[-1]), "other", mappings[-1]
        )
        edges = materialize(
            relabeled_edges.filter(col("one") != col("other")).distinct()
        )
    labels = (
        mappings.pop()
        if mappings
        else edges.select(col("one").alias("node"), col("other").alias("label"))
    )
    while mappings:
        labels = materialize(compose_labels(mappings.pop(), labels))
    return labels


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unmapped nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("new_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("new_label", column))
        .drop("new_label")
    )


def compose_labels(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the label mapping equivalent to applying ``first`` and then ``second``."""
    return second.join(first.select("node"), "node", "left_anti").unionByName(
        relabel_nodes(first, "label", second)
    )
