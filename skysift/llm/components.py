"""Distributed connected components for graphs that may not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from skysift.llm.corpus import Store


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Compute ``node, component_id`` rows from an edge list of ``left_id, right_id`` pairs.

    The component ID is the smallest node ID in the component. That root node is omitted from
    the output.

    Every edge points from a child to a parent with a smaller ID. Each iteration applies pointer
    jumping: a child's edge to its smallest parent is redirected to that parent's smallest parent,
    and its other edges move up one level at both endpoints. Tree height halves and the edge count
    never grows. Once no edge changes, every component is a star.
    """
    edges = store(_orient_edges(pairs.withColumn("moved", lit(True))))
    while not edges.filter("moved").isEmpty():
        min_parents = store(
            edges.groupBy("child").agg(F.min("parent").alias("smallest"))
        )
        grandparents = min_parents.toDF("parent", "grandparent")
        is_extra_edge = col("parent") != col("smallest")
        updated_edges = (
            edges.join(min_parents, "child")
            .join(grandparents, "parent", "left")
            .select(
                when(is_extra_edge, col("smallest"))
                .otherwise(col("child"))
                .alias("left_id"),
                coalesce("grandparent", "parent").alias("right_id"),
                (is_extra_edge | col("grandparent").isNotNull()).alias("moved"),
            )
        )
        edges = store(_orient_edges(updated_edges))
    return edges.select(col("child").alias("node"), col("parent").alias("component_id"))


def _orient_edges(pairs: DataFrame) -> DataFrame:
    endpoints = ("left_id", "right_id")
    return (
        pairs.filter(col("left_id") != col("right_id"))
        .groupBy(greatest(*endpoints).alias("child"), least(*endpoints).alias("parent"))
        .agg(F.max("moved").alias("moved"))
    )
