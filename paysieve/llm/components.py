"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from paysieve.llm.documents import join_skewed_aggregate
from paysieve.sources.scratch import Stage


def _with_min_neighbour(
    edges: DataFrame, node_col: str, materialize: Stage
) -> DataFrame:
    """Add ``lowest``, the minimum of ``node_col`` and its neighbours, without collecting a hub's adjacency list."""
    min_neighbours = edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return join_skewed_aggregate(
        edges, min_neighbours, node_col, materialize, "left"
    ).withColumn("lowest", coalesce("lowest", node_col))


def _large_star(edges: DataFrame, materialize: Stage) -> DataFrame:
    return materialize(
        _with_min_neighbour(edges, "low", materialize).select(
            "high", col("lowest").alias("low")
        )
    )


def _small_star(edges: DataFrame, materialize: Stage) -> DataFrame:
    endpoints = explode(array("high", "low")).alias("high")
    new_edges = _with_min_neighbour(edges, "high", materialize).select(
        endpoints, col("lowest").alias("low")
    )
    return materialize(new_edges.where("high != low").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return not nodes.where("is_high = 1 AND degree > 1").count()


def connected_components(edge_list: DataFrame, materialize: Stage) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``edge_list`` has two columns of node ids. The number of iterations is logarithmic in the component size.
    """
    pairs = edge_list.toDF("one", "other").where("one != other")
    edges = materialize(
        pairs.select(greatest("one", "other"), least("one", "other"))
        .toDF("high", "low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges, materialize), materialize)
    return edges.toDF("node", "root")


def with_root(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's node, defaulting to the node itself."""
    roots = components.withColumnRenamed("node", node_col)
    return df.join(roots, node_col, "left").withColumn(
        "root", coalesce("root", node_col)
    )
