"""Compute connected components of an edge list to group near-duplicate pairs into clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from waybill.operators.joins import join_lookup
from waybill.sources.scratch import materialize_to_parquet, create_scratch_folder


def _normalize_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    """Orient edges from the larger id to the smaller, drop self-loops and deduplicate."""
    directed_edges = edges.select(
        greatest(src, dst).alias("high"),
        least(src, dst).alias("low"),
        changed.alias("moved"),
    )
    return (
        directed_edges.filter("high > low")
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one contraction step, taking each node's smallest neighbour as its parent.

    Edges to a parent are redirected to the grandparent. All other edges are rewired to their endpoints' parents.
    """
    parents = edges.groupBy("high").agg(F.min("low"))
    edges_with_parents = join_lookup(
        edges, parents.toDF("high", "high_parent"), ["high"]
    )
    edges_with_parents = join_lookup(
        edges_with_parents, parents.toDF("low", "low_parent"), ["low"], keys_from=edges
    )
    is_parent_edge = col("low") == col("high_parent")
    new_src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
    return _normalize_edges(
        edges_with_parents,
        new_src,
        coalesce("low_parent", "low"),
        ~is_parent_edge | col("low_parent").isNotNull(),
    )


def with_components(nodes: DataFrame, id_col: str, pairs: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id in each node's connected component.

    ``id_col`` must be unique, and ``pairs`` is a two-column edge list. Edges are contracted towards smaller ids until
    each component is a star. The edge count never grows, and each iteration halves the tree depth. No task collects
    a node's neighbours, so components can be arbitrarily large.
    """
    spark = nodes.sparkSession
    folder = create_scratch_folder(spark)
    edges = materialize_to_parquet(
        _normalize_edges(
            pairs.toDF("one", "other"), col("one"), col("other"), lit(True)
        ),
        folder,
    )
    while not edges.filter("moved").isEmpty():
        previous_folder = folder
        folder = create_scratch_folder(spark)
        edges = materialize_to_parquet(_contract_edges(edges), folder)
        previous_folder.remove()
    roots = edges.select(col("high").alias(id_col), col("low").alias("component_id"))
    return nodes.join(roots, id_col, "left").withColumn(
        "component_id", coalesce("component_id", id_col)
    )
