"""Connected components of a graph of any size and diameter.

Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component analysis",
ICDE 2020): each pass maps every node to the minimum of itself and its neighbours under a new random
ordering. A pass removes a constant fraction of the nodes on average, even on a long chain, and
never adds edges. Once few enough edges remain, a single task labels the remaining graph.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every edge endpoint (``a``, ``b``), ignoring self-loops.

    Each component is identified by one of its nodes. Every pass is materialized, so losing an
    executor requires recomputing at most the current pass.
    """
    edges = materialize(_to_undirected_edges(edges), "edges")
    mappings = []
    while edges.count() > max_task_edges:
        representatives = materialize(
            _choose_representatives(edges, seed=len(mappings)), "representatives"
        )
        mappings.append(representatives)
        for endpoint in ("a", "b"):
            edges = _relabel(edges, endpoint, representatives)
        edges = materialize(_to_undirected_edges(edges), "edges")

    components = materialize(_label_in_single_task(edges), "components")
    # Compose the mappings in reverse order, since those from later passes are smaller.
    for mapping in reversed(mappings):
        components = materialize(
            _relabel(mapping, "component", components), "components"
        )
    return components


def label_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each of ``num_nodes`` nodes with the smallest node index in its component."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    def label_nodes(edge_table: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(
            [*edge_table["a"].chunks, *edge_table["b"].chunks]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = label_local_components(
            len(nodes), *np.split(endpoints.indices.to_numpy(), 2)
        )
        return pa.table({"node": nodes, "component": nodes.take(roots)})

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.groupBy().applyInArrow(
        label_nodes, f"node {node_type}, component {node_type}"
    )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = [least("a", "b").alias("a"), greatest("a", "b").alias("b")]
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def rank_node(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    return (
        edges.withColumn("lesser", least(rank_node("a"), rank_node("b")))
        .select(explode(array("a", "b")).alias("node"), "lesser")
        .groupBy("node")
        .agg(F.min("lesser")["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their components, leaving unmapped nodes unchanged."""
    lookup = mapping.select("node", "component").toDF(column, "_to")
    return (
        join_lookup(df, lookup, (column,), "left")
        .withColumn(column, coalesce("_to", column))
        .select(*df.columns)
    )
