"""Assigns each row a connected component, based on the edges between distinct values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tickwin.operators.components import connected_components
from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize


def label_components(
    df: DataFrame, id_column: str, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Replace the ``digest`` column of ``df`` with ``component_id`` and ``n_links``.

    ``nodes`` has one ``node`` per ``digest``, with its row count (``weight``) and minimum id
    (``least_id``). ``edges`` has ``node``, a connected ``root`` and a partial degree (``links``).
    Rows that share a digest are all connected, and a row with a null digest is a singleton.
    """
    edges = materialize(edges, "links")
    components = connected_components(edges.selectExpr("node AS a", "root AS b"))
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    labelled_nodes = materialize(
        nodes.join(components, "node", "left")
        .join(degrees, "node", "left")
        .select(
            "digest",
            "least_id",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("weight") - 1).alias("n_links"),
        ),
        "labelled-nodes",
    )
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    nodes_with_ids = join_lookup(
        labelled_nodes, materialize(component_ids, "class-names"), ["component"]
    )
    digest_lookup = materialize(
        nodes_with_ids.select("digest", "component_id", "n_links"), "classes"
    )
    return (
        join_lookup(df, digest_lookup, ["digest"], "left")
        .withColumn("component_id", coalesce("component_id", id_column))
        .withColumn("n_links", coalesce("n_links", lit(0)))
        .drop("digest")
    )
