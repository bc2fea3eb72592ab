"""Connected components of a graph stored as an edge list DataFrame."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from roadflow.scaling.joins import Lookup
from roadflow.session import materialize


def with_connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` label that values of ``node_col`` share if and only if ``edges`` connects them.

    ``edges`` has the columns ``left`` and ``right``. Each iteration relabels every node with the lowest-hash node among
    itself and its neighbours, then drops self-loops. This contracts the graph by a constant factor regardless of
    topology, so the iteration count is logarithmic. To limit skew, high-degree nodes only go through aggregations
    and salted lookups.
    """
    endpoints = array("left", "right")
    edges = _deduplicate_edges(edges)
    labels = (
        edges.select(explode(endpoints).alias("linked"))
        .distinct()
        .withColumn("label", col("linked"))
    )
    seeds = count()
    while not edges.isEmpty():
        neighbours = edges.withColumn("_node", explode(endpoints)).withColumn(
            "other", explode(endpoints)
        )
        new_label = min_by("other", xxhash64(lit(next(seeds)), "other")).alias("_name")
        label_lookup = Lookup(neighbours.groupBy("_node").agg(new_label), ["_node"])
        edges = _deduplicate_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "left", label_lookup), "right", label_lookup
            )
        )
        labels = _relabel_nodes(labels, "label", label_lookup)
    component_lookup = Lookup(labels.toDF("_node", "_name"), ["_node"])
    return _relabel_nodes(
        nodes.withColumn("component", col(node_col)), "component", component_lookup
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("left", "right").alias("left"), greatest("left", "right").alias(
        "right"
    )
    return materialize(
        edges.filter(col("left") != col("right")).select(*endpoints).distinct()
    )


def _relabel_nodes(df: DataFrame, node_col: str, label_lookup: Lookup) -> DataFrame:
    joined = label_lookup.attach_to(df.withColumn("_node", col(node_col)), "left")
    return joined.withColumn(node_col, coalesce("_name", "_node")).drop(
        "_node", "_name"
    )
