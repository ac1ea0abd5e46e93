"""Find connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, and a high-degree node's neighbors are only aggregated, never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveymart.operators.joins import skew_safe_join
from surveymart.storage.scratch import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an undirected, two-column edge list to its ``root``, the smallest node in its component.

    Roots themselves and nodes with no edge to another node are omitted from the output.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    while True:
        links = materialize(
            links.filter(F.col("node") != F.col("root")).distinct(), "components"
        )
        if _is_star_forest(links):
            return links
        links = _small_star(materialize(_large_star(links), "components"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a root has no other link."""
    endpoints = links.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.bool_or(F.col("end") == 0).alias("points"), F.count("*").alias("links")
    )
    return degrees.filter(F.col("points") & (F.col("links") > 1)).isEmpty()


def _with_lowest_neighbor(links: DataFrame, of: str) -> DataFrame:
    lowest_neighbors = links.groupBy("node").agg(F.min("root").alias("lowest"))
    return skew_safe_join(links, lowest_neighbors, {"node": of}, "left")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    return _with_lowest_neighbor(links, of="root").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    endpoints = F.explode(F.array("node", "root")).alias("node")
    return _with_lowest_neighbor(links, of="node").select(
        endpoints, F.col("lowest").alias("root")
    )
