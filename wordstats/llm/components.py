"""Connected components of a table of links, without gathering the links anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordstats.llm.store import stored


def merge_links(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Roots after joining ``left[i]`` with ``right[i]`` in a forest of ``parent`` roots.

    Every entry of the result is the smallest index reachable from it, so a
    task that finds millions of links can hand on one link per member.
    """
    while True:
        low = np.minimum(parent[left], parent[right])
        before = parent.copy()
        np.minimum.at(parent, before[left], low)
        np.minimum.at(parent, before[right], low)
        while not np.array_equal(parent, jumped := parent[parent]):
            parent = jumped
        if np.array_equal(parent[left], parent[right]):
            return parent


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component: columns ``node``, ``component``.

    ``links`` has two integer columns. Nodes without a link to another node
    are left out. Links are rewired to ever smaller neighbours, in turn for
    larger and smaller ones, until each node points at its component's
    smallest member; the number of passes grows with the logarithm of the
    longest chain. Minima are pre-aggregated before they are shuffled and
    joined from a stored table, so a node with many links does not meet its
    neighbours in one task.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
        .where("node <> component")
        .distinct(),
        "components",
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, component))")).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        edges = stored(_towards_smallest(_larger_neighbours(edges)), "components")


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("component", "node"))
    return _rewired(both, F.col("component") > F.col("node"))


def _towards_smallest(edges: DataFrame) -> DataFrame:
    edges = stored(edges, "components")
    own = edges.groupBy("node").agg(F.min("component").alias("component"))
    return _rewired(edges, F.lit(True)).union(own).distinct()


def _rewired(edges: DataFrame, kept) -> DataFrame:
    """Link each kept neighbour of a node to the smallest of the node and its neighbours."""
    smallest = stored(
        edges.groupBy("node").agg(F.least("node", F.min("component")).alias("smallest")), "components"
    )
    return (
        edges.where(kept)
        .join(smallest, "node")
        .select(F.col("component").alias("node"), F.col("smallest").alias("component"))
        .where("node <> component")
        .distinct()
    )
