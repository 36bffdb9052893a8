"""Connected components of a graph whose links are rows of a table.

Links are contracted by alternating star steps: every node points its larger
neighbours at its smallest one, then its smaller neighbours likewise, until only stars
remain. Each step is an aggregate with map-side combining and a join that adaptive
execution can split, so one component may hold any share of all nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillbox.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """From links ``a``, ``b`` (long) to one row ``node, component`` per linked node.

    ``component`` is the smallest node reachable. Nodes without links are left out, as are
    links of a node with itself and links with a null end.
    """
    edges = stored(links.where("a != b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        edges = stored(_point_smaller(_point_larger(edges)))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free hash; equal before and after a round means that it changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _point_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def spanning_links(pairs: Iterator[np.ndarray], left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Few links that connect the same ids as all the pairs of places do: at most one per id."""
    ids, where = np.unique(np.concatenate([left_ids, right_ids]), return_inverse=True)
    left_at, right_at = where[:len(left_ids)], where[len(left_ids):]
    root = np.arange(len(ids))
    for found in pairs:
        a, b = left_at[found[:, 0]], right_at[found[:, 1]]
        while True:
            root_a, root_b = root[a], root[b]
            differ = root_a != root_b
            if not differ.any():
                break
            a, b = a[differ], b[differ]
            high, low = np.maximum(root_a, root_b)[differ], np.minimum(root_a, root_b)[differ]
            np.minimum.at(root, high, low)
            while (root != root[root]).any():
                root = root[root]
    linked = root != np.arange(len(ids))
    return np.stack([ids[linked], ids[root[linked]]], axis=1)
