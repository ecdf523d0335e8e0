"""Groups of items that are connected by links, however many steps apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuenca.llm.storage import staged


def local_labels(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each item reaches over the links (a[i], b[i]) between positions."""
    labels = ids.copy()
    while True:
        least = np.minimum(labels[a], labels[b])
        before = labels.copy()
        np.minimum.at(labels, a, least)
        np.minimum.at(labels, b, least)
        if np.array_equal(before, labels):
            return labels


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest id that it reaches, of every node but those smallest ones.

    ``links`` has the columns a and b.  Each round points all neighbours of a
    node at the smallest of them, first the larger and then the smaller ones,
    which needs few rounds even for long chains.  Links stay spread over the
    cluster; only their number and a checksum come back.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u > v").distinct())
    state = None
    while (now := _state(edges)) != state:
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = staged(both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = staged(larger.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
