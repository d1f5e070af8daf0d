"""Connected groups: over link tables of any size in Spark, and over index pairs inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookpulse.sources.tables import materialize


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member reachable from each linked node.

    ``links`` has node columns ``a`` and ``b`` of one orderable type. Returns ``node, component`` for every node that
    has a link to another one. Each round hangs all neighbours of a node on its lowest neighbour, first the larger ones
    and then the smaller ones; the rounds needed grow with the logarithm of the longest chain. Minima are taken before
    the shuffle and joined back, so the links of a node with very many neighbours can be spread over tasks. Every round
    is a written table, which outlives lost executors.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_lowest(both), "a").where("b > a")
                  .select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct())
        low = _lowest(larger)
        links = materialize(
            larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now


class Groups:
    """Groups of the numbers below ``size`` that grow as links come in; ``of[i]`` is the lowest member of i's group."""

    def __init__(self, size: int) -> None:
        self.of = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Merge the groups of ``a[i]`` and ``b[i]`` for every i."""
        while True:
            x, y = self.of[a], self.of[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.of, np.maximum(x, y), np.minimum(x, y))
            while True:
                up = self.of[self.of]
                if np.array_equal(up, self.of):
                    break
                self.of = up
