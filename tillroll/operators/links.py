"""Groups of things that are linked to each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sinks.work import kept_table


def connected(links: DataFrame) -> DataFrame:
    """Per ``node`` of the undirected ``links`` (``a``, ``b``), the smallest node it is connected to as ``root``.

    Every round gives each node the place of its smallest neighbour and keeps
    the links between different places only. Nodes should be hashes: then their
    order is random and each round leaves a fraction of them, and a large group
    around one node is done after the first. Each round is stored, so the plan
    does not grow. Links from a node to itself do not count.
    """

    def between_places(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return kept_table(pairs.distinct(), "links")

    def place(column: str) -> DataFrame:
        return rounds[-1].select(F.col("node").alias(f"node_{column}"), F.col("root").alias(f"root_{column}"))

    rounds, left = [], between_places(links)
    while not rounds or left.limit(1).count():
        ends = F.array(*[F.struct(F.col(end).alias("node"), F.col("a").alias("near")) for end in ("a", "b")])
        rounds.append(kept_table(left.select(F.inline(ends)).groupBy("node").agg(F.min("near").alias("root")), "roots"))
        placed = left.join(place("a"), F.col("a") == F.col("node_a")).join(place("b"), F.col("b") == F.col("node_b"))
        left = between_places(placed.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    roots = rounds.pop()
    for before in reversed(rounds):
        after = roots.select(F.col("node").alias("via"), F.col("root").alias("last"))
        joined = before.join(after, F.col("via") == F.col("root"), "left")
        roots = kept_table(joined.select("node", F.coalesce("last", "root").alias("root")), "roots")
    return roots
