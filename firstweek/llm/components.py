"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firstweek.llm.common import staged


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) and the smallest of the node and its others."""
    smallest = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    return pairs.join(smallest, "node")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on exactly one other, which itself hangs on none."""
    ends = F.array(
        F.struct(F.col("node").alias("id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")),
        F.struct(F.col("other").alias("id"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")),
    )
    ids = edges.select(F.inline(ends)).groupBy("id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return ids.where("hangs + holds > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node but the smallest of each component.

    ``links`` has two integer columns, ``a`` and ``b``. Links of a node to itself and repeats are ignored.

    Each turn hangs every node's larger neighbours on its smallest one, then its smaller neighbours, until
    every component is a star. Turns grow with the logarithm of the longest chain. Rows never outnumber
    links and nodes, minima are taken before rows are shuffled, and each turn starts from files.
    """
    edges = staged(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links"
    )
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("smallest").alias("other"))
        small = _with_smallest(large)
        small = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("smallest").alias("other"))
        edges = staged(small.where("node <> other").distinct(), "stars")
    return edges.select("node", F.col("other").alias("component"))
