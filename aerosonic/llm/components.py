"""Connected components of a link table, as distributed union-find in DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosonic.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and self-links do not matter, and links with a null end are
    ignored.  Returns one row (``node``, ``root``) per node of a link between
    different nodes.  Every pass hangs each node's larger neighbours, then its
    smaller ones, under the smallest neighbour, until the table is a forest of
    stars.  Each pass is written, so a lost executor costs one pass at most.
    """
    forest = _written(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    )
    state = _state(forest)
    while True:
        both = forest.union(forest.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        hung = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        hung = hung.distinct()
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        moved = hung.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        forest = _written(moved.union(least))
        before, state = state, _state(forest)
        if state == before:
            return forest


def _written(pairs: DataFrame) -> DataFrame:
    return materialize(pairs.distinct(), "components")


def _state(forest: DataFrame) -> tuple:
    """Equal for equal tables: the number of pairs and an order-free sum of their hashes."""
    pair = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(forest.agg(F.count("*"), F.sum(pair)).first())
