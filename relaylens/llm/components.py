"""Connected components of a large undirected graph by alternating large and small stars.

Each round points every node's neighbours at the smallest node it sees; the edge list
never grows and the number of rounds is logarithmic in practice.  Only two numbers a
round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaylens.llm.tables import step


def _with_smallest(edges: DataFrame) -> DataFrame:
    """``node, other, low``: low is the smallest of the node and its neighbours.

    The aggregate is written first: both sides of the join are then plain scans and
    adaptive execution can split a hub's rows.
    """
    low = step(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("low")), "smallest")
    return edges.join(low, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every end of ``edges`` (two columns of one orderable type, never null):
    root is the smallest node reachable.  No edges give no rows."""
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).where("node != other").distinct()
    edges, before = step(edges, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.select("node", F.col("other").alias("root")).union(
                edges.select(F.col("other"), F.col("other")).distinct()
            )
        before = state
        both = edges.union(edges.select("other", "node"))
        large = _with_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
        large = step(large.where("node != other").distinct(), "large-stars")
        small = _with_smallest(large)
        small = small.select("node", F.col("low").alias("other")).union(small.select("other", "low"))
        edges = step(small.where("node != other").distinct(), "small-stars")
