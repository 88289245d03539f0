"""Connected components of links between keys, as a distributed job.

Each round first lets every node link its larger neighbours to its smallest
neighbour, then links each node's smaller neighbours to the smallest one.  Paths
shrink by half and more a round, so a chain of a million links takes some twenty
rounds.  Links of one node meet only in partial minima, never in one list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import checkpoint_root


def _link_larger(links: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest of itself and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)`` for every node with a link; the component is its smallest node.

    ``links`` has two long columns, ``u`` and ``v``; direction and repeats don't
    matter.  Each round's links are checkpointed to the shared folder.
    """
    checkpoint_root(links.sparkSession)
    now = (
        links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct().checkpoint()
    )
    before = None
    while True:
        # Finished once a round changes nothing: then every link leads to the smallest node.
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = _link_smaller(_link_larger(now)).checkpoint()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
