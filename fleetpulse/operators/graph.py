"""Connected components of large graphs, and gateway groups built on them.

Components are found by alternating two steps on the edge list.  The first
ties every neighbour that is larger than a node to the smallest node of its
neighbourhood; the second does the same for the smaller neighbours.  Both
are one aggregate and one join, keep the edge list from growing, and
shorten chains by a constant factor, so the number of rounds follows the
logarithm of the longest chain.  The edges of each round are written to the
shared checkpoint folder, so lineage stays short and a lost executor
repeats one round at most.  Joins are sort-merge joins: small as the edges
look in compressed files, a broadcast of them would gather in the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Map every linked node to the smallest node of its component: ``node, component``.

    ``links`` holds undirected links in the columns ``left`` and ``right``,
    which have one orderable type.  Links with a NULL end and links of a node
    to itself say nothing and are ignored, so unlinked nodes have no row.
    """
    edges = stored(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
        .distinct(),
        "components",
    )
    before = None
    while True:
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        ).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        edges = stored(_smaller_to_minimum(_larger_to_minimum(edges)), "components")


def _larger_to_minimum(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node among itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return (
        both.where(F.col("b") > F.col("a"))
        .join(lowest.hint("merge"), on="a")
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _smaller_to_minimum(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of those neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (
        edges.join(lowest.hint("merge"), on="a")
        .where(F.col("b") != F.col("m"))
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .unionByName(lowest.select("a", F.col("m").alias("b")))
        .distinct()
    )


def gateway_groups(device: DataFrame) -> DataFrame:
    """Gateways linked by devices that report under several: ``em_id, group_id, group_size``.

    A device that moved between gateways links them, and chains of such moves
    join larger groups.  ``group_id`` is the smallest gateway id of the group
    in code point order; gateways without a link have no row.
    """
    pairs = (
        device.where(F.col("device_id").isNotNull() & F.col("em_id").isNotNull())
        .select("device_id", "em_id")
        .distinct()
    )
    first = pairs.groupBy("device_id").agg(F.min("em_id").alias("first"))
    groups = connected_components(pairs.join(first, on="device_id"), "em_id", "first")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, on="component").select(
        F.col("node").alias("em_id"), F.col("component").alias("group_id"), "group_size"
    )
