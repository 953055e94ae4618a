"""Connected components of a graph held as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al. ("Connected
Components in MapReduce and Beyond", SoCC 2014). Each round is a few aggregations and
joins over the edge list, the number of rounds grows with the logarithm of the
component size, and no round emits all pairs of a neighbourhood: a node with a huge
degree only ever points its neighbours at one minimum. Lineage is cut after every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilekit.session import materialize


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    nbr = _undirected(edges)
    low = nbr.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        nbr.join(low, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    nbr = _undirected(edges).where(F.col("dst") < F.col("src"))
    low = nbr.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = nbr.join(low, "src").where(F.col("dst") != F.col("m")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst")
    )
    centre = low.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(centre).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` of the same type.
    Returns ``(id, component)``; isolated nodes label themselves.
    """
    current = materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    for _ in range(max_rounds):
        nxt = materialize(_small_star(_large_star(current)))
        # Both edge sets are distinct and materialized: equal sizes and no new edge mean no change.
        changed = nxt.count() != current.count() or nxt.exceptAll(current).limit(1).count() > 0
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = _undirected(current).groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    return nodes.select("id").distinct().join(labels.withColumnRenamed("src", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
