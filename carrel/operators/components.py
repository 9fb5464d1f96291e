"""Connected components of a large, undirected graph, as DataFrame rounds.

Nodes are ``bigint`` ids.  The rounds alternate the large-star and small-star
steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), which converge in a logarithmic number of rounds even on long
chains, where plain minimum-label propagation needs as many rounds as the
longest path.  Every step is a ``groupBy`` (map-side partial minimum) and an
equi-join on the node, so a node with a huge neighbourhood costs one shuffle
partition that adaptive execution splits, never a per-node Python list.  Each
round's edges are written once to the session's shared work area and read back,
which cuts lineage, so a lost executor costs at most the current round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.session import work_path


def star_edges(members: DataFrame, node: str, key: str) -> DataFrame:
    """Link every node that carries a key to the smallest node carrying it.

    Nodes sharing a key end in one component either way; a star keeps the
    edge count linear in the rows where all pairs would be quadratic.
    """
    keyed = members.filter(F.col(key).isNotNull()).select(F.col(node).alias("n"), F.col(key).alias("k"))
    roots = keyed.groupBy("k").agg(F.min("n").alias("root"))
    return (
        keyed.join(roots, "k")
        .filter(F.col("n") != F.col("root"))
        .select(F.col("n").alias("src"), F.col("root").alias("dst"))
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node hands its larger neighbours to the smallest node it sees."""
    both = _both_ways(edges)
    smallest = both.groupBy("src").agg(F.min("dst").alias("m"))
    return (
        both.join(smallest, "src")
        .filter(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least(F.col("src"), F.col("m")).alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are attached to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).filter(F.col("hi") != F.col("lo"))
    smallest = oriented.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = oriented.join(smallest, "hi")
    lower = joined.filter(F.col("lo") != F.col("m")).select(F.col("lo").alias("src"), F.col("m").alias("dst"))
    upper = smallest.select(F.col("hi").alias("src"), F.col("m").alias("dst"))
    return lower.unionByName(upper).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.  Nodes
    without edges are their own component.  Returns (node, component).
    """
    spark = edges.sparkSession
    folder = work_path(spark, "components")

    def materialise(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema("src bigint, dst bigint").parquet(f"{folder}/{name}")

    current = materialise(
        edges.select("src", "dst")
        .filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct(),
        "round-0",
    )
    for round_no in count(1):
        step = materialise(_small_star(_large_star(current)), f"round-{round_no}")
        # Both edge sets are distinct, so one full outer join finds any difference.
        differ = (
            step.withColumn("_new", F.lit(True))
            .join(current.withColumn("_old", F.lit(True)), ["src", "dst"], "full_outer")
            .filter(F.col("_new").isNull() | F.col("_old").isNull())
        )
        changed = differ.limit(1).count()
        current = step
        if changed == 0:
            break
    # After convergence every component is a star around its smallest node.
    labels = _both_ways(current).groupBy("src").agg(F.min("dst").alias("m"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("component"))
    )
