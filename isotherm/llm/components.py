"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b: bigint); component is one of its nodes.

    Each round every node joins the least of its neighbours and itself, in an
    order drawn by hashing, and the links are rewritten between what remains.
    The random order shrinks chains and stars alike by a constant factor, so
    the rounds grow with the logarithm of the longest chain.  A node with
    very many links costs one partial minimum per task; no neighbour list is
    ever gathered.  Self-links and repeated links change nothing.
    """
    rank = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("id"))
    live = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
    labels = stored(nodes.withColumn("component", F.col("node")), "labels")
    while not live.isEmpty():
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        heads = both.groupBy("a").agg(F.least(F.min(rank("b")), F.min(rank("a")))["id"].alias("head"))
        heads = stored(heads, "heads")
        moved = heads.select(F.col("a").alias("component"), "head")
        labels = labels.join(moved, "component", "left")
        labels = stored(labels.select("node", F.coalesce("head", "component").alias("component")), "labels")
        ends = live.join(heads.withColumnRenamed("head", "x"), "a")
        ends = ends.join(heads.select(F.col("a").alias("b"), F.col("head").alias("y")), "b")
        live = stored(ends.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a <> b").distinct(), "links")
    return labels
