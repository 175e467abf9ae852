"""Iterative graph operators on edge DataFrames.

Iterations cut their lineage through ``checkpoint()`` into the shared checkpoint folder, so a
long loop neither grows its plan without bound nor loses work when an executor dies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def connected_components(vertices: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Label every vertex with the smallest vertex id of its connected component.

    ``vertices`` has ``id``; ``edges`` has ``src``, ``dst`` (treated as undirected). Each round
    takes the minimum label over neighbours, then jumps each label to its own label (pointer
    jumping), which shortens chains geometrically, until no label changes. Returns
    (labels(id, component), rounds).
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .filter(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = vertices.select("id", F.col("id").alias("lbl")).distinct()
    rounds, changed = 0, 1
    while changed:
        rounds += 1
        offered = und.join(labels, und["src"] == labels["id"]).select(und["dst"].alias("id"), labels["lbl"])
        merged = labels.unionByName(offered).groupBy("id").agg(F.min("lbl").alias("lbl"))
        hop = merged.alias("a").join(merged.alias("b"), F.col("a.lbl") == F.col("b.id"), "left") \
            .select(F.col("a.id").alias("id"), F.least(F.col("a.lbl"), F.coalesce(F.col("b.lbl"), F.col("a.lbl"))).alias("lbl"))
        hop = hop.checkpoint()
        changed = hop.alias("n").join(labels.alias("o"), "id").filter(F.col("n.lbl") != F.col("o.lbl")).limit(1).count()
        labels = hop
    return labels.withColumnRenamed("lbl", "component"), rounds
