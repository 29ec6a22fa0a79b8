"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every vertex starts labelled with
the smallest id among itself and its neighbours; each round a vertex takes the
smallest label among its neighbours, then jumps to its label's label. Labels
only decrease, so the loop ends when a round changes nothing; pointer jumping
makes long chains converge in about log(diameter) rounds instead of diameter.

Every round is a couple of joins and a ``min`` aggregate, which Spark combines
map-side, so a hub vertex costs one partial row per task. Each round's labels
are checkpointed to the shared checkpoint folder to cut the growing lineage;
a lost executor then recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.session import require_checkpoint_dir


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self-loops or repeats."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 1000) -> DataFrame:
    """``(vertex, component)``: each vertex with an edge and the smallest vertex id of its component."""
    spark = edges.sparkSession
    require_checkpoint_dir(spark)
    e = undirected(edges, src, dst).checkpoint()
    labels = e.groupBy(F.col("src").alias("vertex")).agg(F.least(F.min("dst"), F.first("src")).alias("label"))
    labels = labels.checkpoint()
    for _ in range(max_rounds):
        via_neighbours = e.join(labels, e["src"] == labels["vertex"]).select(F.col("dst").alias("vertex"), F.col("label"))
        spread = labels.unionByName(via_neighbours).groupBy("vertex").agg(F.min("label").alias("label"))
        target = spread.select(F.col("vertex").alias("__t"), F.col("label").alias("__t_label"))
        jumped = spread.join(target, spread["label"] == target["__t"], "left").select(
            "vertex", F.least(F.col("label"), F.coalesce(F.col("__t_label"), F.col("label"))).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "__old"), "vertex").where(F.col("label") != F.col("__old")).limit(1).count()
        labels = jumped
        if not changed:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return labels.select("vertex", F.col("label").alias("component"))
