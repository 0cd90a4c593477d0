"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node reachable from it, ``root``.

    ``links`` has two columns of one orderable type.  Each round first hangs
    the larger neighbours of every node on the smallest one, then does the
    same with the smaller ones, which halves long chains; it ends when a round
    changes nothing.  Minima are combined before the shuffle and joined back
    one row per node, so a node with very many links does not gather them in
    one task.  Nodes without a link to another node are left out.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v")
    edges = stored(edges.distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        hung = hung.distinct()
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        star = hung.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        edges = stored(star.select("e.u", "e.v").where("u != v").distinct(), "links")
