"""Connected components of a graph held as DataFrames, by contraction.

In each round every node joins the neighbour (or itself) that comes first in a
random order, and edges inside what was joined disappear.  The order is drawn
anew each time, so long chains shrink by a constant share like anything else,
and a hub with its neighbours is gone after a round or two.  The rounds end
when no edge is left.

Edges and labels are checkpointed to the session's checkpoint folder, so
lineage stays one round long and a lost executor recomputes one round only.
No table is broadcast, since all of them grow with the graph.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.joins import never_broadcast
from sensorlake.session import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)`` where label is the smallest node of the component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected).  Nodes are compared in Spark's order (code points for
    strings).
    """
    checkpoint_root(edges.sparkSession)
    left = edges.select("src", "dst").where("src <> dst").distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for number in count():
        if left.isEmpty():
            break
        both = left.union(left.select("dst", "src"))
        priority = lambda column: F.struct(F.xxhash64(F.lit(number), column).alias("order"), F.col(column).alias("to"))
        first = both.groupBy("src").agg(F.min(priority("dst")).alias("near"))
        joined = first.select(F.col("src").alias("node"), F.least("near", priority("src")).getField("to").alias("to")).checkpoint()
        ends = left
        for end in ("src", "dst"):
            ends = ends.join(never_broadcast(joined.withColumnRenamed("node", end)), end).drop(end).withColumnRenamed("to", end)
        left = ends.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        left = left.distinct().checkpoint()
        moved = labels.join(never_broadcast(joined.withColumnRenamed("node", "label")), "label", "left")
        labels = moved.select("node", F.coalesce("to", "label").alias("label")).checkpoint()
    smallest = labels.groupBy("label").agg(F.min("node").alias("smallest"))
    return labels.join(never_broadcast(smallest), "label").select("node", F.col("smallest").alias("label")).checkpoint()
