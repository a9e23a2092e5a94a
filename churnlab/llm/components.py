"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from churnlab.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node that links reach) for every node in
    ``links``, whose columns ``a`` and ``b`` are of one type without nulls.

    Each round links the larger neighbours of every node to its smallest neighbour, and
    then its smaller ones too, until every node is linked with its root alone.  Long
    chains shrink by half.  Every round is written to the shared checkpoint folder.
    A round has two shuffles and no join: each stage takes some megabytes of the driver's
    memory for a moment, and many short ones in a row would pile up.  No links give no rows.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        ends = F.array(*(F.struct(F.col(node).alias("node"), F.col(other).alias("other")) for node, other in ("ab", "ba", "bb")))
        seen = (edges.select(F.explode(ends).alias("end")).select("end.*").repartition("node").distinct()
                .withColumn("least", F.min("other").over(Window.partitionBy("node"))))
        larger = (seen.filter("other > node or (other = node and least = node)")
                  .select(F.col("other").alias("a"), F.col("least").alias("b"), (F.col("least") < F.col("node")).alias("moved"))
                  .withColumn("least", F.min("b").over(Window.partitionBy("a"))))
        edges = materialize(larger.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                          F.col("least").alias("b"), (F.col("moved") | (F.col("b") != F.col("least"))).alias("moved")))
        if edges.filter("moved").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
